"""Safari seat capacity per (safari, date, time label) slot.

Two measures of a slot's load exist and are kept apart: the day view sums
participants, the month view counts booking rows. Both include every booking
status, spots may go negative, and a NULL seat limit counts as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import as_date, as_timestamp
from stayflow.operators.common import active, distinct_by


def slot_load(safari_bookings: DataFrame) -> DataFrame:
    """Per stored slot (safari, date, exact label): participants summed and row count."""
    return (safari_bookings.groupBy(F.col("safari_type_id").alias("safari_id"), "date", "time_slot")
            .agg(F.sum(F.col("participants").cast("bigint")).alias("booked"),
                 F.count(F.lit(1)).alias("lines")))


def _slot_grid(safari_types: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Active safari x day x (label position, label) for the given days."""
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    return (active(safari_types).filter(F.col("time_slots").isNotNull())
            .select(F.col("id").alias("safari_id"), F.coalesce("max_guests", F.lit(0)).alias("capacity"),
                    F.posexplode("time_slots").alias("slot_no", "time"))
            .withColumn("date", F.explode(days)))


def safari_slots(safari_types: DataFrame, safari_bookings: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Each active safari's slots for the ``days`` days from ``as_of``'s date:
    seats booked (participants summed), seats left, and whether it is open."""
    first = as_date(as_timestamp(as_of))
    last = first + dt.timedelta(days=days - 1)
    grid = _slot_grid(safari_types, first, last)
    load = slot_load(safari_bookings.filter(F.col("date").between(F.lit(first), F.lit(last)))) \
        .withColumnRenamed("time_slot", "time")
    out = grid.join(load, ["safari_id", "date", "time"], "left")
    booked = F.coalesce("booked", F.lit(0)).cast("bigint")
    spots = (F.col("capacity").cast("bigint") - booked)
    return out.select("safari_id", "date", "time", "capacity", booked.alias("booked"),
                      spots.alias("available_spots"), (spots > 0).alias("available"))


def safari_available_dates(safari_types: DataFrame, safari_bookings: DataFrame, as_of, first_month="2026-07-01",
                           last_month="2026-12-01") -> DataFrame:
    """Future days of the months in range with at least one slot whose booking
    row count is below its limit, listing every slot's state in label order."""
    now = as_timestamp(as_of)
    start = as_date(first_month).replace(day=1)
    last = as_date(last_month).replace(day=1)
    end = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1) - dt.timedelta(days=1)
    # A day counts when its midnight is at or after ``as_of``.
    first_future = now.date() if now.time() == dt.time() else now.date() + dt.timedelta(days=1)
    first = max(start, first_future)
    if first > end:
        raise ValueError("no future days in the requested months")
    grid = _slot_grid(safari_types, first, end)
    load = slot_load(safari_bookings.filter(F.col("date").between(F.lit(first), F.lit(end)))) \
        .withColumnRenamed("time_slot", "time")
    slots = grid.join(load, ["safari_id", "date", "time"], "left").select(
        "safari_id", "date", "slot_no", "time", "capacity",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("booked"))
    slots = slots.withColumn("available", F.col("booked") < F.col("capacity"))
    per_day = slots.groupBy("safari_id", "date").agg(
        F.sort_array(F.collect_list(F.struct("slot_no", "time", "available", "capacity", "booked"))).alias("_s"),
        F.max(F.col("available").cast("int")).alias("_any"))
    return per_day.filter(F.col("_any") == 1).select(
        "safari_id", "date",
        F.transform("_s", lambda s: F.struct(s["time"].alias("time"), s["available"].alias("available"),
                                             s["capacity"].alias("capacity"), s["booked"].alias("booked")))
        .alias("time_slots"))


def selection_lines(requests: DataFrame) -> DataFrame:
    """One row per selected safari line of each distinct request (1-based line_no)."""
    return (distinct_by(requests, "request_id").select("request_id", F.posexplode("safaris").alias("_p", "_l"))
            .select("request_id", (F.col("_p") + 1).cast("int").alias("line_no"),
                    F.col("_l.safari_id").alias("safari_id"), F.col("_l.date").alias("date"),
                    F.col("_l.time_slot").alias("time_slot"), F.col("_l.participants").alias("participants")))


def validate_safari_selections(requests: DataFrame, safari_types: DataFrame, safari_bookings: DataFrame) -> DataFrame:
    """Each selected line checked against the active safaris and the seats left
    after stored bookings; lines are assessed independently of each other."""
    lines = selection_lines(requests)
    st = active(safari_types).select(F.col("id").alias("safari_id"), "name", "price",
                                     F.coalesce("max_guests", F.lit(0)).alias("_cap"))
    load = slot_load(safari_bookings).select("safari_id", "date", "time_slot", "booked")
    out = lines.join(st, "safari_id", "left").join(load, ["safari_id", "date", "time_slot"], "left")
    spots = F.col("_cap").cast("bigint") - F.coalesce("booked", F.lit(0))
    reason = (F.when(F.col("_cap").isNull(), F.lit("not_found"))
              .when(F.col("participants") > spots, F.lit("no_spots")))
    valid = reason.isNull()
    return out.select(
        "request_id", "line_no", "safari_id", valid.alias("valid"),
        F.when(valid, F.col("name")).alias("name"), F.when(valid, F.col("price")).alias("price"),
        "participants",
        F.when(valid, F.col("price") * F.col("participants")).cast("decimal(22,2)").alias("total_price"),
        reason.alias("reject_reason"))


def safari_selection_totals(requests: DataFrame, safari_types: DataFrame, safari_bookings: DataFrame) -> DataFrame:
    """Per request: price of its valid lines and whether every line is valid.
    An empty selection is valid at 0; a missing one is 'missing_field'."""
    assessed = validate_safari_selections(requests, safari_types, safari_bookings)
    per_request = assessed.groupBy("request_id").agg(
        F.sum("total_price").alias("_sum"), F.bool_and("valid").alias("_all"))
    req = distinct_by(requests, "request_id").select("request_id", F.col("safaris").isNull().alias("_absent"))
    out = req.join(per_request, "request_id", "left")
    absent = F.col("_absent")
    return out.select(
        "request_id",
        F.when(~absent, F.coalesce("_sum", F.lit(0))).cast("decimal(22,2)").alias("total_price"),
        F.when(~absent, F.coalesce("_all", F.lit(True))).alias("all_valid"),
        F.when(absent, F.lit("missing_field")).alias("reject_reason"))


def overfilled_slots(safari_types: DataFrame, safari_bookings: DataFrame) -> DataFrame:
    """Stored slots whose participants exceed the safari's seat limit."""
    st = safari_types.select(F.col("id").alias("safari_id"), F.coalesce("max_guests", F.lit(0)).alias("capacity"))
    out = slot_load(safari_bookings).join(st, "safari_id")
    return (out.filter(F.col("booked") > F.col("capacity"))
            .select("safari_id", "date", "time_slot", "capacity", "booked", "lines",
                    (F.col("booked") - F.col("capacity")).alias("excess")))
