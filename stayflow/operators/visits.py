"""Visits of clients in the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.common import last_value_before
from stayflow.session import materialize

PAUSE = 30 * 60 * 1_000_000   # microseconds without a request that end a visit, if exceeded
HOUR = 3600 * 1_000_000
STEPS = {"check": "/api/cottages/availability", "book": "/api/bookings", "pay": "/api/payments/verify-payment"}


def visit_moments(log: DataFrame) -> DataFrame:
    """``client``, ``visit`` (its first moment), ``at`` and whether each step succeeded at that moment.

    Moments are in microseconds. Lines of one client and moment become one row first, which also
    drops repeated lines. Earlier moments are looked up by the hour, so a busy client is spread over tasks.
    """
    done = (F.col("method") == "POST") & F.col("status").between(200, 299)
    page = F.substring_index("path", "?", 1)
    moments = log.groupBy("client", F.unix_micros("ts").alias("at")).agg(
        *[F.coalesce(F.bool_or(done & (page == path)), F.lit(False)).alias(step) for step, path in STEPS.items()])
    moments = last_value_before(moments, "client", "at", F.col("at"), "previous", HOUR)
    begins = F.when(F.col("previous").isNull() | (F.col("at") - F.col("previous") > PAUSE), F.col("at"))
    moments = last_value_before(moments.withColumn("begins", begins), "client", "at", F.col("begins"), "earlier", HOUR)
    return moments.select("client", F.coalesce("begins", "earlier").alias("visit"), "at", *STEPS)


def booking_funnel(log: DataFrame) -> DataFrame:
    """Visits per UTC day of their first line, and how many checked availability, then booked, then paid."""
    moments, visit = materialize(visit_moments(log), "visit-moments"), ["client", "visit"]
    when = lambda step: F.when(F.col(step), F.col("at"))
    visits = moments.groupBy(visit).agg(F.min(when("check")).alias("first_check"), F.max(when("pay")).alias("last_pay"))
    books = (moments.filter("book").join(visits.filter("first_check is not null"), visit)
             .filter("at >= first_check").groupBy(visit).agg(F.min("at").alias("first_book")))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("visit") / (24 * HOUR)).cast("int"))
    return visits.join(books, visit, "left").groupBy(day.alias("day")).agg(
        F.count("*").alias("visits"), F.count("first_check").alias("checked"), F.count("first_book").alias("booked"),
        F.count_if(F.col("last_pay") >= F.col("first_book")).alias("paid"))
