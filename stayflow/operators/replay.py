"""All feeds replayed together: every request meets the bookings and cottages of its moment.

A serial replay would take one change after the other. Here each feed is applied as a whole, and what
it does to bookings and cottages is kept as periods of their common order:

1. Booking changes don't depend on requests, so they are applied first. They give the periods in which
   each stored booking holds its dates.
2. Catalogue changes give the periods in which a cottage has a type and is active. Only deletes depend on
   requests: a cottage that was booked is in use. A cottage without stored bookings is booked as soon as
   a complete request finds it, so the contested deletes are settled by repeating that lookup until
   none changes. Each depends on earlier ones only, so this ends, and in the serial result.
3. Requests are looked up in both, and those that are left are decided among themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import is_blocking
from stayflow.operators import entity_feed
from stayflow.operators.admission import admitted_rows, decided_requests, request_failure
from stayflow.operators.booking_changes import apply_booking_changes
from stayflow.operators.changes import ChangeSet
from stayflow.operators.common import distinct_by, last_value_before, rank_within
from stayflow.operators.intervals import overlap_counts, overlap_pairs
from stayflow.operators.moments import moment_ranges, period_ranges, range_end, range_levels, with_next
from stayflow.session import materialize

FEEDS = {"requests": "request_id", "booking_changes": "change_id", "entity_changes": "change_id"}


def in_common_order(feeds: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], int]:
    """Each distinct row of the feeds with ``seq`` replaced by its place (from 1) among the rows of all
    feeds, and the end of the range that holds all places. Of equal ``seq``, earlier feeds come first, then smaller ids."""
    feeds = {name: distinct_by(feed, FEEDS[name]) for name, feed in feeds.items()}
    rows = [feed.select(F.lit(i).alias("feed"), F.col(FEEDS[name]).alias("id"), "seq") for i, (name, feed) in enumerate(feeds.items())]
    places = materialize(rank_within(rows[0].unionByName(rows[1]).unionByName(rows[2]), [F.col("seq"), F.col("feed"), F.col("id")],
                                     name="place", kind="bigint"), "feed-order")
    placed = {}
    for i, (name, feed) in enumerate(feeds.items()):
        place = places.filter(F.col("feed") == i).select(F.col("id").alias(FEEDS[name]), "place")
        placed[name] = materialize(feed.drop("seq").join(place.hint("merge"), FEEDS[name]).withColumnRenamed("place", "seq").select(feed.columns), name)
    return placed, range_end(places.count() + 1)


def holding_periods(bookings: DataFrame, changes: DataFrame, outcomes: DataFrame, end: int) -> DataFrame:
    """``cottage_id``, ``check_in_date``, ``check_out_date``, ``since``, ``until`` of every period in which a booking holds its dates."""
    status = (F.when(F.col("kind") == "status", F.col("status"))
              .when(F.col("kind").isin("payment_callback", "offline_confirmation"), F.lit("confirmed")))
    accepted = outcomes.filter("reject_reason is null and booking_id is not null").select("change_id", F.col("booking_id").alias("id"))
    setters = (changes.select("change_id", "seq", status.alias("status")).filter("status is not null").join(accepted, "change_id")
               .select("id", "seq", "status"))
    setters = materialize(with_next(setters, "id", end), "status-changes")
    first = setters.groupBy("id").agg(F.min("seq").alias("until"))
    stays = bookings.filter("cottage_id is not null").select("id", "cottage_id", "check_in_date", "check_out_date", "status")
    stored = stays.join(first, "id", "left").select(*stays.columns, F.lit(0).cast("bigint").alias("since"), F.coalesce("until", F.lit(end)).alias("until"))
    later = stays.drop("status").join(setters.withColumnRenamed("seq", "since"), "id").select(stored.columns)
    return stored.unionByName(later).filter(is_blocking("status")).drop("id", "status")


def cottage_periods(cottages: DataFrame, assessed: DataFrame, end: int) -> DataFrame:
    """``cottage_id``, ``type``, ``since``, ``until`` of every period in which a cottage is active under a type."""
    kept = ("type", "is_active")
    accepted = assessed.filter("target = 'cottages' and reject_reason is null")
    changes = accepted.select(F.col("target_id").alias("id"), "seq", (F.col("op") == "delete").alias("deleted"),
                              *[entity_feed.setter_value("cottages", name).alias(f"new_{name}") for name in kept])
    changes = materialize(with_next(changes, "id", end), "cottage-changes")
    first = changes.groupBy("id").agg(F.min("seq").alias("until"))
    stored = (cottages.select("id", *kept).join(first, "id", "left")
              .select("id", *kept, F.lit(0).cast("bigint").alias("since"), F.coalesce("until", F.lit(end)).alias("until")))
    for name in kept:
        changes = last_value_before(changes, "id", "seq", F.col(f"new_{name}"), f"old_{name}")
    changes = changes.join(cottages.select("id", *kept), "id", "left")
    states = [F.when(F.coalesce(f"new_{name}", f"old_{name}").isNotNull(), F.coalesce(f"new_{name}", f"old_{name}")["v"])
              .otherwise(F.col(name)).alias(name) for name in kept]
    later = changes.filter("not deleted").select("id", *states, F.col("seq").alias("since"), "until")
    return stored.unionByName(later).filter("is_active and type is not null").select(F.col("id").alias("cottage_id"), "type", "since", "until")


def cottage_of_the_moment(requests: DataFrame, periods: DataFrame, levels: int) -> DataFrame:
    """``requests`` plus ``cottage_id``: the lowest id among cottages active under the requested type at that moment."""
    lowest = (periods.select("type", "cottage_id", F.explode(period_ranges(F.col("since"), F.col("until"), levels)).alias("range"))
              .groupBy(F.col("type").alias("cottage_type"), "range").agg(F.min("cottage_id").alias("cottage_id")))
    found = (requests.filter("cottage_type is not null").select("request_id", "cottage_type", F.explode(moment_ranges(F.col("seq"), levels)).alias("range"))
             .join(lowest.hint("merge"), ["cottage_type", "range"]).groupBy("request_id").agg(F.min("cottage_id").alias("cottage_id")))
    return requests.join(found, "request_id", "left")


def held_requests(requests: DataFrame, periods: DataFrame, levels: int) -> DataFrame:
    """``request_id`` of every request whose stay overlaps one that a booking held in its cottage at that moment."""
    probes = (requests.select("request_id", "cottage_id", "check_in", "check_out", F.explode(moment_ranges(F.col("seq"), levels)).alias("range"))
              .select("request_id", F.struct("cottage_id", "range").alias("at"), "check_in", "check_out"))
    stays = (periods.select("cottage_id", "check_in_date", "check_out_date", F.explode(period_ranges(F.col("since"), F.col("until"), levels)).alias("range"))
             .select(F.struct("cottage_id", "range").alias("at"), "check_in_date", "check_out_date"))
    probes, stays = materialize(probes, "stay-probes"), materialize(stays, "held-stays")
    dates = ("at", "check_in", "check_out", "check_in_date", "check_out_date")
    counted = overlap_counts(probes, stays.filter("check_out_date > check_in_date"), *dates)
    odd = overlap_pairs(probes, stays.filter("check_out_date <= check_in_date"), *dates)
    return counted.filter("overlaps > 0").select("request_id").unionByName(odd.select("request_id")).distinct()


def settled_catalogue(cottages: DataFrame, rows: DataFrame, references: DataFrame, requests: DataFrame, end: int) -> DataFrame:
    """``cottage_periods`` once every delete has met the requests before it."""
    rows = rows.filter("target = 'cottages'")
    levels, booked, before = range_levels(end), references, None
    while True:
        assessed = entity_feed.assess_changes(rows, booked)
        periods = materialize(cottage_periods(cottages, assessed, end), "cottage-periods")
        deleted = assessed.filter("op = 'delete' and reject_reason is null").select(F.col("target_id").alias("cottage_id"), "seq")
        state = deleted.agg(F.count("*"), F.bit_xor(F.xxhash64("cottage_id", "seq"))).first()
        if not state[0] or state == before:
            return periods
        if before is None:  # later rounds delete no other cottages, so only requests for these types matter
            types = periods.join(deleted, "cottage_id", "left_semi").select(F.col("type").alias("cottage_type")).distinct()
            contested = materialize(requests.join(types, "cottage_type", "left_semi"), "contested-requests")
        before = state
        used = cottage_of_the_moment(contested, periods, levels).filter(request_failure().isNull())
        booked = references.unionByName(used.groupBy(F.lit("cottages").alias("target"), F.col("cottage_id").alias("target_id"))
                                        .agg(F.min("seq").alias("since")))


def replay_feeds(stored: dict[str, DataFrame], requests: DataFrame, booking_changes: DataFrame, entity_changes: DataFrame, key: str) -> ChangeSet:
    """Apply the three feeds to the ``stored`` tables (by name) in their common order.

    Outcomes are one row per request: ``request_id``, ``cottage_id`` (found at that moment, whatever
    the outcome) and ``reject_reason``. All changed tables are returned. Admitted requests are pending bookings; they and their
    safari lines keep the rows they name from being deleted later.
    """
    feeds, end = in_common_order({"requests": requests, "booking_changes": booking_changes, "entity_changes": entity_changes})
    requests, levels = feeds["requests"], range_levels(end)
    bookings = apply_booking_changes(stored["bookings"], stored["payments"], feeds["booking_changes"], key)
    held = holding_periods(stored["bookings"], feeds["booking_changes"], bookings.outcomes, end)

    catalogue = {name: stored[name] for name in entity_feed.TABLES}
    rows = entity_feed.feed_rows(catalogue, feeds["entity_changes"])
    references = materialize(entity_feed.stored_references(stored["bookings"], stored["safari_bookings"], stored["safari_enquiries"]), "references")
    periods = settled_catalogue(stored["cottages"], rows, references, requests, end)

    found = cottage_of_the_moment(requests, periods, levels)
    found = materialize(found.withColumn("reject_reason", request_failure()), "replayed-requests")
    blocked = held_requests(found.filter("reject_reason is null"), held, levels).withColumn("held", F.lit("conflict"))
    found = found.join(blocked, "request_id", "left").withColumn("reject_reason", F.coalesce("reject_reason", "held")).drop("held")
    decided = materialize(decided_requests(materialize(found, "replayed-requests")), "replayed-requests")

    admitted = decided.filter("reject_reason is null")
    names = lambda target, column, rows: rows.filter(f"{column} is not null").select(
        F.lit(target).alias("target"), F.col(column).cast("bigint").alias("target_id"), F.col("seq").alias("since"))
    lines = admitted.select("seq", F.explode("safaris").alias("line")).select("seq", "line.safari_id")
    references = (references.unionByName(names("cottages", "cottage_id", admitted)).unionByName(names("packages", "package_id", admitted))
                  .unionByName(names("safari_types", "safari_id", lines)))
    catalogue = entity_feed.changed_tables(catalogue, entity_feed.assess_changes(rows, references))
    new_bookings, new_lines = admitted_rows(decided, stored["bookings"], stored["safari_bookings"])
    return ChangeSet(decided.select("request_id", "cottage_id", "reject_reason"), {
        **catalogue.tables, **bookings.tables,
        "bookings": bookings.tables["bookings"].unionByName(new_bookings),
        "safari_bookings": stored["safari_bookings"].unionByName(new_lines)})
