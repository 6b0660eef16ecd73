"""Another cottage for requests whose own one is full or too small.

Requests are not paired with all cottages. Active cottages stand in price order, and equal wishes (dates
and party size) are searched once: first among the cheapest few, then, while nothing is
free, among twice as many of the next ones. Most wishes end in the first round, and a wish meets at most
about twice the cottages that trying one after another would take. Cottages too small for a party stay out of its
search by having a price list for each power of two of guests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import is_blocking
from stayflow.operators.availability import availability, count_blocking
from stayflow.operators.common import active, rank_within
from stayflow.session import materialize

FIRST_OFFERS = 8
WISH = ("check_in", "check_out", "guests")


def _size_class(guests: Column) -> Column:
    """The power of two below or at a number of guests; -1 for less than one."""
    return F.when(guests < 1, -1).otherwise(F.length(F.bin(guests)) - 1)


def cheapest_free_cottages(wishes: DataFrame, cottages: DataFrame, bookings: DataFrame, first_offers: int = FIRST_OFFERS) -> DataFrame:
    """Distinct ``wishes`` (``check_in``, ``check_out``, ``guests``) that some active cottage can meet, with the
    cheapest such cottage (``cottage_id``, ``base_price``; ties: lowest id)."""
    listed = active(cottages).filter("max_guests is not null").select(
        F.col("id").alias("cottage_id"), "base_price", "max_guests", F.explode(F.sequence(F.lit(-1), _size_class(F.col("max_guests")))).alias("size_class"))
    listed = materialize(rank_within(listed, [F.col("base_price").asc_nulls_last(), F.col("cottage_id")], key="size_class", name="place"), "price-lists")
    stays = materialize(bookings.filter(is_blocking("status")).select("id", "cottage_id", "check_in_date", "check_out_date", "status"), "held-stays")
    wishes = materialize(wishes.distinct().withColumn("size_class", _size_class(F.col("guests"))), "wishes")
    longest, seen, width, found = listed.agg(F.max("place")).first()[0] or 0, 0, first_offers, []
    while seen < longest and not wishes.isEmpty():
        offers = listed.filter((F.col("place") > seen) & (F.col("place") <= seen + width))
        tried = wishes.join(offers, "size_class").filter("max_guests >= guests").select(
            F.struct(*WISH, "cottage_id").alias("request_id"), *WISH, "cottage_id", "base_price", "place")
        free = count_blocking(tried, stays).filter("conflicting_bookings = 0")
        found.append(materialize(free.groupBy(*WISH).agg(F.min_by(F.struct("cottage_id", "base_price"), "place").alias("offer"))
                                 .select(*WISH, "offer.*"), "offers"))
        wishes = materialize(wishes.join(found[-1], list(WISH), "left_anti"), "wishes")
        seen, width = seen + width, width * 2
    offers = wishes.limit(0).select(*WISH, F.lit(None).cast("bigint").alias("cottage_id"), F.lit(None).cast("decimal(12,2)").alias("base_price"))
    for part in found:
        offers = offers.unionByName(part)
    return offers


def alternative_cottages(requests: DataFrame, cottages: DataFrame, bookings: DataFrame) -> DataFrame:
    """The cheapest cottage that is free and large enough for each request refused as 'over_capacity' or
    'conflict'. Its columns are NULL when there is none. Requests don't affect each other."""
    refused = materialize(availability(requests, cottages, bookings).filter(F.col("reject_reason").isin("over_capacity", "conflict"))
                          .select("request_id", "reject_reason", *WISH), "refused-requests")
    offers = cheapest_free_cottages(refused.select(*WISH), cottages, bookings)
    return refused.join(offers, list(WISH), "left").select("request_id", "reject_reason", "cottage_id", "base_price")
