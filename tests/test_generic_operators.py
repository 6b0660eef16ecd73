"""Generic building blocks: record validation, active lookups, idempotent loads, cascades."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stayflow.operators import entities, listings, validation
from stayflow.sources import Tables
from tests.test_hand_worked import table


def test_validate_records_kinds(spark):
    df = spark.createDataFrame([("", 1.5, "x"), ("Nook", 0.0, "x"), ("Nook", -1.0, "lodge")],
                               "name string, price_multiplier double, type string")
    got = [r.reject_reason for r in validation.validate_records(df, "package").collect()]
    assert got == ["missing_field", "missing_field", "invalid_value"]
    # Made-up sign-ups: a bad address, a one-letter name and a malformed phone.
    people = spark.createDataFrame([("a@b.co", "Ann", "Lee", None), ("a b@c.de", "Ann", "Lee", None),
                                    ("a@b.co", "A", "Lee", None), ("a@b.co", "Ann", "Lee", "12-34")],
                                   "email string, first_name string, last_name string, phone string")
    got = [r.reject_reason for r in validation.validate_records(people, "signup").collect()]
    assert got == [None, "invalid_value", "invalid_value", "invalid_value"]


def test_insert_missing_is_idempotent(spark):
    base = table(spark, "cottages", [dict(id=1, name="A", type="a", base_price=Decimal("1"), max_guests=2)])
    rows = table(spark, "cottages", [dict(id=2, name="A2", type="a", base_price=Decimal("1"), max_guests=2),
                                     dict(id=3, name="B", type="b", base_price=Decimal("1"), max_guests=2),
                                     dict(id=4, name="B2", type="b", base_price=Decimal("1"), max_guests=2)])
    once = entities.insert_missing(base, rows, "type", order="id")
    assert sorted(r.id for r in once.collect()) == [1, 3]
    twice = entities.insert_missing(once, rows, "type", order="id")
    assert sorted(r.id for r in twice.collect()) == [1, 3]


def test_cascade_delete_rows(spark, sf001):
    t = Tables(spark, sf001)
    tables = {n: t.read(n) for n in ("users", "cottages", "packages", "bookings", "safari_bookings", "payments")}
    gone_bookings = t.bookings.filter(F.col("cottage_id") == 1).select("id")
    out = entities.cascade_delete_rows(tables, "cottages", spark.createDataFrame([(1,)], "id bigint"))
    assert out["cottages"].filter("id = 1").count() == 0
    assert out["bookings"].filter("cottage_id = 1").count() == 0
    assert out["payments"].join(gone_bookings.withColumnRenamed("id", "booking_id"), "booking_id").count() == 0
    assert out["users"].count() == t.users.count()


def test_details_for_references(spark, sf001):
    t = Tables(spark, sf001)
    ref = t.bookings.filter(F.col("cottage_id") == 1).select("booking_reference").limit(1)
    req = ref.withColumn("request_id", F.lit(7).cast("bigint")).unionByName(
        spark.createDataFrame([("NOPE", 8)], "booking_reference string, request_id bigint"))
    got = listings.booking_details_for(t.bookings, t.cottages, t.packages, req).collect()
    assert [r.request_id for r in got] == [7] and got[0].customer_name
