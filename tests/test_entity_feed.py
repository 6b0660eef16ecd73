"""The combined entity-change job agrees with the single-purpose jobs on feeds
holding only their op, and applies mixed sequences in seq order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayflow.operators import entities
from stayflow.operators.entity_feed import apply_entity_changes
from stayflow.sources import Tables
from tests.oracle import _norm


def _rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def _combined(t, changes):
    tables = {n: t.read(n) for n in ("cottages", "packages", "safari_types", "users")}
    return apply_entity_changes(tables, t.bookings, t.safari_bookings, t.safari_enquiries, changes)


@pytest.mark.parametrize("op,target,job,table,cols", [
    ("replace", "cottages", entities.replace_cottages, "cottages",
     ["id", "name", "type", "description", "base_price", "max_guests", "amenities", "is_active", "updated_at"]),
    ("patch", "cottages", entities.patch_cottages, "cottages",
     ["id", "name", "type", "description", "base_price", "max_guests", "amenities", "is_active", "updated_at"]),
    ("deactivate", "cottages", entities.deactivate_cottages, "cottages", ["id", "is_active", "updated_at"]),
    ("patch", "users", entities.update_profiles, "users",
     ["id", "first_name", "last_name", "phone", "date_of_birth", "updated_at"]),
    ("set_role", "users", entities.set_user_roles, "users", ["id", "role", "is_active", "updated_at"]),
])
def test_single_op_feed_matches_job(spark, sf001, op, target, job, table, cols):
    t = Tables(spark, sf001)
    feed = t.entity_changes.filter((F.col("op") == op) & (F.col("target") == target))
    want = job(t.read(table), feed).tables[table]
    got = _combined(t, feed).tables[table]
    assert _rows(got, cols) == _rows(want, cols)


def test_reprice_feed_matches_bulk_repricing(spark, sf001):
    t = Tables(spark, sf001)
    feed = t.entity_changes.filter(F.col("op") == "reprice")
    want = entities.update_prices(t.cottages, t.packages, t.safari_types, feed).tables
    got = _combined(t, feed).tables
    for table, price in (("cottages", "base_price"), ("packages", "price"), ("safari_types", "price")):
        assert _rows(got[table], ["id", price, "updated_at"]) == _rows(want[table], ["id", price, "updated_at"])


def test_delete_feed_matches_reference_rules(spark, sf001):
    t = Tables(spark, sf001)
    feed = t.entity_changes.filter(F.col("op") == "delete")
    want = entities.delete_unreferenced(t.cottages, t.packages, t.safari_types, t.bookings, t.safari_bookings,
                                        t.safari_enquiries, feed)
    got = _combined(t, feed)
    assert _rows(got.outcomes, ["change_id", "reject_reason"]) == _rows(want.outcomes, ["change_id", "reject_reason"])
    for table in ("cottages", "packages", "safari_types"):
        assert _rows(got.tables[table], ["id"]) == _rows(want.tables[table], ["id"])


def test_insert_then_patch_then_delete_in_order(spark, sf001):
    """Made-up feed: a cottage is inserted, patched, deleted and patched again."""
    t = Tables(spark, sf001)
    ts = dt.datetime(2026, 1, 1)
    base = {c: None for c in t.entity_changes.columns}
    def change(k, op, **kw):
        row = dict(base, change_id=k, seq=k, ts=ts + dt.timedelta(minutes=k), received_at=ts, target="cottages",
                   op=op, target_id=10_000_000)
        row.update(kw)
        return row
    rows = [change(1, "patch", set_fields=["name"], name="Too Early"),
            change(2, "insert", name="Quiet Nook"),
            change(3, "patch", set_fields=["description"], description="by the lake"),
            change(4, "delete"),
            change(5, "patch", set_fields=["name"], name="Too Late")]
    feed = spark.createDataFrame(rows, t.entity_changes.schema)
    result = _combined(t, feed)
    reasons = {r.change_id: r.reject_reason for r in result.outcomes.collect()}
    assert reasons == {1: "not_found", 2: None, 3: None, 4: None, 5: "not_found"}
    assert result.tables["cottages"].filter(F.col("id") == 10_000_000).count() == 0
    kept = _combined(t, feed.filter(F.col("change_id") < 4)).tables["cottages"].filter(F.col("id") == 10_000_000)
    row = kept.first()
    assert (row.name, row.type, row.description, row.base_price, row.max_guests, row.is_active) == \
        ("Quiet Nook", "quiet-nook", "by the lake", 15000, 4, True)
