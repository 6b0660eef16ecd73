"""The archive's rows arrive in the canonical tables with their values and references."""

import json
import os
import re

import pytest

from stayflow.plans.sources import conform_legacy_tables
from stayflow.sources import Tables
from stayflow.sources.legacy import COLUMNS, conform_archive, reference_report


def read(spark, path):
    t = Tables(spark, path)
    stored = {name: t.read(name) for name in COLUMNS}
    return {n: spark.read.parquet(f"{path}/legacy_{n}.parquet") for n in ("entities", "bookings", "safari_bookings", "payments")}, stored


def items(layout, text):
    if text is None:
        return None
    return json.loads(text) if layout in ("alternate", "relational") else [x.strip() for x in text.split(",") if x.strip()]


def test_accounts_with_one_email_become_one(spark, sf001):
    archive, stored = read(spark, sf001)
    taken = stored["users"].select("email", "id").first()
    users = [(1, "deployed", "a@x.test"), (2, "alternate", "a@x.test"), (3, "alternate", taken.email), (4, "memory", None)]
    entities = spark.createDataFrame([(i, "users", layout, email) for i, layout, email in users], "id long, target string, layout string, email string")
    archive["entities"] = archive["entities"].limit(0).unionByName(entities, allowMissingColumns=True)
    bookings = spark.createDataFrame([(i, "alternate", i) for i in (1, 2, 3, 4, 5)], "id long, layout string, user_id long")
    archive["bookings"] = archive["bookings"].limit(0).unionByName(bookings, allowMissingColumns=True)
    tables = conform_archive(archive, stored)
    base = max(r.id for r in stored["users"].select("id").collect())
    assert sorted(r.legacy_id for r in tables["users"].collect()) == [1, 4]
    assert {r.legacy_id: r.user_id for r in tables["bookings"].collect()} == {1: base + 1, 2: base + 1, 3: taken.id, 4: base + 4, 5: base + 5}
    report = {r.legacy_id: r.missing_references for r in reference_report(tables, stored).filter("table_name = 'bookings'").collect()}
    assert report == {1: [], 2: [], 3: [], 4: [], 5: ["user_id"]}


def test_published_tables_and_report(spark, sf0001, tmp_path):
    report = conform_legacy_tables(spark, sf0001, str(tmp_path / "store"))
    rows = report.collect()
    assert {r.table_name for r in rows} == set(COLUMNS) <= {p.name for p in tmp_path.rglob("*") if p.is_dir()}
    assert sum(bool(r.missing_references) for r in rows) < 0.1 * len(rows)
