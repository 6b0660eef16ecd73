"""Feeds replayed as periods equal a serial loop that takes one change after the other."""

import datetime as dt
import hashlib
import hmac
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayflow.operators.moments import moment_ranges, period_ranges, range_end, range_levels
from stayflow.operators.replay import replay_feeds
from stayflow.sources import Tables
from stayflow.sources.schemas import SCHEMAS

KEY = "demo-signing-key-7"
STORED = ("cottages", "packages", "safari_types", "users", "bookings", "payments", "safari_bookings", "safari_enquiries")


def serial_replay(stored, requests, booking_changes, entity_changes):
    """Request outcomes and remaining ids by table, from lists of rows."""
    once = lambda rows, key: {r[key]: r for r in rows}.values()
    feed = sorted([((r.seq, 0, r.request_id), r) for r in once(requests, "request_id")]
                  + [((r.seq, 1, r.change_id), r) for r in once(booking_changes, "change_id")]
                  + [((r.seq, 2, r.change_id), r) for r in once(entity_changes, "change_id")], key=lambda x: x[0])
    cottages = {r.id: [r.type, r.is_active] for r in stored["cottages"]}
    others = {name: {r.id for r in stored[name]} for name in ("packages", "safari_types")}
    used = {"cottages": {r.cottage_id for r in stored["bookings"]}, "packages": {r.package_id for r in stored["bookings"]},
            "safari_types": {r.safari_type_id for r in stored["safari_bookings"]} | {r.safari_id for r in stored["safari_enquiries"]}}
    bookings = {r.id: [r.cottage_id, r.check_in_date, r.check_out_date, r.status, r.payment_status] for r in stored["bookings"]}
    by_reference = {r.booking_reference: r.id for r in stored["bookings"]}
    outcomes, added = {}, 0

    def request(r):
        nonlocal added
        found = min((i for i, (kind, active) in cottages.items() if active and kind is not None and kind == r.cottage_type), default=None)
        a, b = r.check_in, r.check_out
        if not r.cottage_type or not a or not b or not r.guest_details or not r.adults or not r.total_amount:
            return found, "missing_field"
        if b <= a:
            return found, "invalid_range"
        if found is None:
            return found, "not_found"
        for cottage, i, o, status, _ in bookings.values():
            if cottage == found and status in ("pending", "confirmed") and ((i <= a < o) or (i < b <= o) or (i >= a and o <= b)):
                return found, "conflict"
        added += 1
        bookings[f"new {added}"] = [found, a, b, "pending", "pending"]
        used["cottages"].add(found)
        used["packages"].add(r.package_id)
        used["safari_types"] |= {line.safari_id for line in r.safaris or []}
        return found, None

    def booking_change(c):
        target = bookings.get(c.booking_id if c.kind in ("status", "payment_status") else by_reference.get(c.booking_reference))
        if target is None:
            return
        if c.kind == "status" and c.status in ("pending", "confirmed", "cancelled", "completed"):
            target[3] = c.status
        elif c.kind == "payment_status" and c.payment_status in ("pending", "paid", "failed", "refunded"):
            if c.payment_status != "paid" or not c.transaction_id or c.payment_method:
                target[4] = c.payment_status
        elif c.kind == "payment_callback" and c.gateway_order_id and c.gateway_payment_id and c.gateway_signature:
            text = f"{c.gateway_order_id}|{c.gateway_payment_id}".encode()
            if c.gateway_signature == hmac.new(KEY.encode(), text, hashlib.sha256).hexdigest():
                target[3:] = ["confirmed", "paid"]
        elif c.kind == "offline_confirmation" and c.booking_reference and target[4] != "paid":
            target[3:] = ["confirmed", "pending"]

    def entity_change(c):
        rows = cottages if c.target == "cottages" else others.get(c.target)
        if rows is None:
            return
        if c.op == "delete" and c.target_id in rows and c.target_id not in used[c.target]:
            rows.pop(c.target_id) if c.target == "cottages" else rows.remove(c.target_id)
        if c.target != "cottages":
            form = [c.name, c.type, c.price_multiplier] if c.target == "packages" else [c.name, c.price, c.duration, c.max_guests]
            if c.op == "insert" and all(form):
                rows.add(c.target_id)
        elif c.op == "insert" and c.name and c.target_id not in rows:
            rows[c.target_id] = [c.type or re.sub(r"\s+", "-", c.name.lower()), True]
        elif c.target_id in rows:
            if c.op == "replace" and None not in (c.name, c.type, c.price, c.max_guests):
                rows[c.target_id] = [c.type, c.status == "active"]
            elif c.op == "deactivate":
                rows[c.target_id][1] = False
            elif c.op == "patch" and not any(f in (c.set_fields or []) and c[f] is None for f in ("name", "type", "price", "max_guests")):
                if "type" in (c.set_fields or []):
                    rows[c.target_id][0] = c.type
                if "status" in (c.set_fields or []):
                    rows[c.target_id][1] = c.status == "active"

    for (_, kind, number), row in feed:
        if kind == 0:
            outcomes[number] = request(row)
        else:
            (booking_change if kind == 1 else entity_change)(row)
    return outcomes, {"cottages": set(cottages), **others}, sorted(str(b[3]) for b in bookings.values())


def compare(spark, stored, feeds):
    result = replay_feeds(stored, *feeds, KEY)
    outcomes, left, statuses = serial_replay({name: df.collect() for name, df in stored.items()}, *[f.collect() for f in feeds])
    assert {r.request_id: (r.cottage_id, r.reject_reason) for r in result.outcomes.collect()} == outcomes
    for name, ids in left.items():
        assert {r.id for r in result.tables[name].select("id").collect()} == ids
    assert sorted(str(r.status) for r in result.tables["bookings"].select("status").collect()) == statuses
    return outcomes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_feeds(spark, folder):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    compare(spark, {n: t.read(n) for n in STORED}, (t.booking_requests, t.booking_changes, t.entity_changes))


@pytest.mark.parametrize("seed", range(4))
def test_crowded_feeds(spark, seed):
    """Made-up tables with few cottages and types, so that almost every change matters to later requests."""
    rng, day = random.Random(seed), dt.date(2026, 5, 1)
    ts = dt.datetime(2026, 1, 1)
    types, dates = ["hut", "tent", "villa", None], [day + dt.timedelta(days=i) for i in range(12)]

    def table(name, rows):
        names = StructType.fromDDL(SCHEMAS[name]).names
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])

    cottage = lambda i: dict(id=i, name="c", type=rng.choice(types[:3]), base_price=Decimal(1), max_guests=2, is_active=rng.random() < 0.8)
    booking = lambda i: dict(id=i, booking_reference=f"R{i}", cottage_id=rng.randrange(1, 5), package_id=1, check_in_date=rng.choice(dates),
                             check_out_date=rng.choice(dates), total_amount=Decimal(5), status=rng.choice(["pending", "cancelled", "confirmed"]), payment_status="pending")
    stored = {n: table(n, []) for n in STORED}
    stored["cottages"] = table("cottages", [cottage(i) for i in range(1, 9)])
    stored["packages"] = table("packages", [dict(id=i, name="p", price_multiplier=Decimal(1)) for i in range(1, 5)])
    stored["bookings"] = table("bookings", [booking(i) for i in range(1, 7)])
    requests, changes, entities = [], [], []
    for seq in range(1, 200):
        common = dict(seq=seq // 2, ts=ts, received_at=ts)  # pairs of equal places
        kind = rng.choice("rrrbee")
        if kind == "r":
            first = rng.randrange(11)
            requests.append(dict(common, request_id=seq, cottage_type=rng.choice(types), check_in=dates[first], check_out=dates[rng.randrange(max(0, first - 1), 12)],
                                 adults=rng.choice([0, 1, 2, 3]), guest_details="{}", total_amount=Decimal(9), package_id=rng.randrange(1, 6)))
        elif kind == "b":
            changes.append(dict(common, change_id=seq, kind="status", booking_id=rng.randrange(1, 8), status=rng.choice(["pending", "cancelled", "completed", "x"])))
        else:
            op = rng.choice(["insert", "replace", "patch", "deactivate", "delete", "delete", "delete"])
            target = "packages" if op == "delete" and rng.random() < 0.3 else "cottages"
            entities.append(dict(common, change_id=seq, target=target, op=op, target_id=100 + seq if op == "insert" else rng.choice([*range(1, 10), *[e["target_id"] for e in entities[-5:]]]),
                                 name="Tent", type=rng.choice(types), price=Decimal(3), max_guests=2, status=rng.choice(["active", "active", "off"]), set_fields=rng.choice([["type"], ["status"], ["type", "status"]])))
    outcomes = compare(spark, stored, (table("booking_requests", requests), table("booking_changes", changes), table("entity_changes", entities)))
    assert {"conflict", None} <= {reason for _, reason in outcomes.values()}


def test_periods_and_moments_share_one_range(spark):
    end = range_end(600)
    levels = range_levels(end)
    periods = [(0, end), (3, 17), (5, 5), (8, 64), (64, 576), (1, 599), (63, 65), (7, 520)]
    ranges = spark.createDataFrame(periods, "since bigint, until bigint").select("since", "until", F.explode(period_ranges(F.col("since"), F.col("until"), levels)).alias("r"))
    moments = spark.range(end).select("id", F.explode(moment_ranges(F.col("id"), levels)).alias("r"))
    met = {}
    for r in moments.join(ranges, "r").collect():
        met.setdefault((r.since, r.until), []).append(r.id)
    assert {p: sorted(ids) for p, ids in met.items()} == {(a, b): list(range(a, b)) for a, b in periods if a < b}
    assert ranges.filter("since = 0").count() == 1
