"""Every kind of change reaches the right rooms, and confirmation messages read as written."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructType

from stayflow.operators.notifications import (
    booking_change_notifications, confirmation_payloads, entity_notifications, request_notifications,
)
from stayflow.sources.schemas import SCHEMAS

TS = dt.datetime(2026, 3, 4, 5, 6, 7)


def table(spark, name, rows):
    """Rows made up for the test, in the layout of a stored table."""
    names = StructType.fromDDL(SCHEMAS[name]).names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])


def routed(df):
    return sorted(((r.source_id, r.room, r.event) for r in df.collect()), key=str)


def test_booking_changes(spark):
    bookings = table(spark, "bookings", [dict(id=1, booking_reference="A", user_id=7, total_amount=Decimal(5)), dict(id=2, booking_reference="B")])
    kinds = ["status", "payment_status", "payment_callback", "payment_failure", "offline_confirmation", "payment_order"]
    changes = [dict(change_id=i, kind=kind, seq=i, ts=TS, status="confirmed") for i, kind in enumerate(kinds)]
    changes += [dict(change_id=10, kind="status", ts=TS), dict(change_id=11, kind="status", ts=TS), dict(change_id=12, kind="payment_failure", ts=TS)]
    outcomes = [(i, kind, 1, None) for i, kind in enumerate(kinds)] + [(10, "status", 2, None), (11, "status", 1, "not_found"), (12, "payment_failure", None, None)]
    outcomes = spark.createDataFrame(outcomes, "change_id bigint, kind string, booking_id bigint, reject_reason string")
    found = booking_change_notifications(table(spark, "booking_changes", changes * 2), outcomes, bookings)
    events = [("booking-status-updated", "booking-update"), ("payment-status-updated", "payment-update"), ("payment-received", "payment-success"),
              ("payment-failed", "payment-failed"), ("offline-booking-created", "booking-confirmed")]
    expected = [(i, room, event) for i, pair in enumerate(events) for room, event in zip(("admin-room", "customer-7"), pair)]
    assert routed(found) == sorted([*expected, (10, "admin-room", "booking-status-updated")], key=str)
    first = found.filter("source_id = 0 and room = 'customer-7'").first()
    assert (first.booking_id, first.ts, "Booking A is now confirmed" in first.payload) == (1, TS, True)


def test_requests(spark):
    requests = table(spark, "booking_requests", [dict(request_id=i, ts=TS, cottage_type="hut") for i in (1, 2, 3)] * 2)
    answers = spark.createDataFrame([(1, True), (2, False), (3, True)], "request_id bigint, available boolean")
    admitted = spark.createDataFrame([(1, None), (2, "conflict"), (3, "conflict")], "request_id bigint, reject_reason string")
    assert routed(request_notifications(answers, admitted, requests)) == [
        (1, "admin-room", "availability-check"), (1, "admin-room", "new-booking"), (3, "admin-room", "availability-check")]


def test_entity_changes(spark):
    events = {("cottages", "reprice"): (None, "cottage-price-updated"), ("packages", "insert"): ("admin-room", "package-created"),
              ("packages", "replace"): (None, "package-updated"), ("packages", "delete"): ("admin-room", "package-deleted"),
              ("safari_types", "insert"): ("admin-room", "safari-created"), ("safari_types", "replace"): (None, "safari-updated")}
    silent = [("packages", "reprice"), ("safari_types", "reprice"), ("cottages", "insert"), ("users", "register")]
    changes = [dict(change_id=i, target=target, op=op, ts=TS) for i, (target, op) in enumerate([*events, *silent, ("packages", "insert")])]
    outcomes = spark.createDataFrame([(c["change_id"], "missing_field" if c["change_id"] == 10 else None) for c in changes], "change_id bigint, reject_reason string")
    assert routed(entity_notifications(table(spark, "entity_changes", changes), outcomes)) == sorted(((i, *e) for i, e in enumerate(events.values())), key=str)


def test_confirmation_messages(spark):
    stay = dict(check_in_date=dt.date(2024, 1, 2), check_out_date=dt.date(2024, 12, 31))
    bookings = [dict(stay, id=1, booking_reference="A", cottage_id=1, package_id=1, guest_details='{"name": "Mira K", "email": "m@x.test"}',
                     total_amount=Decimal("12345678.50"), adults=2, children=1, special_requests="Late arrival"),
                dict(stay, id=2, booking_reference="B", cottage_id=1, package_id=9, guest_details='{"firstName": "Jo"', total_amount=Decimal(999), special_requests=""),
                dict(stay, id=3, booking_reference="C", cottage_id=5, total_amount=Decimal(1))]
    cottages = table(spark, "cottages", [dict(id=1, name="Hut")])
    found = confirmation_payloads(table(spark, "bookings", bookings), cottages, table(spark, "packages", [dict(id=1, name="Gold")]))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", "m@x.test", "Mira K", "Hut", "2 January 2024", "31 December 2024", "₹1,23,45,678.5", 2, 1, "Gold", "Late arrival"),
        ("B", None, "Guest", "Hut", "2 January 2024", "31 December 2024", "₹999", 0, 0, "Standard Package", "None")]
