"""Small hand-worked cases for the rules that are easy to get subtly wrong.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayflow.functions.money import indian_grouping
from stayflow.operators import  catalog, reports, safaris
from stayflow.operators.listings import guest_contacts
from stayflow.sources.schemas import SCHEMAS

D = dt.date
TS = dt.datetime(2024, 3, 1, 9, 0)


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; unspecified columns are NULL."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def cottage(i, slug, price, guests, active=True):
    return dict(id=i, name=f"Cottage {i}", type=slug, base_price=Decimal(price), max_guests=guests, is_active=active)


def booking(i, cottage_id, check_in, check_out, status="confirmed", amount="100", **kw):
    return dict(id=i, booking_reference=f"BK{i}", cottage_id=cottage_id, check_in_date=check_in,
                check_out_date=check_out, status=status, total_amount=Decimal(amount), created_at=TS, **kw)


def request(i, slug, check_in, check_out, adults=2, children=0, seq=None, **kw):
    return dict(request_id=i, seq=seq if seq is not None else i, ts=TS, received_at=TS, cottage_type=slug,
                check_in=check_in, check_out=check_out, adults=adults, children=children, guest_details='{"name":"A"}',
                total_amount=Decimal("1"), **kw)


def test_slot_measures_differ(spark):
    st = table(spark, "safari_types", [dict(id=1, name="Dawn", price=Decimal("800"), max_guests=6,
                                            time_slots=["06:00"], is_active=True)])
    day = D(2026, 7, 5)
    sb = table(spark, "safari_bookings", [dict(id=1, booking_id=1, safari_type_id=1, participants=4, date=day,
                                               time_slot="06:00"),
                                          dict(id=2, booking_id=2, safari_type_id=1, participants=2, date=day,
                                               time_slot="06:00")])
    slot = safaris.safari_slots(st, sb, "2026-07-01 12:00:00").filter(F.col("date") == day).first()
    assert (slot.booked, slot.available_spots, slot.available) == (6, 0, False)
    month = safaris.safari_available_dates(st, sb, "2026-07-01 12:00:00").filter(F.col("date") == day).first()
    assert (month.time_slots[0].booked, month.time_slots[0].available) == (2, True)
    first_day = safaris.safari_available_dates(st, sb, "2026-07-01 12:00:00").agg(F.min("date")).first()[0]
    assert first_day == D(2026, 7, 2)


def test_two_lines_may_overfill_together(spark):
    st = table(spark, "safari_types", [dict(id=1, name="Dawn", price=Decimal("800"), max_guests=6,
                                            time_slots=["06:00"], is_active=True)])
    day = D(2026, 7, 5)
    sb = table(spark, "safari_bookings", [dict(id=1, booking_id=1, safari_type_id=1, participants=4, date=day,
                                               time_slot="06:00")])
    lines = [dict(safari_id=1, date=day, time_slot="06:00", participants=2)] * 2
    reqs = table(spark, "booking_requests", [request(1, "lake", day, day, safaris=lines)])
    assessed = safaris.validate_safari_selections(reqs, st, sb).collect()
    assert [r.valid for r in assessed] == [True, True]
    total = safaris.safari_selection_totals(reqs, st, sb).first()
    assert (total.total_price, total.all_valid) == (Decimal("3200.00"), True)


def test_averages_skip_or_pad(spark):
    packages = table(spark, "packages", [dict(id=1, name="P", price_multiplier=Decimal("1.10"), is_active=True)])
    bks = table(spark, "bookings", [booking(1, 1, D(2024, 1, 1), D(2024, 1, 2), "confirmed", "100", package_id=1),
                                    booking(2, 1, D(2024, 1, 1), D(2024, 1, 2), "pending", "300", package_id=1)])
    assert reports.package_summary(packages, bks).first().avg_booking_value == 100.0
    assert reports.package_popularity(packages, bks).first().avg_booking_value == 50.0


def test_occupancy_rounding(spark):
    cottages = table(spark, "cottages", [cottage(1, "lake", "100", 4)])
    bks = table(spark, "bookings", [booking(i, 1, D(2025, 2, 1), D(2025, 2, 3), s)
                                    for i, s in enumerate(["confirmed", "confirmed", "pending"])])
    assert reports.occupancy_report(cottages, bks, "2025-01-01", "2025-12-31").first().occupancy_rate == Decimal("66.67")


def test_bad_guest_json_falls_back(spark):
    bks = table(spark, "bookings", [booking(1, 1, D(2024, 1, 1), D(2024, 1, 2), guest_details="{bad"),
                                    booking(2, 1, D(2024, 1, 1), D(2024, 1, 2), guest_details='["x"]'),
                                    booking(3, 1, D(2024, 1, 1), D(2024, 1, 2),
                                            guest_details='{"name":"","email":"a@b.c","phone":"1"}')])
    got = {r.id: (r.customer_name, r.customer_email, r.customer_phone) for r in guest_contacts(bks).collect()}
    assert got == {1: ("Unknown Customer", "", ""), 2: ("Unknown Customer", "", ""),
                   3: ("Unknown Customer", "a@b.c", "1")}


@pytest.mark.parametrize("amount,text", [("12345678", "₹1,23,45,678"), ("1234.50", "₹1,234.5"),
                                         ("999", "₹999"), ("100000.05", "₹1,00,000.05")])
def test_indian_grouping(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount),)], "a decimal(12,2)")
    assert df.select(indian_grouping("a")).first()[0] == text


def test_staff_names_fall_back_to_first_and_last(spark):
    users = table(spark, "users", [dict(id=1, email="a@x", password_hash="h", role="admin", is_active=True,
                                        first_name=" Ann", last_name=None, name=""),
                                   dict(id=2, email="b@x", password_hash="h", role="Admin", is_active=True)])
    got = [(r.id, r.name) for r in catalog.staff_users(users).collect()]
    assert got == [(1, "Ann")]
