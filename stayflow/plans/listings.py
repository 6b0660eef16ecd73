"""Listing and detail queries with the admin pages' standard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import listings, notifications
from stayflow.sources import Tables


def guest_contacts(spark: SparkSession, path: str) -> DataFrame:
    return listings.guest_contacts(Tables(spark, path).bookings)


def booking_details(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.booking_details(t.bookings, t.cottages, t.packages)


def booking_documents(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.booking_documents(t.bookings, t.cottages, t.packages, t.safari_bookings, t.safari_types)


def guest_history(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.guest_history(t.bookings, t.users)


def booking_safaris(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.booking_safaris(t.safari_bookings, t.safari_types)


def booking_payments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.booking_payments(t.payments, t.bookings)


def recent_user_bookings(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.recent_user_bookings(t.bookings, t.users)


def recent_bookings(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.recent_bookings(t.bookings, t.cottages)


def search_bookings(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.search_bookings(t.bookings, t.cottages, t.packages, status="confirmed", payment_status="paid",
                                    date_from="2025-01-01", date_to="2025-12-31", page=2, limit=20)


def search_user_bookings(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.search_user_bookings(t.bookings, t.users, t.cottages, t.packages, status="cancelled",
                                         date_from="2025-01-01", date_to="2026-06-30", page=1, limit=20)


def search_payments(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.search_payments(t.payments, t.bookings, t.cottages, status="successful",
                                    payment_method="razorpay", date_from="2026-01-01", date_to="2026-01-31",
                                    page=1, limit=20)


def search_users(spark: SparkSession, path: str) -> DataFrame:
    return listings.search_users(Tables(spark, path).users, role="customer", search="ka", page=1, limit=20)


def page_totals(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return listings.page_totals(t.bookings, t.cottages, status="confirmed", date_from="2025-01-01",
                                date_to="2025-12-31", page=1, limit=20)


def confirmation_payloads(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return notifications.confirmation_payloads(t.bookings, t.cottages, t.packages)
