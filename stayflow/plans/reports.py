"""Report queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import reports, visits
from stayflow.plans import AS_OF, LOOKBACK_DAYS, REVENUE_MONTHS
from stayflow.sources import Tables


def dashboard_overview(spark: SparkSession, path: str) -> DataFrame:
    return reports.dashboard_overview(Tables(spark, path).bookings, AS_OF, LOOKBACK_DAYS)


def cottage_activity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.cottage_activity(t.cottages, t.bookings, AS_OF, LOOKBACK_DAYS)


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_revenue(Tables(spark, path).bookings, AS_OF, REVENUE_MONTHS)


def revenue_report(spark: SparkSession, path: str, period: str = "monthly",
                   start_date: str = "2025-01-01", end_date: str = "2026-06-30") -> DataFrame:
    return reports.revenue_report(Tables(spark, path).bookings, period, start_date, end_date)


def occupancy_report(spark: SparkSession, path: str, start_date: str = "2025-01-01",
                     end_date: str = "2025-12-31") -> DataFrame:
    t = Tables(spark, path)
    return reports.occupancy_report(t.cottages, t.bookings, start_date, end_date)


def cottage_booking_counts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.cottage_booking_counts(t.cottages, t.bookings)


def package_summary(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.package_summary(t.packages, t.bookings)


def package_popularity(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.package_popularity(t.packages, t.bookings)


def booking_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.booking_stats(Tables(spark, path).bookings, AS_OF, LOOKBACK_DAYS)


def payment_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.payment_stats(Tables(spark, path).payments, AS_OF, LOOKBACK_DAYS)


def daily_payment_revenue(spark: SparkSession, path: str) -> DataFrame:
    return reports.daily_payment_revenue(Tables(spark, path).payments, AS_OF, LOOKBACK_DAYS)


def safari_enquiry_counts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.safari_enquiry_counts(t.safari_types, t.safari_enquiries)


def safari_summary(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.safari_summary(t.safari_types, t.safari_bookings)


def safari_stats(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.safari_stats(t.safari_types, t.safari_bookings)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return reports.payment_reconciliation(t.bookings, t.payments)


def approx_distinct_clients_daily(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_distinct_clients_daily(Tables(spark, path).request_log)


def approx_stay_length_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_stay_length_percentiles(Tables(spark, path).bookings)


def revenue_by_stay_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.revenue_by_stay_month(Tables(spark, path).bookings)


def booking_funnel(spark: SparkSession, path: str) -> DataFrame:
    return visits.booking_funnel(Tables(spark, path).request_log)
