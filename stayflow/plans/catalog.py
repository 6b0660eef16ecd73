"""Catalogue, account, lookup and validation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import catalog, lookups, validation
from stayflow.sources import Tables


def cottage_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.cottage_catalog(Tables(spark, path).cottages)


def package_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.package_catalog(Tables(spark, path).packages)


def safari_catalog(spark: SparkSession, path: str) -> DataFrame:
    return catalog.safari_catalog(Tables(spark, path).safari_types)


def user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return catalog.user_profiles(Tables(spark, path).users)


def staff_users(spark: SparkSession, path: str) -> DataFrame:
    return catalog.staff_users(Tables(spark, path).users)


def price_list(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return catalog.price_list(t.cottages, t.packages, t.safari_types)


def validate_booking_requests(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_booking_requests(Tables(spark, path).booking_requests)


def validate_booking_changes(spark: SparkSession, path: str) -> DataFrame:
    return validation.validate_booking_changes(Tables(spark, path).booking_changes)


def resolve_cottages(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lookups.resolve_cottages(t.booking_requests, t.cottages)


def lookup_active_packages(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lookups.lookup_active_packages(t.booking_requests, t.packages)
