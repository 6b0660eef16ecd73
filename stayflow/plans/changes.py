"""Change jobs over the stored tables: each applies a feed, writes the changed
tables and its outcomes to one new folder, and returns the outcomes.

``store`` is that folder, which must not hold these tables yet. When it is not
given, a fresh one under the session's ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators import changes, entities
from stayflow.operators.changes import ChangeSet
from stayflow.plans import SIGNING_KEY
from stayflow.session import scratch_path
from stayflow.sources import Tables
from stayflow.sources.snapshots import read_snapshot, write_snapshot


def publish(spark: SparkSession, result: ChangeSet, name: str, store: str | None = None) -> DataFrame:
    """Write the changed tables, then the outcomes as ``<name>_outcomes``, which are read back.

    With the outcomes written, the folder is complete, and other jobs can read
    them instead of applying the changes again.
    """
    folder = store or scratch_path(spark, name)
    for table, rows in result.tables.items():
        write_snapshot(rows, f"{folder}/{table}")
    write_snapshot(result.outcomes, f"{folder}/{name}_outcomes")
    return read_snapshot(spark, f"{folder}/{name}_outcomes")


def set_booking_status(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.set_booking_status(t.bookings, t.booking_changes), "set_booking_status", store)


def set_payment_status(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.set_payment_status(t.bookings, t.payments, t.booking_changes),
                   "set_payment_status", store)


def open_payment_orders(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.open_payment_orders(t.bookings, t.payments, t.booking_changes),
                   "open_payment_orders", store)


def verify_payment_signatures(spark: SparkSession, path: str) -> DataFrame:
    return changes.verify_payment_signatures(Tables(spark, path).booking_changes, SIGNING_KEY)


def settle_payments(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.settle_payments(t.bookings, t.payments, t.booking_changes, SIGNING_KEY),
                   "settle_payments", store)


def settle_gateway_callbacks(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.settle_gateway_callbacks(t.bookings, t.payments, t.booking_changes, SIGNING_KEY),
                   "settle_gateway_callbacks", store)


def fail_payments(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.fail_payments(t.payments, t.booking_changes), "fail_payments", store)


def confirm_offline(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, changes.confirm_offline(t.bookings, t.payments, t.booking_changes), "confirm_offline", store)


def insert_catalog(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.insert_catalog(t.cottages, t.packages, t.safari_types, t.entity_changes),
                   "insert_catalog", store)


def insert_admin_catalog(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.insert_admin_catalog(t.cottages, t.packages, t.safari_types, t.entity_changes),
                   "insert_admin_catalog", store)


def insert_missing_cottages(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.insert_missing_cottages(t.cottages, t.entity_changes), "insert_missing_cottages",
                   store)


def replace_cottages(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.replace_cottages(t.cottages, t.entity_changes), "replace_cottages", store)


def replace_packages(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.replace_packages(t.packages, t.entity_changes), "replace_packages", store)


def replace_safaris(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.replace_safaris(t.safari_types, t.entity_changes), "replace_safaris", store)


def patch_cottages(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.patch_cottages(t.cottages, t.entity_changes), "patch_cottages", store)


def update_profiles(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.update_profiles(t.users, t.entity_changes), "update_profiles", store)


def set_user_roles(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.set_user_roles(t.users, t.entity_changes), "set_user_roles", store)


def update_prices(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.update_prices(t.cottages, t.packages, t.safari_types, t.entity_changes),
                   "update_prices", store)


def deactivate_cottages(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.deactivate_cottages(t.cottages, t.entity_changes), "deactivate_cottages", store)


def delete_unreferenced(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    result = entities.delete_unreferenced(t.cottages, t.packages, t.safari_types, t.bookings, t.safari_bookings,
                                          t.safari_enquiries, t.entity_changes)
    return publish(spark, result, "delete_unreferenced", store)


def register_users(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.register_users(t.users, t.entity_changes), "register_users", store)


def cascade_delete(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, path)
    return publish(spark, entities.cascade_delete(t.cottages, t.bookings, t.safari_bookings, t.payments),
                   "cascade_delete", store)
