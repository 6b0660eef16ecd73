"""Booking and payment changes applied as batch jobs.

Each job takes the stored tables and a change feed and returns the outcome per
change together with the new table contents (a :class:`ChangeSet`). Changes
carry a unique ``seq``; the result equals applying them one by one in ``seq``
order. Feed rows repeated under the same id are identical and count once.
Rejected changes are dropped before the last write per row is picked.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.crypto import hmac_sha256_hex
from stayflow.functions.guests import greeting_name, member
from stayflow.functions.predicates import (
    BOOKING_STATUSES, PAYMENT_STATUSES, first_failure, missing_number, missing_text,
)
from stayflow.operators.common import distinct_by, last_by_seq

ONLINE_METHOD = "razorpay"
OFFLINE_METHOD = "pay_at_property"
CURRENCY = "INR"


@dataclass
class ChangeSet:
    """Outcome rows of a change job plus the tables it rewrites (name -> full new table)."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def changes_of_kind(changes: DataFrame, kind: str) -> DataFrame:
    return distinct_by(changes, "change_id").filter(F.col("kind") == F.lit(kind))


def next_id_base(table: DataFrame) -> int:
    """Largest stored id (0 for an empty table): new rows take ``base + change_id``,
    which is unique and stable when the same job is run again on the same input."""
    value = table.agg(F.max("id")).first()[0]
    return int(value or 0)


def payment_rows(rows: DataFrame, id_base: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """New payments rows in the stored layout from columns named like the table's
    (``keep`` names extra columns to carry along)."""
    cols = {
        "id": (F.lit(id_base) + F.col("change_id")).cast("bigint"),
        "booking_id": F.col("booking_id").cast("bigint"),
        "amount": F.col("amount").cast("decimal(12,2)"),
        "currency": F.lit(CURRENCY),
        "payment_method": F.col("payment_method"),
        "transaction_id": F.col("transaction_id") if "transaction_id" in rows.columns else F.lit(None).cast("string"),
        "gateway_order_id": F.col("gateway_order_id") if "gateway_order_id" in rows.columns else F.lit(None).cast("string"),
        "gateway_payment_id": F.lit(None).cast("string"),
        "gateway_signature": F.lit(None).cast("string"),
        "status": F.col("status"),
        "gateway_response": F.lit(None).cast("string"),
        "created_at": F.col("ts"),
        "updated_at": F.col("ts"),
    }
    return rows.select(*[c.alias(n) for n, c in cols.items()], *keep)


def _apply_to_bookings(bookings: DataFrame, updates: DataFrame, assignments: dict[str, str]) -> DataFrame:
    """Rewrite booking rows matched by ``updates.booking_id``; ``assignments`` maps
    booking column -> update column. Unmatched bookings keep their values."""
    u = updates.select(F.col("booking_id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in set(assignments.values())],
                       F.lit(True).alias("_hit"))
    joined = bookings.join(u, bookings.id == u._uid, "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(*[F.when(hit, F.col(f"_u_{assignments[c]}")).otherwise(F.col(c)).alias(c)
                           if c in assignments else F.col(c) for c in bookings.columns])


def set_booking_status(bookings: DataFrame, changes: DataFrame) -> ChangeSet:
    """Last valid status change per booking sets status, notes and update time.
    Any status may follow any other; omitted notes become NULL."""
    ch = (changes_of_kind(changes, "status").filter(F.col("status").isin(*BOOKING_STATUSES))
          .join(bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi"))
    last = last_by_seq(ch.select("booking_id", "seq", "status", "admin_notes", "ts"), "booking_id")
    new = _apply_to_bookings(bookings, last, {"status": "status", "admin_notes": "admin_notes", "updated_at": "ts"})
    return ChangeSet(new.select("id", "status", "admin_notes", "updated_at"), {"bookings": new})


def set_payment_status(bookings: DataFrame, payments: DataFrame, changes: DataFrame) -> ChangeSet:
    """Last valid payment-status change per booking sets status, method and
    update time; each 'paid' change with a transaction id also records a
    successful payment of the booking total."""
    has_txn = ~missing_text("transaction_id")
    paid = F.col("payment_status") == "paid"
    ch = (changes_of_kind(changes, "payment_status")
          .filter(F.col("payment_status").isin(*PAYMENT_STATUSES)
                  & ~(paid & has_txn & missing_text("payment_method")))
          .join(bookings.select(F.col("id").alias("booking_id")), "booking_id", "left_semi"))
    last = last_by_seq(ch.select("booking_id", "seq", "payment_status", "payment_method", "ts"), "booking_id")
    new = _apply_to_bookings(bookings, last, {"payment_status": "payment_status", "payment_method": "payment_method",
                                              "updated_at": "ts"})
    recorded = ch.filter(paid & has_txn)
    added = recorded.groupBy("booking_id").agg(F.count(F.lit(1)).alias("added_payments"))
    outcomes = (new.select("id", "payment_status", "payment_method", "updated_at")
                .join(added.withColumnRenamed("booking_id", "id"), "id", "left")
                .withColumn("added_payments", F.coalesce("added_payments", F.lit(0)).cast("bigint")))
    new_payments = payment_rows(
        recorded.drop("amount").join(bookings.select(F.col("id").alias("booking_id"), F.col("total_amount").alias("amount")),
                      "booking_id").withColumn("status", F.lit("successful")),
        next_id_base(payments))
    return ChangeSet(outcomes, {"bookings": new, "payments": payments.unionByName(new_payments)})


def _by_reference(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    b = bookings.select(F.col("booking_reference").alias("_ref"), F.col("id").alias("_booking_id"),
                        F.col("payment_status").alias("_booking_payment_status"),
                        F.col("total_amount").alias("_booking_total"))
    return changes.join(b, changes.booking_reference == b._ref, "left")


def open_payment_orders(bookings: DataFrame, payments: DataFrame, changes: DataFrame) -> ChangeSet:
    """Open a pending online payment for each valid order on an unpaid booking,
    for the requested amount; emit the order in paise with guest name and email."""
    rows = _by_reference(changes_of_kind(changes, "payment_order"), bookings)
    reason = first_failure(
        (missing_text("booking_reference") | missing_number("amount"), "missing_field"),
        (F.col("_booking_id").isNull(), "not_found"),
        (F.col("_booking_payment_status") == "paid", "already_paid"))
    rows = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    outcomes = rows.select(
        "change_id", F.when(ok, F.col("_booking_id")).alias("booking_id"),
        F.when(ok, F.round(F.col("amount") * 100, 0)).cast("bigint").alias("amount_paise"),
        F.when(ok, greeting_name("guest_details")).alias("guest_name"),
        F.when(ok, F.coalesce(member("guest_details", "email"), F.lit(""))).alias("guest_email"),
        "reject_reason")
    accepted = rows.filter(ok).select("change_id", F.col("_booking_id").alias("booking_id"), "amount", "ts",
                                      "gateway_order_id", F.lit(ONLINE_METHOD).alias("payment_method"),
                                      F.lit("pending").alias("status"))
    new_payments = payment_rows(accepted, next_id_base(payments))
    return ChangeSet(outcomes, {"payments": payments.unionByName(new_payments)})


def signature_valid(key: str) -> F.Column:
    """The callback's signature equals hex HMAC-SHA256 of 'order_id|payment_id' (exact text)."""
    present = F.col("gateway_order_id").isNotNull() & F.col("gateway_payment_id").isNotNull() \
        & F.col("gateway_signature").isNotNull()
    expected = hmac_sha256_hex(key, F.concat(F.col("gateway_order_id"), F.lit("|"), F.col("gateway_payment_id")))
    return F.coalesce(present & (F.col("gateway_signature") == expected), F.lit(False))


def verify_payment_signatures(changes: DataFrame, key: str) -> DataFrame:
    """Each gateway callback flagged by whether its signature is valid under ``key``."""
    return changes_of_kind(changes, "payment_callback").select("change_id", signature_valid(key).alias("signature_valid"))


def _callback_outcomes(bookings: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    rows = _by_reference(changes_of_kind(changes, "payment_callback"), bookings)
    reason = first_failure(
        (missing_text("gateway_order_id") | missing_text("gateway_payment_id") | missing_text("gateway_signature")
         | missing_text("booking_reference"), "missing_field"),
        (~signature_valid(key), "bad_signature"),
        (F.col("_booking_id").isNull(), "not_found"))
    return rows.withColumn("reject_reason", reason)


def settle_payments(bookings: DataFrame, payments: DataFrame, changes: DataFrame, key: str) -> ChangeSet:
    """Validly signed callbacks of known bookings settle every payment carrying
    their order id, and mark the named booking paid, confirmed and online."""
    accepted = _callback_outcomes(bookings, changes, key).filter(F.col("reject_reason").isNull())
    per_order = last_by_seq(accepted.select("gateway_order_id", "seq", "gateway_payment_id", "ts",
                                            F.col("_booking_id").alias("callback_booking_id")), "gateway_order_id")
    matched = payments.join(per_order.withColumnRenamed("gateway_payment_id", "_pay_id")
                            .withColumnRenamed("ts", "_ts"), "gateway_order_id")
    outcomes = matched.select("id", F.lit("successful").alias("status"), F.col("_pay_id").alias("gateway_payment_id"),
                              F.col("_ts").alias("updated_at"),
                              (F.col("booking_id") == F.col("callback_booking_id")).alias("order_matches_booking"))
    new_payments = _apply_payment_updates(payments, outcomes.select("id", "status", "gateway_payment_id", "updated_at"))
    booking_updates = last_by_seq(accepted.select(F.col("_booking_id").alias("booking_id"), "seq", "ts"), "booking_id") \
        .withColumn("status", F.lit("confirmed")).withColumn("payment_status", F.lit("paid")) \
        .withColumn("payment_method", F.lit(ONLINE_METHOD))
    new_bookings = _apply_to_bookings(bookings, booking_updates, {
        "status": "status", "payment_status": "payment_status", "payment_method": "payment_method", "updated_at": "ts"})
    return ChangeSet(outcomes, {"bookings": new_bookings, "payments": new_payments})


def settle_gateway_callbacks(bookings: DataFrame, payments: DataFrame, changes: DataFrame, key: str) -> ChangeSet:
    """Outcome per callback (reason, payments matched by order id, whether the
    order belongs to the named booking) and the settled tables."""
    assessed = _callback_outcomes(bookings, changes, key)
    counts = (payments.filter(F.col("gateway_order_id").isNotNull())
              .groupBy("gateway_order_id", "booking_id").agg(F.count(F.lit(1)).alias("_n")))
    per_callback = (assessed.filter(F.col("reject_reason").isNull()).select("change_id", "gateway_order_id", "_booking_id")
                    .join(counts, "gateway_order_id")
                    .groupBy("change_id")
                    .agg(F.sum("_n").alias("_matched"),
                         F.max((F.col("booking_id") == F.col("_booking_id")).cast("int")).alias("_own")))
    ok = F.col("reject_reason").isNull()
    outcomes = assessed.join(per_callback, "change_id", "left").select(
        "change_id", "reject_reason",
        F.when(ok, F.coalesce("_matched", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("matched_payments"),
        F.when(ok, F.coalesce(F.col("_own") == 1, F.lit(False))).alias("order_matches_booking"))
    settled = settle_payments(bookings, payments, changes, key)
    return ChangeSet(outcomes, settled.tables)


def _apply_payment_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    cols = [c for c in updates.columns if c != "id"]
    u = updates.select(F.col("id").alias("_uid"), *[F.col(c).alias(f"_u_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = payments.join(u, payments.id == u._uid, "left")
    hit = F.col("_hit").isNotNull()
    return joined.select(*[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
                           for c in payments.columns])


def fail_payments(payments: DataFrame, changes: DataFrame) -> ChangeSet:
    """Payments named by a failure notice's order id become failed; bookings are
    untouched and an unknown order is not an error."""
    failures = (changes_of_kind(changes, "payment_failure").filter(F.col("gateway_order_id").isNotNull())
                .groupBy("gateway_order_id").agg(F.max("ts").alias("_ts")))
    outcomes = payments.join(failures, "gateway_order_id").select(
        "id", F.lit("failed").alias("status"), F.col("_ts").alias("updated_at"))
    return ChangeSet(outcomes, {"payments": _apply_payment_updates(payments, outcomes)})


def confirm_offline(bookings: DataFrame, payments: DataFrame, changes: DataFrame) -> ChangeSet:
    """Confirm bookings to be paid at the property; every accepted request adds a
    pending payment of the booking total."""
    rows = _by_reference(changes_of_kind(changes, "offline_confirmation"), bookings)
    reason = first_failure(
        (missing_text("booking_reference"), "missing_field"),
        (F.col("_booking_id").isNull(), "not_found"),
        (F.col("_booking_payment_status") == "paid", "already_paid"))
    rows = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    outcomes = rows.select("change_id", F.when(ok | (F.col("reject_reason") == "already_paid"),
                                               F.col("_booking_id")).alias("booking_id"),
                           F.when(ok, F.col("_booking_total")).alias("payment_amount"), "reject_reason")
    accepted = rows.filter(ok)
    updates = last_by_seq(accepted.select(F.col("_booking_id").alias("booking_id"), "seq", "ts"), "booking_id") \
        .withColumn("status", F.lit("confirmed")).withColumn("payment_status", F.lit("pending")) \
        .withColumn("payment_method", F.lit(OFFLINE_METHOD))
    new_bookings = _apply_to_bookings(bookings, updates, {
        "status": "status", "payment_status": "payment_status", "payment_method": "payment_method", "updated_at": "ts"})
    new_payments = payment_rows(
        accepted.select("change_id", F.col("_booking_id").alias("booking_id"), F.col("_booking_total").alias("amount"),
                        "ts", F.lit(OFFLINE_METHOD).alias("payment_method"), F.lit("pending").alias("status")),
        next_id_base(payments))
    return ChangeSet(outcomes, {"bookings": new_bookings, "payments": payments.unionByName(new_payments)})
