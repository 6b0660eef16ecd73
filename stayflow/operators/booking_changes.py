"""A mixed feed of booking and payment changes applied in sequence order.

Kinds: ``status`` and ``payment_status`` (by booking id), ``payment_order``,
``payment_callback``, ``payment_failure`` and ``offline_confirmation`` (by
booking reference). The only decisions that depend on earlier changes are
whether an order or an offline confirmation finds its booking already paid.
A booking's payment status at a point in the feed is the value of the last
*unconditional* setter before it (a valid payment-status change, or an
accepted callback, which sets 'paid'), or the stored value when there is none:
an accepted offline confirmation only ever turns an unpaid booking 'pending',
and is refused on a paid one, so it never changes whether the booking is paid.
That makes acceptance a running "last value" per booking, and every field of
the final booking a ``max_by(value, seq)`` over its accepted setters.

Payments follow their gateway order id: each payment takes the last accepted
callback (successful) or failure (failed) on its order that comes after the
payment was created, so a late failure overwrites a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import BOOKING_STATUSES, PAYMENT_STATUSES, first_failure, missing_number, missing_text
from stayflow.operators.changes import ChangeSet, OFFLINE_METHOD, ONLINE_METHOD, next_id_base, payment_rows, signature_valid
from stayflow.operators.common import distinct_by, last_value_before
from stayflow.session import materialize

BOOKING_FIELDS = ("status", "admin_notes", "payment_status", "payment_method")


def resolve_changes(changes: DataFrame, bookings: DataFrame, key: str) -> DataFrame:
    """Each distinct change with the booking it names and its state-independent
    reason for refusal (NULL when it may apply).

    Bookings are many however small their files, so they are merged with the changes rather than broadcast."""
    ch = distinct_by(changes, "change_id")
    by_ref = bookings.select(F.col("booking_reference").alias("_ref"), F.col("id").alias("_ref_id")).hint("merge")
    by_id = bookings.select(F.col("id").alias("_id_id")).hint("merge")
    ch = ch.join(by_ref, ch.booking_reference == by_ref._ref, "left").join(by_id, ch.booking_id == by_id._id_id, "left")
    kind = F.col("kind")
    by_reference = kind.isin("payment_order", "payment_callback", "payment_failure", "offline_confirmation")
    target = F.when(by_reference, F.col("_ref_id")).otherwise(F.col("_id_id"))
    reason = first_failure(
        ((kind == "status") & missing_text("status"), "missing_field"),
        ((kind == "status") & ~F.col("status").isin(*BOOKING_STATUSES), "invalid_value"),
        ((kind == "payment_status") & missing_text("payment_status"), "missing_field"),
        ((kind == "payment_status") & ~F.col("payment_status").isin(*PAYMENT_STATUSES), "invalid_value"),
        ((kind == "payment_status") & (F.col("payment_status") == "paid") & ~missing_text("transaction_id")
         & missing_text("payment_method"), "missing_field"),
        ((kind == "payment_order") & (missing_text("booking_reference") | missing_number("amount")), "missing_field"),
        ((kind == "payment_callback") & (missing_text("gateway_order_id") | missing_text("gateway_payment_id")
                                         | missing_text("gateway_signature") | missing_text("booking_reference")),
         "missing_field"),
        ((kind == "payment_callback") & ~signature_valid(key), "bad_signature"),
        ((kind == "offline_confirmation") & missing_text("booking_reference"), "missing_field"),
        ((kind == "payment_failure") & F.col("gateway_order_id").isNull(), "missing_field"),
        ((kind != "payment_failure") & target.isNull(), "not_found"),
    )
    return ch.withColumn("target_booking", target).withColumn("_reason", reason).drop("_ref", "_ref_id", "_id_id")


def apply_booking_changes(bookings: DataFrame, payments: DataFrame, changes: DataFrame, key: str,
                          seq_span: int = 1 << 20) -> ChangeSet:
    """Outcome per change (kind, booking, reject reason) and the new bookings and payments.

    ``seq_span`` bounds how many changes of one booking a single task orders
    (see :func:`~stayflow.operators.common.last_value_before`)."""
    ch = resolve_changes(changes, bookings, key)
    kind = F.col("kind")
    ok = F.col("_reason").isNull()
    # Unconditional payment-status setters, and the paid state before each change.
    setter = (F.when(ok & (kind == "payment_status"), F.col("payment_status"))
              .when(ok & (kind == "payment_callback"), F.lit("paid")))
    stored = bookings.select(F.col("id").alias("target_booking"), F.col("payment_status").alias("_stored_ps"),
                             F.col("total_amount").alias("_total"))
    known = last_value_before(ch.filter(F.col("target_booking").isNotNull()), "target_booking", "seq", setter,
                              "_set_before", span=seq_span)
    known = (known.join(stored.hint("merge"), "target_booking", "left")
             .withColumn("_ps_before", F.coalesce(F.col("_set_before"), F.col("_stored_ps"))).drop("_set_before"))
    unknown = (ch.filter(F.col("target_booking").isNull())
               .withColumn("_stored_ps", F.lit(None).cast("string"))
               .withColumn("_total", F.lit(None).cast("decimal(12,2)"))
               .withColumn("_ps_before", F.lit(None).cast("string")))
    ch = known.unionByName(unknown)
    paid_before = F.coalesce(F.col("_ps_before") == "paid", F.lit(False))
    conditional = kind.isin("payment_order", "offline_confirmation")
    # Assessed once: outcomes, booking fields, new payments and settlements all read it.
    ch = materialize(ch.withColumn("reject_reason", F.coalesce(
        F.col("_reason"), F.when(ok & conditional & paid_before, F.lit("already_paid")))), "booking-changes-assessed")
    accepted = ch.filter(F.col("reject_reason").isNull())
    outcomes = ch.select("change_id", "kind", F.col("target_booking").alias("booking_id"), "reject_reason")

    # Booking fields: last accepted setter of each field.
    a_kind = F.col("kind")
    values = {
        "status": F.when(a_kind == "status", F.col("status"))
        .when(a_kind.isin("payment_callback", "offline_confirmation"), F.lit("confirmed")),
        "admin_notes": F.when(a_kind == "status", F.struct(F.col("admin_notes").alias("v"))),
        "payment_status": F.when(a_kind == "payment_status", F.col("payment_status"))
        .when(a_kind == "payment_callback", F.lit("paid")).when(a_kind == "offline_confirmation", F.lit("pending")),
        "payment_method": F.when(a_kind == "payment_status", F.struct(F.col("payment_method").alias("v")))
        .when(a_kind == "payment_callback", F.struct(F.lit(ONLINE_METHOD).alias("v")))
        .when(a_kind == "offline_confirmation", F.struct(F.lit(OFFLINE_METHOD).alias("v"))),
    }
    touches = a_kind.isin("status", "payment_status", "payment_callback", "offline_confirmation")
    aggs = [F.max_by(expr, F.when(expr.isNotNull(), F.col("seq"))).alias(f"_{name}") for name, expr in values.items()]
    latest = (accepted.filter(touches).groupBy("target_booking")
              .agg(F.max_by("ts", "seq").alias("_ts"), *aggs).withColumnRenamed("target_booking", "_bid"))
    b = bookings.join(latest, bookings.id == latest._bid, "left")
    new_bookings = b.select(*[
        F.coalesce(F.col("_status"), F.col("status")).alias("status") if c == "status" else
        F.when(F.col("_admin_notes").isNotNull(), F.col("_admin_notes.v")).otherwise(F.col("admin_notes")).alias(c)
        if c == "admin_notes" else
        F.coalesce(F.col("_payment_status"), F.col("payment_status")).alias(c) if c == "payment_status" else
        F.when(F.col("_payment_method").isNotNull(), F.col("_payment_method.v")).otherwise(F.col("payment_method"))
        .alias(c) if c == "payment_method" else
        F.coalesce(F.col("_ts"), F.col("updated_at")).alias(c) if c == "updated_at" else F.col(c)
        for c in bookings.columns])

    # New payments: orders, offline confirmations and recorded 'paid' changes.
    creates = (a_kind.isin("payment_order", "offline_confirmation")
               | ((a_kind == "payment_status") & (F.col("payment_status") == "paid") & ~missing_text("transaction_id")))
    created = accepted.filter(creates).select(
        "change_id", "ts", F.col("seq").alias("_created"), F.col("target_booking").alias("booking_id"),
        F.when(a_kind == "payment_order", F.col("amount")).otherwise(F.col("_total")).alias("amount"),
        F.when(a_kind == "payment_order", F.lit(ONLINE_METHOD))
        .when(a_kind == "offline_confirmation", F.lit(OFFLINE_METHOD))
        .otherwise(F.col("payment_method")).alias("payment_method"),
        F.when(a_kind == "payment_status", F.col("transaction_id")).alias("transaction_id"),
        F.when(a_kind == "payment_order", F.col("gateway_order_id")).alias("gateway_order_id"),
        F.when(a_kind == "payment_status", F.lit("successful")).otherwise(F.lit("pending")).alias("status"))
    fresh_payments = payment_rows(created, next_id_base(payments), keep=("_created",))
    all_payments = payments.withColumn("_created", F.lit(None).cast("bigint")).unionByName(fresh_payments)

    # Settlement by order id: the last accepted callback or failure after creation.
    events = accepted.filter(a_kind.isin("payment_callback", "payment_failure")).select(
        "gateway_order_id", F.col("seq").alias("_eseq"), F.col("ts").alias("_ets"),
        F.when(a_kind == "payment_callback", F.lit("successful")).otherwise(F.lit("failed")).alias("_estatus"),
        F.when(a_kind == "payment_callback", F.col("gateway_payment_id")).alias("_epay"))
    hits = (all_payments.select("id", "gateway_order_id", "_created").join(events, "gateway_order_id")
            .filter(F.col("_created").isNull() | (F.col("_eseq") > F.col("_created")))
            .groupBy("id").agg(F.max_by(F.struct("_estatus", "_ets"), "_eseq").alias("_last"),
                               F.max_by("_epay", F.when(F.col("_epay").isNotNull(), F.col("_eseq"))).alias("_pay")))
    settled = all_payments.join(hits, "id", "left")
    last = F.col("_last")
    new_payments = settled.select(*[
        F.coalesce(last["_estatus"], F.col("status")).alias(c) if c == "status" else
        F.coalesce(F.col("_pay"), F.col(c)).alias(c) if c == "gateway_payment_id"
        else F.coalesce(last["_ets"], F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in payments.columns])
    return ChangeSet(outcomes, {"bookings": new_bookings, "payments": new_payments})
