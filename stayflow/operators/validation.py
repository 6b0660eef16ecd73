"""First-failing-rule validation of booking requests and booking changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import (
    BOOKING_STATUSES, PAYMENT_STATUSES, first_failure, missing_number, missing_text,
)
from stayflow.operators.common import distinct_by


def booking_request_missing(prefix: str = "") -> F.Column:
    """A booking request lacks a required field (NULL, '' for text, 0 for numbers)."""
    c = lambda name: F.col(prefix + name)
    return (missing_text(c("cottage_type")) | c("check_in").isNull() | c("check_out").isNull()
            | missing_number(c("adults")) | missing_text(c("guest_details")) | missing_number(c("total_amount")))


def validate_booking_requests(requests: DataFrame) -> DataFrame:
    """One row per request: 'missing_field' when a required field is absent."""
    return (distinct_by(requests, "request_id")
            .select("request_id", first_failure((booking_request_missing(), "missing_field")).alias("reject_reason")))


def booking_change_rejection() -> F.Column:
    """The first failing rule of a booking or payment change, by its kind."""
    kind = F.col("kind")
    return first_failure(
        ((kind == "status") & missing_text("status"), "missing_field"),
        ((kind == "status") & ~F.col("status").isin(*BOOKING_STATUSES), "invalid_value"),
        ((kind == "payment_status") & missing_text("payment_status"), "missing_field"),
        ((kind == "payment_status") & ~F.col("payment_status").isin(*PAYMENT_STATUSES), "invalid_value"),
        ((kind == "payment_order") & (missing_text("booking_reference") | missing_number("amount")), "missing_field"),
        ((kind == "payment_callback") & (missing_text("gateway_order_id") | missing_text("gateway_payment_id")
                                         | missing_text("gateway_signature")), "missing_field"),
        ((kind == "offline_confirmation") & missing_text("booking_reference"), "missing_field"),
    )


def validate_booking_changes(changes: DataFrame) -> DataFrame:
    """One row per change with its first failing rule for its kind, else NULL."""
    return distinct_by(changes, "change_id").select("change_id", "kind", booking_change_rejection().alias("reject_reason"))


def _email_ok(c):
    from stayflow.functions.text import EMAIL_SHAPE
    return F.coalesce(F.col(c).rlike(EMAIL_SHAPE), F.lit(False))


def _name_ok(c):
    return F.coalesce(F.length(F.trim(F.col(c))) >= 2, F.lit(False))


def _phone_ok(c):
    from stayflow.functions.text import PHONE_SHAPE
    return F.col(c).isNull() | F.coalesce(F.col(c).rlike(PHONE_SHAPE), F.lit(False))


def record_rules(kind: str, creating: bool = True) -> list[tuple[F.Column, str]]:
    """Ordered (condition, reason) rules of one kind of form or change record.

    Kinds and the columns they read: ``availability`` (check_in, check_out,
    guests), ``booking`` (the booking-request columns), ``package_quote``
    (package_id, cottage_type, nights, guests), ``package`` (name, type,
    price_multiplier), ``safari`` (name, price, duration, max_guests; positive
    price and seats only when ``creating``), ``price`` (price), ``status``,
    ``payment_status``, ``order`` (booking_reference, amount), ``callback``
    (gateway ids and signature), ``offline`` (booking_reference), ``signup``
    (email, first_name, last_name, phone), ``profile`` (first_name, last_name,
    phone, each only when given) and ``safari_selection`` (safaris).
    """
    m_text, m_num = missing_text, missing_number
    if kind == "availability":
        return [(F.col("check_in").isNull() | F.col("check_out").isNull() | m_num("guests"), "missing_field"),
                (F.datediff("check_out", "check_in") <= 0, "invalid_range")]
    if kind == "booking":
        return [(booking_request_missing(), "missing_field")]
    if kind == "package_quote":
        return [(F.col("package_id").isNull() | m_text("cottage_type") | m_num("nights") | m_num("guests"),
                 "missing_field")]
    if kind == "package":
        return [(m_text("name") | m_text("type") | m_num("price_multiplier"), "missing_field"),
                (F.col("price_multiplier") <= 0, "invalid_value")]
    if kind == "safari":
        rules = [(m_text("name") | m_num("price") | m_text("duration") | m_num("max_guests"), "missing_field")]
        if creating:
            rules.append(((F.col("price") <= 0) | (F.col("max_guests") <= 0), "invalid_value"))
        return rules
    if kind == "price":
        return [(m_num("price"), "missing_field"), (F.col("price") <= 0, "invalid_value")]
    if kind == "status":
        return [(m_text("status"), "missing_field"), (~F.col("status").isin(*BOOKING_STATUSES), "invalid_value")]
    if kind == "payment_status":
        return [(m_text("payment_status"), "missing_field"),
                (~F.col("payment_status").isin(*PAYMENT_STATUSES), "invalid_value")]
    if kind == "order":
        return [(m_text("booking_reference") | m_num("amount"), "missing_field")]
    if kind == "callback":
        return [(m_text("gateway_order_id") | m_text("gateway_payment_id") | m_text("gateway_signature"),
                 "missing_field")]
    if kind == "offline":
        return [(m_text("booking_reference"), "missing_field")]
    if kind == "signup":
        return [(F.col("email").isNull() | F.col("first_name").isNull() | F.col("last_name").isNull(), "missing_field"),
                (~_email_ok("email") | ~_name_ok("first_name") | ~_name_ok("last_name") | ~_phone_ok("phone"),
                 "invalid_value")]
    if kind == "profile":
        given_bad = lambda c: F.col(c).isNotNull() & ~_name_ok(c)
        return [(given_bad("first_name") | given_bad("last_name") | ~_phone_ok("phone"), "invalid_value")]
    if kind == "safari_selection":
        return [(F.col("safaris").isNull(), "missing_field")]
    raise ValueError(f"unknown record kind {kind!r}")


def validate_records(records: DataFrame, kind: str, creating: bool = True) -> DataFrame:
    """``records`` plus ``reject_reason``: the first failing rule of ``kind``, else NULL."""
    return records.withColumn("reject_reason", first_failure(*record_rules(kind, creating)))
