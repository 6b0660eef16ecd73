"""Message payloads built from bookings: confirmation e-mails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import long_date
from stayflow.functions.guests import greeting_name, raw_member
from stayflow.functions.money import indian_grouping

DEFAULT_PACKAGE_NAME = "Standard Package"
NO_REQUESTS = "None"


def confirmation_payloads(bookings: DataFrame, cottages: DataFrame, packages: DataFrame) -> DataFrame:
    """One confirmation-message row per booking whose cottage exists."""
    c = cottages.select(F.col("id").alias("cottage_id"), F.col("name").alias("cottage_name"))
    p = packages.select(F.col("id").alias("package_id"), F.col("name").alias("_package"))
    rows = (bookings.select("booking_reference", "cottage_id", "package_id", "guest_details", "check_in_date",
                            "check_out_date", "total_amount", "adults", "children", "special_requests")
            .join(c, "cottage_id").join(p, "package_id", "left"))
    return rows.select(
        "booking_reference",
        raw_member("guest_details", "email").alias("to_email"),
        greeting_name("guest_details").alias("to_name"),
        "cottage_name",
        long_date("check_in_date").alias("check_in_date"),
        long_date("check_out_date").alias("check_out_date"),
        indian_grouping("total_amount").alias("total_amount"),
        F.coalesce("adults", F.lit(0)).alias("adults"),
        F.coalesce("children", F.lit(0)).alias("children"),
        F.coalesce("_package", F.lit(DEFAULT_PACKAGE_NAME)).alias("package_name"),
        F.when(F.col("special_requests").isNull() | (F.col("special_requests") == ""), F.lit(NO_REQUESTS))
        .otherwise(F.col("special_requests")).alias("special_requests"))


ADMIN_ROOM = "admin-room"

# Booking-feed change kind -> (admin-room event, customer-room event).
BOOKING_EVENTS = {
    "status": ("booking-status-updated", "booking-update"),
    "payment_status": ("payment-status-updated", "payment-update"),
    "payment_callback": ("payment-received", "payment-success"),
    "payment_failure": ("payment-failed", "payment-failed"),
    "offline_confirmation": ("offline-booking-created", "booking-confirmed"),
}
# Catalogue change (target, op) -> (room, event); room NULL means every connected client.
ENTITY_EVENTS = {
    ("cottages", "reprice"): (None, "cottage-price-updated"),
    ("packages", "insert"): (ADMIN_ROOM, "package-created"),
    ("packages", "delete"): (ADMIN_ROOM, "package-deleted"),
    ("packages", "replace"): (None, "package-updated"),
    ("safari_types", "insert"): (ADMIN_ROOM, "safari-created"),
    ("safari_types", "replace"): (None, "safari-updated"),
}
NOTIFICATION_COLUMNS = ("room", "event", "source", "source_id", "booking_id", "payload", "ts")


def _lookup(mapping: dict, keys: list, index: int):
    out = None
    for k, v in mapping.items():
        cond = F.lit(True)
        for col, val in zip(keys, k if isinstance(k, tuple) else (k,)):
            cond = cond & (col == F.lit(val))
        out = F.when(cond, F.lit(v[index])) if out is None else out.when(cond, F.lit(v[index]))
    return out


def booking_change_notifications(changes: DataFrame, outcomes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Admin and customer notifications for applied booking and payment changes.
    Customer rows go to ``customer-<user_id>`` and only when the booking has a user;
    a payment failure notifies only when its booking is known."""
    applied = (outcomes.filter(F.col("reject_reason").isNull() & F.col("kind").isin(*BOOKING_EVENTS))
               .join(changes.dropDuplicates(["change_id"]).drop("kind", "booking_id"), "change_id")
               .filter(F.col("booking_id").isNotNull()))
    b = bookings.select(F.col("id").alias("booking_id"), "user_id", F.col("booking_reference").alias("_ref"),
                        F.col("total_amount").alias("_total"))
    rows = applied.join(b, "booking_id", "left")
    kind = F.col("kind")
    message = (F.when(kind == "status", F.format_string("Booking %s is now %s", F.col("_ref"), F.col("status")))
               .when(kind == "payment_status", F.format_string("Payment for booking %s is %s", F.col("_ref"),
                                                                F.col("payment_status"))))
    payload = F.to_json(F.struct(F.col("_ref").alias("booking_reference"), kind.alias("kind"),
                                 F.col("status").alias("status"), F.col("payment_status").alias("payment_status"),
                                 F.col("gateway_order_id").alias("order_id"),
                                 F.col("gateway_payment_id").alias("payment_id"), F.col("_total").alias("amount"),
                                 message.alias("message")))
    targets = F.array(
        F.struct(F.lit(ADMIN_ROOM).alias("room"), _lookup(BOOKING_EVENTS, [kind], 0).alias("event")),
        F.struct(F.when(F.col("user_id").isNotNull(), F.concat(F.lit("customer-"), F.col("user_id").cast("string")))
                 .alias("room"), _lookup(BOOKING_EVENTS, [kind], 1).alias("event")))
    return (rows.select(F.explode(targets).alias("_t"), "change_id", "booking_id", payload.alias("payload"), "ts")
            .filter(F.col("_t.room").isNotNull())
            .select(F.col("_t.room").alias("room"), F.col("_t.event").alias("event"),
                    F.lit("booking_changes").alias("source"), F.col("change_id").alias("source_id"),
                    "booking_id", "payload", "ts"))


def request_notifications(answers: DataFrame, admissions: DataFrame, requests: DataFrame) -> DataFrame:
    """'availability-check' for requests found available and 'new-booking' for
    admitted ones, both to the admin room."""
    req = requests.dropDuplicates(["request_id"]).select("request_id", "cottage_type", "check_in", "check_out", "ts")
    payload = F.to_json(F.struct("cottage_type", "check_in", "check_out"))
    available = (answers.filter(F.col("available")).select("request_id").join(req, "request_id")
                 .select(F.lit("availability-check").alias("event"), "request_id", payload.alias("payload"), "ts"))
    created = (admissions.filter(F.col("reject_reason").isNull()).select("request_id").join(req, "request_id")
               .select(F.lit("new-booking").alias("event"), "request_id", payload.alias("payload"), "ts"))
    return available.unionByName(created).select(
        F.lit(ADMIN_ROOM).alias("room"), "event", F.lit("booking_requests").alias("source"),
        F.col("request_id").alias("source_id"), F.lit(None).cast("bigint").alias("booking_id"), "payload", "ts")


def entity_notifications(changes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Catalogue notifications for applied entity changes."""
    applied = (outcomes.filter(F.col("reject_reason").isNull()).select("change_id")
               .join(changes.dropDuplicates(["change_id"]), "change_id"))
    keys = [F.col("target"), F.col("op")]
    event = _lookup(ENTITY_EVENTS, keys, 1)
    payload = F.to_json(F.struct("target", "op", "target_id", "name", "price"))
    return (applied.withColumn("event", event).filter(F.col("event").isNotNull())
            .select(_lookup(ENTITY_EVENTS, keys, 0).alias("room"), "event", F.lit("entity_changes").alias("source"),
                    F.col("change_id").alias("source_id"), F.lit(None).cast("bigint").alias("booking_id"),
                    payload.alias("payload"), "ts"))
