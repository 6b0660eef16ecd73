"""Gateway signatures and settlement, checked against Python's hmac module."""

import hashlib
import hmac

import pandas as pd
from pyspark.sql import functions as F

from stayflow.functions.crypto import hmac_sha256_hex
from stayflow.operators import changes
from stayflow.sources import Tables

KEY = "demo-signing-key-7"


def python_signature(key, order, payment):
    return hmac.new(key.encode(), f"{order}|{payment}".encode(), hashlib.sha256).hexdigest()


def test_hmac_matches_known_value(spark):
    df = spark.createDataFrame([("order_1|pay_1",)], "m string")
    got = df.select(hmac_sha256_hex("fixture-key", "m").alias("h")).first().h
    assert got == "016092a09a87324a80d69b21bca6f5c8f4cd936d69b13d469d3b74226753ae21"


def test_hmac_long_key_and_unicode(spark):
    key = "k" * 100
    df = spark.createDataFrame([("ordér|pay",)], "m string")
    got = df.select(hmac_sha256_hex(key, "m").alias("h")).first().h
    assert got == hmac.new(key.encode(), "ordér|pay".encode(), hashlib.sha256).hexdigest()


def _callbacks(path):
    df = pd.read_parquet(f"{path}/booking_changes.parquet")
    return df[df.kind == "payment_callback"].drop_duplicates("change_id")


def test_verify_signatures_brute_force(spark, sf001):
    got = {r.change_id: r.signature_valid for r in
           changes.verify_payment_signatures(Tables(spark, sf001).booking_changes, KEY).collect()}
    cb = _callbacks(sf001)
    want = {}
    for r in cb.itertuples():
        ok = (r.gateway_order_id is not None and r.gateway_payment_id is not None and r.gateway_signature is not None
              and r.gateway_signature == python_signature(KEY, r.gateway_order_id, r.gateway_payment_id))
        want[r.change_id] = bool(ok)
    assert got == want
    assert any(want.values()) and not all(want.values())


def _settlement_brute_force(path):
    cb = _callbacks(path).sort_values("seq")
    bookings = pd.read_parquet(f"{path}/bookings.parquet")
    payments = pd.read_parquet(f"{path}/payments.parquet")
    ref_to_id = dict(zip(bookings.booking_reference, bookings.id))
    outcomes = {}
    for r in cb.itertuples():
        fields = [r.gateway_order_id, r.gateway_payment_id, r.gateway_signature, r.booking_reference]
        if any(v is None or v == "" for v in fields):
            outcomes[r.change_id] = ("missing_field", 0, None)
        elif r.gateway_signature != python_signature(KEY, r.gateway_order_id, r.gateway_payment_id):
            outcomes[r.change_id] = ("bad_signature", 0, None)
        elif r.booking_reference not in ref_to_id:
            outcomes[r.change_id] = ("not_found", 0, None)
        else:
            hit = payments[payments.gateway_order_id == r.gateway_order_id]
            outcomes[r.change_id] = (None, len(hit), bool((hit.booking_id == ref_to_id[r.booking_reference]).any()))
    return outcomes


def test_settle_gateway_callbacks_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    result = changes.settle_gateway_callbacks(t.bookings, t.payments, t.booking_changes, KEY)
    got = {r.change_id: (r.reject_reason, r.matched_payments, r.order_matches_booking)
           for r in result.outcomes.collect()}
    assert got == _settlement_brute_force(sf001)


def test_settle_payments_marks_bookings(spark, sf001):
    t = Tables(spark, sf001)
    result = changes.settle_payments(t.bookings, t.payments, t.booking_changes, KEY)
    settled = result.outcomes
    assert settled.filter(F.col("status") != "successful").count() == 0
    expected = _settlement_brute_force(sf001)
    accepted_refs = {r.booking_reference for r in _callbacks(sf001).itertuples()
                     if expected[r.change_id][0] is None}
    new = result.tables["bookings"].filter(F.col("booking_reference").isin(list(accepted_refs)))
    assert new.count() == len(accepted_refs)
    assert new.filter((F.col("status") != "confirmed") | (F.col("payment_status") != "paid")
                      | (F.col("payment_method") != "razorpay")).count() == 0


def test_plans_show_nothing_of_the_key(spark, sf001):
    plan = changes.verify_payment_signatures(Tables(spark, sf001).booking_changes, KEY)._jdf.queryExecution().toString()
    padded = KEY.encode().ljust(64, b"\0")
    for secret in (padded, bytes(b ^ 0x36 for b in padded), bytes(b ^ 0x5C for b in padded)):
        assert secret[:18].hex() not in plan.lower() and secret[:18].decode("latin-1") not in plan
    assert "keyed_hash" in plan
