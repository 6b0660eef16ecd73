"""The mixed change feed applied by the Spark job equals a serial loop in seq order."""

import hashlib
import hmac

import os

import pandas as pd
import pytest

from stayflow.operators.booking_changes import apply_booking_changes
from stayflow.sources import Tables

KEY = "demo-signing-key-7"
BOOKING_STATUSES = {"pending", "confirmed", "cancelled", "completed"}
PAYMENT_STATUSES = {"pending", "paid", "failed", "refunded"}


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _missing(v):
    v = _none(v)
    return v is None or v == "" or v == 0


def serial_apply(path):
    bk = pd.read_parquet(f"{path}/bookings.parquet")
    pay = pd.read_parquet(f"{path}/payments.parquet")
    ch = pd.read_parquet(f"{path}/booking_changes.parquet").drop_duplicates("change_id").sort_values("seq")
    books = {int(r.id): dict(status=_none(r.status), admin_notes=_none(r.admin_notes),
                             payment_status=_none(r.payment_status), payment_method=_none(r.payment_method),
                             updated_at=r.updated_at, total=r.total_amount) for r in bk.itertuples()}
    by_ref = {r.booking_reference: int(r.id) for r in bk.itertuples()}
    payments = {int(r.id): dict(booking_id=int(r.booking_id), order=_none(r.gateway_order_id), status=_none(r.status),
                                pay_id=_none(r.gateway_payment_id), updated_at=r.updated_at)
                for r in pay.itertuples()}
    base = int(pay.id.max())
    outcomes = {}
    for c in ch.itertuples():
        reason = None
        ref = by_ref.get(_none(c.booking_reference))
        if c.kind == "status":
            if _missing(c.status):
                reason = "missing_field"
            elif c.status not in BOOKING_STATUSES:
                reason = "invalid_value"
            elif _none(c.booking_id) not in books:
                reason = "not_found"
            else:
                books[c.booking_id].update(status=c.status, admin_notes=_none(c.admin_notes), updated_at=c.ts)
        elif c.kind == "payment_status":
            txn = not _missing(c.transaction_id)
            if _missing(c.payment_status):
                reason = "missing_field"
            elif c.payment_status not in PAYMENT_STATUSES:
                reason = "invalid_value"
            elif c.payment_status == "paid" and txn and _missing(c.payment_method):
                reason = "missing_field"
            elif _none(c.booking_id) not in books:
                reason = "not_found"
            else:
                b = books[c.booking_id]
                b.update(payment_status=c.payment_status, payment_method=_none(c.payment_method), updated_at=c.ts)
                if c.payment_status == "paid" and txn:
                    payments[base + c.change_id] = dict(booking_id=c.booking_id, order=None, status="successful",
                                                        pay_id=None, updated_at=c.ts)
        elif c.kind == "payment_order":
            if _missing(c.booking_reference) or _missing(c.amount):
                reason = "missing_field"
            elif ref is None:
                reason = "not_found"
            elif books[ref]["payment_status"] == "paid":
                reason = "already_paid"
            else:
                payments[base + c.change_id] = dict(booking_id=ref, order=_none(c.gateway_order_id), status="pending",
                                                    pay_id=None, updated_at=c.ts)
        elif c.kind == "payment_callback":
            fields = [c.gateway_order_id, c.gateway_payment_id, c.gateway_signature, c.booking_reference]
            if any(_missing(v) for v in fields):
                reason = "missing_field"
            elif c.gateway_signature != hmac.new(KEY.encode(), f"{c.gateway_order_id}|{c.gateway_payment_id}".encode(),
                                                 hashlib.sha256).hexdigest():
                reason = "bad_signature"
            elif ref is None:
                reason = "not_found"
            else:
                for p in payments.values():
                    if p["order"] == c.gateway_order_id:
                        p.update(status="successful", pay_id=c.gateway_payment_id, updated_at=c.ts)
                books[ref].update(status="confirmed", payment_status="paid", payment_method="razorpay", updated_at=c.ts)
        elif c.kind == "payment_failure":
            if _none(c.gateway_order_id) is None:
                reason = "missing_field"
            else:
                for p in payments.values():
                    if p["order"] == c.gateway_order_id:
                        p.update(status="failed", updated_at=c.ts)
        elif c.kind == "offline_confirmation":
            if _missing(c.booking_reference):
                reason = "missing_field"
            elif ref is None:
                reason = "not_found"
            elif books[ref]["payment_status"] == "paid":
                reason = "already_paid"
            else:
                books[ref].update(status="confirmed", payment_status="pending", payment_method="pay_at_property",
                                  updated_at=c.ts)
                payments[base + c.change_id] = dict(booking_id=ref, order=None, status="pending", pay_id=None,
                                                    updated_at=c.ts)
        outcomes[c.change_id] = reason
    return outcomes, books, payments


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mixed_feed_equals_serial_loop(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = Tables(spark, sf001)
    result = apply_booking_changes(t.bookings, t.payments, t.booking_changes, KEY)
    want_outcomes, want_books, want_payments = serial_apply(sf001)
    got_outcomes = {r.change_id: r.reject_reason for r in result.outcomes.collect()}
    assert got_outcomes == want_outcomes
    got_books = {r.id: dict(status=r.status, admin_notes=r.admin_notes, payment_status=r.payment_status,
                            payment_method=r.payment_method, updated_at=pd.Timestamp(r.updated_at))
                 for r in result.tables["bookings"].collect()}
    assert got_books == {k: {**{f: v for f, v in b.items() if f != "total"},
                             "updated_at": pd.Timestamp(b["updated_at"])} for k, b in want_books.items()}
    got_pay = {r.id: dict(booking_id=r.booking_id, order=r.gateway_order_id, status=r.status, pay_id=r.gateway_payment_id,
                          updated_at=pd.Timestamp(r.updated_at)) for r in result.tables["payments"].collect()}
    assert got_pay == {k: {**p, "updated_at": pd.Timestamp(p["updated_at"])} for k, p in want_payments.items()}


@pytest.mark.parametrize("span", [1, 7, 1 << 40])
def test_result_independent_of_seq_span(spark, sf001, span):
    t = Tables(spark, sf001)
    result = apply_booking_changes(t.bookings, t.payments, t.booking_changes, KEY, seq_span=span)
    want_outcomes, want_books, _ = serial_apply(sf001)
    assert {r.change_id: r.reject_reason for r in result.outcomes.collect()} == want_outcomes
    got = {r.id: (r.status, r.payment_status) for r in result.tables["bookings"].collect()}
    assert got == {k: (b["status"], b["payment_status"]) for k, b in want_books.items()}
