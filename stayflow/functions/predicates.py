"""Missing-value rules, status domains and the stay overlap test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Booking statuses that hold a cottage's dates.
BLOCKING_STATUSES = ("pending", "confirmed")
# Valid booking statuses and booking payment statuses.
BOOKING_STATUSES = ("pending", "confirmed", "cancelled", "completed")
PAYMENT_STATUSES = ("pending", "paid", "failed", "refunded")
# User roles.
ROLES = ("customer", "admin", "manager")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_text(c) -> Column:
    """True when a text value is NULL or ''. Spaces count as present."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def missing_number(c) -> Column:
    """True when a number is NULL or 0 (a falsy value in the booking forms)."""
    c = col(c)
    return c.isNull() | (c == F.lit(0))


def is_blocking(status) -> Column:
    """A booking in one of the statuses that reserve the cottage (exact text)."""
    return col(status).isin(*BLOCKING_STATUSES)


def stay_overlaps(i, o, a, b) -> Column:
    """Whether stored stay [i, o) collides with requested stay [a, b).

    Three cases: the request starts inside the stay, ends inside it, or
    encloses it. For positive-length stays this is ``i < b and o > a``; empty
    or reversed stays are tested by the same three cases as stated.
    """
    i, o, a, b = col(i), col(o), col(a), col(b)
    return ((i <= a) & (o > a)) | ((i < b) & (o >= b)) | ((i >= a) & (o <= b))


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out
