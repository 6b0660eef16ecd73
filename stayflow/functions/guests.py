"""Guest contact details kept as JSON text on bookings and requests.

The text is usually an object with ``name`` or ``firstName``/``lastName``,
plus ``email`` and ``phone``, but may be NULL, '', truncated, or not an
object at all. Every accessor tolerates all of these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.predicates import col

UNKNOWN_CUSTOMER = "Unknown Customer"
DEFAULT_GUEST_NAME = "Guest"


def _parsed(text) -> Column:
    """The text as a variant in a list, NULL unless it is strict JSON: brackets around it
    make anything that follows a complete value an error or a second element."""
    return F.try_parse_json(F.concat(F.lit("["), col(text), F.lit("]")))


def _kind(text, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(_parsed(text), path, "variant"))


def is_json_object(text) -> Column:
    """True when the text is one JSON object (not an array, scalar or junk)."""
    return F.coalesce(_kind(text, "$[0]").startswith("OBJECT") & _kind(text, "$[1]").isNull(), F.lit(False))


def raw_member(text, key: str) -> Column:
    """The object's text member ``key`` as stored (may be ''), NULL when absent, of another type, or not in an object."""
    value = F.try_variant_get(_parsed(text), f"$[0].{key}", "string")
    return F.when(is_json_object(text) & (_kind(text, f"$[0].{key}") == "STRING"), value)


def member(text, key: str) -> Column:
    """The object's member ``key`` when it is non-empty text, else NULL."""
    value = raw_member(text, key)
    return F.when(value != F.lit(""), value)


def contact_name(text) -> Column:
    """Listing name: the ``name`` member, else 'Unknown Customer'."""
    return F.coalesce(member(text, "name"), F.lit(UNKNOWN_CUSTOMER))


def contact_email(text) -> Column:
    return F.coalesce(member(text, "email"), F.lit(""))


def contact_phone(text) -> Column:
    return F.coalesce(member(text, "phone"), F.lit(""))


def greeting_name(text, fallback: str = DEFAULT_GUEST_NAME) -> Column:
    """Message name: ``name``, else first and last name (absent parts skipped), else 'Guest'."""
    joined = F.concat_ws(" ", member(text, "firstName"), member(text, "lastName"))
    return F.coalesce(member(text, "name"), F.when(joined != F.lit(""), joined), F.lit(fallback))


def contact_columns(text, prefix: str = "customer_") -> list[Column]:
    """The three listing contact columns (name, email, phone)."""
    return [
        contact_name(text).alias(f"{prefix}name"),
        contact_email(text).alias(f"{prefix}email"),
        contact_phone(text).alias(f"{prefix}phone"),
    ]
