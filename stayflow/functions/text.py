"""Text helpers: slugs, search patterns, shape checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.predicates import col


def slug(name) -> Column:
    """Lookup slug derived from a display name: lower case, whitespace runs -> '-'."""
    return F.regexp_replace(F.lower(col(name)), r"\s+", "-")


def contains_pattern(search: str) -> str:
    """LIKE pattern for 'contains ``search``', where % and _ in the search stay
    wildcards and a backslash is an ordinary character."""
    return "%" + search.replace("\\", "\\\\") + "%"


# Sign-up shapes: an address with one @ and a dot after it, no spaces; a phone of
# an optional '+' and then 10 to 15 digits or spaces.
EMAIL_SHAPE = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
PHONE_SHAPE = r"^\+?[0-9 ]{10,15}$"
