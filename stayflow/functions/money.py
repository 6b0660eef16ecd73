"""Money arithmetic and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.predicates import col

RUPEE = "₹"


def indian_grouping(amount) -> Column:
    """Rupee text with Indian digit grouping: 12345678 -> '₹1,23,45,678'.

    The last three digits form one group and the rest go in pairs. Up to two
    decimals are shown, with trailing zeros dropped (1234.50 -> '₹1,234.5').
    """
    text = col(amount).cast("decimal(38,2)").cast("string")
    negative = text.startswith("-")
    digits = F.regexp_replace(text, "^-", "")
    whole = F.split_part(digits, F.lit("."), F.lit(1))
    fraction = F.regexp_replace(F.split_part(digits, F.lit("."), F.lit(2)), "0+$", "")
    grouped = F.regexp_replace(whole, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    body = F.when(fraction == F.lit(""), grouped).otherwise(F.concat(grouped, F.lit("."), fraction))
    return F.when(col(amount).isNotNull(),
                  F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), F.lit(RUPEE), body))
