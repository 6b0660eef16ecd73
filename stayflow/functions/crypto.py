"""Keyed hashes of text columns.

The hash is a vectorised Python function that carries the key inside its code,
so neither the key nor anything derived from it stands in a plan, in
``explain()`` or in logs.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stayflow.functions.predicates import col


def hmac_sha256_hex(key: str | bytes, message) -> Column:
    """Lower-case hex HMAC-SHA256 of the UTF-8 text ``message`` under ``key``; NULL for NULL."""
    secret = key.encode("utf-8") if isinstance(key, str) else key

    @F.pandas_udf("string")
    def keyed_hash(messages: pd.Series) -> pd.Series:
        return messages.map(lambda text: hmac.new(secret, text.encode("utf-8"), hashlib.sha256).hexdigest(), na_action="ignore")

    return keyed_hash(col(message))
