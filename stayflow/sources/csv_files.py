"""Tables as CSV files that lose nothing: NULL, empty and blank text, line breaks and lists all come back.

NULL is written as ``\\N``, and lists as JSON. In text, backslashes and line breaks are written as ``\\-``, ``\\n``
and ``\\r``, so that a row is one line and large files can be read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

ESCAPES = (("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r"))
FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "\\N", "emptyValue": "",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _written(name: str, kind: DataType) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(kind, ArrayType):
        text = F.to_json(value)
    else:
        text = value.cast("string")
        if isinstance(kind, StringType):
            for plain, escaped in ESCAPES:
                text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text.alias(name)


def _read(name: str, kind: DataType) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(kind, ArrayType):
        value = F.from_json(value, kind, {"mode": "FAILFAST"})
    elif isinstance(kind, StringType):
        for plain, escaped in reversed(ESCAPES):
            value = F.replace(value, F.lit(escaped), F.lit(plain))
    else:
        value = F.when(value != "", value).cast(kind)
    return value.alias(name)


def write_csv_table(table: DataFrame, path: str) -> None:
    """Write a table of scalar and list columns as CSV files in the new folder ``path``."""
    table.select(*[_written(f.name, f.dataType) for f in table.schema.fields]).write.options(**FORMAT, quoteAll="true").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str | StructType, options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files under a declared schema. Values that don't fit their type fail the read.

    In files from elsewhere, a field without quotes and text is NULL, and ``""`` is empty text.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    text = StructType([type(f)(f.name, StringType()) for f in schema.fields])
    rows = spark.read.schema(text).options(**{**FORMAT, "enforceSchema": "false", **(options or {})}).csv(path)
    return rows.select(*[_read(f.name, f.dataType) for f in schema.fields])
