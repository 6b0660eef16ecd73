"""Map tables written under older schema layouts to the canonical schemas.

Four layouts of the same data exist: the canonical one, a compact layout
(``price_per_night``, ``capacity``, ``password``, ``razorpay_*`` columns and
lists kept as comma text), a layout keyed by booking reference and cottage
slug with guest contact columns on the booking, and a layout without booking
references. :func:`conform_table` renames, converts and backfills a table from
any of them; keys given as text (hex or UUID) become stable 64-bit surrogates,
computed the same way on every table so references still match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from stayflow.functions.text import slug
from stayflow.operators.lookups import cottages_by_slug

# Older column names and their canonical names (all tables).
RENAMES = {
    "price_per_night": "base_price",
    "capacity": "max_guests",
    "max_participants": "max_guests",
    "password": "password_hash",
    "razorpay_order_id": "gateway_order_id",
    "razorpay_payment_id": "gateway_payment_id",
    "razorpay_signature": "gateway_signature",
    "booking_status": "status",
}
# Per-table renames that would clash elsewhere.
TABLE_RENAMES = {"payments": {"payment_status": "status"}}

# Declared defaults of the canonical tables, used for columns a layout lacks.
DEFAULTS = {
    "users": {"role": "customer", "is_active": True},
    "cottages": {"is_active": True},
    "packages": {"includes_safari": False, "max_safaris": 0, "is_active": True},
    "safari_types": {"max_guests": 6, "is_active": True},
    "bookings": {"adults": 1, "children": 0, "status": "pending", "payment_status": "pending"},
    "payments": {"currency": "INR", "status": "pending"},
}
KEY_COLUMNS = ("id", "user_id", "cottage_id", "package_id", "booking_id", "safari_type_id", "safari_id")


def _schema(spark: SparkSession, table: str):
    from stayflow.sources.schemas import SCHEMAS
    return spark.createDataFrame([], SCHEMAS[table]).schema


def surrogate_key(c) -> F.Column:
    """Integer keys stay as they are; text keys (hex, UUID) map to xxhash64 of the text."""
    text = F.trim(F.col(c).cast("string"))
    number = F.when(text.rlike(r"^-?[0-9]{1,19}$"), text.try_cast("bigint"))
    return F.coalesce(number, F.when(text.isNotNull(), F.xxhash64(text)))


def as_list(c) -> F.Column:
    """A list column from a list, JSON array text, or comma-separated text."""
    text = F.col(c).cast("string")
    parsed = F.from_json(text, "array<string>")
    split = F.filter(F.transform(F.split(text, ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.when(text.startswith("["), parsed).when(F.col(c).isNotNull(), split)


def conform_table(df: DataFrame, table: str, cottages: DataFrame | None = None,
                  bookings: DataFrame | None = None) -> DataFrame:
    """``df`` in the canonical layout of ``table``.

    ``cottages`` (canonical) resolves a booking's cottage slug to its id
    (lowest active id wins), and ``bookings`` resolves a payment's booking
    reference, when the table names them that way.
    """
    spark = df.sparkSession
    renames = {**RENAMES, **TABLE_RENAMES.get(table, {})}
    for old, new in renames.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    cols = set(df.columns)
    if table == "cottages" and "type" not in cols and "name" in cols:
        df = df.withColumn("type", slug(F.col("name")))
    if table == "cottages" and "images" not in cols and "image_url" in cols:
        df = df.withColumn("images", F.when(F.col("image_url").isNotNull(), F.array(F.col("image_url"))))
    if table == "bookings" and "guest_details" not in cols and {"customer_name", "customer_email"} & cols:
        df = df.withColumn("guest_details", F.to_json(F.struct(
            *[F.col(f"customer_{p}").alias(p) for p in ("name", "email", "phone") if f"customer_{p}" in cols])))
    if table == "bookings" and "cottage_id" not in cols and "cottage_type" in cols and cottages is not None:
        slugs = cottages_by_slug(cottages, ())
        df = df.join(slugs, df.cottage_type == slugs.slug, "left").drop("slug")
    if table == "bookings" and "booking_reference" not in cols and "id" in cols:
        df = df.withColumn("booking_reference", F.col("id").cast("string"))
    if table == "payments" and "booking_id" not in cols and "booking_reference" in cols and bookings is not None:
        refs = bookings.select(F.col("booking_reference").alias("_ref"), F.col("id").alias("booking_id"))
        df = df.join(refs, df.booking_reference == refs._ref, "left").drop("_ref")
    cols = set(df.columns)
    defaults = DEFAULTS.get(table, {})
    out = []
    for field in _schema(spark, table).fields:
        name, dtype = field.name, field.dataType
        if name not in cols:
            value = F.lit(defaults.get(name)).cast(dtype)
        elif name in KEY_COLUMNS and isinstance(dtype, LongType):
            value = surrogate_key(name)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
            value = as_list(name) if not isinstance(df.schema[name].dataType, ArrayType) else F.col(name)
        else:
            value = F.col(name).try_cast(dtype)
        out.append(value.alias(name))
    return df.select(*out)
