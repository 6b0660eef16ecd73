"""Catalogue listings: cottages, packages, safaris, accounts and the price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.common import active, position, rank_within

# Amenities shown for a cottage that has none recorded.
DEFAULT_AMENITIES = ("AC", "WiFi", "Kitchen", "Private Bathroom")

def empty_list():
    return F.array().cast("array<string>")


def cottage_catalog(cottages: DataFrame) -> DataFrame:
    """Active cottages, cheapest first, with display defaults for missing lists."""
    out = active(cottages).select(
        "id", "name", "type", "description", "max_guests", "base_price",
        F.coalesce("amenities", F.array(*[F.lit(a) for a in DEFAULT_AMENITIES])).alias("amenities"),
        F.coalesce("images", empty_list()).alias("images"),
        F.lit(True).alias("is_active"),
        F.lit(0).cast("int").alias("total_bookings"))
    return rank_within(out, [F.col("base_price").asc(), F.col("id").asc()])


def package_catalog(packages: DataFrame) -> DataFrame:
    """Active packages by ascending price multiplier."""
    out = active(packages).select("id", "name", "type", "description", "price_multiplier",
                                  "includes_safari", "max_safaris")
    return out.withColumn("position", position(F.col("price_multiplier").asc(), F.col("id").asc()))


def safari_catalog(safari_types: DataFrame) -> DataFrame:
    """Active safaris by ascending price; NULL lists shown as empty."""
    out = active(safari_types).select(
        "id", "name", "description", "price", "duration", "max_guests",
        *[F.coalesce(c, empty_list()).alias(c) for c in ("includes", "highlights", "time_slots")])
    return rank_within(out, [F.col("price").asc(), F.col("id").asc()])


def user_profiles(users: DataFrame) -> DataFrame:
    """Public profile columns of every account; never the password hash."""
    return users.select("id", "email", "first_name", "last_name", "phone", "date_of_birth", "created_at")


def display_name(name="name", first="first_name", last="last_name"):
    """Stored name unless NULL or ''; else trimmed 'first last'."""
    joined = F.trim(F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit(""))))
    return F.when(F.col(name).isNotNull() & (F.col(name) != F.lit("")), F.col(name)).otherwise(joined)


def staff_users(users: DataFrame, roles=("admin", "manager")) -> DataFrame:
    """Active accounts whose role is exactly one of ``roles``, with a display name."""
    return (users.filter(F.col("role").isin(*roles) & (F.col("is_active") == F.lit(True)))
            .select("id", "email", display_name().alias("name"), "role", "is_active"))


def price_list(cottages: DataFrame, packages: DataFrame, safari_types: DataFrame) -> DataFrame:
    """One list of every cottage, package and safari with its price and status,
    ranked by price within its kind (NULL prices first)."""
    status = F.when(F.col("is_active") == F.lit(True), F.lit("active")).otherwise(F.lit("inactive"))

    def part(df, kind, price):
        return df.select(F.lit(kind).alias("kind"), "id", "name", F.col(price).alias("price"), status.alias("status"))

    rows = (part(cottages, "cottage", "base_price")
            .unionByName(part(packages, "package", "price"))
            .unionByName(part(safari_types, "safari", "price")))
    return rank_within(rows, [F.col("price").asc_nulls_first(), F.col("id").asc()], key="kind")
