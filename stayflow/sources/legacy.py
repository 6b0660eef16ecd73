"""The archive of four older databases, moved into the canonical tables.

Accounts and catalogues of all four lie in one table, bookings, safari lines and payments in one each;
``layout`` says which database a row comes from. Each layout's rows are cut out with the
columns it had, so that :func:`~stayflow.sources.conform.conform_table` sees a table as the older
database kept it. One rule gives every row its new key, on the row itself and wherever another row names it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.operators.changes import next_id_base
from stayflow.session import materialize
from stayflow.sources.conform import KEY_COLUMNS, conform_table
from stayflow.sources.schemas import FOREIGN_KEYS

LAYOUTS = ("deployed", "alternate", "relational", "memory")
ENTITIES = ("users", "cottages", "packages", "safari_types")

# The columns each table had in all layouts, then those that only some layouts had.
COLUMNS = {
    "users": "email phone created_at",
    "cottages": "name description amenities is_active created_at",
    "packages": "name description price_multiplier includes_safari max_safaris is_active created_at",
    "safari_types": "name description price duration max_guests includes highlights time_slots is_active created_at",
    "bookings": "package_id check_in_date check_out_date adults children total_amount payment_status special_requests created_at",
    "safari_bookings": "booking_id participants created_at",
    "payments": "amount payment_method created_at",
}
SOME_COLUMNS = {
    "users": {"name password": "deployed memory", "first_name last_name password_hash": "alternate relational",
              "role is_active": "deployed alternate memory"},
    "cottages": {"type images": "deployed alternate relational", "image_url": "memory", "capacity": "deployed memory",
                 "max_guests": "alternate relational", "price_per_night": "deployed", "base_price": "alternate relational memory"},
    "packages": {"type": "relational"},
    "safari_types": {},
    "bookings": {"booking_reference": "deployed alternate memory", "user_id": "alternate relational", "cottage_id status": "deployed alternate relational",
                 "cottage_type booking_status customer_name customer_email customer_phone": "memory",
                 "payment_method guest_details": "deployed alternate"},
    "safari_bookings": {"safari_type_id": "deployed alternate", "date time_slot": "deployed alternate relational"},
    "payments": {"booking_id status": "deployed alternate relational", "booking_reference payment_status": "memory",
                 "currency": "alternate relational memory", "transaction_id": "deployed relational",
                 "razorpay_order_id razorpay_payment_id": "deployed alternate memory"},
}


def layout_columns(table: str, layout: str) -> list[str]:
    """The columns that ``table`` had in a layout."""
    own = [columns for columns, layouts in SOME_COLUMNS[table].items() if layout in layouts.split()]
    return ["id", *" ".join([COLUMNS[table], *own]).split()]


def _with_slots(lines: DataFrame, slots: DataFrame) -> DataFrame:
    """Safari lines of the relational layout take day and time from the slot they name."""
    slots = slots.select(F.col("id").alias("safari_slot_id"), F.col("date").alias("_date"), F.col("time_slot").alias("_time"))
    return (lines.join(slots, "safari_slot_id", "left")
            .withColumns({"date": F.coalesce("date", "_date"), "time_slot": F.coalesce("time_slot", "_time")}).drop("_date", "_time"))


def _surviving_accounts(users: DataFrame, stored: DataFrame, base: int) -> DataFrame:
    """``legacy_id``, ``key`` of accounts whose email another one holds: the stored account, else the one with the lowest id."""
    held = stored.select("email", F.col("id").alias("key"), F.lit(0).alias("rank"))
    old = users.select("email", (F.col("id") + base).alias("key"), F.lit(1).alias("rank"))
    first = held.unionByName(old).filter("email is not null").groupBy("email").agg(F.min(F.struct("rank", "key")).alias("first"))
    return (users.join(first, "email").select(F.col("id").alias("legacy_id"), F.col("first.key").alias("key"))
            .filter(F.col("key") != F.col("legacy_id") + base))


def conform_archive(archive: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven canonical tables of the archive's rows, with ``layout`` and ``legacy_id``.

    ``archive`` holds ``entities``, ``bookings``, ``safari_bookings`` and ``payments``; ``stored`` the canonical tables that the
    rows will join. New keys are the old ones plus the largest stored key, so none is taken and every reference is
    changed by the same sum. An account whose email is taken isn't added; its bookings go to the account that has the email.
    References that the archive doesn't resolve stay as they are, under their new number.
    """
    entities = archive["entities"]
    sources = {**{name: entities.filter(F.col("target") == name) for name in ENTITIES},
               **{name: archive[name] for name in ("bookings", "safari_bookings", "payments")}}
    sources["safari_bookings"] = _with_slots(sources["safari_bookings"], entities.filter("target = 'safari_slots'"))
    bases = {name: next_id_base(stored[name]) for name in sources}
    parents = {(child, column): parent for child, column, parent in FOREIGN_KEYS}
    merged = materialize(_surviving_accounts(sources["users"], stored["users"], bases["users"]), "merged-accounts")

    def new_key(table: str, column: str) -> Column:
        parent = table if column == "id" else parents[table, column]
        return (F.col(column) + F.lit(bases[parent])).alias(column)

    parts: dict[tuple[str, str], DataFrame] = {}
    for table, rows in sources.items():
        for layout in LAYOUTS:
            own = rows.filter(F.col("layout") == layout).select(*layout_columns(table, layout))
            parts[table, layout] = conform_table(own, table, parts.get(("cottages", layout)), parts.get(("bookings", layout)))
    found = {}
    for table in sources:
        rows = reduce(DataFrame.unionByName, [parts[table, layout].withColumn("layout", F.lit(layout)) for layout in LAYOUTS])
        columns = [new_key(table, c) if c in KEY_COLUMNS else F.col(c) for c in rows.columns]
        rows = rows.select(*columns, F.col("id").alias("legacy_id"))
        if table == "users":
            rows = rows.join(merged, "legacy_id", "left_anti").select(rows.columns)
        if table == "bookings":
            account = merged.select((F.col("legacy_id") + bases["users"]).alias("user_id"), "key")
            names = rows.columns
            rows = rows.join(account, "user_id", "left").withColumn("user_id", F.coalesce("key", "user_id")).select(names)
        found[table] = materialize(rows, f"archive-{table}")
    return found


def reference_report(tables: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """One row per converted row: ``table_name``, ``layout``, ``legacy_id``, ``id`` and ``missing_references``, the
    columns that name a row found neither among the converted nor the stored ones."""
    reports = []
    for name, rows in tables.items():
        missing = []
        for child, column, parent in FOREIGN_KEYS:
            if child == name:
                known = tables[parent].select("id").unionByName(stored[parent].select("id")).select(F.col("id").alias(f"_{column}"))
                rows = rows.join(known, F.col(column) == F.col(f"_{column}"), "left")
                missing.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(column)))
        missing = F.array_compact(F.array(*missing)) if missing else F.array()
        reports.append(rows.select(F.lit(name).alias("table_name"), "layout", "legacy_id", "id", missing.cast("array<string>").alias("missing_references")))
    return reduce(DataFrame.unionByName, reports)
