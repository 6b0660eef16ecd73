"""Catalogue and account changes: inserts, replacements, patches, repricing,
deactivation, deletion, sign-ups and role changes.

Each job returns a :class:`~stayflow.operators.changes.ChangeSet`: outcome rows
plus the full new contents of the tables it changes. Per-row "last write wins"
is a ``max_by(..., seq)`` hash aggregate, so a row with many changes never
gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import ROLES, first_failure, missing_number, missing_text
from stayflow.functions.text import EMAIL_SHAPE, PHONE_SHAPE, slug
from stayflow.operators.changes import ChangeSet
from stayflow.operators.common import distinct_by, last_by_seq

DEFAULT_COTTAGE_PRICE = 15000
DEFAULT_COTTAGE_GUESTS = 4
CATALOG_TABLES = ("cottages", "packages", "safari_types")
PATCHABLE_COTTAGE_FIELDS = ("name", "type", "description", "price", "max_guests", "amenities", "status")


def changes_with(changes: DataFrame, op: str, target: str | None = None) -> DataFrame:
    rows = distinct_by(changes, "change_id").filter(F.col("op") == F.lit(op))
    return rows if target is None else rows.filter(F.col("target") == F.lit(target))


def _empty_list():
    return F.array().cast("array<string>")


def _known(rows: DataFrame, table: DataFrame, key: str = "target_id") -> DataFrame:
    return rows.join(table.select(F.col("id").alias(key)), key, "left_semi")


def _replace_rows(table: DataFrame, updates: DataFrame, values: dict[str, F.Column]) -> DataFrame:
    """Rewrite rows of ``table`` whose id is in ``updates.target_id``; ``values``
    are expressions over the update's columns (prefixed ``u.``)."""
    u = updates.alias("u")
    joined = table.alias("t").join(u, F.col("t.id") == F.col("u.target_id"), "left")
    hit = F.col("u.target_id").isNotNull()
    return joined.select(*[F.when(hit, values[c]).otherwise(F.col(f"t.{c}")).alias(c) if c in values
                           else F.col(f"t.{c}").alias(c) for c in table.columns])


# -- inserts ---------------------------------------------------------------

def cottage_slug():
    """The cottage's lookup slug: its type, or the slug of its name when the type is missing."""
    return F.when(missing_text("type"), slug(F.col("name"))).otherwise(F.col("type"))


def insert_catalog(cottages: DataFrame, packages: DataFrame, safari_types: DataFrame,
                   changes: DataFrame) -> ChangeSet:
    """Add cottages, packages and safaris from insert changes with the form defaults."""
    rows = changes_with(changes, "insert").filter(F.col("target").isin(*CATALOG_TABLES))
    target = F.col("target")
    reason = first_failure(
        ((target == "cottages") & missing_text("name"), "missing_field"),
        ((target == "packages") & (missing_text("name") | missing_text("type") | missing_number("price_multiplier")),
         "missing_field"),
        ((target == "safari_types") & (missing_text("name") | missing_number("price") | missing_text("duration")
                                       | missing_number("max_guests")), "missing_field"))
    rows = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    is_cottage = ok & (target == "cottages")
    price = F.when(missing_number("price"), F.lit(DEFAULT_COTTAGE_PRICE)).otherwise(F.col("price")).cast("decimal(12,2)")
    guests = F.when(missing_number("max_guests"), F.lit(DEFAULT_COTTAGE_GUESTS)).otherwise(F.col("max_guests"))
    outcomes = rows.select("change_id", "target", F.col("target_id").alias("new_id"),
                           F.when(is_cottage, cottage_slug()).alias("type_value"),
                           F.when(target == "cottages", price).alias("base_price"),
                           F.when(target == "cottages", guests).cast("int").alias("max_guests"),
                           "reject_reason")
    accepted = rows.filter(ok)
    new_cottages = accepted.filter(target == "cottages").select(
        F.col("target_id").alias("id"), "name", cottage_slug().alias("type"), "description", price.alias("base_price"),
        guests.cast("int").alias("max_guests"), F.coalesce("amenities", _empty_list()).alias("amenities"),
        _empty_list().alias("images"), F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    new_packages = accepted.filter(target == "packages").select(
        F.col("target_id").alias("id"), "name", "type", "description", "price_multiplier",
        F.coalesce("includes_safari", F.lit(False)).alias("includes_safari"),
        F.coalesce("max_safaris", F.lit(0)).alias("max_safaris"), F.lit(True).alias("is_active"),
        F.col("price").alias("price"), "duration", F.lit(None).cast("string").alias("inclusions"),
        F.lit(None).cast("string").alias("exclusions"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    new_safaris = accepted.filter(target == "safari_types").select(
        F.col("target_id").alias("id"), "name", "description", "price", "duration", "max_guests",
        _empty_list().alias("includes"), _empty_list().alias("highlights"),
        F.coalesce("time_slots", _empty_list()).alias("time_slots"), F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return ChangeSet(outcomes, {
        "cottages": cottages.unionByName(new_cottages),
        "packages": packages.unionByName(new_packages),
        "safari_types": safari_types.unionByName(new_safaris),
    })


def insert_admin_catalog(cottages: DataFrame, packages: DataFrame, safari_types: DataFrame,
                         changes: DataFrame) -> ChangeSet:
    """Add cottages, packages and safaris as the admin form does: nothing but missing values
    is refused, no price or guest limit is made up, and only status 'active' makes a row active."""
    target = F.col("target")
    priced = F.col("name").isNull() | F.col("price").isNull()
    rows = changes_with(changes, "insert").filter(target.isin(*CATALOG_TABLES)).withColumn("reject_reason", first_failure(
        (F.col("name").isNull() | ((target != "packages") & priced)
         | ((target == "cottages") & F.col("max_guests").isNull()), "missing_field")))
    ok, is_package = F.col("reject_reason").isNull(), target == "packages"
    rows = rows.withColumns({
        "type_value": F.when(ok & (target == "cottages"), cottage_slug()),
        "price": F.when(ok, F.col("price")), "max_guests": F.when(ok & ~is_package, F.col("max_guests")),
        "price_multiplier": F.when(ok & is_package, F.lit(1)).cast("decimal(3,2)"),
        "is_active": F.when(ok, F.coalesce(F.col("status") == "active", F.lit(False)))})
    outcomes = rows.select("change_id", "target", F.col("target_id").alias("new_id"), "type_value", "price", "max_guests",
                           "price_multiplier", "is_active", "reject_reason")
    accepted = rows.filter(ok)

    def added(table: str, *columns) -> DataFrame:
        return accepted.filter(target == table).select(F.col("target_id").alias("id"), "name", "description", "is_active",
                                                       F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), *columns)

    listed = lambda c: F.coalesce(c, _empty_list()).alias(c)
    new = {
        "cottages": added("cottages", F.col("type_value").alias("type"), F.col("price").alias("base_price"), "max_guests",
                          listed("amenities"), _empty_list().alias("images")),
        "packages": added("packages", "type", "price", "price_multiplier", "duration", "includes_safari", "max_safaris"),
        "safari_types": added("safari_types", "price", "duration", "max_guests", listed("time_slots"),
                              _empty_list().alias("includes"), _empty_list().alias("highlights")),
    }
    stored = {"cottages": cottages, "packages": packages, "safari_types": safari_types}
    return ChangeSet(outcomes, {name: stored[name].unionByName(new[name], allowMissingColumns=True) for name in new})


def insert_missing_cottages(cottages: DataFrame, changes: DataFrame) -> ChangeSet:
    """Idempotent seeding: an inserted cottage is added only when its slug is new
    to the stored table and to every earlier candidate; rerunning adds nothing."""
    cand = (changes_with(changes, "insert", "cottages").filter(~missing_text("name"))
            .withColumn("_key", cottage_slug()))
    fresh = cand.join(cottages.select(F.col("type").alias("_key")), "_key", "left_anti")
    first = fresh.groupBy("_key").agg(F.min("seq").alias("_first"))
    added = fresh.join(first, "_key").filter(F.col("seq") == F.col("_first"))
    outcomes = added.select("change_id", F.col("target_id").alias("new_id"), F.col("_key").alias("type"))
    price = F.when(missing_number("price"), F.lit(DEFAULT_COTTAGE_PRICE)).otherwise(F.col("price")).cast("decimal(12,2)")
    new_rows = added.select(
        F.col("target_id").alias("id"), "name", F.col("_key").alias("type"), "description", price.alias("base_price"),
        F.when(missing_number("max_guests"), F.lit(DEFAULT_COTTAGE_GUESTS)).otherwise(F.col("max_guests"))
        .cast("int").alias("max_guests"),
        F.coalesce("amenities", _empty_list()).alias("amenities"), _empty_list().alias("images"),
        F.lit(True).alias("is_active"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return ChangeSet(outcomes, {"cottages": cottages.unionByName(new_rows)})


# -- updates ---------------------------------------------------------------

def replace_cottages(cottages: DataFrame, changes: DataFrame) -> ChangeSet:
    """Full-row updates: the last valid change sets every field; omitted values
    become NULL (amenities empty) and only status 'active' keeps a cottage active."""
    rows = (_known(changes_with(changes, "replace", "cottages"), cottages)
            .filter(F.col("name").isNotNull() & F.col("type").isNotNull() & F.col("price").isNotNull()
                    & F.col("max_guests").isNotNull()))
    last = last_by_seq(rows.select("target_id", "seq", "name", "type", "description", "price", "max_guests",
                                   "amenities", "status", "ts"), "target_id")
    new = _replace_rows(cottages, last, {
        "name": F.col("u.name"), "type": F.col("u.type"), "description": F.col("u.description"),
        "base_price": F.col("u.price"), "max_guests": F.col("u.max_guests"),
        "amenities": F.coalesce(F.col("u.amenities"), _empty_list()),
        "is_active": F.coalesce(F.col("u.status") == "active", F.lit(False)), "updated_at": F.col("u.ts")})
    return ChangeSet(new.select("id", "name", "type", "description", "base_price", "max_guests", "amenities",
                                "is_active", "updated_at"), {"cottages": new})


def _last_replacements(changes: DataFrame, target: str, table: DataFrame, missing: F.Column) -> DataFrame:
    """The last full-row update of each row of ``table`` that isn't ``missing`` a required value."""
    rows = _known(changes_with(changes, "replace", target), table).filter(~missing)
    return last_by_seq(rows.withColumn("seq", F.struct("seq", "change_id")), "target_id")


def replace_packages(packages: DataFrame, changes: DataFrame) -> ChangeSet:
    """Full-row package updates; one without a name, type or positive multiplier is ignored.
    Omitted values become NULL, and only status 'active' keeps a package active."""
    multiplier = F.coalesce("price_multiplier", F.lit(0))
    last = _last_replacements(changes, "packages", packages, missing_text("name") | missing_text("type") | (multiplier <= 0))
    copied = ["name", "type", "description", "price_multiplier", "includes_safari", "max_safaris"]
    new = _replace_rows(packages, last, {c: F.col(f"u.{c}") for c in copied} | {
        "is_active": F.coalesce(F.col("u.status") == "active", F.lit(False)), "updated_at": F.col("u.ts")})
    return ChangeSet(new.select("id", *copied, "is_active", "updated_at"), {"packages": new})


def replace_safaris(safari_types: DataFrame, changes: DataFrame) -> ChangeSet:
    """Full-row safari updates; one without a name, price, duration or seat limit is ignored.
    Omitted lists become empty, and only status 'active' keeps a safari active."""
    last = _last_replacements(changes, "safari_types", safari_types, missing_text("name") | missing_text("duration")
                              | missing_number("price") | missing_number("max_guests"))
    new = _replace_rows(safari_types, last, {c: F.col(f"u.{c}") for c in ("name", "description", "price", "duration", "max_guests")} | {
        "includes": _empty_list(), "highlights": _empty_list(), "time_slots": F.coalesce(F.col("u.time_slots"), _empty_list()),
        "is_active": F.coalesce(F.col("u.status") == "active", F.lit(False)), "updated_at": F.col("u.ts")})
    return ChangeSet(new.select("id", "name", "description", "price", "duration", "max_guests", "includes", "highlights",
                                "time_slots", "is_active", "updated_at"), {"safari_types": new})


def patch_cottages(cottages: DataFrame, changes: DataFrame) -> ChangeSet:
    """Partial updates: each field named in ``set_fields`` takes the value of the
    last valid change naming it, even NULL; other fields keep theirs."""
    names = lambda f: F.coalesce(F.array_contains("set_fields", f), F.lit(False))
    nulls_required = F.lit(False)
    for f in ("name", "type", "price", "max_guests"):
        nulls_required = nulls_required | (names(f) & F.col(f).isNull())
    rows = _known(changes_with(changes, "patch", "cottages"), cottages).filter(~nulls_required)
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(names(f), F.col("seq"))).alias(f"_{f}")
            for f in PATCHABLE_COTTAGE_FIELDS]
    last = rows.groupBy("target_id").agg(F.max_by("ts", "seq").alias("ts"), *aggs)
    pick = lambda f, current: F.when(F.col(f"u._{f}").isNotNull(), F.col(f"u._{f}.v")).otherwise(current)
    new = _replace_rows(cottages, last, {
        "name": pick("name", F.col("t.name")), "type": pick("type", F.col("t.type")),
        "description": pick("description", F.col("t.description")),
        "base_price": pick("price", F.col("t.base_price")), "max_guests": pick("max_guests", F.col("t.max_guests")),
        "amenities": pick("amenities", F.col("t.amenities")),
        "is_active": F.when(F.col("u._status").isNotNull(), F.coalesce(F.col("u._status.v") == "active", F.lit(False)))
        .otherwise(F.col("t.is_active")),
        "updated_at": F.col("u.ts")})
    return ChangeSet(new.select("id", "name", "type", "description", "base_price", "max_guests", "amenities",
                                "is_active", "updated_at"), {"cottages": new})


def update_profiles(users: DataFrame, changes: DataFrame) -> ChangeSet:
    """Profile edits where NULL keeps the old value; names are trimmed and must
    keep at least two characters, else the whole edit is ignored."""
    short = lambda c: F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) < 2)
    rows = (_known(changes_with(changes, "patch", "users"), users)
            .filter(~(short("first_name") | short("last_name")))
            .withColumn("first_name", F.trim("first_name")).withColumn("last_name", F.trim("last_name")))
    fields = ("first_name", "last_name", "phone", "date_of_birth")
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_{f}") for f in fields]
    last = rows.groupBy("target_id").agg(F.max_by("ts", "seq").alias("ts"), *aggs)
    values = {f: F.coalesce(F.col(f"u._{f}"), F.col(f"t.{f}")) for f in fields}
    values["updated_at"] = F.col("u.ts")
    new = _replace_rows(users, last, values)
    return ChangeSet(new.select("id", "first_name", "last_name", "phone", "date_of_birth", "updated_at"),
                     {"users": new})


def set_user_roles(users: DataFrame, changes: DataFrame) -> ChangeSet:
    """Role and active flag set by id or by exact email, last valid change winning."""
    rows = changes_with(changes, "set_role", "users").filter(F.col("role").isin(*ROLES)) \
        .select("change_id", "seq", "ts", "target_id", "email", "role", "is_active")
    by_id = rows.join(users.select(F.col("id").alias("user_id")), F.col("target_id") == F.col("user_id"))
    by_email = rows.filter(F.col("email").isNotNull()).join(
        users.select(F.col("id").alias("user_id"), F.col("email").alias("_email")), F.col("email") == F.col("_email"))
    addressed = (by_id.select("user_id", "change_id", "seq", "ts", "role", "is_active")
                 .unionByName(by_email.select("user_id", "change_id", "seq", "ts", "role", "is_active"))
                 .dropDuplicates(["user_id", "change_id"]))
    last = last_by_seq(addressed.drop("change_id"), "user_id").withColumnRenamed("user_id", "target_id")
    new = _replace_rows(users, last, {"role": F.col("u.role"), "is_active": F.col("u.is_active"),
                                      "updated_at": F.col("u.ts")})
    return ChangeSet(new.select("id", "role", "is_active", "updated_at"), {"users": new})


def update_prices(cottages: DataFrame, packages: DataFrame, safari_types: DataFrame, changes: DataFrame) -> ChangeSet:
    """Bulk repricing of the three catalogue tables; unknown ids and non-positive
    prices are ignored. The three new tables are published together."""
    rows = changes_with(changes, "reprice").filter(F.col("target").isin(*CATALOG_TABLES)
                                                   & F.col("price").isNotNull() & (F.col("price") > 0))
    price_col = {"cottages": "base_price", "packages": "price", "safari_types": "price"}
    stored = {"cottages": cottages, "packages": packages, "safari_types": safari_types}
    outcomes, tables = None, {}
    for kind, table in stored.items():
        last = last_by_seq(_known(rows.filter(F.col("target") == kind), table)
                           .select("target_id", "seq", "price", "ts"), "target_id")
        col = price_col[kind]
        part = (last.join(table.select(F.col("id").alias("target_id"), F.col(col).alias("old_price")), "target_id")
                .select(F.lit(kind).alias("kind"), F.col("target_id").alias("id"), "old_price",
                        F.col("price").alias("new_price"), F.col("ts").alias("updated_at")))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
        tables[kind] = _replace_rows(table, last, {col: F.col("u.price"), "updated_at": F.col("u.ts")})
    return ChangeSet(outcomes, tables)


def deactivate_cottages(cottages: DataFrame, changes: DataFrame) -> ChangeSet:
    """Soft delete by id, even with bookings; the update time is left alone."""
    named = _known(changes_with(changes, "deactivate", "cottages"), cottages).select("target_id").distinct()
    new = _replace_rows(cottages, named, {"is_active": F.lit(False)})
    outcomes = new.join(named.withColumnRenamed("target_id", "id"), "id", "left_semi") \
        .select("id", "is_active", "updated_at")
    return ChangeSet(outcomes, {"cottages": new})


def delete_unreferenced(cottages: DataFrame, packages: DataFrame, safari_types: DataFrame, bookings: DataFrame,
                        safari_bookings: DataFrame, enquiries: DataFrame, changes: DataFrame) -> ChangeSet:
    """Delete catalogue rows on request unless anything refers to them ('in_use')."""
    rows = changes_with(changes, "delete").filter(F.col("target").isin(*CATALOG_TABLES))
    known = (cottages.select(F.lit("cottages").alias("target"), F.col("id").alias("target_id"))
             .unionByName(packages.select(F.lit("packages").alias("target"), F.col("id").alias("target_id")))
             .unionByName(safari_types.select(F.lit("safari_types").alias("target"), F.col("id").alias("target_id")))
             .withColumn("_known", F.lit(True)))
    refs = (bookings.filter(F.col("cottage_id").isNotNull())
            .select(F.lit("cottages").alias("target"), F.col("cottage_id").alias("target_id"))
            .unionByName(bookings.filter(F.col("package_id").isNotNull())
                         .select(F.lit("packages").alias("target"), F.col("package_id").alias("target_id")))
            .unionByName(safari_bookings.select(F.lit("safari_types").alias("target"),
                                                F.col("safari_type_id").alias("target_id")))
            .unionByName(enquiries.select(F.lit("safari_types").alias("target"), F.col("safari_id").alias("target_id")))
            .distinct().withColumn("_ref", F.lit(True)))
    assessed = rows.join(known, ["target", "target_id"], "left").join(refs, ["target", "target_id"], "left")
    reason = first_failure((F.col("_known").isNull(), "not_found"), (F.col("_ref").isNotNull(), "in_use"))
    outcomes = assessed.select("change_id", "target", "target_id", reason.alias("reject_reason"))
    removed = outcomes.filter(F.col("reject_reason").isNull())
    tables = {}
    for kind, table in (("cottages", cottages), ("packages", packages), ("safari_types", safari_types)):
        gone = removed.filter(F.col("target") == kind).select(F.col("target_id").alias("id"))
        tables[kind] = table.join(gone, "id", "left_anti")
    return ChangeSet(outcomes, tables)


def cascade_delete(cottages: DataFrame, bookings: DataFrame, safari_bookings: DataFrame, payments: DataFrame) -> ChangeSet:
    """Remove inactive cottages with their bookings and those bookings' safari
    lines and payments; report rows removed and left per table."""
    dead_cottages = (cottages.filter(F.col("is_active") == F.lit(False))
                     .select(F.col("id").alias("cottage_id"), F.lit(True).alias("_gone")))
    flagged = {"cottages": cottages.withColumn("_gone", F.col("is_active") == F.lit(False))}
    flagged["bookings"] = bookings.join(dead_cottages, "cottage_id", "left").select(*bookings.columns, "_gone")
    dead_bookings = (flagged["bookings"].filter(F.col("_gone") == F.lit(True))
                     .select(F.col("id").alias("booking_id"), F.lit(True).alias("_gone")))
    for name, table in (("safari_bookings", safari_bookings), ("payments", payments)):
        flagged[name] = table.join(dead_bookings, "booking_id", "left").select(*table.columns, "_gone")
    gone = F.coalesce(F.col("_gone"), F.lit(False))
    survivors = {n: df.filter(~gone).drop("_gone") for n, df in flagged.items()}
    parts = [df.agg(F.count_if(gone).cast("bigint").alias("rows_removed"),
                    F.count_if(~gone).cast("bigint").alias("rows_left"))
             .select(F.lit(n).alias("table_name"), "rows_removed", "rows_left") for n, df in flagged.items()]
    outcomes = parts[0]
    for p in parts[1:]:
        outcomes = outcomes.unionByName(p)
    return ChangeSet(outcomes, survivors)


# -- sign-ups ---------------------------------------------------------------

def register_users(users: DataFrame, changes: DataFrame) -> ChangeSet:
    """Bulk sign-up: validate, lower-case emails, trim names; refuse addresses
    already stored or taken by an earlier accepted sign-up."""
    rows = changes_with(changes, "register", "users").withColumn("_email", F.lower("email")) \
        .withColumn("_first", F.trim("first_name")).withColumn("_last", F.trim("last_name"))
    early = first_failure(
        (F.col("email").isNull() | F.col("password_hash").isNull() | F.col("first_name").isNull()
         | F.col("last_name").isNull(), "missing_field"),
        (~F.col("email").rlike(EMAIL_SHAPE) | (F.length("_first") < 2) | (F.length("_last") < 2)
         | (F.col("phone").isNotNull() & ~F.col("phone").rlike(PHONE_SHAPE)), "invalid_value"))
    rows = rows.withColumn("_early", early)
    stored = users.select(F.col("email").alias("_email")).filter(F.col("_email").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    rows = rows.join(stored.hint("merge"), "_email", "left")
    contenders = rows.filter(F.col("_early").isNull() & F.col("_taken").isNull())
    first = contenders.groupBy("_email").agg(F.min("seq").alias("_first_seq"))
    rows = rows.join(first, "_email", "left")
    reason = F.coalesce(F.col("_early"), F.when(F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first_seq")),
                                                 F.lit("duplicate")))
    rows = rows.withColumn("reject_reason", reason)
    outcomes = rows.select("change_id", F.col("target_id").alias("new_id"), F.col("_email").alias("email"),
                           F.col("_first").alias("first_name"), F.col("_last").alias("last_name"), "reject_reason")
    accepted = rows.filter(F.col("reject_reason").isNull())
    new_users = accepted.select(
        F.col("target_id").alias("id"), F.col("_email").alias("email"),
        F.concat_ws(" ", "_first", "_last").alias("name"), F.col("_first").alias("first_name"),
        F.col("_last").alias("last_name"), "phone", "password_hash", F.lit("customer").alias("role"),
        F.lit(True).alias("is_active"), "date_of_birth", F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))
    return ChangeSet(outcomes, {"users": users.unionByName(new_users)})


def insert_missing(table: DataFrame, rows: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Idempotent load: ``table`` plus the rows whose natural ``key`` is absent
    from it; among new rows sharing a key the first by ``order`` (or any) wins.
    Loading the same rows again adds nothing."""
    fresh = rows.join(table.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    if order is not None:
        first = fresh.groupBy(key).agg(F.min(order).alias("_first"))
        fresh = fresh.join(first, key).filter(F.col(order) == F.col("_first")).drop("_first")
    fresh = fresh.dropDuplicates([key])
    return table.unionByName(fresh.select(*table.columns))


# Parent -> (child table, child column) pairs removed along with a deleted row.
CASCADES = {
    "users": (("bookings", "user_id"),),
    "cottages": (("bookings", "cottage_id"),),
    "packages": (("bookings", "package_id"),),
    "bookings": (("safari_bookings", "booking_id"), ("payments", "booking_id")),
}


def cascade_delete_rows(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Remove rows ``ids.id`` of ``table`` and, transitively, every row that
    refers to a removed row; returns the surviving tables."""
    survivors = dict(tables)
    pending = [(table, ids.select("id").distinct())]
    while pending:
        name, gone = pending.pop()
        survivors[name] = survivors[name].join(gone, "id", "left_anti")
        for child, column in CASCADES.get(name, ()):
            if child in survivors:
                child_gone = tables[child].join(gone.withColumnRenamed("id", column), column, "left_semi").select("id")
                pending.append((child, child_gone))
    return survivors
