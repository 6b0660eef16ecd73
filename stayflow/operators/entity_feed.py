"""The whole catalogue and account change feed applied in sequence order.

Ops: insert, replace, patch, reprice, deactivate and delete on cottages
(packages and safaris: no patch or deactivate); register, patch and set_role
on users. A change on an existing row applies only while the row exists: from
its stored state or accepted insert until its first accepted delete. Given
that, each field's final value is the value of the last valid change that
sets it (``max_by`` over ``seq``), which equals applying the changes one by
one. Deletes are refused while stored bookings, safari lines or enquiries
refer to the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.predicates import ROLES, first_failure, missing_number, missing_text
from stayflow.operators.changes import ChangeSet
from stayflow.operators.common import distinct_by
from stayflow.session import materialize
from stayflow.operators.entities import DEFAULT_COTTAGE_GUESTS, DEFAULT_COTTAGE_PRICE, cottage_slug, register_users

TABLES = ("cottages", "packages", "safari_types", "users")


def _empty():
    return F.array().cast("array<string>")


def _names(field: str) -> Column:
    return F.coalesce(F.array_contains("set_fields", field), F.lit(False))


def _active_status() -> Column:
    return F.coalesce(F.col("status") == "active", F.lit(False))


def _insert_reason(target: str) -> Column:
    if target == "cottages":
        return F.when(missing_text("name"), F.lit("missing_field"))
    if target == "packages":
        return F.when(missing_text("name") | missing_text("type") | missing_number("price_multiplier"),
                      F.lit("missing_field"))
    return F.when(missing_text("name") | missing_number("price") | missing_text("duration")
                  | missing_number("max_guests"), F.lit("missing_field"))


def _update_reason(target: str) -> Column:
    """Rules of replace, patch and reprice changes that do not depend on the row's state."""
    op = F.col("op")
    if target == "cottages":
        replace_missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("name", "type", "price", "max_guests")])
    else:  # the same form as for a new row
        replace_missing = _insert_reason(target).isNotNull()
    patch_nulls = reduce(lambda a, b: a | b, [_names(c) & F.col(c).isNull() for c in ("name", "type", "price",
                                                                                       "max_guests")])
    return first_failure(
        ((op == "replace") & replace_missing, "missing_field"),
        ((op == "patch") & F.lit(target == "cottages") & patch_nulls, "missing_field"),
        ((op == "reprice") & (F.col("price").isNull() | (F.col("price") <= 0)), "invalid_value"))


# Field setters per table: field -> [(ops, value)], value evaluated on the change row.
def _setters(target: str) -> dict[str, list[tuple[tuple[str, ...] | Column, Column]]]:
    price_default = F.when(missing_number("price"), F.lit(DEFAULT_COTTAGE_PRICE)).otherwise(F.col("price"))
    guests_default = F.when(missing_number("max_guests"), F.lit(DEFAULT_COTTAGE_GUESTS)).otherwise(F.col("max_guests"))
    op = F.col("op")
    if target == "cottages":
        return {
            "name": [(("insert", "replace"), F.col("name")), (op.eqNullSafe("patch") & _names("name"), F.col("name"))],
            "type": [(("insert",), cottage_slug()), (("replace",), F.col("type")),
                     ((op == "patch") & _names("type"), F.col("type"))],
            "description": [(("insert", "replace"), F.col("description")),
                            ((op == "patch") & _names("description"), F.col("description"))],
            "base_price": [(("insert",), price_default), (("replace", "reprice"), F.col("price")),
                           ((op == "patch") & _names("price"), F.col("price"))],
            "max_guests": [(("insert",), guests_default), (("replace",), F.col("max_guests")),
                           ((op == "patch") & _names("max_guests"), F.col("max_guests"))],
            "amenities": [(("insert", "replace"), F.coalesce("amenities", _empty())),
                          ((op == "patch") & _names("amenities"), F.col("amenities"))],
            "images": [(("insert",), _empty())],
            "is_active": [(("insert",), F.lit(True)), (("replace",), _active_status()),
                          ((op == "patch") & _names("status"), _active_status()), (("deactivate",), F.lit(False))],
            "created_at": [(("insert",), F.col("ts"))],
            "updated_at": [(("insert", "replace", "patch", "reprice"), F.col("ts"))],
        }
    if target == "packages":
        both = ("insert", "replace")
        return {
            "name": [(both, F.col("name"))], "type": [(both, F.col("type"))],
            "description": [(both, F.col("description"))], "price_multiplier": [(both, F.col("price_multiplier"))],
            "includes_safari": [(("insert",), F.coalesce("includes_safari", F.lit(False))),
                                (("replace",), F.col("includes_safari"))],
            "max_safaris": [(("insert",), F.coalesce("max_safaris", F.lit(0))), (("replace",), F.col("max_safaris"))],
            "is_active": [(("insert",), F.lit(True)), (("replace",), _active_status())],
            "price": [(("insert", "replace", "reprice"), F.col("price"))],
            "duration": [(both, F.col("duration"))],
            "created_at": [(("insert",), F.col("ts"))],
            "updated_at": [(("insert", "replace", "reprice"), F.col("ts"))],
        }
    if target == "safari_types":
        both = ("insert", "replace")
        return {
            "name": [(both, F.col("name"))], "description": [(both, F.col("description"))],
            "price": [(("insert", "replace", "reprice"), F.col("price"))], "duration": [(both, F.col("duration"))],
            "max_guests": [(both, F.col("max_guests"))],
            "includes": [(both, _empty())], "highlights": [(both, _empty())],
            "time_slots": [(both, F.coalesce("time_slots", _empty()))],
            "is_active": [(("insert",), F.lit(True)), (("replace",), _active_status())],
            "created_at": [(("insert",), F.col("ts"))],
            "updated_at": [(("insert", "replace", "reprice"), F.col("ts"))],
        }
    trimmed = lambda c: F.trim(F.col(c))
    profile = op == "patch"
    return {
        "email": [(("register",), F.lower("email"))],
        "name": [(("register",), F.concat_ws(" ", trimmed("first_name"), trimmed("last_name")))],
        "first_name": [(("register",), trimmed("first_name")), (profile & F.col("first_name").isNotNull(),
                                                               trimmed("first_name"))],
        "last_name": [(("register",), trimmed("last_name")), (profile & F.col("last_name").isNotNull(),
                                                             trimmed("last_name"))],
        "phone": [(("register",), F.col("phone")), (profile & F.col("phone").isNotNull(), F.col("phone"))],
        "password_hash": [(("register",), F.col("password_hash"))],
        "role": [(("register",), F.lit("customer")), (("set_role",), F.col("role"))],
        "is_active": [(("register",), F.lit(True)), (("set_role",), F.col("is_active"))],
        "date_of_birth": [(("register",), F.col("date_of_birth")),
                          (profile & F.col("date_of_birth").isNotNull(), F.col("date_of_birth"))],
        "created_at": [(("register",), F.col("ts"))],
        "updated_at": [(("register", "patch", "set_role"), F.col("ts"))],
    }


def setter_value(target: str, field: str) -> Column:
    """What a change sets ``field`` to, as a struct of one value ``v``; NULL if it leaves it alone."""
    return _setter_value(_setters(target)[field])


def _setter_value(rules) -> Column:
    out = None
    for cond, value in rules:
        cond = F.col("op").isin(*cond) if isinstance(cond, tuple) else cond
        wrapped = F.struct(value.alias("v"))
        out = F.when(cond, wrapped) if out is None else out.when(cond, wrapped)
    return out


def stored_references(bookings: DataFrame, safari_bookings: DataFrame, enquiries: DataFrame) -> DataFrame:
    """``target``, ``target_id`` of every row that stored rows refer to, with ``since`` before all changes."""
    return (bookings.filter(F.col("cottage_id").isNotNull())
            .select(F.lit("cottages").alias("target"), F.col("cottage_id").alias("target_id"))
            .unionByName(bookings.filter(F.col("package_id").isNotNull())
                         .select(F.lit("packages").alias("target"), F.col("package_id").alias("target_id")))
            .unionByName(safari_bookings.select(F.lit("safari_types").alias("target"),
                                                F.col("safari_type_id").alias("target_id")))
            .unionByName(enquiries.select(F.lit("safari_types").alias("target"), F.col("safari_id").alias("target_id")))
            .distinct().withColumn("since", F.lit(-1).cast("bigint")))


def feed_rows(tables: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Each distinct change with whether its row is stored and, for sign-ups, their outcome."""
    rows = distinct_by(changes, "change_id").filter(F.col("target").isin(*TABLES))
    stored_ids = reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("target"), F.col("id").alias("target_id"), F.lit(True).alias("_stored"))
        for t in TABLES])
    rows = rows.join(stored_ids.hint("merge"), ["target", "target_id"], "left")  # holds all users
    signups = register_users(tables["users"], changes).outcomes.select("change_id", F.col("reject_reason").alias("_reg"))
    # The feed is far smaller than the tables; materialising it here keeps the
    # later per-table plans short.
    return materialize(rows.join(signups, "change_id", "left"), "entity-feed")


def _role_rule() -> Column:
    return F.when((F.col("op") == "set_role") & ~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)),
                  F.lit("invalid_value"))


def assess_changes(rows: DataFrame, references: DataFrame) -> DataFrame:
    """``rows`` (see :func:`feed_rows`) with ``reject_reason`` and the ``seq`` of the
    accepted insert (``_ins``) and delete (``_del``) of the row each change names.

    A row can't be deleted after the ``since`` of a reference to it."""
    # Inserts and registrations: their own rules, a new id, and the first one per id wins.
    catalogue_insert = (F.col("op") == "insert") & (F.col("target") != "users")
    insert_rule = F.coalesce(*[F.when(F.col("target") == t, _insert_reason(t)) for t in
                               ("cottages", "packages", "safari_types")])
    creates = catalogue_insert | ((F.col("op") == "register") & (F.col("target") == "users"))
    create_reason = F.coalesce(F.when(catalogue_insert, insert_rule), F.when(F.col("op") == "register", F.col("_reg")),
                               F.when(F.col("_stored").isNotNull(), F.lit("duplicate")))
    rows = rows.withColumn("_create_reason", F.when(creates, create_reason))
    first_insert = (rows.filter(creates & F.col("_create_reason").isNull()).groupBy("target", "target_id")
                    .agg(F.min("seq").alias("_ins")))
    rows = rows.join(first_insert, ["target", "target_id"], "left")
    exists_at = F.col("_stored").isNotNull() | F.coalesce(F.col("_ins") < F.col("seq"), F.lit(False))

    # Deletes: the row exists, nothing refers to it; the first accepted one removes it.
    first_reference = references.groupBy("target", "target_id").agg(F.min("since").alias("_ref"))
    rows = rows.join(first_reference, ["target", "target_id"], "left")
    is_delete = (F.col("op") == "delete") & (F.col("target") != "users")
    delete_reason = first_failure((~exists_at, "not_found"), (F.col("_ref") < F.col("seq"), "in_use"))
    first_delete = (rows.filter(is_delete & delete_reason.isNull()).groupBy("target", "target_id")
                    .agg(F.min("seq").alias("_del")))
    rows = rows.join(first_delete, ["target", "target_id"], "left")
    alive = exists_at & (F.col("_del").isNull() | (F.col("seq") <= F.col("_del")))

    # Everything else applies to a live row and passes its own rules.
    update_rule = F.coalesce(*[F.when(F.col("target") == t, _update_reason(t)) for t in
                               ("cottages", "packages", "safari_types")])
    short = lambda c: F.col(c).isNotNull() & (F.length(F.trim(F.col(c))) < 2)
    profile_rule = F.when((F.col("op") == "patch") & (F.col("target") == "users")
                          & (short("first_name") | short("last_name")), F.lit("invalid_value"))
    other_reason = F.coalesce(update_rule, profile_rule, _role_rule(),
                              F.when(~alive | (F.col("seq") == F.col("_del")), F.lit("not_found")))
    reason = (F.when(creates, F.coalesce(F.col("_create_reason"),
                                         F.when(F.col("seq") != F.col("_ins"), F.lit("duplicate"))))
              .when(is_delete, F.when(F.col("seq") == F.col("_del"), F.lit(None).cast("string"))
                    .when(F.col("seq") > F.col("_del"), F.lit("not_found"))
                    .otherwise(delete_reason))
              .otherwise(other_reason))
    return materialize(rows.withColumn("reject_reason", reason), "entity-feed-assessed")


def apply_entity_changes(tables: dict[str, DataFrame], bookings: DataFrame, safari_bookings: DataFrame,
                         enquiries: DataFrame, changes: DataFrame) -> ChangeSet:
    """Outcome per change and the new cottages, packages, safari_types and users."""
    return changed_tables(tables, assess_changes(feed_rows(tables, changes),
                                                 stored_references(bookings, safari_bookings, enquiries)))


def changed_tables(tables: dict[str, DataFrame], assessed: DataFrame) -> ChangeSet:
    """Outcome per assessed change and the tables after all accepted ones."""
    first_insert = assessed.select("target", "target_id", "_ins").filter(F.col("_ins").isNotNull()).distinct()
    first_delete = assessed.select("target", "target_id", "_del").filter(F.col("_del").isNotNull()).distinct()
    # A set_role change also addresses the users holding its email (stored or registered before it).
    by_email = assessed.filter((F.col("op") == "set_role") & F.col("email").isNotNull() & _role_rule().isNull())
    holders = (tables["users"].select(F.col("id").alias("_uid"), F.col("email").alias("_em"),
                                      F.lit(None).cast("bigint").alias("_since"))
               .unionByName(assessed.filter((F.col("op") == "register") & F.col("reject_reason").isNull())
                            .select(F.col("target_id").alias("_uid"), F.lower("email").alias("_em"),
                                    F.col("seq").alias("_since"))))
    email_hits = (by_email.join(holders, by_email.email == holders._em)
                  .filter(F.col("_since").isNull() | (F.col("_since") < F.col("seq")))
                  .withColumn("target_id", F.col("_uid")).withColumn("reject_reason", F.lit(None).cast("string"))
                  .select(*assessed.columns))
    applied = assessed.filter(F.col("reject_reason").isNull()).unionByName(email_hits) \
        .dropDuplicates(["change_id", "target", "target_id"])
    outcomes = assessed.select("change_id", "target", "op", "target_id", "reject_reason")

    new_tables = {}
    for target in TABLES:
        stored = tables[target]
        schema = stored.schema
        types = {f.name: f.dataType for f in schema.fields}
        setters = _setters(target)
        mine = applied.filter(F.col("target") == target)
        values = {f: _setter_value(r) for f, r in setters.items()}
        aggs = [F.max_by(v, F.when(v.isNotNull(), F.col("seq"))).alias(f"_{f}") for f, v in values.items()]
        latest = mine.groupBy("target_id").agg(*aggs)
        created = (first_insert.filter(F.col("target") == target).select(F.col("target_id").alias("id"))
                   .join(stored.select("id"), "id", "left_anti"))
        skeleton = created.select("id", *[F.lit(None).cast(types[c]).alias(c) for c in types if c != "id"])
        base = stored.unionByName(skeleton)
        gone = first_delete.filter(F.col("target") == target).select(F.col("target_id").alias("id"))
        base = base.join(gone, "id", "left_anti")
        merged = base.join(latest, base.id == latest.target_id, "left")
        new_tables[target] = merged.select(*[
            F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.v")).otherwise(F.col(c)).cast(types[c])
            .alias(c) if c in setters else F.col(c) for c in types])
    return ChangeSet(outcomes, new_tables)
