"""Booking, payment and account listings: detail joins, newest-first pages and counts.

Pages are 1-based and ordered newest first with the id as tie-break, so a
page is deterministic. ``top_rows`` plans them as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import as_date, ts_lit
from stayflow.functions.guests import contact_columns, raw_member
from stayflow.functions.text import contains_pattern
from stayflow.operators.common import rank_within, top_rows

def newest_first():
    return [F.col("created_at").desc(), F.col("id").asc()]


def _cottage_cols(cottages: DataFrame) -> DataFrame:
    return cottages.select(F.col("id").alias("cottage_id"), F.col("name").alias("cottage_name"),
                           F.col("type").alias("cottage_type"))


def _package_cols(packages: DataFrame, with_description: bool = False) -> DataFrame:
    cols = [F.col("id").alias("package_id"), F.col("name").alias("package_name")]
    if with_description:
        cols.append(F.col("description").alias("package_description"))
    return packages.select(*cols)


def guest_contacts(bookings: DataFrame) -> DataFrame:
    """Contact name, email and phone taken from each booking's guest JSON."""
    return bookings.select("id", *contact_columns("guest_details"), F.col("created_at").alias("booking_date"))


def booking_details(bookings: DataFrame, cottages: DataFrame, packages: DataFrame) -> DataFrame:
    """Bookings with their cottage (required) and package (optional)."""
    return (bookings.select("id", "booking_reference", "cottage_id", "package_id")
            .join(_cottage_cols(cottages), "cottage_id")
            .join(_package_cols(packages, True), "package_id", "left")
            .select("id", "booking_reference", "cottage_name", "cottage_type", "package_name", "package_description"))


def booking_documents(bookings: DataFrame, cottages: DataFrame, packages: DataFrame, safari_bookings: DataFrame,
                      safari_types: DataFrame) -> DataFrame:
    """Each booking of a known cottage as one row with its package and a list of its safari lines."""
    line = F.struct("id", "safari_name", "price", "duration", "participants", "date", "time_slot")
    lines = (booking_safaris(safari_bookings, safari_types).groupBy(F.col("booking_id").alias("id"))
             .agg(F.sort_array(F.collect_list(line)).alias("safaris")))
    own = ["id", "booking_reference", "check_in_date", "check_out_date", "status", "total_amount"]
    return (bookings.select(*own, "cottage_id", "package_id").join(_cottage_cols(cottages), "cottage_id")
            .join(_package_cols(packages, True), "package_id", "left").join(lines, "id", "left")
            .select(*own, "cottage_name", "cottage_type", "package_name", "package_description",
                    F.coalesce("safaris", F.array().cast(lines.schema["safaris"].dataType)).alias("safaris")))


def guest_history(bookings: DataFrame, users: DataFrame) -> DataFrame:
    """Bookings, stays, nights and money per guest email, whether or not the guest has an account.

    The email given with the booking counts before that of the account. Surrounding spaces and case don't matter.
    """
    tidy = lambda c: F.lower(F.trim(c))
    given = tidy(raw_member("guest_details", "email"))
    rows = bookings.select("user_id", "status", "check_in_date", "check_out_date", "total_amount",
                           F.when(given != "", given).alias("email"))
    accounts = users.select(F.col("id").alias("user_id"), tidy(F.col("email")).alias("email"))
    # Only bookings without an email of their own are joined, so missing user ids never meet in one task.
    rows = rows.filter("email is not null").unionByName(rows.filter("email is null").drop("email").join(accounts, "user_id"))
    stay = F.col("status").isin("confirmed", "completed")
    nights = F.greatest(F.datediff("check_out_date", "check_in_date"), F.lit(0))
    guests = rows.filter("email != ''").groupBy("email").agg(
        F.count("*").alias("bookings"), F.count_if(stay).alias("stays"),
        F.coalesce(F.sum(F.when(stay, nights)), F.lit(0)).alias("nights"),
        F.coalesce(F.sum(F.when(stay, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias("spent"),
        F.min(F.when(stay, F.col("check_in_date"))).alias("first_check_in"),
        F.max(F.when(stay, F.col("check_in_date"))).alias("last_check_in"))
    known = accounts.select("email", F.lit(True).alias("has_account")).distinct()
    return guests.join(known, "email", "left").withColumn("has_account", F.coalesce("has_account", F.lit(False)))


def booking_safaris(safari_bookings: DataFrame, safari_types: DataFrame) -> DataFrame:
    """Safari lines with the safari's name, current price and duration."""
    st = safari_types.select(F.col("id").alias("safari_type_id"), F.col("name").alias("safari_name"),
                             "price", "duration")
    return (safari_bookings.join(st, "safari_type_id")
            .select("id", "booking_id", "safari_type_id", "participants", "date", "time_slot",
                    "safari_name", "price", "duration"))


def booking_payments(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments of existing bookings, ranked newest first within each booking."""
    b = bookings.select(F.col("id").alias("booking_id"), "booking_reference",
                        F.col("total_amount").alias("booking_amount"))
    out = (payments.select("id", "booking_id", "amount", "payment_method", "status", "created_at")
           .join(b, "booking_id"))
    return rank_within(out.select("id", "booking_id", "amount", "payment_method", "status", "created_at",
                                  "booking_reference", "booking_amount"), newest_first(), key="booking_id")


def recent_user_bookings(bookings: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest bookings of registered users with the account's name and email."""
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"),
                     F.col("email").alias("customer_email"))
    rows = bookings.select("id", "booking_reference", "created_at", "user_id").join(u, "user_id")
    return top_rows(rows, newest_first(), n).select("id", "booking_reference", "created_at", "customer_name",
                                                  "customer_email", "position")


def recent_bookings(bookings: DataFrame, cottages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest bookings with cottage and guest contact."""
    rows = (bookings.select("id", "booking_reference", "created_at", "cottage_id", "guest_details")
            .join(_cottage_cols(cottages), "cottage_id"))
    page = top_rows(rows, newest_first(), n)
    return page.select("id", "booking_reference", F.col("created_at").alias("booking_date"), "cottage_name",
                       "cottage_type", *contact_columns("guest_details"), "position")


def _booking_filter(bookings: DataFrame, status=None, payment_status=None, date_from=None, date_to=None):
    if status is not None:
        bookings = bookings.filter(F.col("status") == F.lit(status))
    if payment_status is not None:
        bookings = bookings.filter(F.col("payment_status") == F.lit(payment_status))
    if date_from is not None:
        bookings = bookings.filter(F.col("check_in_date") >= F.lit(as_date(date_from)))
    if date_to is not None:
        bookings = bookings.filter(F.col("check_in_date") <= F.lit(as_date(date_to)))
    return bookings


def search_bookings(bookings: DataFrame, cottages: DataFrame, packages: DataFrame, *, status=None,
                    payment_status=None, date_from=None, date_to=None, cottage_type=None,
                    page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the admin booking search (cottage required, package optional)."""
    rows = _booking_filter(bookings, status, payment_status, date_from, date_to) \
        .select("id", "booking_reference", "created_at", "cottage_id", "package_id", "guest_details") \
        .join(_cottage_cols(cottages), "cottage_id")
    if cottage_type is not None:
        rows = rows.filter(F.col("cottage_type") == F.lit(cottage_type))
    rows = rows.join(_package_cols(packages), "package_id", "left")
    out = top_rows(rows, newest_first(), limit, (page - 1) * limit)
    return out.select("id", "booking_reference", "created_at", "cottage_name", "cottage_type", "package_name",
                      *contact_columns("guest_details"), "position")


def search_user_bookings(bookings: DataFrame, users: DataFrame, cottages: DataFrame, packages: DataFrame, *,
                         status=None, date_from=None, date_to=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the admin bookings list for registered users."""
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("customer_name"),
                     F.col("email").alias("customer_email"), F.col("phone").alias("customer_phone"))
    rows = (_booking_filter(bookings, status, None, date_from, date_to)
            .select("id", "booking_reference", "created_at", "user_id", "cottage_id", "package_id")
            .join(u, "user_id")
            .join(_cottage_cols(cottages).drop("cottage_type"), "cottage_id", "left")
            .join(_package_cols(packages), "package_id", "left"))
    out = top_rows(rows, newest_first(), limit, (page - 1) * limit)
    return out.select("id", "booking_reference", "created_at", "customer_name", "customer_email", "customer_phone",
                      "cottage_name", "package_name", "position")


def search_payments(payments: DataFrame, bookings: DataFrame, cottages: DataFrame, *, status=None,
                    payment_method=None, date_from=None, date_to=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the admin payment search; the end day is included whole."""
    rows = payments.select("id", "booking_id", "amount", "created_at", "status", "payment_method")
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    if payment_method is not None:
        rows = rows.filter(F.col("payment_method") == F.lit(payment_method))
    if date_from is not None:
        rows = rows.filter(F.col("created_at") >= ts_lit(as_date(date_from)))
    if date_to is not None:
        import datetime as dt
        rows = rows.filter(F.col("created_at") < ts_lit(as_date(date_to) + dt.timedelta(days=1)))
    b = bookings.select(F.col("id").alias("booking_id"), "booking_reference", "check_in_date", "check_out_date",
                        "cottage_id")
    rows = rows.join(b, "booking_id").join(_cottage_cols(cottages), "cottage_id")
    out = top_rows(rows, newest_first(), limit, (page - 1) * limit)
    return out.select("id", "booking_id", "amount", "created_at", "booking_reference", "check_in_date",
                      "check_out_date", "cottage_name", "cottage_type", "position")


def search_users(users: DataFrame, *, role=None, search=None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the admin user search by role and case-insensitive text."""
    rows = users
    if role is not None:
        rows = rows.filter(F.col("role") == F.lit(role))
    if search:
        pattern = contains_pattern(search)
        rows = rows.filter(F.coalesce(F.col("name").ilike(pattern), F.lit(False))
                           | F.coalesce(F.col("email").ilike(pattern), F.lit(False)))
    out = top_rows(rows.select("id", "name", "email", "phone", "role", "is_active", "created_at", "last_login"),
                   newest_first(), limit, (page - 1) * limit)
    return out


def page_totals(bookings: DataFrame, cottages: DataFrame, *, status=None, payment_status=None, date_from=None,
                date_to=None, page: int = 1, limit: int = 20) -> DataFrame:
    """Row count and page count of the booking search for one filter."""
    rows = _booking_filter(bookings, status, payment_status, date_from, date_to).select("cottage_id") \
        .join(cottages.select(F.col("id").alias("cottage_id")), "cottage_id", "left_semi")
    total = F.count(F.lit(1))
    return rows.agg(total.alias("total")).select(
        "total", F.lit(page).cast("int").alias("page"), F.lit(limit).cast("int").alias("limit"),
        F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("total_pages"))


def booking_details_for(bookings: DataFrame, cottages: DataFrame, packages: DataFrame, requests: DataFrame,
                        key: str = "booking_reference") -> DataFrame:
    """Details of the bookings named by ``requests[key]`` (reference or id),
    with the guest contact parsed; unknown keys give no row."""
    wanted = requests.select(key, *(["request_id"] if "request_id" in requests.columns else [])).distinct()
    picked = bookings.join(wanted, key)
    details = booking_details(picked, cottages, packages)
    contacts = picked.select("id", *contact_columns("guest_details"))
    extra = ["request_id"] if "request_id" in wanted.columns else []
    return details.join(contacts, "id").join(picked.select("id", *extra), "id")


def user_profiles_for(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Public profile columns of the requested user ids (never the password hash)."""
    from stayflow.operators.catalog import user_profiles
    return user_profiles(users.join(ids.select("id").distinct(), "id", "left_semi"))
