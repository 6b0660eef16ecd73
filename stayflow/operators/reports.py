"""Dashboard and report aggregates over bookings, payments and safaris.

Every aggregate is a partial + final hash aggregate; per-entity counts are
aggregated before they meet the (smaller) dimension table, so the join moves
at most one row per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import days_back_midnight, months_back_midnight, ts_lit, as_date
from stayflow.operators.common import active, position, rank_within

MONEY_SUM = "decimal(22,2)"


def _count_if(cond):
    return F.count_if(cond).cast("bigint")


def _sum_if(cond, value):
    return F.sum(F.when(cond, F.col(value)))


def dashboard_overview(bookings: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Bookings created since midnight ``days`` before ``as_of`` (no upper bound):
    counts by exact status and confirmed revenue (0 when none)."""
    cutoff = ts_lit(days_back_midnight(as_of, days))
    status = F.col("status")
    return (bookings.filter(F.col("created_at") >= cutoff)
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 _count_if(status == "confirmed").alias("confirmed_bookings"),
                 _count_if(status == "pending").alias("pending_bookings"),
                 _count_if(status == "cancelled").alias("cancelled_bookings"),
                 F.coalesce(_sum_if(status == "confirmed", "total_amount"), F.lit(0))
                 .cast(MONEY_SUM).alias("total_revenue")))


def cottage_activity(cottages: DataFrame, bookings: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per cottage, bookings created since the cut-off and how many are confirmed.

    The recent-bookings filter applies after pairing cottages with bookings:
    never-booked cottages show 0 and 0, but a cottage whose bookings are all
    older than the cut-off is absent.
    """
    cutoff = ts_lit(days_back_midnight(as_of, days))
    recent = F.col("created_at") >= cutoff
    per_cottage = (bookings.filter(F.col("cottage_id").isNotNull())
                   .groupBy("cottage_id")
                   .agg(_count_if(recent).alias("total_bookings"),
                        _count_if(recent & (F.col("status") == "confirmed")).alias("confirmed_bookings")))
    joined = cottages.select(F.col("id").alias("cottage_id"), F.col("name").alias("cottage_name")) \
        .join(per_cottage, "cottage_id", "left")
    return (joined.filter(F.col("total_bookings").isNull() | (F.col("total_bookings") > 0))
            .select("cottage_id", "cottage_name",
                    F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
                    F.coalesce("confirmed_bookings", F.lit(0)).cast("bigint").alias("confirmed_bookings")))


def monthly_revenue(bookings: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Confirmed revenue and count per creation month since ``months`` before ``as_of``."""
    cutoff = ts_lit(months_back_midnight(as_of, months))
    return (bookings.filter((F.col("status") == "confirmed") & (F.col("created_at") >= cutoff))
            .groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
            .agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("bookings")))


PERIOD_UNITS = {"daily": None, "weekly": "week", "monthly": "month", "yearly": "year"}


def revenue_report(bookings: DataFrame, period: str = "monthly", start_date=None, end_date=None) -> DataFrame:
    """Confirmed booking count, revenue and mean value per creation period.

    Weeks start on Monday. The range applies only when both ends are given, and
    runs from ``start_date`` 00:00 to ``end_date`` 00:00 inclusive.
    """
    if period not in PERIOD_UNITS:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIOD_UNITS)}")
    rows = bookings.filter(F.col("status") == "confirmed")
    if start_date is not None and end_date is not None:
        rows = rows.filter(F.col("created_at").between(ts_lit(as_date(start_date)), ts_lit(as_date(end_date))))
    day = F.to_date("created_at")
    unit = PERIOD_UNITS[period]
    key = day if unit is None else F.trunc(day, unit)
    return (rows.groupBy(key.alias("period"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
            .withColumn("avg_booking_value", F.col("revenue").cast("double") / F.col("total_bookings")))


def occupancy_report(cottages: DataFrame, bookings: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per cottage, the percentage of bookings in the window that are confirmed.

    Only bookings with check-in on or after ``start_date`` and check-out on or
    before ``end_date`` count; cottages without such bookings are absent.
    """
    rows = bookings.filter(F.col("cottage_id").isNotNull())
    if start_date is not None:
        rows = rows.filter(F.col("check_in_date") >= F.lit(as_date(start_date)))
    if end_date is not None:
        rows = rows.filter(F.col("check_out_date") <= F.lit(as_date(end_date)))
    per_cottage = rows.groupBy("cottage_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        _count_if(F.col("status") == "confirmed").alias("confirmed_bookings"))
    rate = F.round((F.col("confirmed_bookings") * 100).cast("decimal(20,0)")
                   / F.greatest(F.col("total_bookings"), F.lit(1)).cast("decimal(20,0)"), 2)
    return (per_cottage.join(cottages.select(F.col("id").alias("cottage_id"), F.col("name").alias("cottage_name")),
                             "cottage_id")
            .select("cottage_id", "cottage_name", "total_bookings", "confirmed_bookings",
                    rate.cast("decimal(5,2)").alias("occupancy_rate")))


def cottage_booking_counts(cottages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every cottage with its all-time and confirmed booking counts (0 when none)."""
    per_cottage = (bookings.filter(F.col("cottage_id").isNotNull()).groupBy(F.col("cottage_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("total_bookings"),
                        _count_if(F.col("status") == "confirmed").alias("confirmed_bookings")))
    return (cottages.select("id", "name").join(per_cottage, "id", "left")
            .select("id", "name",
                    F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
                    F.coalesce("confirmed_bookings", F.lit(0)).cast("bigint").alias("confirmed_bookings")))


def _package_totals(bookings: DataFrame) -> DataFrame:
    confirmed = F.col("status") == "confirmed"
    return (bookings.filter(F.col("package_id").isNotNull()).groupBy(F.col("package_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 _count_if(confirmed).alias("confirmed_bookings"),
                 _sum_if(confirmed, "total_amount").alias("confirmed_sum")))


def package_summary(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every package with total and confirmed counts and the mean value of its
    confirmed bookings only (NULL when it has none)."""
    totals = _package_totals(bookings)
    return (packages.select("id", "name", "price_multiplier").join(totals, "id", "left")
            .select("id", "name", "price_multiplier",
                    F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
                    F.coalesce("confirmed_bookings", F.lit(0)).cast("bigint").alias("confirmed_bookings"),
                    F.when(F.col("confirmed_bookings") > 0,
                           F.col("confirmed_sum").cast("double") / F.col("confirmed_bookings"))
                    .alias("avg_booking_value")))


def package_popularity(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Active packages ranked by confirmed bookings, with confirmed revenue and
    a mean that counts unconfirmed bookings as zero."""
    totals = _package_totals(bookings)
    total = F.coalesce("total_bookings", F.lit(0)).cast("bigint")
    confirmed = F.coalesce("confirmed_bookings", F.lit(0)).cast("bigint")
    out = (active(packages).select("id", "name", "type").join(totals, "id", "left")
           .select("id", "name", "type", total.alias("total_bookings"), confirmed.alias("confirmed_bookings"),
                   F.coalesce("confirmed_sum", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
                   F.when(F.col("total_bookings") > 0,
                          F.coalesce("confirmed_sum", F.lit(0)).cast("double") / F.col("total_bookings"))
                   .otherwise(F.lit(0.0)).alias("avg_booking_value")))
    return out.withColumn("position", position(F.col("confirmed_bookings").desc(), F.col("id").asc()))


def booking_stats(bookings: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recent bookings: status counts, paid count, paid revenue and a mean
    that counts unpaid bookings as zero. Money is NULL when nothing is selected."""
    cutoff = ts_lit(days_back_midnight(as_of, days))
    status, paid = F.col("status"), F.col("payment_status") == "paid"
    n = F.count(F.lit(1))
    paid_sum = F.coalesce(_sum_if(paid, "total_amount"), F.lit(0))
    return (bookings.filter(F.col("created_at") >= cutoff)
            .agg(n.alias("total_bookings"),
                 _count_if(status == "confirmed").alias("confirmed_bookings"),
                 _count_if(status == "pending").alias("pending_bookings"),
                 _count_if(status == "cancelled").alias("cancelled_bookings"),
                 _count_if(paid).alias("paid_bookings"),
                 F.when(n > 0, paid_sum).cast(MONEY_SUM).alias("total_revenue"),
                 F.when(n > 0, paid_sum.cast("double") / n).alias("avg_booking_value")))


def payment_stats(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recent payments: status counts, successful revenue, zero-padded mean, and
    online ('razorpay') versus offline ('pay_at_property') counts by exact text."""
    cutoff = ts_lit(days_back_midnight(as_of, days))
    status, method = F.col("status"), F.col("payment_method")
    ok = status == "successful"
    n = F.count(F.lit(1))
    ok_sum = F.coalesce(_sum_if(ok, "amount"), F.lit(0))
    return (payments.filter(F.col("created_at") >= cutoff)
            .agg(n.alias("total_payments"),
                 _count_if(ok).alias("successful_payments"),
                 _count_if(status == "pending").alias("pending_payments"),
                 _count_if(status == "failed").alias("failed_payments"),
                 F.when(n > 0, ok_sum).cast(MONEY_SUM).alias("total_revenue"),
                 F.when(n > 0, ok_sum.cast("double") / n).alias("avg_transaction_value"),
                 _count_if(method == "razorpay").alias("online_payments"),
                 _count_if(method == "pay_at_property").alias("offline_payments")))


def daily_payment_revenue(payments: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Successful revenue and count per day with any recent payment."""
    cutoff = ts_lit(days_back_midnight(as_of, days))
    ok = F.col("status") == "successful"
    return (payments.filter(F.col("created_at") >= cutoff)
            .groupBy(F.to_date("created_at").alias("date"))
            .agg(F.coalesce(_sum_if(ok, "amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                 _count_if(ok).alias("transactions")))


def safari_enquiry_counts(safari_types: DataFrame, enquiries: DataFrame) -> DataFrame:
    """Every safari type with its number of enquiries (0 when never asked about)."""
    per_safari = enquiries.groupBy(F.col("safari_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return (safari_types.select("id", "name").join(per_safari, "id", "left")
            .select("id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("total_enquiries")))


def _safari_totals(safari_bookings: DataFrame) -> DataFrame:
    return (safari_bookings.groupBy(F.col("safari_type_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("total_bookings"),
                 F.sum(F.col("participants").cast("bigint")).alias("total_participants")))


def safari_summary(safari_types: DataFrame, safari_bookings: DataFrame) -> DataFrame:
    """Every safari type with its bookings, participants and their value at the
    current price. Sums are NULL for a safari without bookings."""
    totals = _safari_totals(safari_bookings)
    return (safari_types.select("id", "name", "price").join(totals, "id", "left")
            .select("id", "name",
                    F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
                    "total_participants",
                    (F.col("price") * F.col("total_participants")).cast("decimal(24,2)").alias("total_revenue")))


def safari_stats(safari_types: DataFrame, safari_bookings: DataFrame) -> DataFrame:
    """Active safaris with bookings, participants, revenue at current price and
    mean party size, ranked by revenue (NULLs last)."""
    totals = _safari_totals(safari_bookings)
    out = (active(safari_types).select("id", "name", "price").join(totals, "id", "left")
           .select("id", "name",
                   F.coalesce("total_bookings", F.lit(0)).cast("bigint").alias("total_bookings"),
                   "total_participants",
                   (F.col("price") * F.col("total_participants")).cast("decimal(24,2)").alias("total_revenue"),
                   (F.col("total_participants").cast("double") / F.col("total_bookings"))
                   .alias("avg_participants_per_booking")))
    return rank_within(out, [F.col("total_revenue").desc_nulls_last(), F.col("id").asc()])


def payment_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings whose payment status disagrees with their successful payments."""
    received = (payments.filter(F.col("status") == "successful").groupBy(F.col("booking_id").alias("id"))
                .agg(F.sum("amount").alias("received")))
    paid = F.col("payment_status") == "paid"
    got = F.coalesce(F.col("received"), F.lit(0)).cast(MONEY_SUM)
    issue = (F.when(paid & (got == 0), F.lit("paid_without_payment"))
             .when(paid & (got > 0) & (got < F.col("total_amount")), F.lit("underpaid"))
             .when(~F.coalesce(paid, F.lit(False)) & (got >= F.col("total_amount")) & (got > 0),
                   F.lit("unmarked_payment")))
    return (bookings.select("id", "payment_status", "total_amount").join(received, "id", "left")
            .select(F.col("id").alias("booking_id"), "payment_status", "total_amount",
                    got.alias("received"), issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def approx_distinct_clients_daily(request_log: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct clients per UTC day from HyperLogLog sketches.

    The DataSketches HLL sketch keeps exact coupon lists while a day has few
    clients and a fixed 2^``lg_config_k`` register array beyond (relative
    standard error 1.04 / 2^(k/2), 0.4% at k=16). Sketches are merged map-side,
    so a day with a hot client costs no more than any other day.
    """
    return (request_log.groupBy(F.to_date("ts").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).cast("double")
                 .alias("distinct_clients")))


def approx_stay_length_percentiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of nights per cottage (positive stays)."""
    stays = (bookings.filter(F.col("cottage_id").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")))
             .select("cottage_id", F.datediff("check_out_date", "check_in_date").alias("nights")))
    return (stays.groupBy("cottage_id")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.percentile_approx("nights", 0.5, accuracy).cast("int").alias("p50_nights"),
                 F.percentile_approx("nights", 0.9, accuracy).cast("int").alias("p90_nights")))


def revenue_by_stay_month(bookings: DataFrame, statuses=("confirmed", "completed")) -> DataFrame:
    """Revenue recognised in the months the nights are stayed, per cottage.

    Each stay in ``statuses`` with check-out after check-in is expanded only
    into the calendar months it spans (not into nights); a month receives
    the stay's revenue up to its end minus that up to its start, each in whole paise
    rounded half up, so that a stay's parts add up to its total. They are summed per cottage and month.
    """
    stays = bookings.filter(F.col("cottage_id").isNotNull() & F.col("status").isin(*statuses)
                            & (F.col("check_out_date") > F.col("check_in_date"))) \
        .select("cottage_id", "total_amount", "check_in_date", "check_out_date",
                F.datediff("check_out_date", "check_in_date").alias("_nights"))
    months = F.sequence(F.trunc("check_in_date", "month"), F.trunc(F.date_sub("check_out_date", 1), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    parts = stays.withColumn("month", F.explode(months))
    month_end = F.add_months("month", 1)
    in_month = F.datediff(F.least("check_out_date", month_end), F.greatest("check_in_date", "month"))
    paise = (F.col("total_amount") * 100).cast("decimal(20,0)")

    def earned(nights):
        return F.round(paise * nights.cast("decimal(10,0)") / F.col("_nights").cast("decimal(10,0)"), 0)

    until = F.datediff(F.least("check_out_date", month_end), "check_in_date")
    share = earned(until) - earned(until - in_month)
    return (parts.select("cottage_id", "month", in_month.alias("_n"), share.alias("_paise"))
            .groupBy("cottage_id", "month")
            .agg(F.sum("_n").cast("bigint").alias("nights"),
                 (F.sum("_paise") / 100).cast(MONEY_SUM).alias("revenue")))
