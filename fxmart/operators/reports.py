"""Reports over transfers and the mart: dashboard rollups, funnels and account views.

All of them are plain aggregates and windows. Aggregates over hot accounts or
currencies are combined map-side before any shuffle, and every window is
partitioned by a key whose partitions stay small (one currency, one month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.tiers import storage_tier, tier_grain
from fxmart.functions.timefn import as_date, day_of
from fxmart.operators.merge import KEPT, prepare_transfers, rejected_rows
from fxmart.operators.metrics import chargeback_rows, converted_rows, eligible_rows, global_metrics
from fxmart.operators.rates import usd_rates, with_rate
from fxmart.specs import CHARGEBACK, DONE, RATES, STATUS_ORDER, TRANSFER_COLUMNS, TRANSFERS

# Status columns of the daily funnel, in report order.
FUNNEL_STEPS = ("queued", "in_progress", "done", "blocked", "chargeback")

# Date from which the stored mart holds its columns in the declared order.
MART_COLUMN_FIX_DAY = dt.date(2023, 4, 19)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary value, keeping one copy of each key."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.alias("l").join(right.alias("r"), cond, how)
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    rest = [F.col(f"l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *rest)


def monthly_currency_totals(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and currency: summed daily totals and counts, distinct senders, active days.

    One aggregation over two grouping sets, (month, currency, day) and
    (month, currency), reads the transfers once: the first gives the daily
    mart figures, the second the month's distinct senders, and a final
    aggregation per month and currency folds both together.
    """
    rows = converted_rows(tx, rates).withColumn("month", F.trunc("day", "month"))
    both = rows.groupingSets(
        [["month", "currency_code", "day"], ["month", "currency_code"]], "month", "currency_code", "day"
    ).agg(
        F.sum((F.col("amount") * F.col("weight")) * F.col("rate")).alias("_total"),
        F.count_distinct("operation_id").alias("_cnt"),
        F.count_distinct("account_number_from").alias("_senders"),
        F.grouping_id().alias("_set"),
    )
    is_day = F.col("_set") == 0
    monthly = both.groupBy("month", F.col("currency_code").alias("currency_from")).agg(
        F.sum(F.when(is_day, F.round("_total", 2).cast("decimal(16,2)"))).cast("decimal(18,2)").alias("amount_total"),
        F.sum(F.when(is_day, F.col("_cnt"))).cast("long").alias("cnt_transactions"),
        F.max(F.when(~is_day, F.col("_senders"))).alias("cnt_senders"),
        F.count(F.when(is_day, F.lit(1))).cast("int").alias("active_days"),
    )
    return monthly.select("month", "currency_from", "amount_total", "cnt_transactions", "cnt_senders", "active_days")


def currency_share_by_day(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Each currency's share of its day's converted total."""
    mart = global_metrics(tx, rates)
    day_total = F.sum("amount_total").over(Window.partitionBy("date_update"))
    share = F.when(day_total != 0, F.col("amount_total").cast("double") / day_total.cast("double"))
    return mart.select("date_update", "currency_from", "amount_total", share.alias("share"))


def rolling_7day_metrics(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sums per currency over the daily mart."""
    mart = global_metrics(tx, rates).withColumn("_d", F.unix_date(F.to_date("date_update")))
    w = Window.partitionBy("currency_from").orderBy("_d").rangeBetween(-6, 0)
    return mart.select(
        "date_update",
        "currency_from",
        F.sum("amount_total").over(w).cast("decimal(18,2)").alias("amount_7d"),
        F.sum("cnt_transactions").over(w).cast("long").alias("cnt_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def top_senders_monthly(tx: DataFrame, rates: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` senders by converted volume per month and currency."""
    rows = with_rate(eligible_rows(tx), usd_rates(rates)).where(F.col("currency_code").isNotNull())
    per_account = rows.groupBy(
        F.trunc("day", "month").alias("month"), "currency_code", "account_number_from"
    ).agg(
        F.sum(F.col("amount") * F.col("rate")).cast("decimal(38,3)").alias("volume"),
        F.count_distinct("operation_id").alias("n_operations"),
    )
    w = Window.partitionBy("month", "currency_code").orderBy(
        F.col("volume").desc_nulls_last(), F.col("account_number_from").asc()
    )
    ranked = per_account.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "month", "currency_code", F.col("rank").cast("int"), "account_number_from", "volume", "n_operations"
    )


def _usable(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("transaction_dt").isNotNull() & F.col("status").isNotNull())


def _has(status: str) -> Column:
    return F.max(F.coalesce(F.col("status") == status, F.lit(False)).cast("int"))


def daily_status_funnel(tx: DataFrame) -> DataFrame:
    """Operations started per day and how many reached each status."""
    per_op = _usable(tx).groupBy("operation_id").agg(
        F.min("transaction_dt").alias("first_dt"), *[_has(s).alias(s) for s in STATUS_ORDER]
    )
    return per_op.groupBy(day_of("first_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("started"),
        *[F.sum(s).cast("long").alias(s) for s in FUNNEL_STEPS],
        F.sum(((F.col(DONE) == 0) & (F.col("blocked") == 0)).cast("int")).cast("long").alias("no_outcome"),
    )


def chargeback_rate_by_type(tx: DataFrame) -> DataFrame:
    """Share of completed operations later charged back, by month and type of completion."""
    done = (F.col("status") == DONE) & F.col("transaction_dt").isNotNull()
    order = F.struct(
        F.col("transaction_dt"), F.col("transaction_type").isNull(), F.col("transaction_type")
    )
    per_op = tx.where(F.col("status").isin(DONE, CHARGEBACK)).groupBy("operation_id").agg(
        F.min_by("transaction_dt", F.when(done, order)).alias("done_dt"),
        F.min_by("transaction_type", F.when(done, order)).alias("transaction_type"),
        F.max(F.coalesce(F.col("status") == CHARGEBACK, F.lit(False)).cast("int")).alias("charged"),
        F.max(F.coalesce(done, F.lit(False)).cast("int")).alias("completed"),
    )
    return (
        per_op.where(F.col("completed") == 1)
        .groupBy(F.trunc(F.to_date("done_dt"), "month").alias("month"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("completed"), F.sum("charged").cast("long").alias("charged_back"))
        .withColumn("rate", F.col("charged_back").cast("double") / F.col("completed").cast("double"))
    )


def late_arrivals_daily(arrivals: DataFrame) -> DataFrame:
    """Per transaction day, the rows that arrived after the day's extract and how long the day stayed incomplete.

    A row is late if it arrived on a later date than that of its transaction. ``lost_steps`` counts the
    operation steps that only late rows hold.
    """
    day, arrived = F.to_date("transaction_dt"), F.to_date("arrived_at")
    rows = arrivals.where(F.col("transaction_dt").isNotNull()).withColumns({"day": day, "late": (arrived > day).cast("int")})
    steps = rows.groupBy("day", "operation_id", "status", "transaction_dt").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("late").alias("n_late"),
        F.min("late").alias("lost"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return steps.groupBy("day").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_late").alias("late_rows"),
        F.sum("lost").cast("long").alias("lost_steps"),
        F.greatest(F.lit(0), F.max(F.date_diff(F.to_date("last_arrival"), F.col("day")))).alias("max_delay_days"),
        F.max("last_arrival").alias("last_arrival"),
    )


def status_rank() -> Column:
    """Position of a status in the life of an operation; unknown values rank first."""
    expr = F.lit(0)
    for i, s in enumerate(STATUS_ORDER, start=1):
        expr = F.when(F.col("status") == s, F.lit(i)).otherwise(expr)
    return expr


def latest_status(tx: DataFrame) -> DataFrame:
    """Every operation's latest status step, and its number of distinct usable rows."""
    rows = _usable(tx).select(*TRANSFER_COLUMNS).distinct()
    order = F.struct(F.col("transaction_dt"), status_rank(), F.col("status"))
    return rows.groupBy("operation_id").agg(
        F.max_by("status", order).alias("status"),
        F.max_by("transaction_dt", order).alias("status_dt"),
        F.count(F.lit(1)).alias("n_steps"),
    )


def processing_time_by_day(tx: DataFrame) -> DataFrame:
    """Seconds from first queueing to first completion, per completion day and currency."""
    rows = tx.where(F.col("transaction_dt").isNotNull() & F.col("status").isin("queued", DONE))
    queued = F.col("status") == "queued"
    done = F.col("status") == DONE
    cur_order = F.struct(F.col("transaction_dt"), F.col("currency_code").isNull(), F.col("currency_code"))
    per_op = rows.groupBy("operation_id").agg(
        F.min(F.when(queued, F.col("transaction_dt"))).alias("start"),
        F.min(F.when(done, F.col("transaction_dt"))).alias("finish"),
        F.min_by("currency_code", F.when(done, cur_order)).alias("currency_code"),
    )
    timed = per_op.where(
        F.col("start").isNotNull() & F.col("finish").isNotNull() & (F.col("finish") >= F.col("start"))
    ).select(
        day_of("finish").alias("day"),
        "currency_code",
        (F.timestamp_diff("MICROSECOND", F.col("start"), F.col("finish")) / F.lit(1e6)).alias("seconds"),
    )
    keys = ["day", "currency_code"]
    stats = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_operations"), F.max("seconds").alias("max_seconds"))
    medians = lower_median(timed, keys, "seconds", F.floor("seconds"))
    return _null_safe_join(stats, medians, keys, "left").select(
        "day", "currency_code", "n_operations", "median_seconds", "max_seconds"
    )


def lower_median(values: DataFrame, keys: list[str], col: str, bucket: Column) -> DataFrame:
    """Exact lower median of ``col`` per group, without gathering a group in one task.

    The lower median is the value at rank ceil(n / 2). A first pass counts
    values per group and ``bucket`` (an ordered coarsening of ``col``, such as
    whole seconds) and finds the bucket holding that rank; a second pass
    counts the distinct values of that one bucket and finds the value at the
    remaining rank. Every pass is an aggregate combined map-side, and only
    per-bucket or per-value counts are ever ordered together.
    Output: ``keys`` and ``median_<col>``.
    """
    b = values.withColumn("_b", bucket)
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_n").over(upto)).withColumn(
        "_want", F.ceil(F.sum("_n").over(group) / F.lit(2))
    )
    target = counts.where((F.col("_cum") >= F.col("_want")) & (F.col("_cum") - F.col("_n") < F.col("_want"))).select(
        *keys, "_b", (F.col("_want") - (F.col("_cum") - F.col("_n"))).alias("_rank")
    )
    chosen = _null_safe_join(b.select(*keys, "_b", col), target, [*keys, "_b"], "inner")
    # Inside the chosen bucket, rank distinct values with their counts: at most as
    # many rows per group as the bucket has distinct values, however many rows share them.
    values_in = chosen.groupBy(*keys, "_rank", col).agg(F.count(F.lit(1)).alias("_m"))
    upto_value = Window.partitionBy(*keys).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values_in = values_in.withColumn("_cum", F.sum("_m").over(upto_value))
    hit = (F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_m") < F.col("_rank"))
    return values_in.where(hit).select(*keys, F.col(col).alias(f"median_{col}"))


def blocked_operations_daily(tx: DataFrame) -> DataFrame:
    """Blocked operations per day and type: count, senders and amount."""
    rows = (
        tx.select(*TRANSFER_COLUMNS)
        .where((F.col("status") == "blocked") & F.col("transaction_dt").isNotNull())
        .distinct()
    )
    return rows.groupBy(day_of("transaction_dt").alias("day"), "transaction_type").agg(
        F.count_distinct("operation_id").alias("n_operations"),
        F.count_distinct("account_number_from").alias("n_senders"),
        F.sum("amount").alias("amount_minor"),
    )


def account_activity_span(tx: DataFrame) -> DataFrame:
    """Per sending account: first and last activity, operations, active days, currencies."""
    return eligible_rows(tx).groupBy("account_number_from").agg(
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        F.count_distinct("operation_id").alias("n_operations"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("currency_code").alias("currencies"),
    )


def account_pair_flows(tx: DataFrame) -> DataFrame:
    """Per sender, receiver and currency: operations, amount and first and last time."""
    return eligible_rows(tx).groupBy("account_number_from", "account_number_to", "currency_code").agg(
        F.count_distinct("operation_id").alias("n_operations"),
        F.sum("amount").alias("amount_minor"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
    )


def daily_type_volume(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Completed volume per day, type and currency, including types the mart leaves out."""
    rows = (
        tx.select(*TRANSFER_COLUMNS)
        .where((F.col("status") == DONE) & F.col("transaction_dt").isNotNull())
        .distinct()
    )
    rows = with_rate(rows, usd_rates(rates))
    return rows.groupBy("day", "transaction_type", "currency_code").agg(
        F.count_distinct("operation_id").alias("n_operations"),
        F.round(F.sum(F.col("amount") * F.col("rate")), 2).cast("decimal(38,2)").alias("amount_converted"),
    )


def missing_rate_usage(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Eligible volume per day and currency that had no rate and counted at rate 1."""
    rows = with_rate(eligible_rows(tx), usd_rates(rates)).where(F.col("rate_missing"))
    return rows.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("operation_id").alias("n_operations"),
        F.sum("amount").alias("amount_minor"),
    )


def chargeback_restatement_days(tx: DataFrame) -> DataFrame:
    """Pairs of chargeback day and earlier mart day linked by charged-back operations."""
    cb = (
        chargeback_rows(tx)
        .where(F.col("transaction_dt").isNotNull())
        .select("operation_id", day_of("transaction_dt").alias("chargeback_day"))
        .distinct()
    )
    affected = eligible_rows(tx).select("operation_id", F.col("day").alias("affected_day")).distinct()
    return (
        cb.join(affected, "operation_id")
        .groupBy("chargeback_day", "affected_day")
        .agg(F.count_distinct("operation_id").alias("n_operations"))
    )


def rate_gaps(rates: DataFrame, target: int = 420) -> DataFrame:
    """Days within the rates' span on which a currency has no usable rate into ``target``.

    The span is two dates, fetched as one aggregate row; the calendar per
    currency is generated from it, so no join multiplies rows.
    """
    span = rates.agg(F.min(day_of("date_update")).alias("lo"), F.max(day_of("date_update")).alias("hi")).first()
    if span is None or span["lo"] is None:
        return rates.sparkSession.createDataFrame([], "day date, currency_code int, run_length int")
    currencies = (
        rates.select("currency_code")
        .where(F.col("currency_code").isNotNull() & (F.col("currency_code") != target))
        .distinct()
    )
    grid = currencies.select(
        "currency_code", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("day")
    )
    quoted = (
        rates.where((F.col("currency_code_with") == target) & F.col("currency_code_div").isNotNull())
        .select("currency_code", day_of("date_update").alias("day"))
        .distinct()
    )
    gaps = grid.join(quoted, ["currency_code", "day"], "left_anti")
    w = Window.partitionBy("currency_code").orderBy("day")
    gaps = gaps.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    run = Window.partitionBy("currency_code", "_grp")
    return gaps.select("day", "currency_code", F.count(F.lit(1)).over(run).cast("int").alias("run_length"))


def repair_mart_columns(mart: DataFrame, fixed_from: str | dt.date = MART_COLUMN_FIX_DAY) -> DataFrame:
    """Swap back the sender count and ratio of mart rows stored before ``fixed_from``."""
    swapped = F.to_date("date_update") < F.lit(as_date(fixed_from))
    senders = F.col("avg_transactions_per_account").cast("int")
    ratio = F.when(
        senders != 0,
        F.round(F.col("cnt_transactions").cast("decimal(20,0)") / senders.cast("decimal(20,0)"), 2),
    ).cast("decimal(16,2)")
    return mart.select(
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_transactions",
        F.when(swapped, ratio).otherwise(F.col("avg_transactions_per_account")).alias("avg_transactions_per_account"),
        F.when(swapped, senders)
        .otherwise(F.col("cnt_accounts_make_transactions"))
        .alias("cnt_accounts_make_transactions"),
    )


def mart_reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Mart keys whose stored and recomputed figures differ, or that exist on one side."""
    s = stored.select(
        "date_update",
        "currency_from",
        F.col("amount_total").alias("s_amount"),
        F.col("cnt_transactions").cast("long").alias("s_cnt"),
        F.col("avg_transactions_per_account").alias("s_avg"),
        F.col("cnt_accounts_make_transactions").cast("long").alias("s_acc"),
        F.lit(True).alias("s_here"),
    )
    r = recomputed.select(
        "date_update",
        "currency_from",
        F.col("amount_total").alias("r_amount"),
        F.col("cnt_transactions").cast("long").alias("r_cnt"),
        F.col("avg_transactions_per_account").alias("r_avg"),
        F.col("cnt_accounts_make_transactions").cast("long").alias("r_acc"),
        F.lit(True).alias("r_here"),
    )
    j = _null_safe_join(s, r, ["date_update", "currency_from"], "full_outer")
    same = (
        F.col("s_amount").eqNullSafe(F.col("r_amount"))
        & F.col("s_cnt").eqNullSafe(F.col("r_cnt"))
        & F.col("s_avg").eqNullSafe(F.col("r_avg"))
        & F.col("s_acc").eqNullSafe(F.col("r_acc"))
    )
    status = (
        F.when(F.col("r_here").isNull(), F.lit("stored_only"))
        .when(F.col("s_here").isNull(), F.lit("recomputed_only"))
        .when(~same, F.lit("different"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "date_update",
        "currency_from",
        "status",
        F.col("s_amount").alias("stored_amount_total"),
        F.col("r_amount").alias("recomputed_amount_total"),
        F.col("s_cnt").alias("stored_cnt_transactions"),
        F.col("r_cnt").alias("recomputed_cnt_transactions"),
    )


def tier_report(staged: DataFrame, as_of: str | dt.date, months: int = 3, years: int = 2) -> DataFrame:
    """Each distinct stored day with its age tier and grain."""
    days = staged.select(day_of("transaction_dt").alias("day")).where(F.col("day").isNotNull()).distinct()
    return days.select(
        "day",
        storage_tier("day", as_of, months, years).alias("tier"),
        tier_grain("day", as_of, months, years).alias("grain"),
    )



def staging_source_reconcile(tx: DataFrame, staged: DataFrame) -> DataFrame:
    """Per day: keys only in the source, only in staging, changed, and the same.

    The source side is prepared as a load would prepare it (repeats once,
    rounded, latest original time wins, tied keys left out), without the
    length checks, so the comparison shows what a full reload would change.
    """
    usable = tx.where(F.col("transaction_dt").isNotNull() & F.col("status").isNotNull())
    src = prepare_transfers(usable, checks=[]).where(F.col("outcome") == KEPT).select(*TRANSFER_COLUMNS)
    key = ["operation_id", "transaction_dt", "status"]
    others = [c for c in TRANSFER_COLUMNS if c not in key]
    s = src.select(*key, *[F.col(c).alias(f"s_{c}") for c in others], F.lit(True).alias("_s"))
    t = staged.select(*key, *[F.col(c).alias(f"t_{c}") for c in others], F.lit(True).alias("_t"))
    j = s.join(t, key, "full_outer")
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    both = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    return j.groupBy(day_of("transaction_dt").alias("day")).agg(
        F.sum((F.col("_t").isNull()).cast("long")).alias("source_only"),
        F.sum((F.col("_s").isNull()).cast("long")).alias("staging_only"),
        F.sum((both & ~same).cast("long")).alias("changed"),
        F.sum((both & same).cast("long")).alias("same"),
    )


def dashboard_panels(mart: DataFrame) -> DataFrame:
    """The series behind the mart dashboard, one row per panel, period and currency.

    Built from the stored mart after putting its swapped columns right.
    Daily panels: converted total, operations, senders, operations per sender
    and the currency's share of the day's total. Monthly panels: converted
    total and operations. Analysts filter on ``currency_from`` and the
    period; ``grain`` says whether a row is a day or a month.
    """
    m = repair_mart_columns(mart).withColumn("period", F.to_date("date_update"))
    day_total = F.sum("amount_total").over(Window.partitionBy("period"))
    m = m.withColumn("_share", F.when(day_total != 0, F.col("amount_total") / day_total))
    daily = m.select(
        "period",
        "currency_from",
        F.stack(
            F.lit(5),
            F.lit("amount_total"), F.col("amount_total").cast("decimal(38,6)"),
            F.lit("operations"), F.col("cnt_transactions").cast("decimal(38,6)"),
            F.lit("senders"), F.col("cnt_accounts_make_transactions").cast("decimal(38,6)"),
            F.lit("operations_per_sender"), F.col("avg_transactions_per_account").cast("decimal(38,6)"),
            F.lit("share_of_day"), F.col("_share").cast("decimal(38,6)"),
        ).alias("panel", "value"),
    ).withColumn("grain", F.lit("day"))
    monthly = (
        m.groupBy(F.trunc("period", "month").alias("period"), "currency_from")
        .agg(
            F.sum("amount_total").cast("decimal(38,6)").alias("amount_total"),
            F.sum("cnt_transactions").cast("decimal(38,6)").alias("operations"),
        )
        .select(
            "period",
            "currency_from",
            F.stack(F.lit(2), F.lit("amount_total"), F.col("amount_total"), F.lit("operations"), F.col("operations")).alias(
                "panel", "value"
            ),
        )
        .withColumn("grain", F.lit("month"))
    )
    cols = ["panel", "grain", "period", "currency_from", "value"]
    return daily.select(*cols).unionByName(monthly.select(*cols))


def rate_moves(rates: DataFrame) -> DataFrame:
    """Day-over-day moves of each currency's rate into the reporting currency.

    For every day with a chosen rate (as in :func:`fxmart.operators.rates.usd_rates`):
    the previous day with a rate, that rate, the change and the relative
    change, so that implausible quotes stand out before they reach the mart.
    The window runs per currency over its quoted days only.
    """
    chosen = usd_rates(rates).select("day", "currency_code", "rate")
    w = Window.partitionBy("currency_code").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_rate = F.lag("rate").over(w)
    moved = chosen.withColumn("prev_day", prev_day).withColumn("prev_rate", prev_rate)
    change = (F.col("rate") - F.col("prev_rate")).cast("decimal(6,3)")
    return moved.select(
        "day",
        "currency_code",
        "rate",
        "prev_day",
        "prev_rate",
        change.alias("change"),
        F.when(F.col("prev_rate") != 0, change.cast("double") / F.col("prev_rate").cast("double")).alias("relative_change"),
    )


def sender_concentration_daily(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day and currency, how much of the converted volume the largest sender holds.

    Volume is gross: the absolute converted amounts of distinct eligible rows.
    Per-sender sums combine map-side, so a hot sender costs no more than any
    other. Output: day, currency_code, n_senders, top_sender (ties: the
    smaller account), top_volume, total_volume and top_share (null when the
    total is zero or unknown).
    """
    rows = with_rate(eligible_rows(tx), usd_rates(rates))
    per_sender = rows.groupBy("day", "currency_code", "account_number_from").agg(
        F.sum(F.abs(F.col("amount") * F.col("rate"))).alias("volume")
    )
    order = F.struct(F.coalesce(F.col("volume"), F.lit(0)), -F.col("account_number_from"))
    per_group = per_sender.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("n_senders"),
        F.max_by("account_number_from", order).alias("top_sender"),
        F.max_by("volume", order).alias("top_volume"),
        F.sum("volume").alias("total_volume"),
    )
    return per_group.select(
        "day",
        "currency_code",
        "n_senders",
        "top_sender",
        F.col("top_volume").cast("decimal(38,3)").alias("top_volume"),
        F.col("total_volume").cast("decimal(38,3)").alias("total_volume"),
        F.when(F.col("total_volume") != 0, F.col("top_volume").cast("double") / F.col("total_volume").cast("double")).alias(
            "top_share"
        ),
    )


def quarantine_report(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Rows that the daily loads quarantine, per source table, load day and first reason."""
    transfers = rejected_rows(tx, TRANSFERS).select(F.lit("transfers").alias("source_table"), "load_day", "reason")
    quotes = rejected_rows(rates, RATES).select(F.lit("currencies").alias("source_table"), "load_day", "reason").replace({"self_pair": "same_currency"}, subset="reason")
    return transfers.unionByName(quotes).groupBy("source_table", "load_day", "reason").agg(F.count(F.lit(1)).alias("n_rows"))


def sender_retention_monthly(tx: DataFrame) -> DataFrame:
    """Per month in which senders were first active, how many of them were active in each month since.

    Every month up to the last active one of all senders has a row, also if nobody came back.
    """
    active = eligible_rows(tx).select("account_number_from", F.trunc("day", "month").alias("month")).distinct()
    first = active.groupBy("account_number_from").agg(F.min("month").alias("cohort_month"))
    seen = active.join(first, "account_number_from").groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    # One row per pair of months from here on.
    last = seen.agg(F.max("month").alias("last_month"))
    cohorts = seen.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size")).join(F.broadcast(last))
    months = F.explode(F.sequence("cohort_month", "last_month", F.expr("interval 1 month"))).alias("month")
    every = cohorts.select("cohort_month", months, "cohort_size").join(seen, ["cohort_month", "month"], "left")
    returned = F.coalesce("active", F.lit(0))
    share = F.round(returned.cast("decimal(20,0)") / F.col("cohort_size").cast("decimal(20,0)"), 4).cast("decimal(5,4)")
    return every.select("cohort_month", "month", "cohort_size", returned.cast("long").alias("active_senders"), share.alias("retention"))


def country_volume_monthly(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Converted volume, operations and senders per month and country, whatever the country's case and outer spaces."""
    rows = with_rate(eligible_rows(tx), usd_rates(rates))
    country = F.lower(F.trim("country"))
    rows = rows.select(F.trunc("day", "month").alias("month"), F.when(country != "", country).alias("country"), "amount", "rate", "operation_id", "account_number_from")
    return rows.groupBy("month", "country").agg(
        F.sum(F.col("amount") * F.col("rate")).cast("decimal(38,3)").alias("amount_total"),
        F.count_distinct("operation_id").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_senders"),
    )
