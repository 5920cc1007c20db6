"""Correcting stored mart rows: swapped columns, and days on which a missing exchange rate counted as 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.functions.timefn import day_of
from fxmart.operators.joins import join_dimension
from fxmart.operators.metrics import aggregate_wide, eligible_rows, stored_metrics
from fxmart.operators.rates import usd_rates
from fxmart.operators.reports import MART_COLUMN_FIX_DAY, repair_mart_columns
from fxmart.plans.ingest import finish_account_merges
from fxmart.plans.mart import MartValueError
from fxmart.plans.runs import RunFolder
from fxmart.sources.warehouse import LOAD_LOG, MART_TABLE, QUARANTINE_MART, STAGED_RATES, STAGED_TRANSFERS, Warehouse
from fxmart.specs import MART_COLUMNS, REPORTING_CURRENCY

RATE_GAPS = "restated_rate_gaps"
LOAD_NAME = "restate-rate-gaps"
REPAIR = "repair-mart-columns"


def gap_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``(day, currency_code, rate, rate_day)`` for every day and currency of eligible ``rows`` without a rate of that day.

    The rate is the last one chosen before, with its day; both are null if there is none.
    """
    known = usd_rates(rates).select("day", "currency_code", "rate", F.lit(False).alias("used"))
    used = rows.where(F.col("currency_code") != REPORTING_CURRENCY).select("day", "currency_code").distinct()
    every = known.unionByName(used.withColumn("rate", F.lit(None).cast("decimal(5,3)")).withColumn("used", F.lit(True)))
    # At most one row per day and currency of either kind.
    days = every.groupBy("day", "currency_code").agg(F.max("rate").alias("own"), F.max("used").alias("used"))
    before = Window.partitionBy("currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("own").isNotNull(), F.struct(F.col("own").alias("rate"), F.col("day").alias("rate_day"))), ignorenulls=True)
    found = days.withColumn("last", last.over(before)).where("used and own is null")
    return found.select("day", "currency_code", "last.rate", "last.rate_day")


def restate_rate_gaps(wh: Warehouse) -> DataFrame:
    """Recompute the mart rows of days and currencies without a rate, using the last known one; returns the gaps.

    Gaps without any earlier rate are only reported. Rows without a total are quarantined and the
    stored ones stay; a figure that doesn't fit its type raises before anything is written. Only days that change are rewritten.
    """
    finish_account_merges(wh)
    run = RunFolder(wh.spark, wh.namespace, LOAD_NAME)
    rows = eligible_rows(wh.read(STAGED_TRANSFERS))
    gaps = run.write("gaps", gap_rates(rows, wh.read(STAGED_RATES)))
    priced = join_dimension(rows, gaps.where("rate is not null").drop("rate_day"), ["day", "currency_code"], "inner")
    computed = run.write("computed", stored_metrics(aggregate_wide(priced.withColumn("weight", F.lit(1).cast("long")))))
    if not computed.where("not fits").isEmpty():
        run.release()
        raise MartValueError("restated mart figures do not fit their stored types")
    new = computed.where("amount_total is not null").select(*MART_COLUMNS, "day")
    stored = wh.read(MART_TABLE).select(*new.columns)
    changed = run.write("changed", new.subtract(stored))
    kept = stored.join(changed.select("day").distinct(), "day", "left_semi").join(changed, ["date_update", "currency_from"], "left_anti")
    wh.overwrite_days(MART_TABLE, run.write("merged", changed.unionByName(kept)))
    bad = computed.where("amount_total is null").select(*MART_COLUMNS, F.lit("null_total").alias("reason"))
    wh.overwrite_load(QUARANTINE_MART, LOAD_NAME, bad)
    wh.register(RATE_GAPS, gaps.schema, None)
    wh.overwrite_partitions(RATE_GAPS, gaps)
    run.release()
    return wh.read(RATE_GAPS)


def repair_stored_mart(wh: Warehouse) -> None:
    """Put the swapped columns of old mart rows right, rewriting only the days before the fix.

    Repaired rows look like swapped ones, so the load log remembers that the repair is done. A stopped
    repair goes on from its finished copy, which was made before any day was replaced.
    """
    if not wh.read(LOAD_LOG).where(F.col("load_name") == REPAIR).isEmpty():
        return
    run = RunFolder(wh.spark, wh.namespace, REPAIR)
    if run.done("fixed"):
        fixed = run.load("fixed")
    else:
        old = wh.read(MART_TABLE).where(F.col("day") < F.lit(MART_COLUMN_FIX_DAY))
        fixed = run.write("fixed", repair_mart_columns(old).withColumn("day", day_of("date_update")))
    wh.overwrite_days(MART_TABLE, fixed)
    wh.log_load({"load_name": REPAIR, "table_name": MART_TABLE, "updated_rows": fixed.count()})
    run.release()
