"""Approximate reports that stay cheap at any scale.

Distinct senders use HyperLogLog sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches map-side, so no
group's rows ever gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.predicates import is_eligible
from fxmart.functions.timefn import day_of
from fxmart.operators.metrics import eligible_rows
from fxmart.operators.rates import usd_rates, with_rate

# Base-2 logarithm of the distinct-sender sketch's registers; its relative error is about 0.8 / sqrt(registers).
SENDER_PRECISION = 14
# Quantile summaries keep rank error below 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Share of all eligible rows from which a sender counts as heavy.
HEAVY_SHARE = 0.01


def approx_daily_senders(tx: DataFrame, precision: int = SENDER_PRECISION) -> DataFrame:
    """Estimated distinct senders per day and currency over eligible rows.

    One sketch per group, in one pass. Small groups are held as they are inside
    the sketch, so their counts are practically exact. Repeated rows cannot change a
    distinct count, so no de-duplication shuffle runs first.
    """
    rows = tx.where(is_eligible()).select(day_of("transaction_dt").alias("day"), "currency_code", "account_number_from")
    sketch = F.hll_sketch_agg("account_number_from", F.lit(precision))
    return rows.groupBy("day", "currency_code").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_senders"))


def approx_amount_quantiles(tx: DataFrame, rates: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of converted amounts per month and currency."""
    rows = with_rate(eligible_rows(tx), usd_rates(rates)).where(F.col("amount").isNotNull())
    rows = rows.select(
        F.trunc("day", "month").alias("month"),
        "currency_code",
        (F.col("amount") * F.col("rate")).cast("double").alias("value"),
    )
    agg = rows.groupBy("month", "currency_code").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "month",
        "currency_code",
        "n_values",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_senders(tx: DataFrame, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Senders producing at least ``threshold`` of all distinct eligible rows, with their share.

    Per-account counts are exact and combine map-side, so a sender holding a
    third of all rows costs no more than any other; the total is one number.
    """
    per_account = eligible_rows(tx).groupBy("account_number_from").agg(F.count(F.lit(1)).alias("n"))
    total = per_account.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per_account.select("account_number_from", F.lit(0.0).alias("share")).where(F.lit(False))
    shares = per_account.select("account_number_from", (F.col("n") / F.lit(float(total))).alias("share"))
    return shares.where(F.col("share") >= threshold)
