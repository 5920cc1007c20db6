"""Choosing and applying the daily rate into the reporting currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import day_of, day_range
from fxmart.operators.joins import join_dimension
from fxmart.specs import REPORTING_CURRENCY


def one() -> Column:
    """Rate 1, typed like a stored rate so the product keeps its scale."""
    return F.lit(1).cast("decimal(5,3)")


def usd_rates(
    rates: DataFrame,
    target: int = REPORTING_CURRENCY,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """The rate into ``target`` chosen for each day and currency.

    Candidates are rows quoted in ``target`` with a non-null rate. Per day and
    currency the rate of the latest ``date_update`` wins, ties going to the
    largest rate; ``n_quotes`` counts the distinct candidate rates. Exact
    repeats cannot change either figure, so no de-duplication pass is needed,
    and both figures are plain aggregates that Spark combines map-side.
    Columns: day, currency_code, rate, n_quotes.
    """
    cand = rates.where(
        (F.col("currency_code_with") == target)
        & F.col("currency_code_div").isNotNull()
        & F.col("date_update").isNotNull()
    )
    if first is not None:
        cand = cand.where(day_range("date_update", first, last))
    return (
        cand.withColumn("day", day_of("date_update"))
        .groupBy("day", "currency_code")
        .agg(
            F.max_by("currency_code_div", F.struct("date_update", "currency_code_div")).alias("rate"),
            F.count_distinct("currency_code_div").alias("n_quotes"),
        )
    )


def with_rate(tx: DataFrame, daily_rates: DataFrame, time_col: str = "transaction_dt") -> DataFrame:
    """Attach the day's rate to each row; a missing rate falls back to 1.

    Adds ``day`` (if absent), ``rate`` and ``rate_missing``. A row with a null
    currency never matches and falls back too. The rate table has one row per
    day and currency, so it is broadcast when its checked size allows.
    """
    if "day" not in tx.columns:
        tx = tx.withColumn("day", day_of(time_col))
    dim = daily_rates.select("day", "currency_code", F.col("rate").alias("_rate"))
    joined = join_dimension(tx, dim, ["day", "currency_code"], "left")
    return joined.withColumn("rate_missing", F.col("_rate").isNull()).withColumn(
        "rate", F.coalesce(F.col("_rate"), one())
    ).drop("_rate")
