"""The daily per-currency mart and the row sets it is built from.

Rules: a transfers row counts when its status is exactly ``done``, both
accounts are above zero, its type is one of the counted types and its time is
set. Exact repeated rows count once. Each row's amount is converted with the
day's rate into the reporting currency (1 when there is none) and the mart
reports, per day and currency, the rounded converted total, distinct
operations, distinct senders and operations per sender.

How chargebacks are treated is a parameter:

``keep``
    chargebacks have no effect (the stored mart's behaviour when an operation
    has at most one chargeback row);
``fanout``
    an operation's converted amount counts once per distinct chargeback row,
    as a plain join against the chargeback rows computes it;
``exclude``
    charged-back operations are left out entirely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.predicates import is_chargeback, is_eligible
from fxmart.functions.timefn import day_of, day_range, midnight
from fxmart.operators.rates import usd_rates, with_rate
from fxmart.specs import COUNTED_TYPES, REPORTING_CURRENCY, TRANSFER_COLUMNS

CHARGEBACK_MODES = ("keep", "fanout", "exclude")


def eligible_rows(
    tx: DataFrame,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    types: tuple[str, ...] = COUNTED_TYPES,
) -> DataFrame:
    """Distinct transfers rows that count toward the mart, plus their ``day``.

    The filter runs before the de-duplication shuffle, so only eligible rows
    move, and repeated copies collapse map-side before it; a day range is a
    plain comparison that reaches the scan.
    """
    rows = tx.select(*TRANSFER_COLUMNS).where(is_eligible(types))
    if first is not None:
        rows = rows.where(day_range("transaction_dt", first, last))
    return rows.distinct().withColumn("day", day_of("transaction_dt"))


def chargeback_rows(tx: DataFrame) -> DataFrame:
    """Distinct transfers rows with status exactly ``chargeback``, any day."""
    return tx.select(*TRANSFER_COLUMNS).where(is_chargeback()).distinct()


def chargeback_operations(tx: DataFrame) -> DataFrame:
    """One row per charged-back operation: how many chargeback rows and when."""
    return chargeback_rows(tx).groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("n_chargebacks"),
        F.min("transaction_dt").alias("first_chargeback_dt"),
        F.max("transaction_dt").alias("last_chargeback_dt"),
    )


def fx_convert(
    tx: DataFrame,
    rates: DataFrame,
    target: int = REPORTING_CURRENCY,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
) -> DataFrame:
    """Each distinct eligible row with its rate and exact converted amount."""
    rows = with_rate(eligible_rows(tx, first, last), usd_rates(rates, target, first, last))
    return rows.select(
        "operation_id",
        "transaction_dt",
        "currency_code",
        "amount",
        "rate",
        "rate_missing",
        (F.col("amount") * F.col("rate")).alias("amount_converted"),
    )


def _weighted(rows: DataFrame, tx: DataFrame, chargebacks: str) -> DataFrame:
    """Apply the chargeback mode; adds ``weight``, how often a row's amount counts."""
    if chargebacks == "keep":
        return rows.withColumn("weight", F.lit(1).cast("long"))
    if chargebacks == "exclude":
        charged = chargeback_rows(tx).select("operation_id").distinct()
        return rows.join(charged, "operation_id", "left_anti").withColumn("weight", F.lit(1).cast("long"))
    if chargebacks == "fanout":
        per_op = chargeback_rows(tx).groupBy("operation_id").agg(F.count(F.lit(1)).alias("_k"))
        return (
            rows.join(per_op, "operation_id", "left")
            .withColumn("weight", F.greatest(F.coalesce(F.col("_k"), F.lit(0)), F.lit(1)).cast("long"))
            .drop("_k")
        )
    raise ValueError(f"chargebacks must be one of {CHARGEBACK_MODES}, got {chargebacks!r}")


def aggregate_wide(converted: DataFrame) -> DataFrame:
    """Group converted rows by day and currency, keeping exact, unrounded figures.

    Expects distinct rows with ``day``, ``currency_code``, ``operation_id``,
    ``account_number_from``, ``amount``, ``rate`` and ``weight``. Output:
    ``day``, ``currency_code``, ``total`` (exact decimal sum), ``cnt`` and
    ``senders``. Every figure is combined map-side before it moves: the sum
    directly, each distinct count first per (day, currency, value), so a hot
    sender or operation never gathers in one task.
    """
    return converted.groupBy("day", "currency_code").agg(
        F.sum((F.col("amount") * F.col("weight")) * F.col("rate")).alias("total"),
        F.count_distinct("operation_id").alias("cnt"),
        F.count_distinct("account_number_from").alias("senders"),
    )


def _ratio() -> Column:
    return F.round(F.col("cnt").cast("decimal(20,0)") / F.col("senders").cast("decimal(20,0)"), 2)


def finish_metrics(wide: DataFrame) -> DataFrame:
    """The mart's six columns from :func:`aggregate_wide`, rounded half away from zero once."""
    return wide.select(
        midnight("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        F.round("total", 2).cast("decimal(16,2)").alias("amount_total"),
        F.col("cnt").alias("cnt_transactions"),
        _ratio().cast("decimal(16,2)").alias("avg_transactions_per_account"),
        F.col("senders").alias("cnt_accounts_make_transactions"),
    )


def stored_metrics(wide: DataFrame) -> DataFrame:
    """The mart in its stored types (int counts), plus ``day`` and ``fits``.

    ``fits`` is false when a figure does not fit its stored type; such a row
    must not be written. Values that do not fit become null here instead of
    failing the job, so a caller can decide per day.
    """
    amount = F.round("total", 2).try_cast("decimal(16,2)")
    cnt = F.col("cnt").try_cast("int")
    ratio = _ratio().try_cast("decimal(16,2)")
    senders = F.col("senders").try_cast("int")
    fits = (amount.isNotNull() | F.col("total").isNull()) & cnt.isNotNull() & ratio.isNotNull() & senders.isNotNull()
    return wide.select(
        midnight("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        amount.alias("amount_total"),
        cnt.alias("cnt_transactions"),
        ratio.alias("avg_transactions_per_account"),
        senders.alias("cnt_accounts_make_transactions"),
        F.col("day"),
        fits.alias("fits"),
    )


def aggregate_metrics(converted: DataFrame) -> DataFrame:
    """Group converted rows by day and currency into the mart's six columns."""
    return finish_metrics(aggregate_wide(converted))


def converted_rows(
    tx: DataFrame,
    rates: DataFrame,
    chargebacks: str = "keep",
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    target: int = REPORTING_CURRENCY,
    history: DataFrame | None = None,
) -> DataFrame:
    """Distinct eligible rows with their rate and chargeback weight, ready to aggregate.

    Chargebacks are looked up in ``history``, which is ``tx`` unless given.
    """
    rows = eligible_rows(tx, first, last)
    rows = with_rate(rows, usd_rates(rates, target, first, last))
    return _weighted(rows, tx if history is None else history, chargebacks)


def global_metrics(
    tx: DataFrame,
    rates: DataFrame,
    chargebacks: str = "keep",
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    target: int = REPORTING_CURRENCY,
) -> DataFrame:
    """The daily per-currency mart, over all days or the days ``first..last``.

    Chargeback rows are looked up over the whole of ``tx`` even when a day
    range is given, since a chargeback may come long after its operation.
    """
    return aggregate_metrics(converted_rows(tx, rates, chargebacks, first, last, target))


def ordered(mart: DataFrame) -> DataFrame:
    """Mart rows in report order: by day, then currency."""
    return mart.orderBy("date_update", "currency_from")
