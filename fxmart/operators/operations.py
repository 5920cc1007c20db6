"""The operations table: one row per operation instead of one per status step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.specs import CHARGEBACK, STATUS_ORDER

DETAILS = ("account_number_from", "account_number_to", "currency_code", "country", "transaction_type", "amount")


def _latest(column: str) -> Column:
    """The non-null value with the latest time, the largest one if times tie."""
    return F.max(F.when(F.col(column).isNotNull(), F.struct("transaction_dt", column)))[column].alias(column)


def build_operations(tx: DataFrame) -> DataFrame:
    """Latest details, first time of every status and number of chargebacks per operation.

    Rows without time or status are left out. A later step may lack a detail that an
    earlier one had, so each detail is chosen by itself. Row order and repeated rows don't matter.
    """
    steps = tx.where("transaction_dt is not null and status is not null")
    times = [F.min(F.when(F.col("status") == s, F.col("transaction_dt"))).alias(f"{s}_at") for s in STATUS_ORDER]
    chargebacks = F.count_distinct(F.when(F.col("status") == CHARGEBACK, F.col("transaction_dt"))).alias("n_chargebacks")
    return steps.groupBy("operation_id").agg(*map(_latest, DETAILS), *times, chargebacks)
