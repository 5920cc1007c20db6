"""Row filters of the mart rules.

Values are compared exactly: ``'DONE'`` or ``' sbp_incoming'`` do not match.
A null in a tested column fails the test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxmart.specs import CHARGEBACK, COUNTED_TYPES, DONE


def is_completed() -> Column:
    return F.col("status") == DONE


def has_valid_accounts() -> Column:
    """Both accounts strictly positive; a null account fails."""
    return (F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)


def is_counted_type(types: tuple[str, ...] = COUNTED_TYPES) -> Column:
    return F.col("transaction_type").isin(list(types))


def is_eligible(types: tuple[str, ...] = COUNTED_TYPES) -> Column:
    """A transfers row that counts toward the mart.

    Meant for filters, where null counts as false; kept a plain conjunction
    of column comparisons so that Parquet receives every part as a pushed
    filter.
    """
    return is_completed() & has_valid_accounts() & is_counted_type(types) & F.col("transaction_dt").isNotNull()


def is_chargeback() -> Column:
    """A chargeback row; for filters, like :func:`is_eligible`."""
    return F.col("status") == CHARGEBACK
