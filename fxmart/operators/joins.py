"""Joins against small dimension tables.

A dimension is broadcast only after its row count has been checked against a
bound; above the bound the join is left to Spark's shuffle strategies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension is shipped to every task instead of shuffled.
# A rate row is well under 100 bytes, so this stays far below executor memory.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap however
    large the dimension turns out to be.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` when its size is proven small."""
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
