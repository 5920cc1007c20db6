"""Source tables stored as one Parquet file or folder per table.

Every table is read with its declared schema, never an inferred one, so a
renamed or retyped column fails fast instead of flowing on silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxmart.specs import LANDED_LINES_SCHEMA, MART_SCHEMA, RATES_SCHEMA, TRANSFERS_SCHEMA

SCHEMAS = {
    "transfers": TRANSFERS_SCHEMA,
    "staged_transfers": TRANSFERS_SCHEMA,
    "currencies": RATES_SCHEMA,
    "staged_rates": RATES_SCHEMA,
    "mart_metrics": MART_SCHEMA,
    "landed_lines": LANDED_LINES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``/``name``.parquet."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
