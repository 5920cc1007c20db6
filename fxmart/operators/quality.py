"""Conforming source rows to staging, and finding rows staging would refuse.

Staging stores times in whole seconds, so conforming rounds every time half
up; keys are checked after rounding because rounding can make two source rows
share a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import day_of, round_to_second
from fxmart.specs import RATES, TRANSFER_ACCOUNT_KEY, TRANSFER_COLUMNS, TRANSFERS, TableSpec


def conform(
    df: DataFrame, spec: TableSpec, keep_source_time: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Bind columns by name to ``spec``'s types and round its time to the second.

    A value that cannot be typed becomes null. Adds ``day``, the date of the
    rounded time, and with ``keep_source_time`` also ``source_time``, the
    unrounded value used to decide between rows that round to one key.
    Columns named in ``carry`` pass through unchanged.
    """
    cols: list[Column] = []
    for field in spec.schema.fields:
        c = F.col(field.name).try_cast(field.dataType)
        if field.name == spec.time_col:
            c = round_to_second(c)
        cols.append(c.alias(field.name))
    if keep_source_time:
        cols.append(F.col(spec.time_col).try_cast("timestamp_ntz").alias("source_time"))
    cols.extend(F.col(c) for c in carry)
    out = df.select(*cols)
    return out.withColumn("day", day_of(spec.time_col))


def typed_key(spec: TableSpec) -> list[Column]:
    """The primary key of a source row as :func:`conform` makes it."""
    types = {f.name: f.dataType for f in spec.schema.fields}
    cols = {k: F.col(k).try_cast(types[k]) for k in spec.key}
    return [round_to_second(c) if k == spec.time_col else c for k, c in cols.items()]


def conform_transfers(df: DataFrame) -> DataFrame:
    return conform(df, TRANSFERS)


def conform_rates(df: DataFrame) -> DataFrame:
    return conform(df, RATES)


def _reasons(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (input row, reason) for every failed check, as column ``reason``."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return df.withColumn("reason", F.explode(F.filter(arr, lambda x: x.isNotNull())))


def transfer_checks(spec: TableSpec = TRANSFERS) -> list[tuple[str, Column]]:
    """Column constraints of staged transfers, as (reason, failing condition)."""
    return [
        ("id_too_long", F.char_length("operation_id") > spec.lengths["operation_id"]),
        ("country_too_long", F.char_length("country") > spec.lengths["country"]),
        ("status_too_long", F.char_length("status") > spec.lengths["status"]),
        ("type_too_long", F.char_length("transaction_type") > spec.lengths["transaction_type"]),
        ("null_status", F.col("status").isNull()),
        ("null_time", F.col("transaction_dt").isNull()),
    ]


def rate_checks() -> list[tuple[str, Column]]:
    """Constraints of staged rates, as (reason, failing condition)."""
    return [
        ("null_code", F.col("currency_code").isNull() | F.col("currency_code_with").isNull()),
        ("null_rate", F.col("currency_code_div").isNull()),
        ("rate_not_positive", F.col("currency_code_div") <= 0),
        ("self_pair", F.col("currency_code") == F.col("currency_code_with")),
    ]


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The first failing check's name, or null when the row passes them all."""
    expr = None
    if not checks:
        return F.lit(None).cast("string")
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def constraint_violations_transfers(tx: DataFrame) -> DataFrame:
    """Rows breaking a staging constraint: one row per values and reason, with counts."""
    keys = ["operation_id", "status", "transaction_dt", "reason"]
    return _reasons(tx, transfer_checks()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def constraint_violations_rates(rates: DataFrame) -> DataFrame:
    """Rate rows breaking a staging constraint: one row per values and reason, with counts."""
    keys = ["date_update", "currency_code", "currency_code_with", "reason"]
    return _reasons(rates, rate_checks()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def key_violations_transfers(tx: DataFrame) -> DataFrame:
    """Primary-key values with a null part or held by several distinct rows, after rounding."""
    rows = tx.select(*TRANSFER_COLUMNS).distinct()
    rows = rows.withColumn("transaction_dt", round_to_second("transaction_dt"))
    key = list(TRANSFERS.key)
    null_part = F.col("operation_id").isNull() | F.col("transaction_dt").isNull() | F.col("status").isNull()
    counted = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(null_part | (F.col("n_rows") >= 2)).select(
        "operation_id",
        "transaction_dt",
        "status",
        "n_rows",
        F.when(null_part, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("kind"),
    )


def key_violations_rates(rates: DataFrame) -> DataFrame:
    """Rate key values with a null part or several distinct rows, and pair-days quoted twice."""
    rows = rates.select("date_update", "currency_code", "currency_code_with", "currency_code_div").distinct()
    null_part = F.col("currency_code").isNull() | F.col("currency_code_with").isNull() | F.col("date_update").isNull()
    keyed = (
        rows.groupBy("currency_code", "currency_code_with", "date_update")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(null_part | (F.col("n_rows") >= 2))
        .select(
            "currency_code",
            "currency_code_with",
            day_of("date_update").alias("day"),
            "date_update",
            F.when(null_part, F.lit("null_key")).otherwise(F.lit("duplicate")).alias("kind"),
            "n_rows",
        )
    )
    per_day = (
        rows.where(F.col("currency_code_div").isNotNull())
        .withColumn("day", day_of("date_update"))
        .groupBy("currency_code", "currency_code_with", "day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("currency_code_div").alias("n_rates"))
        .where(F.col("n_rates") >= 2)
        .select(
            "currency_code",
            "currency_code_with",
            "day",
            F.lit(None).cast("timestamp_ntz").alias("date_update"),
            F.lit("rates_per_day").alias("kind"),
            "n_rows",
        )
    )
    return keyed.unionByName(per_day)


def exact_duplicate_rows(tx: DataFrame) -> DataFrame:
    """Contents delivered two or more times, with how often each occurs."""
    return (
        tx.groupBy(*TRANSFER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def rounding_report(tx: DataFrame) -> DataFrame:
    """Each distinct source time, its whole-second value and whether its date moves."""
    times = tx.select("transaction_dt").where(F.col("transaction_dt").isNotNull()).distinct()
    rounded = round_to_second("transaction_dt")
    return times.select(
        "transaction_dt",
        rounded.alias("rounded"),
        (day_of(rounded) != day_of("transaction_dt")).alias("day_changed"),
    )


def merge_key_collisions(tx: DataFrame) -> DataFrame:
    """Keys of the account-based merge held by several distinct rows, after rounding."""
    rows = tx.select(*TRANSFER_COLUMNS).distinct()
    rows = rows.withColumn("transaction_dt", round_to_second("transaction_dt"))
    key = list(TRANSFER_ACCOUNT_KEY)
    rows = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    return (
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("status")).alias("statuses"))
        .where(F.col("n_rows") >= 2)
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows of each named table, nulls comparing equal."""
    parts = []
    for name, df in tables.items():
        per_content = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            per_content.agg(
                F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
