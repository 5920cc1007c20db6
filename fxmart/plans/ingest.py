"""Loading batches of transfers or rates into staging.

One function serves every load: a single day extracted from the source, a
range of days, the landed CSV files or a stream's micro-batch. It

1. skips the load entirely when the batch has no rows (nothing is written);
2. prepares the batch (see :mod:`fxmart.operators.merge`) and materialises it
   once, giving every row a ``load_id``;
3. refuses a batch that still repeats a key, before anything is written;
4. merges the kept rows into the staging days they touch and replaces only
   those day partitions;
5. quarantines the rejected rows with their reason under the load's name;
6. logs the row counts before and after.

A load is repeatable: merging the same batch again gives the same staging
table, even if an earlier attempt stopped after replacing some of the days. So
a restarted load computes everything anew from the tables as they are, and never
publishes a copy that other loads have since outdated. Only the merge by accounts isn't
repeatable; see :func:`finish_account_merges`.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import as_date, day_of, day_range
from fxmart.operators.merge import (
    KEPT,
    REJECTED,
    SUPERSEDED,
    has_repeated_keys,
    kept_rows,
    prepare_rates,
    prepare_transfers,
    rate_batch_checks,
    split_repeated_account_keys,
    transfer_batch_checks,
    upsert_by_accounts,
)
from fxmart.operators.quality import first_reason
from fxmart.plans.runs import RunFolder
from fxmart.sources.landed import RATE_FILES, TRANSFER_FILES, parse_lines
from fxmart.sources.warehouse import (
    QUARANTINE_LINES,
    QUARANTINE_RATES,
    QUARANTINE_TRANSFERS,
    STAGED_RATES,
    STAGED_TRANSFERS,
    Warehouse,
)
from fxmart.specs import RATES, TRANSFERS, TableSpec

COUNT_FIELDS = (
    "rows_before",
    "source_rows",
    "distinct_rows",
    "rejected_rows",
    "superseded_rows",
    "updated_rows",
    "inserted_rows",
    "rows_after",
)


# Run folders of merges by accounts, and the marker of one that has begun to replace days.
ACCOUNT_RUNS = "accounts-"
PUBLISHING = "publishing"


class DuplicateKeyError(ValueError):
    """A batch or an append would store one key twice."""


@dataclass(frozen=True)
class LoadKind:
    """What is loaded where: the table spec, staging and quarantine tables, and the preparation."""

    label: str
    spec: TableSpec
    table: str
    quarantine: str
    prepare: Callable[[DataFrame, Column | None], DataFrame]


TRANSFER_LOAD = LoadKind("transfers", TRANSFERS, STAGED_TRANSFERS, QUARANTINE_TRANSFERS, prepare_transfers)
RATE_LOAD = LoadKind("rates", RATES, STAGED_RATES, QUARANTINE_RATES, prepare_rates)


def batch_days(df: DataFrame) -> list[dt.date]:
    """The distinct days of a batch; bounded by the batch's span of days."""
    return sorted(r["day"] for r in df.select("day").distinct().collect() if r["day"] is not None)


def prepare_batch(kind: LoadKind, rows: DataFrame, per_day: bool = False) -> DataFrame:
    """Prepared batch with a generated ``load_id`` per row (unique, not consecutive)."""
    load_day = day_of(kind.spec.time_col) if per_day else None
    return kind.prepare(rows, load_day).withColumn("load_id", F.monotonically_increasing_id())


def stage_load(
    wh: Warehouse,
    kind: LoadKind,
    rows: DataFrame,
    load_name: str,
    per_day: bool = False,
    run_id: str | None = None,
) -> RunFolder | None:
    """Prepare a batch and compute the merged staging days, without publishing.

    Returns the run folder holding ``batch``, ``counts`` and ``merged``, or
    None when the batch has no rows.
    """
    spark = wh.spark
    spec, key = kind.spec, list(kind.spec.key)
    run = RunFolder(spark, wh.namespace, run_id or load_name)
    finish_account_merges(wh)
    if rows.isEmpty():
        return None
    batch = run.write("batch", prepare_batch(kind, rows, per_day))
    kept = kept_rows(batch, spec)
    if has_repeated_keys(kept, key):
        run.release()
        raise DuplicateKeyError(f"{load_name}: the prepared batch repeats a key")
    # One small aggregate gives the outcome counts, the source rows behind them and the days the batch touches.
    tally = batch.groupBy("outcome", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies")).collect()
    outcomes = Counter()
    for r in tally:
        outcomes[r["outcome"]] += r["n"]
    days = sorted({r["day"] for r in tally if r["outcome"] == KEPT and r["day"] is not None})
    current = wh.read(kind.table, days).select(*spec.columns, "day")
    # Only days that have rows can hold a key of the batch, so the others aren't compared.
    fresh = kept.where(F.col("day").isin(batch_days(current))).select(*key, F.lit(True).alias("_replaced"))
    current = run.write("current", current.join(fresh, key, "left").select(*spec.columns, "day", "_replaced"))
    updated = current.where("_replaced").select(*key).distinct().count()
    counts = {
        "rows_before": wh.count(kind.table),
        "source_rows": sum(r["copies"] for r in tally),
        "distinct_rows": sum(outcomes.values()),
        "rejected_rows": outcomes.get(REJECTED, 0),
        "superseded_rows": outcomes.get(SUPERSEDED, 0),
        "updated_rows": updated,
        "inserted_rows": outcomes.get(KEPT, 0) - updated,
        "replaced_rows": current.count(),
    }
    run.write("counts", spark.createDataFrame([counts]))
    merged = current.where(F.col("_replaced").isNull()).drop("_replaced").unionByName(kept)
    run.write("merged", wh.clustered(merged, spec))
    return run


def publish_load(wh: Warehouse, kind: LoadKind, run: RunFolder, load_name: str) -> dict:
    """Replace the touched staging days, quarantine rejects, log counts and release the run."""
    batch = run.load("batch")
    counts = run.load("counts").first().asDict()
    merged = run.load("merged")
    wh.overwrite_days(kind.table, merged, clustered=True)
    q_cols = [c for c in wh.columns(kind.quarantine) if c != "load_name"]
    wh.overwrite_load(kind.quarantine, load_name, batch.where(F.col("outcome") == REJECTED).select(*q_cols))
    # Only the touched days changed, so the rest isn't counted again.
    counts["rows_after"] = counts["rows_before"] - counts["replaced_rows"] + merged.count()
    wh.log_load({**counts, "load_name": load_name, "table_name": kind.table})
    run.release()
    return {f: counts[f] for f in COUNT_FIELDS}


def load_batch(
    wh: Warehouse,
    kind: LoadKind,
    rows: DataFrame,
    load_name: str,
    per_day: bool = False,
    run_id: str | None = None,
) -> dict:
    """Prepare ``rows`` and upsert them into staging; returns the load's counts.

    ``per_day`` treats the rows as one load per day of their own time, loaded
    in date order (for backfills). ``run_id`` names the run's folder and
    defaults to ``load_name``. A batch without rows writes nothing.
    """
    run = stage_load(wh, kind, rows, load_name, per_day, run_id)
    if run is None:
        n = wh.count(kind.table)
        return {f: 0 for f in COUNT_FIELDS} | {"rows_before": n, "rows_after": n}
    return publish_load(wh, kind, run, load_name)


def extract_day(source: DataFrame, time_col: str, first: dt.date | str, last: dt.date | str | None = None) -> DataFrame:
    """Source rows whose time falls on ``first``..``last``; the range reaches the scan."""
    return source.where(day_range(time_col, first, last))


def ingest_transfers_day(wh: Warehouse, source: DataFrame, day: dt.date | str, run_id: str | None = None) -> dict:
    """Load one day of source transfers into staging."""
    day = as_date(day)
    rows = extract_day(source, TRANSFERS.time_col, day)
    return load_batch(wh, TRANSFER_LOAD, rows, f"transfers-{day}", run_id=run_id)


def ingest_rates_day(wh: Warehouse, source: DataFrame, day: dt.date | str, run_id: str | None = None) -> dict:
    """Load one day of source rates into staging rates."""
    day = as_date(day)
    rows = extract_day(source, RATES.time_col, day)
    return load_batch(wh, RATE_LOAD, rows, f"rates-{day}", run_id=run_id)


def ingest_range(
    wh: Warehouse, kind: LoadKind, source: DataFrame, first: dt.date | str, last: dt.date | str, run_id: str | None = None
) -> dict:
    """Load every day of ``first``..``last`` in one job, with day-by-day semantics."""
    first, last = as_date(first), as_date(last)
    rows = extract_day(source, kind.spec.time_col, first, last)
    return load_batch(wh, kind, rows, f"{kind.label}-{first}-{last}", per_day=True, run_id=run_id)


def append_batch(wh: Warehouse, kind: LoadKind, rows: DataFrame, load_name: str) -> dict:
    """Add a prepared batch to staging without merging; refuse any key already stored."""
    spec, key = kind.spec, list(kind.spec.key)
    finish_account_merges(wh)
    if rows.isEmpty():
        return {"appended_rows": 0}
    run = RunFolder(wh.spark, wh.namespace, f"append-{load_name}")
    batch = run.write("batch", prepare_batch(kind, rows))
    kept = kept_rows(batch, spec)
    current = wh.read(kind.table, batch_days(kept)).select(*key)
    clashes = has_repeated_keys(kept, key) or not kept.join(current, key, "left_semi").isEmpty()
    if clashes:
        run.release()
        raise DuplicateKeyError(f"{load_name}: staging already holds keys of this batch")
    n = kept.count()
    wh.append_days(kind.table, kept)
    q_cols = [c for c in wh.columns(kind.quarantine) if c != "load_name"]
    wh.overwrite_load(kind.quarantine, load_name, batch.where(F.col("outcome") == REJECTED).select(*q_cols))
    run.release()
    return {"appended_rows": n}


def load_by_accounts(wh: Warehouse, rows: DataFrame, load_name: str) -> dict:
    """Merge a transfers batch on operation, both accounts and time.

    The batch is prepared as any load; rows whose account-merge key repeats
    within it are left out and quarantined as ``repeated_merge_key``. Matching
    staging rows take the batch's currency, country, status, type and amount;
    other batch rows are inserted. Only the touched days are rewritten.
    """
    run = RunFolder(wh.spark, wh.namespace, f"{ACCOUNT_RUNS}{load_name}")
    if run.done(PUBLISHING):
        return _publish_by_accounts(wh, run)
    finish_account_merges(wh)
    if rows.isEmpty():
        return {"left_out_rows": 0}
    batch = run.write("batch", prepare_batch(TRANSFER_LOAD, rows))
    unique, left_out = split_repeated_account_keys(kept_rows(batch, TRANSFERS))
    current = wh.read(STAGED_TRANSFERS, batch_days(unique)).select(*TRANSFERS.columns)
    run.write("left_out", left_out)
    run.write("merged", upsert_by_accounts(current, unique).withColumn("day", day_of("transaction_dt")))
    run.write(PUBLISHING, wh.spark.createDataFrame([(load_name,)], "load_name string"))
    return _publish_by_accounts(wh, run)


def _publish_by_accounts(wh: Warehouse, run: RunFolder) -> dict:
    """Replace the touched days by a finished merge by accounts, quarantine what it left out and release the run."""
    load_name = run.load(PUBLISHING).first()["load_name"]
    batch, left_out = run.load("batch"), run.load("left_out")
    wh.overwrite_days(STAGED_TRANSFERS, run.load("merged"))
    q_cols = [c for c in wh.columns(QUARANTINE_TRANSFERS) if c not in ("load_name", "reason", "source_time", "load_day")]
    rejected = batch.where(F.col("outcome") == REJECTED).select(*q_cols, "source_time", "load_day", "reason")
    repeated = (
        left_out.select(*q_cols)
        .withColumn("source_time", F.lit(None).cast("timestamp_ntz"))
        .withColumn("load_day", F.lit(None).cast("date"))
        .withColumn("reason", F.lit("repeated_merge_key"))
    )
    wh.overwrite_load(QUARANTINE_TRANSFERS, load_name, rejected.unionByName(repeated))
    n_left = left_out.count()
    run.release(first=PUBLISHING)
    return {"left_out_rows": n_left}


def finish_account_merges(wh: Warehouse) -> None:
    """Publish merges by accounts that stopped while replacing days.

    Rows with a null account never match, so merging them again onto half-replaced
    days would double them. A stopped merge is therefore completed from its
    finished copy, before any other job reads or writes staging.
    """
    for run in RunFolder.all(wh.spark, wh.namespace):
        if run.name.startswith(ACCOUNT_RUNS) and run.done(PUBLISHING):
            _publish_by_accounts(wh, run)


def load_landed(wh: Warehouse, lines: DataFrame, kind: LoadKind, load_name: str, run_id: str | None = None) -> dict:
    """Load the landed files of one table: parse, quarantine bad lines, upsert the good rows.

    The lines are parsed once into the run folder. The good rows of all files
    form one batch (repeated lines count once) and go through
    :func:`load_batch`; malformed lines, and those with a value that staging
    refuses (such as one too long), are quarantined with file, line number and
    reason under ``load_name``.
    """
    layout = TRANSFER_FILES if kind is TRANSFER_LOAD else RATE_FILES
    run = RunFolder(wh.spark, wh.namespace, f"parsed-{run_id or load_name}")
    refused = first_reason(transfer_batch_checks() if kind is TRANSFER_LOAD else rate_batch_checks())
    parsed = run.write("parsed", parse_lines(lines, layout).withColumn("reason", F.coalesce("reason", refused)))
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    wh.overwrite_load(QUARANTINE_LINES, load_name, bad)
    good = parsed.where(F.col("reason").isNull()).select(*kind.spec.columns)
    counts = load_batch(wh, kind, good, load_name, run_id=run_id)
    counts["malformed_lines"] = bad.count()
    run.release()
    return counts
