"""The daily load by way of hand-off files: a day's source rows are landed as CSV folders, which staging is loaded from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import as_date
from fxmart.plans.ingest import RATE_LOAD, TRANSFER_LOAD, LoadKind, extract_day, load_batch
from fxmart.plans.runs import RunFolder
from fxmart.session import fresh_folder
from fxmart.sources import csv_files, fs
from fxmart.sources.warehouse import QUARANTINE_LINES, Warehouse

UNREADABLE = "unreadable_record"


def load_folder(wh: Warehouse, kind: LoadKind, folder: str, load_name: str) -> dict:
    """Load one CSV folder into staging; records that can't be read are quarantined with their text."""
    run = RunFolder(wh.spark, wh.namespace, f"read-{load_name}")
    read = run.write("read", csv_files.read_day_csv_labelled(wh.spark, folder, kind.spec.schema))
    bad = read.where(F.col(csv_files.CORRUPT).isNotNull()).select(
        "file_name", F.lit(None).cast("int").alias("line_no"), F.col(csv_files.CORRUPT).alias("line"), F.lit(UNREADABLE).alias("reason")
    )
    wh.overwrite_load(QUARANTINE_LINES, load_name, bad)
    counts = load_batch(wh, kind, read.where(F.col(csv_files.CORRUPT).isNull()).select(*kind.spec.columns), load_name)
    counts["unreadable_records"] = bad.count()
    run.release()
    return counts


def load_csv_day(wh: Warehouse, transfers: DataFrame, rates: DataFrame, day: dt.date | str) -> dict:
    """Land one day of both sources as CSV folders, load staging from them, then remove them.

    A table without rows that day gets no folder and changes nothing. After a failed load
    the folders stay for inspection; running the day again lands new ones and gives the same tables.
    """
    day, landing, counts = as_date(day), fresh_folder(wh.spark, "landing"), {}
    for kind, source in ((RATE_LOAD, rates), (TRANSFER_LOAD, transfers)):
        rows = extract_day(source, kind.spec.time_col, day).select(*kind.spec.columns)
        if not rows.isEmpty():
            folder = csv_files.write_day_csv(rows, landing, kind.label, day)
            counts[kind.label] = load_folder(wh, kind, folder, f"{kind.label}-{day}")
    fs.remove(wh.spark, landing)
    return counts
