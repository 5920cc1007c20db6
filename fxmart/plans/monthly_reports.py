"""The mart as monthly CSV reports: one file per month, in order of day and currency."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.plans.runs import RunFolder
from fxmart.session import fresh_folder
from fxmart.sources import fs
from fxmart.sources.csv_files import CSV_OPTIONS
from fxmart.specs import MART_COLUMNS, MART_SCHEMA
from fxmart.streaming.landed_files import numbered


def write_monthly_reports(mart: DataFrame, folder: str) -> list[str]:
    """Write ``yyyy-MM.csv`` per month of ``mart`` into ``folder`` and return the file names.

    Each file is written under another name and then moved into place in one step, which
    replaces an earlier report, so readers never see half a file.
    """
    spark = mart.sparkSession
    draft = fresh_folder(spark, "report-draft")
    rows = mart.select(F.date_format("date_update", "yyyy-MM").alias("month"), *MART_COLUMNS)
    rows = rows.repartition("month").sortWithinPartitions("month", "date_update", "currency_from")
    rows.write.option("maxRecordsPerFile", 0).partitionBy("month").options(**CSV_OPTIONS).csv(draft)
    fs.make_dirs(spark, folder)
    names = []
    for part in fs.list_names(spark, draft):
        if part.startswith("month="):
            [written] = [n for n in fs.list_names(spark, f"{draft}/{part}") if n.endswith(".csv")]
            names.append(f"{part.removeprefix('month=')}.csv")
            fs.replace(spark, f"{draft}/{part}/{written}", f"{folder}/{names[-1]}")
    fs.remove(spark, draft)
    return names


def read_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of the reports in ``folder`` with ``month`` (its first day) and ``line_no``, from 1 after the header."""
    lines = spark.read.text(f"{folder}/*.csv", lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    data = numbered(RunFolder(spark, "reports", uuid.uuid4().hex), lines).where("line_no > 1")
    options = {k: CSV_OPTIONS[k] for k in ("sep", "quote", "escape", "nullValue", "timestampNTZFormat")}
    values = F.from_csv("line", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MART_SCHEMA), options)
    month = F.to_date(F.concat(F.substring("file_name", 1, 7), F.lit("-01"))).alias("month")
    return data.select(month, (F.col("line_no") - 1).cast("long").alias("line_no"), values.alias("v")).select("month", "line_no", "v.*")
