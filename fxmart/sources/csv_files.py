"""Daily hand-off files: one folder of comma-separated files per table and day.

Files carry a header with the columns in source order. A value holding a
comma, quote or line break is double-quoted with inner quotes doubled, null
is an empty field, and times are written to the microsecond. Writing a day
again replaces its folder. Reading uses the same options, so a write followed
by a read gives back the rows exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions.timefn import as_date

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Read for a quoted empty field, to tell it from null.
EMPTY = "\x01"
READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"} | {"emptyValue": EMPTY}


def _with_empty_strings(df: DataFrame, schema: T.StructType) -> DataFrame:
    texts = {f.name: F.when(F.col(f.name) != EMPTY, F.col(f.name)).when(F.col(f.name) == EMPTY, "") for f in schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts)


def day_folder(root: str, table: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{table}/{as_date(day).isoformat()}"


def write_day_csv(df: DataFrame, root: str, table: str, day: dt.date | str) -> str:
    """Write one day's rows as CSV files under ``root/table/DAY``; returns the folder."""
    folder = day_folder(root, table, day)
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def read_day_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a day folder written by :func:`write_day_csv`, typed by ``schema``."""
    df = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(folder)
    return _with_empty_strings(df, schema)


CORRUPT = "_corrupt_record"


def read_day_csv_labelled(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a day folder with the text of records that don't parse in ``_corrupt_record``, and every record's ``file_name``.

    A record doesn't parse if a field doesn't fit its type or the number of fields is wrong. Spark parses only
    the columns a query uses, so write the result before selecting from it.
    """
    checked = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(checked)
        .options(**READ_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", "false")
        .csv(folder)
    )
    return _with_empty_strings(df.select("*", F.col("_metadata.file_name").alias("file_name")), schema)
