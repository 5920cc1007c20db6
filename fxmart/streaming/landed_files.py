"""Picking up landed CSV files as they appear in a watched folder.

Files are read line by line, a large one in several tasks, and numbered from the
line counts of their parts. The file source's checkpoint records which files
were processed, so every file is parsed once, also across restarts; a
micro-batch that runs again replaces its own output.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxmart.plans.runs import RunFolder
from fxmart.sources.landed import TRANSFER_FILES, LandedLayout, parse_lines
from fxmart.sources.warehouse import QUARANTINE_LINES, Warehouse
from fxmart.specs import RATES_SCHEMA, TRANSFERS_SCHEMA

LANDED_ROWS = "landed_rows"


def landed_lines_stream(spark: SparkSession, watch_dir: str) -> DataFrame:
    """Stream of (file_name, block, line) for every ``*.csv`` file under ``watch_dir``.

    ``file_name`` is the file's path relative to ``watch_dir``; ``block`` is where the part of the file starts that a task reads.
    """
    raw = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(watch_dir)
    )
    anchor = re.sub(r"^[a-z]+:/*", "/", watch_dir.rstrip("/"))
    rel = F.regexp_extract(F.col("_metadata.file_path"), re.escape(anchor) + "/(.*)$", 1)
    return raw.select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered(run: RunFolder, lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from (file_name, block, line), counting from 1 in each file.

    A task reads a part of a file in order, so a line's place in its part follows from generated ids; the
    lines of earlier parts are added from one count per part.
    """
    placed = run.write("lines", lines.withColumn("id", F.monotonically_increasing_id()))
    parts = placed.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    line_no = (F.col("before") + F.col("id") - F.col("first") + 1).cast("int").alias("line_no")
    return placed.join(parts, ["file_name", "block"]).select("file_name", line_no, "line")


def prepare_landed_stream(wh: Warehouse, layout: LandedLayout = TRANSFER_FILES) -> None:
    """Register the table receiving the good rows of picked-up files."""
    fields = [T.StructField(c, t) for c, t in _types(layout)]
    schema = T.StructType(
        fields
        + [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    wh.register(LANDED_ROWS, schema, "batch_id")


def _types(layout: LandedLayout) -> list[tuple[str, T.DataType]]:
    schema = TRANSFERS_SCHEMA if layout is TRANSFER_FILES else RATES_SCHEMA
    return [(f.name, f.dataType) for f in schema.fields]


def handle_batch(wh: Warehouse, lines: DataFrame, batch_id: int, layout: LandedLayout = TRANSFER_FILES) -> None:
    """Parse the files of one micro-batch; good rows and rejects replace this batch's earlier output."""
    run = RunFolder(wh.spark, wh.namespace, f"stream-landed-{batch_id}")
    parsed = run.write("parsed", parse_lines(numbered(run, lines), layout))
    good = parsed.where(F.col("reason").isNull()).select(
        *layout.columns, "file_name", "line_no", F.lit(batch_id).cast("long").alias("batch_id")
    )
    wh.overwrite_partitions(LANDED_ROWS, good)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    wh.overwrite_load(QUARANTINE_LINES, f"stream-landed-{batch_id}", bad)
    run.release()


def start_landed_stream(wh: Warehouse, watch_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start parsing landed transaction files that appear under ``watch_dir``."""
    lines = landed_lines_stream(wh.spark, watch_dir)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: handle_batch(wh, df, batch_id)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
