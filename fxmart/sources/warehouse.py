"""The warehouse: day-partitioned Parquet tables registered in one catalog namespace.

Staging transfers, staging rates and the mart are partitioned by ``day``;
quarantine tables by ``load_name``; the load log is unpartitioned. Tables are
external: their files live under the warehouse root, and a new session
re-registers them and recovers their partitions.

A day table can start from rows that lie elsewhere (:meth:`Warehouse.start_from`), such as an existing
table. Those are never copied: a day is read from there until a job writes it, and from
the warehouse's own partition ever after, even if that was left empty.

Writes replace whole partitions: a dynamic overwrite replaces exactly the
partitions present in the written rows, and :meth:`Warehouse.clear_days`
empties given days with a static overwrite of no rows. Spark stages the files
of a write and moves them into place when the job commits, so a failed write
leaves the previous partitions in place.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.functions.timefn import day_of, day_range
from fxmart.operators.joins import join_dimension
from fxmart.sources import fs
from fxmart.specs import MART, RATES, TRANSFERS, TableSpec

STAGED_TRANSFERS = "staged_transfers"
STAGED_RATES = "staged_rates"
MART_TABLE = "mart"
QUARANTINE_TRANSFERS = "quarantine_transfers"
QUARANTINE_RATES = "quarantine_rates"
QUARANTINE_MART = "quarantine_mart"
QUARANTINE_LINES = "quarantine_lines"
LOAD_LOG = "load_log"

DAY_TABLES: dict[str, TableSpec] = {STAGED_TRANSFERS: TRANSFERS, STAGED_RATES: RATES, MART_TABLE: MART}

_QUARANTINE_EXTRA = [
    T.StructField("source_time", T.TimestampNTZType()),
    T.StructField("load_day", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("load_name", T.StringType()),
]

QUARANTINE_SCHEMAS = {
    QUARANTINE_TRANSFERS: T.StructType(TRANSFERS.schema.fields + _QUARANTINE_EXTRA),
    QUARANTINE_RATES: T.StructType(RATES.schema.fields + _QUARANTINE_EXTRA),
    QUARANTINE_MART: T.StructType(
        MART.schema.fields
        + [T.StructField("reason", T.StringType()), T.StructField("load_name", T.StringType())]
    ),
    QUARANTINE_LINES: T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("load_name", T.StringType()),
        ]
    ),
}

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("distinct_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("superseded_rows", T.LongType()),
        T.StructField("updated_rows", T.LongType()),
        T.StructField("inserted_rows", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

# Rows per written file of a day partition (a few hundred MB of Parquet).
DEFAULT_ROWS_PER_FILE = 4_000_000

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Tables of one deployment: a root folder plus a catalog namespace."""

    def __init__(self, spark: SparkSession, root: str, namespace: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE):
        if not _NAME.match(namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.rows_per_file = rows_per_file
        self.partitions: dict[str, str | None] = {}
        self.day_specs: dict[str, TableSpec] = dict(DAY_TABLES)
        self.starts: dict[str, Callable[[list[dt.date] | None], DataFrame]] = {}

    # -- naming and registration ------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def register(self, table: str, schema: T.StructType, partition: str | None) -> None:
        """Register ``table`` (creating its folder) with ``partition`` columns, e.g. ``"day"``."""
        self._register(table, schema, partition)

    def register_day_table(self, table: str, spec: TableSpec) -> None:
        """Treat ``table`` as a day-partitioned table laid out by ``spec``."""
        self.day_specs[table] = spec

    def _register(self, table: str, schema: T.StructType, partition: str | None) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.root}/_catalog'")
        fs.make_dirs(self.spark, self.path(table))
        self.partitions[table] = partition
        part = f"PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet {part} "
            f"LOCATION '{self.path(table)}'"
        )
        if partition:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def init_tables(self, reset: bool = False) -> None:
        """Register every table; with ``reset`` also empty them.

        Emptying goes through Spark's own overwrite of each whole table, so
        existing rows are gone while the tables stay registered.
        """
        for table, spec in DAY_TABLES.items():
            schema = T.StructType(spec.schema.fields + [T.StructField("day", T.DateType())])
            self._register(table, schema, "day")
        for table, schema in QUARANTINE_SCHEMAS.items():
            self._register(table, schema, "load_name")
        self._register(LOAD_LOG, LOAD_LOG_SCHEMA, None)
        if reset:
            for table in [*DAY_TABLES, *QUARANTINE_SCHEMAS, LOAD_LOG]:
                self._empty(table)

    def _empty(self, table: str) -> None:
        """Overwrite the whole table with no rows (a static overwrite of every partition)."""
        view = f"_fxmart_empty_{self.namespace}_{table}"
        self.spark.createDataFrame([], self.spark.table(self.name(table)).schema).createOrReplaceTempView(view)
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key, "static")
        self.spark.conf.set(key, "static")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} SELECT * FROM {view}")
        finally:
            self.spark.conf.set(key, before)
            self.spark.catalog.dropTempView(view)

    def columns(self, table: str) -> list[str]:
        return self.spark.table(self.name(table)).columns

    # -- reads -------------------------------------------------------------

    def read(self, table: str, days: DataFrame | list[dt.date] | None = None) -> DataFrame:
        """Rows of ``table``; with ``days`` only those day partitions.

        A list of dates prunes partitions at planning time; a DataFrame of
        days (column ``day``) prunes at run time through a semi join.
        """
        df = self.spark.table(self.name(table))
        if isinstance(days, list):
            df = df.where(F.col("day").isin(days)) if days else df.where(F.lit(False))
        if table in self.starts:
            df = df.unionByName(self._unwritten(table, days if isinstance(days, list) else None))
        if days is None or isinstance(days, list):
            return df
        return df.join(days.select("day").distinct(), "day", "left_semi")

    def written_days(self, table: str) -> list[dt.date]:
        """The days that have a partition of their own, empty ones included."""
        found = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        values = [r[0].removeprefix("day=") for r in found]
        return sorted(dt.date.fromisoformat(v) for v in values if not v.startswith("__"))

    def _unwritten(self, table: str, days: list[dt.date] | None) -> DataFrame:
        """Starting rows of the wanted days that no job has written yet."""
        written = self.written_days(table)
        if days is not None:
            return self.starts[table](sorted(set(days) - set(written)))
        start = self.starts[table](None)
        return start.where(F.col("day").isNull() | ~F.col("day").isin(written)) if written else start

    def count(self, table: str) -> int:
        return self.read(table).count()

    # -- writes ------------------------------------------------------------

    def clustered(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Lay out rows for writing: by day, spread by key hash, sorted by time."""
        return self.laid_out(df, ["day"], list(spec.spread_by), [spec.time_col])

    def laid_out(self, df: DataFrame, parts: list[str], spread: list[str], order: list[str]) -> DataFrame:
        """Group rows by partition for writing, a busy partition spread over several files.

        Each partition value gets ``ceil(rows / rows_per_file)`` files, so a
        busy day is split over many tasks and a quiet one stays one file. Rows
        go to a file by a hash of ``spread`` and are sorted by ``order`` within
        it. The per-partition counts are one small row per partition value.
        """
        per_part = df.groupBy(*parts).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(self.rows_per_file))).cast("long").alias("_files")
        )
        sized = join_dimension(df, per_part, parts, "inner")
        bucket = F.pmod(F.xxhash64(*spread), F.col("_files"))
        return sized.repartition(*[F.col(p) for p in parts], bucket).sortWithinPartitions(*parts, *order).drop("_files")

    def _insert(self, table: str, df: DataFrame, mode: str, static: tuple[str, str] | None = None) -> None:
        """Insert ``df`` through the SQL of its own session (a stream's batches run in a clone).

        ``static`` names one partition, as a column and an SQL literal, to replace whatever ``df`` holds.
        """
        session = df.sparkSession
        cols = self.columns(table)
        view = f"_fxmart_write_{self.namespace}_{table}"
        if static is not None:
            column, literal = static
            df.select(*[c for c in cols if c != column]).createOrReplaceTempView(view)
            statement = f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({column} = {literal}) SELECT * FROM {view}"
        else:
            partition = self.partitions.get(table)
            df.select(*cols).createOrReplaceTempView(view)
            verb = "INSERT OVERWRITE TABLE" if mode == "overwrite" else "INSERT INTO"
            part = f"PARTITION ({partition})" if partition else ""
            statement = f"{verb} {self.name(table)} {part} SELECT * FROM {view}"
        key = "spark.sql.sources.partitionOverwriteMode"
        before = session.conf.get(key, "static")
        session.conf.set(key, "dynamic" if mode == "overwrite" and static is None else "static")
        try:
            session.sql(statement)
        finally:
            session.conf.set(key, before)
            session.catalog.dropTempView(view)

    def overwrite_days(self, table: str, df: DataFrame, clustered: bool = False) -> None:
        """Replace exactly the day partitions present in ``df`` (which carries ``day``).

        With ``clustered``, ``df`` was read from files that :meth:`clustered` laid out, so its rows aren't moved again.
        """
        spec = self.day_specs[table]
        rows = df.sortWithinPartitions("day", spec.time_col) if clustered else self.clustered(df, spec)
        self._insert(table, rows, "overwrite")

    def append_days(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to their day partitions."""
        if table in self.starts:
            days = sorted(r["day"] for r in df.select("day").distinct().collect())
            df = df.unionByName(self._unwritten(table, days).select(*df.columns))
        self._insert(table, self.clustered(df, self.day_specs[table]), "append")

    def replace_day(self, table: str, day: dt.date, df: DataFrame) -> None:
        """Replace one day partition with ``df``'s rows; no rows leaves the day empty."""
        self._insert(table, df.coalesce(1), "overwrite", ("day", f"DATE'{day.isoformat()}'"))

    def clear_days(self, table: str, days: list[dt.date]) -> None:
        """Empty the given day partitions; other days stay untouched."""
        schema = self.spark.table(self.name(table)).drop("day").schema
        empty = self.spark.createDataFrame([], schema)
        for day in days:
            self.replace_day(table, day, empty)
            # Kept, so that the day counts as written in later sessions too.
            fs.make_dirs(self.spark, f"{self.path(table)}/day={day.isoformat()}")

    def overwrite_load(self, table: str, load_name: str, df: DataFrame) -> None:
        """Replace what ``load_name`` has in quarantine by ``df``; no rows leave it with none."""
        literal = "'" + load_name.replace("\\", "\\\\").replace("'", "\\'") + "'"
        self._insert(table, df, "overwrite", ("load_name", literal))

    def replace_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Replace what one micro-batch has in a table partitioned by ``batch_id``; ``df`` must be small and not read the table."""
        self._insert(table, df.coalesce(1), "overwrite", ("batch_id", f"{int(batch_id)}L"))

    def overwrite_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Replace what one micro-batch has in a table partitioned by ``batch_id``, leaving the rows in the tasks that hold them."""
        self._insert(table, df, "overwrite", ("batch_id", f"{int(batch_id)}L"))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``, whatever the table's partition columns."""
        parts = [p.strip() for p in (self.partitions.get(table) or "").split(",") if p.strip()]
        if parts:
            others = [c for c in df.columns if c not in parts]
            df = self.laid_out(df, parts, others, [])
        self._insert(table, df, "overwrite")

    def start_from(self, table: str, df: DataFrame) -> None:
        """Let ``table`` begin with the rows of ``df``, without copying them; ``df`` must stay as it is.

        Later sessions have to name the same rows again.
        """
        spec = self.day_specs[table]
        start = df.select(*spec.columns).withColumn("day", day_of(spec.time_col))

        def rows(days: list[dt.date] | None) -> DataFrame:
            if days is None:
                return start
            if not days:
                return start.where(F.lit(False))
            # The range of times reaches the scan of the starting table.
            return start.where(day_range(spec.time_col, days[0], days[-1]) & F.col("day").isin(days))

        self.starts[table] = rows

    def merge_when_read(self, table: str, rows: Callable[[list[dt.date] | None], DataFrame]) -> None:
        """Let ``table`` hold what ``rows`` gives at each read, for the named days or for all (None), until a job writes a day."""
        self.starts[table] = rows

    def adopt(self, table: str, df: DataFrame) -> None:
        """Copy an existing table's rows into ``table`` as its starting contents."""
        spec = self.day_specs[table]
        self.overwrite_days(table, df.select(*spec.columns).withColumn("day", day_of(spec.time_col)))

    def log_load(self, row: dict) -> None:
        """Append one row of load counts to the load log."""
        values = {f.name: row.get(f.name) for f in LOAD_LOG_SCHEMA.fields}
        values["logged_at"] = values["logged_at"] or dt.datetime.now().replace(microsecond=0)
        self._insert(LOAD_LOG, self.spark.createDataFrame([values], LOAD_LOG_SCHEMA), "append")
