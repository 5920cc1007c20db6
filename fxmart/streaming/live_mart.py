"""Keeping the daily mart current while transfers arrive as a stream.

The mart counts distinct rows, operations and senders, so a micro-batch may only add what no earlier
one had. The stream turns every eligible row into three keys of its day and currency: the whole row, its
operation and its sender. Keys seen before are held in the query's state, kept on disk with its
checkpoint, and only new ones pass. What a batch adds is then a few small sums, stored as a partition of
its own; arrivals are neither kept nor read again. A batch that runs again after a restart
meets the state it met before and replaces its partition.

No row is dropped for being late, so the state holds every key for good: it grows with the distinct
rows, spread over the shuffle partitions. Rates are applied when the mart is read. Once all
rows have arrived the mart equals the batch mart over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxmart.functions.predicates import is_eligible
from fxmart.functions.timefn import day_of
from fxmart.operators.metrics import finish_metrics
from fxmart.operators.rates import usd_rates, with_rate
from fxmart.plans.runs import RunFolder
from fxmart.sources.warehouse import Warehouse
from fxmart.specs import TRANSFER_COLUMNS

ADDITIONS = "live_mart_additions"
ADDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("amount", T.DecimalType(28, 0)),
        T.StructField("cnt", T.LongType()),
        T.StructField("senders", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
#: Every so many batches, a batch's partition takes over the sums of all before it, so readers never open more than these.
FOLD_EVERY = 100

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_live_mart(wh: Warehouse) -> None:
    """Register the table of what each batch added."""
    wh.register(ADDITIONS, ADDITIONS_SCHEMA, "batch_id")


def mart_keys(transfers: DataFrame) -> DataFrame:
    """``(day, currency_code, kind, key, amount)``: what each eligible row may add to the mart; only whole rows carry an amount."""
    rows = transfers.select(*TRANSFER_COLUMNS).where(is_eligible())
    whole = F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in TRANSFER_COLUMNS])))
    none = F.lit(None).cast("long")
    keys = F.array(
        F.struct(F.lit("row").alias("kind"), whole.alias("key"), F.col("amount").cast("long").alias("amount")),
        F.struct(F.lit("operation").alias("kind"), F.col("operation_id").alias("key"), none.alias("amount")),
        F.struct(F.lit("sender").alias("kind"), F.col("account_number_from").cast("string").alias("key"), none.alias("amount")),
    )
    return rows.select(day_of("transaction_dt").alias("day"), "currency_code", F.inline(keys)).where("key is not null")


def _sums(additions: DataFrame) -> DataFrame:
    totals = [F.sum(c).cast(ADDITIONS_SCHEMA[c].dataType).alias(c) for c in ("amount", "cnt", "senders")]
    return additions.groupBy("day", "currency_code").agg(*totals)


def _since_fold(wh: Warehouse, session: SparkSession, last: int) -> DataFrame:
    """What the batches up to ``last`` added, from the latest one on that holds the sums of those before it."""
    first = last // FOLD_EVERY * FOLD_EVERY
    return session.table(wh.name(ADDITIONS)).where(F.col("batch_id").between(first, last))


def handle_batch(wh: Warehouse, new_keys: DataFrame, batch_id: int) -> None:
    """Store what the new keys of one micro-batch add to the mart; safe to run again for the same ``batch_id``."""
    added = new_keys.select(
        "day",
        "currency_code",
        F.col("amount").cast("decimal(19,0)").alias("amount"),
        (F.col("kind") == "operation").cast("long").alias("cnt"),
        (F.col("kind") == "sender").cast("long").alias("senders"),
    )
    added = _sums(added)
    if batch_id and batch_id % FOLD_EVERY == 0:
        added = _sums(added.unionByName(_since_fold(wh, new_keys.sparkSession, batch_id - 1).drop("batch_id")))
    run = RunFolder(wh.spark, wh.namespace, f"live-mart-{batch_id}")
    wh.replace_batch(ADDITIONS, batch_id, run.write("added", added))
    run.release()


def live_metrics(wh: Warehouse, rates: DataFrame) -> DataFrame:
    """The mart of all rows that have arrived so far, converted with ``rates``."""
    batches = wh.spark.sql(f"SHOW PARTITIONS {wh.name(ADDITIONS)}").collect()
    last = max((int(r[0].removeprefix("batch_id=")) for r in batches), default=0)
    sums = with_rate(_sums(_since_fold(wh, wh.spark, last)), usd_rates(rates))
    # One rate holds for a day and currency, so converting the sum equals adding up converted amounts.
    return finish_metrics(sums.withColumn("total", F.col("amount") * F.col("rate")))


def start_live_mart(wh: Warehouse, transfers: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining the live mart from the streaming DataFrame ``transfers``."""
    new_keys = mart_keys(transfers).dropDuplicates(["day", "currency_code", "kind", "key"])
    writer = new_keys.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: handle_batch(wh, df, batch_id)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = wh.spark.conf.get(setting)
    wh.spark.conf.set(setting, STATE_STORE)
    try:
        return writer.start()
    finally:
        wh.spark.conf.set(setting, before)
