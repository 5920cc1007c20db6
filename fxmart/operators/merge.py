"""Preparing batches for staging and merging them in.

A batch goes through the same steps whatever its source (database extract,
landed CSV files or a stream):

1. exact repeated rows count once;
2. columns are typed and the time is rounded half up to the whole second;
3. rows breaking a column constraint are rejected with the first reason;
4. among the remaining rows that share the primary key after rounding, the
   one with the latest original time wins; when several distinct rows share
   that latest time none of them can be trusted and all are rejected as a
   conflict. Older rows are *superseded*.

When a batch covers several load days (a backfill), step 4 runs per load day
and the latest load day's winner then wins the key, exactly as loading the
days one after the other would.

Most rows share their key with no other, and for them there is nothing to compare: only rows whose key
may repeat go through steps 1 and 4, found by a small hash per row (see :func:`mark_repeats`). So a
batch is hardly moved between tasks, unless much of it was delivered twice.

Every row of a prepared batch carries ``outcome`` (``kept``, ``rejected`` or
``superseded``) and ``reason``, so one materialised batch feeds the merge, the
quarantine and the load counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.functions.timefn import day_of
from fxmart.operators.quality import conform, first_reason, rate_checks, typed_key
from fxmart.specs import RATES, TRANSFER_ACCOUNT_KEY, TRANSFER_COLUMNS, TRANSFERS, TableSpec

KEPT, REJECTED, SUPERSEDED = "kept", "rejected", "superseded"
CONFLICT = "conflict"

# Bits that mark the hashes of repeated keys; as bitmaps they take 16 MB at most, however large the batch is.
REPEAT_BITS = 1 << 27

# Columns the account-based merge overwrites on a match.
ACCOUNT_MERGE_UPDATES = ("currency_code", "country", "status", "transaction_type", "amount")


def transfer_batch_checks() -> list[tuple[str, Column]]:
    """Reasons a transfers row is quarantined before merging, in reporting order."""
    lengths = TRANSFERS.lengths
    return [
        ("null_operation_id", F.col("operation_id").isNull()),
        ("null_status", F.col("status").isNull()),
        ("null_time", F.col("transaction_dt").isNull()),
        ("id_too_long", F.char_length("operation_id") > lengths["operation_id"]),
        ("country_too_long", F.char_length("country") > lengths["country"]),
        ("status_too_long", F.char_length("status") > lengths["status"]),
        ("type_too_long", F.char_length("transaction_type") > lengths["transaction_type"]),
    ]


def rate_batch_checks() -> list[tuple[str, Column]]:
    """Reasons a rate row is quarantined before merging, in reporting order."""
    return [*rate_checks(), ("null_time", F.col("date_update").isNull())]


def attach(rows: DataFrame, per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join per-key figures onto rows; null key parts match each other.

    The per-key side has one row per key, so a key that holds a large share of
    the rows is a skewed partition of an ordinary sort-merge join, which
    adaptive execution splits, rather than one task holding a whole group.
    """
    right = per_key.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in per_key.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(right[f"_key_{k}"]) for k in keys])
    return rows.join(right, same, "left").drop(*[f"_key_{k}" for k in keys])


def mark_repeats(rows: DataFrame, key: list[Column]) -> DataFrame:
    """``rows`` with ``_repeats``: false only where no other row has the same ``key``.

    Rows are counted by a hash of their key, which is all that moves. Each hash that occurs more than once sets
    one of a fixed number of bits, and those reach every task. A row that meets another one's bit by chance is marked too, so
    marked rows still have to be compared by their keys.
    """
    hashed = F.xxhash64(*key)
    bit = F.pmod(F.col("_hash"), F.lit(REPEAT_BITS)) + 1
    repeated = rows.select(hashed.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    bits = repeated.select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_position"))
    bitmaps = bits.groupBy("_bucket").agg(F.bitmap_construct_agg("_position").alias("_bits"))
    placed = rows.withColumn("_hash", hashed).withColumn("_bucket", F.bitmap_bucket_number(bit))
    position = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(position, F.lit(8))) == 1
    marked = placed.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_repeats", F.coalesce(is_set, F.lit(False)))
    return marked.select(*rows.columns, "_repeats")


def _prepare(rows: DataFrame, spec: TableSpec, load_day: Column | None, checks: list[tuple[str, Column]], rate_col: str | None) -> DataFrame:
    """Outcome of every distinct row; only rows whose key may repeat are compared with others."""

    def typed(distinct: DataFrame) -> DataFrame:
        distinct = distinct.withColumn("load_day", load_day if load_day is not None else F.lit(None).cast("date"))
        return conform(distinct, spec, keep_source_time=True, carry=("load_day", "copies"))

    marked = mark_repeats(rows.select(*spec.columns), typed_key(spec))
    single = typed(marked.where(~F.col("_repeats")).drop("_repeats").withColumn("copies", F.lit(1).cast("long")))
    single = single.withColumn("reason", first_reason(checks))
    single = single.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(KEPT)).otherwise(F.lit(REJECTED)))
    repeated = marked.where(F.col("_repeats")).groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("copies"))
    labelled = _label(typed(repeated), spec, checks, rate_col)
    return single.unionByName(_latest_load_wins(labelled, spec) if load_day is not None else labelled)


def _label(typed: DataFrame, spec: TableSpec, checks: list[tuple[str, Column]], rate_col: str | None) -> DataFrame:
    """Outcome of every typed row: rejected, superseded or kept (see module notes).

    Per key (and load day) the figures come from aggregates, which Spark
    combines map-side, and are joined back onto the rows.
    """
    typed = typed.withColumn("reason", first_reason(checks))
    keys = ["load_day", *spec.key]
    valid = typed.where(F.col("reason").isNull())
    if rate_col is None:
        # Rows per key and original time, then the latest time and how many distinct rows share it.
        per_time = valid.groupBy(*keys, "source_time").agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_time.groupBy(*keys).agg(
            F.max("source_time").alias("_latest"), F.max_by("_n", "source_time").alias("_n_latest")
        )
        conflict = F.col("_n_latest") > 1
    else:
        # Rate rows conflict only when they quote different rates.
        per_key = valid.groupBy(*keys).agg(
            F.max("source_time").alias("_latest"), F.min(rate_col).alias("_lo"), F.max(rate_col).alias("_hi")
        )
        conflict = F.col("_lo") != F.col("_hi")
    tagged = attach(typed, per_key, keys)
    is_valid = F.col("reason").isNull()
    if rate_col is None:
        # Rows older than the ones in conflict are superseded, as they would be by a single later row.
        conflict = conflict & (F.col("source_time") == F.col("_latest"))
    is_conflict = is_valid & F.coalesce(conflict, F.lit(False))
    outcome = (
        F.when(~is_valid, F.lit(REJECTED))
        .when(is_conflict, F.lit(REJECTED))
        .when(F.col("source_time") < F.col("_latest"), F.lit(SUPERSEDED))
        .otherwise(F.lit(KEPT))
    )
    reason = F.when(~is_valid, F.col("reason")).when(is_conflict, F.lit(CONFLICT))
    helper = [c for c in per_key.columns if c not in keys]
    return tagged.withColumn("outcome", outcome).withColumn("reason", reason).drop(*helper)


def _latest_load_wins(labelled: DataFrame, spec: TableSpec) -> DataFrame:
    """Across load days, only the latest load day's kept row keeps the key."""
    keys = list(spec.key)
    last = (
        labelled.where(F.col("outcome") == KEPT).groupBy(*keys).agg(F.max("load_day").alias("_last_load"))
    )
    tagged = attach(labelled, last, keys)
    superseded = (F.col("outcome") == KEPT) & (F.col("load_day") < F.col("_last_load"))
    return tagged.withColumn(
        "outcome", F.when(superseded, F.lit(SUPERSEDED)).otherwise(F.col("outcome"))
    ).drop("_last_load")


def prepare_transfers(
    rows: DataFrame,
    load_day: Column | None = None,
    checks: list[tuple[str, Column]] | None = None,
) -> DataFrame:
    """Label every distinct source row of a transfers batch with its outcome.

    ``load_day`` says which daily load a row belongs to (for a range of days);
    without it the whole input is one load. Output: the nine staging columns
    (time rounded), ``day``, ``source_time``, ``load_day``, ``copies`` (how often
    the row was delivered), ``outcome`` and ``reason``.
    """
    return _prepare(rows, TRANSFERS, load_day, transfer_batch_checks() if checks is None else checks, None)


def prepare_rates(rows: DataFrame, load_day: Column | None = None) -> DataFrame:
    """Label every distinct source row of a rates batch with its outcome.

    Rows that round onto one key with the same rate are the same quote: the
    latest is kept and the others superseded. Different rates on one key are
    all rejected as a conflict. Output as :func:`prepare_transfers`.
    """
    return _prepare(rows, RATES, load_day, rate_batch_checks(), "currency_code_div")


def rejected_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct source rows that the load of their own day would quarantine, with ``load_day`` and ``reason``."""
    checks, rate_col = (transfer_batch_checks(), None) if spec is TRANSFERS else (rate_batch_checks(), "currency_code_div")
    dated = rows.select(*spec.columns).where(F.col(spec.time_col).isNotNull()).distinct()
    typed = conform(dated.withColumn("load_day", day_of(spec.time_col)), spec, keep_source_time=True, carry=("load_day",))
    return _label(typed, spec, checks, rate_col).where(F.col("outcome") == REJECTED)


def kept_rows(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a prepared batch that go into staging, in staging columns plus ``day``."""
    return prepared.where(F.col("outcome") == KEPT).select(*spec.columns, "day")


def upsert(target: DataFrame, batch: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``.

    A target row whose key is in the batch is replaced by the batch row, nulls
    included; batch rows with new keys are added; other target rows stay.
    Null key parts never match. ``batch`` must hold each key once.
    """
    key = list(key)
    kept = target.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def repeated_keys(batch: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values that occur more than once in ``batch`` (nulls grouping together)."""
    key = list(key)
    return batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def has_repeated_keys(batch: DataFrame, key: tuple[str, ...] | list[str]) -> bool:
    """Whether a key value occurs more than once in ``batch``; whole keys are compared only if their hashes repeat."""
    hashes = batch.select(F.xxhash64(*key).alias("_hash"))
    return not repeated_keys(hashes, ["_hash"]).isEmpty() and not repeated_keys(batch, key).isEmpty()


def split_repeated_account_keys(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with a unique account-merge key and rows left out."""
    key = list(TRANSFER_ACCOUNT_KEY)
    counts = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    counted = attach(batch, counts, key)
    return counted.where(F.col("_n") == 1).drop("_n"), counted.where(F.col("_n") > 1).drop("_n")


def upsert_by_accounts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge on operation, both accounts and time, updating the other five columns.

    Every target row matching a batch row takes the batch's currency, country,
    status, type and amount; batch rows matching nothing are inserted whole.
    ``batch`` must hold each merge key once (see
    :func:`split_repeated_account_keys`).
    """
    key = list(TRANSFER_ACCOUNT_KEY)
    updates = batch.select(
        *key, *[F.col(c).alias(f"_new_{c}") for c in ACCOUNT_MERGE_UPDATES], F.lit(True).alias("_matched")
    )
    merged = target.join(updates, key, "left").select(
        *[
            F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in ACCOUNT_MERGE_UPDATES
            else F.col(c)
            for c in TRANSFER_COLUMNS
        ]
    )
    inserted = batch.join(target.select(*key), key, "left_anti").select(*TRANSFER_COLUMNS)
    return merged.unionByName(inserted)
