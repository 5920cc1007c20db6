"""Exact duplicates found through cuckoo filters over content digests.

Digests are spread over shards. Each shard keeps a cuckoo filter: a table of short
fingerprints in buckets of four, where a digest may sit in one of two buckets. Beside
each fingerprint stands the number of the stored digest it came from, so a hit is
verified against the whole digest, a withdrawn digest can be deleted, and a filter that
overflows is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import materialised

SLOTS = 4
MAX_KICKS = 200
#: Distinct digests that one shard is planned for; with 32-byte digests it then needs about 50 MB.
SHARD_DIGESTS = 500_000


class CuckooIndex:
    """A set of 32-byte digests, given as arrays of shape (n, 4) of 64-bit words; each gets a row number."""

    def __init__(self, buckets: int = 1024):
        self.keys = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self.used = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = np.uint64(buckets - 1)
        self.prints = np.zeros((buckets, SLOTS), np.uint16)
        self.rows = np.zeros((buckets, SLOTS), np.int64)
        self.random = np.random.default_rng(buckets)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(keys[:, 1] & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return prints, (keys[:, 0] & self.mask).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) & self.mask).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each key its bucket and slot, or slot -1 if it isn't stored. Only fingerprint hits are compared in full."""
        prints, first = self._places(keys)
        bucket, slot = first.copy(), np.full(len(keys), -1)
        for place in (first, self._other(prints, first)):
            at, column = np.nonzero(self.prints[place] == prints[:, None])
            same = (self.keys[self.rows[place[at], column]] == keys[at]).all(1)
            bucket[at[same]], slot[at[same]] = place[at[same]], column[same]
        return prints, bucket, slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, or -1."""
        _, bucket, slot = self._slots(keys)
        return np.where(slot >= 0, self.rows[bucket, np.maximum(slot, 0)], -1)

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Store distinct keys that aren't in the index yet; returns their row numbers."""
        rows = np.arange(self.used, self.used + len(keys))
        if self.used + len(keys) > len(self.keys):
            more = max(len(self.keys), len(keys), 1024)
            self.keys = np.concatenate([self.keys, np.zeros((more, 4), np.uint64)])
            self.live = np.concatenate([self.live, np.zeros(more, bool)])
        self.keys[rows], self.live[rows] = keys, True
        self.used += len(keys)
        if not self._place(rows):
            size = len(self.prints)
            while True:
                size *= 2
                self._clear(size)
                if self._place(np.flatnonzero(self.live)):
                    break
        return rows

    def delete(self, keys: np.ndarray) -> None:
        """Remove the keys that are stored."""
        _, bucket, slot = self._slots(keys)
        there = slot >= 0
        self.live[self.rows[bucket[there], slot[there]]] = False
        self.prints[bucket[there], slot[there]] = 0

    def _place(self, rows: np.ndarray) -> bool:
        """Put the fingerprints of stored keys into the table; False if it is too full."""
        if len(rows) and self.live.sum() > 0.9 * self.prints.size:
            return False
        prints, bucket = self._places(self.keys[rows])
        for kicks in range(MAX_KICKS):
            for _ in range(2 * SLOTS):
                if not len(rows):
                    return True
                # One newcomer per bucket and turn; the others wait.
                _, turn = np.unique(bucket, return_index=True)
                turn = turn[(self.prints[bucket[turn]] == 0).any(1)]
                slot = (self.prints[bucket[turn]] == 0).argmax(1)
                self.prints[bucket[turn], slot], self.rows[bucket[turn], slot] = prints[turn], rows[turn]
                left = np.ones(len(rows), bool)
                left[turn] = False
                rows, prints, bucket = rows[left], prints[left], bucket[left]
                full = (self.prints[bucket] != 0).all(1)
                bucket = np.where(full, self._other(prints, bucket), bucket)
            if len(rows):
                _, turn = np.unique(bucket, return_index=True)
                slot = self.random.integers(0, SLOTS, len(turn))
                out = self.prints[bucket[turn], slot].copy(), self.rows[bucket[turn], slot].copy()
                self.prints[bucket[turn], slot], self.rows[bucket[turn], slot] = prints[turn], rows[turn]
                prints[turn], rows[turn] = out
                moved = prints != 0
                rows, prints, bucket = rows[moved], prints[moved], bucket[moved]
                bucket = self._other(prints, bucket)
        return not len(rows)


def _words(column: pa.Array) -> np.ndarray:
    """A column of 32-byte digests as an array of shape (n, 4)."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.ascontiguousarray(keys).view("V32").ravel()
    _, first, inverse = np.unique(rows, return_index=True, return_inverse=True)
    return first, inverse


NO_ID = np.iinfo(np.int64).min


def _table(keys: np.ndarray, largest: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    digests = pa.array([k.tobytes() for k in keys], pa.binary())
    return pa.RecordBatch.from_arrays(
        [digests, pa.array(largest, mask=largest == NO_ID), pa.array(sizes)], ["digest", "keep_id", "group_size"]
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Largest id and number of rows of each live digest; rows of size 0 withdraw their digest once all others are in."""
    index, largest, sizes, gone = CuckooIndex(), np.zeros(0, np.int64), np.zeros(0, np.int64), []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = _words(batch.column("digest"))
        ids = batch.column("keep_id").fill_null(NO_ID).to_numpy()
        counts = batch.column("group_size").to_numpy()
        gone.append(keys[counts == 0])
        keys, ids, counts = keys[counts > 0], ids[counts > 0], counts[counts > 0]
        if not len(keys):
            continue
        first, inverse = _distinct(keys)
        rows = index.find(keys[first])
        rows[rows < 0] = index.insert(keys[first][rows < 0])
        if index.used > len(sizes):
            more = len(index.keys) - len(sizes)
            largest = np.concatenate([largest, np.full(more, NO_ID)])
            sizes = np.concatenate([sizes, np.zeros(more, np.int64)])
        np.maximum.at(largest, rows[inverse], ids)
        np.add.at(sizes, rows[inverse], counts)
    for keys in gone:
        index.delete(keys)
    live = np.flatnonzero(index.live)
    for k in range(0, len(live), 50_000):
        part = live[k : k + 50_000]
        yield _table(index.keys[part], largest[part], sizes[part])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that a text with very many copies is mostly counted before the shuffle."""
    for batch in batches:
        if batch.num_rows:
            keys = _words(batch.column("digest"))
            first, inverse = _distinct(keys)
            largest = np.full(len(first), NO_ID)
            np.maximum.at(largest, inverse, batch.column("doc_id").fill_null(NO_ID).to_numpy())
            yield _table(keys[first], largest, np.bincount(inverse).astype(np.int64))


def exact_groups(documents: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Group rows of equal text and keep the one with the largest ``doc_id``.

    Takes ``doc_id`` and ``text`` (null counts as empty). Returns one row per input
    row: ``doc_id``, ``digest`` (SHA-256 of the text), ``keep_id``, ``group_size`` and
    ``kept``. Texts of the optional ``withdrawn(text)`` are deleted from the index:
    their rows have ``kept`` false and neither ``keep_id`` nor ``group_size``. In a group without any
    ``doc_id`` all rows are kept. Repeated rows with the kept ``doc_id`` are all marked as kept.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)).alias("digest")
    digests = materialised(documents.select(F.col("doc_id").cast("long").alias("doc_id"), digest), "digests")
    entries = digests.mapInArrow(_combine, "digest binary, keep_id long, group_size long")
    if withdrawn is not None:
        entries = entries.unionByName(
            withdrawn.select(digest).distinct().select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"))
        )
    shards = max(1, -(-digests.count() // SHARD_DIGESTS), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    groups = entries.repartition(shards, "digest").mapInArrow(_index, "digest binary, keep_id long, group_size long")
    kept = F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select("doc_id", "digest", "keep_id", "group_size", kept.alias("kept"))
