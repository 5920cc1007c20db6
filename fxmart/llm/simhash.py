"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code.

A 64-bit fingerprint is read as two blocks of 31 bits (two bits stay over). Two
fingerprints that differ in at most three bits differ in at most one bit of some
block. The anchors of a block are the codewords of the perfect Hamming code of
length 31, which lie within one bit (the covering radius) of every value. So a
fingerprint is copied to every anchor within 1 + 1 = 2 bits, 1 or 16 per block, and
each close pair meets at the anchor nearest to either of the two. Fingerprints are
compared per anchor, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import connected_components, materialised, row_key, runs, text_batches, whole_groups

BLOCK = 31
MAX_BITS = 3
SEED = 42

#: Groups up to this size are compared by shifted arrays, larger ones by a search from fingerprint to fingerprint.
SMALL_GROUP = 8


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of its shingles' XXH64 values."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - shingle + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def syndromes(values: np.ndarray) -> np.ndarray:
    """For 31-bit values: 0 for a codeword, else one more than the bit whose flip makes it one."""
    out = np.zeros(len(values), np.int64)
    for bit in range(BLOCK):
        out ^= np.where((values >> np.uint64(bit)) & np.uint64(1), bit + 1, 0)
    return out


#: For each syndrome, the flips that lead to the codewords within two bits: one single bit and fifteen pairs.
FLIPS = np.array(
    [[1 << (s - 1)] + [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32) if i < i ^ s] if s else [0] * 16 for s in range(32)],
    np.uint64,
)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor keys of each fingerprint in both blocks, and the fingerprint beside each key."""
    keys, owners = [], []
    for block in range(2):
        values = (prints >> np.uint64(block * BLOCK)) & np.uint64((1 << BLOCK) - 1)
        syndrome = syndromes(values)
        near = values[:, None] ^ FLIPS[syndrome]
        use = np.ones(near.shape, bool)
        use[syndrome == 0, 1:] = False
        keys.append((near | np.uint64(block << BLOCK))[use])
        owners.append(np.broadcast_to(prints[:, None], near.shape)[use])
    return np.concatenate(keys), np.concatenate(owners)


def links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever close pairs join, one per newly reached fingerprint rather than one per pair."""
    left, right, rest = [], [], prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            close = np.bitwise_count(rest ^ one) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                left.append(np.full(len(found), one))
                right.append(found)
                queue.extend(found)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle) for _, texts in text_batches(batch, "text") for t in texts]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), column], ["doc_id", "row_key", "print"])

    return run


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = anchors(batch.column("print").to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], ["anchor", "print"])


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            keys = table.column("anchor").to_numpy()
            prints = table.column("print").to_numpy().view(np.uint64)
            starts, sizes = runs(keys)
            small = np.repeat(sizes <= SMALL_GROUP, sizes)
            few_keys, few = keys[small], prints[small]
            left, right = [], []
            for shift in range(1, SMALL_GROUP):
                met = (few_keys[shift:] == few_keys[:-shift]) & (np.bitwise_count(few[shift:] ^ few[:-shift]) <= max_bits)
                left.append(few[:-shift][met])
                right.append(few[shift:][met])
            for i in np.flatnonzero(sizes > SMALL_GROUP):
                a, b = links(prints[starts[i] : starts[i] + sizes[i]], max_bits)
                left.append(a)
                right.append(b)
            a, b = np.concatenate(left), np.concatenate(right)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in range(2)], ["a", "b"]
            )

    return run


def simhash_groups(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``row_key``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest ``doc_id`` of the group) and ``keeper_key``, the
    ``row_key`` of the one row to keep of the group. Null and blank texts have
    fingerprint zero and group like any other; rows without ``doc_id`` take part and
    are kept only if their group has no numbered row.

    Equal fingerprints are compared once. ``max_bits`` can be at most 3, for which
    the anchors are complete.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_key", row_key("doc_id", "text"))
    prints = materialised(rows.mapInArrow(_fingerprints(shingle), "doc_id long, row_key long, print long"), "prints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row_key")).alias("first")
    distinct = materialised(prints.groupBy("print").agg(first), "distinct-prints")
    met = distinct.select("print").mapInArrow(_to_anchors, "anchor long, print long")
    met = met.repartition("anchor").sortWithinPartitions("anchor")
    joined = connected_components(met.mapInArrow(_compare(max_bits), "a long, b long"))
    owned = distinct.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    firsts = owned.groupBy("component").agg(F.min("first").alias("first"))
    named = owned.select("print", "component").join(firsts, "component").select("print", "first.*")
    named = named.select("print", F.col("doc_id").alias("component_id"), F.col("row_key").alias("keeper_key"))
    return prints.join(named, "print").select(
        "doc_id",
        "row_key",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        "keeper_key",
    )


def drop_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row left of each group of near copies, all columns unchanged."""
    groups = simhash_groups(documents, shingle, max_bits)
    keep = groups.where("row_key = keeper_key").select("row_key").distinct()
    key = row_key(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = documents.select(key.alias("row_key"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    return rows.join(keep, "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row")).select("row.*")
