"""Removing every long byte string that occurs more than once in a corpus, by sorting suffixes.

Sorting the suffixes at all positions would move each byte hundreds of times. It is enough
to sort at anchors: of each window of 200 bytes, the stretch of 64 bytes with the smallest
hash. Equal windows have equal anchors at equal places, so a repeated window shows as two
anchors whose surroundings agree far enough to both sides. Anchors that occur once, most of them, drop out
after one shuffle of hashes, and those with entirely equal surroundings are settled.

The others are settled by suffix sorting, deep-shallow: a multikey sort by the first
few bytes, then a blind trie for each group that still agrees. It looks only at
the bytes where its members part. Neighbours in the order share the longest prefixes. One
order of what follows the anchors and one of what precedes them, read backwards, give how far repeats reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import materialised, row_key, runs, text_batches, whole_groups

LENGTH = 200
ANCHOR = 64
#: How far an anchor can lie behind the start of its window.
REACH = LENGTH - ANCHOR
#: Window starts per piece of text hashed at once, so that temporary arrays stay in the processor's cache.
PIECE = 1 << 17
SHALLOW = 16
#: Different surroundings of one anchor that a task sorts at once, about 300 bytes each. Anchors with more are settled by counting.
GROUP_ROWS = 200_000

_random = np.random.default_rng(7)
BYTES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(0, 1 << 62, 12, np.uint64) * np.uint64(4) + np.uint64(3)
PLACE_BITS = np.uint64(20)
PLACES = np.uint64((1 << 20) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, with a hash of each anchor and one of its surroundings."""
    whole, found, last = np.frombuffer(text, np.uint8), [], -1
    for first in range(0, len(text) - LENGTH + 1, PIECE):
        # Enough on both sides for the surroundings of every anchor of these windows.
        left = max(0, first - REACH)
        part = whole[left : first + PIECE + REACH + LENGTH]
        hashes = BYTES[part]
        size = 1
        for factor in FACTORS[:6]:
            hashes = hashes[:-size] * factor + hashes[size:]
            size *= 2
        mixed = _mixed(hashes)
        # The smallest hash of each window, with its place in the low bits: the first one if hashes tie.
        low = (mixed & ~PLACES) | np.arange(len(mixed), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - (REACH + 1 - width)], low[REACH + 1 - width :])
        at = (low[first - left : first - left + PIECE] & PLACES).astype(np.int64)
        at = at[np.concatenate(([True], at[1:] != at[:-1]))]
        at = at[at + left > last]
        if not len(at):
            continue
        last = int(at[-1]) + left
        begin, end = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(part))
        around = (at - begin).astype(np.uint64) * np.uint64(512) + (end - at).astype(np.uint64)
        for i, factor in enumerate(FACTORS[6:]):
            around = around * factor + hashes[np.clip(at - REACH + min(i * ANCHOR, REACH + LENGTH - ANCHOR), begin, end - ANCHOR)]
        found.append((at + left, mixed[at], _mixed(around)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    places, own, around = (np.concatenate(x) for x in zip(*found))
    return places, own, around


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for start, texts in text_batches(batch, "text"):
            found = [anchors(t) for t in texts]
            sizes = [len(f[0]) for f in found]
            places, own, around = (np.concatenate(x) for x in zip(*found))
            columns = [np.repeat(keys[start : start + len(texts)], sizes), places.astype(np.int32), own.view(np.int64), around.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "place", "anchor", "around"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What precedes each wanted anchor, read backwards, and what follows it."""
    for batch in batches:
        wanted = batch.column("wanted").to_pylist()
        for start, texts in text_batches(batch, "text"):
            rows = [(batch.column("key")[start + i].as_py(), text, w) for i, text in enumerate(texts) for w in wanted[start + i]]
            if rows:
                keys, places = [k for k, _, _ in rows], [w["place"] for _, _, w in rows]
                before = [t[max(0, w["place"] - REACH) : w["place"]][::-1] for _, t, w in rows]
                behind = [t[w["place"] + ANCHOR : w["place"] + LENGTH] for _, t, w in rows]
                columns = [pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array([w["anchor"] for *_, w in rows], pa.int64())]
                columns += [pa.array([w["lone"] for *_, w in rows], pa.bool_()), pa.array(before, pa.binary()), pa.array(behind, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "place", "anchor", "lone", "before", "behind"])


def _matrix(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of equal width, padded with a byte that no UTF-8 text holds, and their lengths."""
    strings = column.to_pylist()
    padded = b"".join(s.ljust(REACH, b"\xff") for s in strings)
    return np.frombuffer(padded, np.uint8).reshape(-1, REACH), np.fromiter(map(len, strings), np.int64, len(strings))


def trie_order(rows: np.ndarray) -> list[int]:
    """Order of byte strings by a blind trie: each node knows only where its members first differ, and branches there."""
    order, open_nodes = [], [np.arange(len(rows))]
    while open_nodes:
        members = open_nodes.pop()
        parts = (rows[members] != rows[members[0]]).any(0) if len(members) > 1 else np.zeros(1, bool)
        if not parts.any():
            order.extend(members.tolist())
            continue
        branch = rows[members, parts.argmax()]
        open_nodes.extend(members[branch == b] for b in np.unique(branch)[::-1])
    return order


def suffix_order(groups: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order of byte strings within groups: by the first ``SHALLOW`` bytes, then by a trie for each set that agrees so far."""
    words = np.ascontiguousarray(rows[:, :SHALLOW]).view(">u8")
    order = np.lexsort((*words.T[::-1], groups))
    same = (groups[order[1:]] == groups[order[:-1]]) & (words[order[1:]] == words[order[:-1]]).all(1)
    starts, sizes = runs(np.cumsum(np.concatenate(([0], ~same))))
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        members = order[start : start + size]
        order[start : start + size] = members[trie_order(rows[members])]
    return order


def _shared(rows: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length of the common prefix of rows ``i`` and ``j``."""
    differ = rows[i] != rows[j]
    return np.minimum(np.where(differ.any(1), differ.argmax(1), rows.shape[1]), sizes[i])


def _nearest(groups: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the longest prefix it shares with another of its group, and that other row."""
    order = suffix_order(groups, rows)
    length, partner = np.full(len(rows), -1), np.arange(len(rows))
    one, two = order[:-1], order[1:]
    together = groups[one] == groups[two]
    one, two = one[together], two[together]
    for i, j in ((one, two), (two, one)):
        shared = _shared(rows, sizes, i, j)
        better = shared > length[i]
        length[i[better]], partner[i[better]] = shared[better], j[better]
    return length, partner


def reaches(groups: np.ndarray, before: np.ndarray, before_sizes: np.ndarray, behind: np.ndarray, behind_sizes: np.ndarray):
    """How far repeats of ``LENGTH`` bytes around each anchor reach to the left and to the right of its place; 0 without any."""
    left, by_left = _nearest(groups, before, before_sizes)
    right, by_right = _nearest(groups, behind, behind_sizes)
    every = np.arange(len(groups))
    possible = (left >= 0) & (left + right >= REACH)
    sure = (left + _shared(behind, behind_sizes, every, by_left) >= REACH) & (right + _shared(before, before_sizes, every, by_right) >= REACH)
    out_left, out_right = np.where(possible & sure, left, 0), np.where(possible & sure, right + ANCHOR, 0)
    # The longest match to one side may be too short on the other. Then every window in reach is looked up in its group.
    unsure = np.isin(groups, np.unique(groups[possible & ~sure])) & possible
    if unsure.any():
        for offset in range(REACH + 1):
            rows = np.flatnonzero(unsure & (left >= offset) & (right >= REACH - offset))
            if len(rows) > 1:
                marks = np.ascontiguousarray(groups[rows]).view(np.uint8).reshape(len(rows), -1)
                windows = np.ascontiguousarray(np.hstack([marks, before[rows, :offset], behind[rows, : REACH - offset]]))
                _, inverse, counts = np.unique(windows.view(f"V{windows.shape[1]}").ravel(), return_inverse=True, return_counts=True)
                again = rows[counts[inverse] > 1]
                out_left[again] = np.maximum(out_left[again], offset)
                out_right[again] = np.maximum(out_right[again], LENGTH - offset)
    return out_left, out_right


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "anchor"):
        left, right = reaches(table.column("anchor").to_numpy(), *_matrix(table.column("before")), *_matrix(table.column("behind")))
        found = table.column("lone").to_numpy(zero_copy_only=False) & (right > 0)
        places = table.column("place").to_numpy()
        columns = [table.column("key").to_numpy()[found], (places - left)[found], (places + right)[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "start", "stop"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        for first, texts in text_batches(batch, "text"):
            kept, figures = [], []
            for i, text in enumerate(texts, first):
                rest, at, n = [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in spans[i] or ()):
                    start, stop = max(span[0], 0), min(span[1], len(text))
                    if start > at or not n:
                        rest.append(text[at:start])
                        n += 1
                    at = max(at, stop)
                kept.append(b"".join([*rest, text[at:]]))
                figures.append((len(text), len(text) - len(kept[-1]), n))
            columns = [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, pa.int64()) for c in zip(*figures)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _labelled(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anchors that occur again, from ``found(key, place, anchor, around)``: those in equal surroundings everywhere, and the others.

    The others say how many ``copies`` there are in the same surroundings, whether this is
    the ``first`` of them, whether the anchor is ``open`` (some of its surroundings occur once) and in how many different
    ones it occurs (``members``). All figures are aggregates joined back, so no anchor is gathered in one task. They are
    written first: Spark splits a skewed join only where both sides come from a plain shuffle.
    """
    seen = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
    seen = seen.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    shared = materialised(found.join(materialised(seen, "repeated-anchors"), "anchor"), "shared-anchors")
    mixed = shared.where("mixed").drop("mixed").withColumn("turn", F.xxhash64("key", "place"))
    groups = mixed.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min("turn").alias("first"))
    groups = materialised(groups, "surroundings")
    members = groups.groupBy("anchor").agg(F.count("*").alias("members"), (F.min("copies") == 1).alias("open"))
    groups = materialised(groups.join(materialised(members, "members"), "anchor"), "surroundings")
    mixed = mixed.join(groups, ["anchor", "around"]).withColumn("first", F.col("turn") == F.col("first"))
    return shared.where("not mixed"), materialised(mixed.drop("around", "turn"), "mixed-anchors")


def _surroundings(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(key, place, anchor, lone, before, behind)`` for the first of each of the ``anchors``' different surroundings."""
    wanted = anchors.where("open and first").groupBy("key").agg(
        F.collect_set(F.struct("place", "anchor", (F.col("copies") == 1).alias("lone"))).alias("wanted")
    )
    return texts.join(wanted, "key").select("key", "text", "wanted").mapInArrow(
        _cut, "key long, place long, anchor long, lone boolean, before binary, behind binary"
    )


def _counted(cut: DataFrame) -> DataFrame:
    """Repeated windows around very common anchors, as ``(key, start, stop)``, by counting every window.

    A window has at least half of its remaining bytes on one side of the anchor. So only
    surroundings that share that half with others are taken apart into windows.
    """
    half, spans = REACH // 2, None
    for side, first, last in (("before", half, REACH), ("behind", 0, half - 1)):
        halves = cut.withColumn("half", F.xxhash64("anchor", F.substring(side, 1, half)))
        again = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
        windows = halves.join(again, "half", "left_semi").withColumn("left", F.explode(F.sequence(F.lit(first), F.lit(last))))
        windows = windows.where((F.length("before") >= F.col("left")) & (F.length("behind") >= REACH - F.col("left")))
        content = F.xxhash64("anchor", "left", F.expr("substring(before, 1, left)"), F.expr(f"substring(behind, 1, {REACH} - left)"))
        windows = windows.select("key", (F.col("place") - F.col("left")).alias("start"), content.alias("content"))
        repeated = windows.groupBy("content").agg(F.count("*").alias("n")).where("n > 1")
        found = windows.join(repeated, "content", "left_semi").select("key", "start", (F.col("start") + LENGTH).alias("stop"))
        spans = found if spans is None else spans.unionByName(found)
    return spans


def remove_repeated_bytes(documents: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove each byte that lies in a string of 200 bytes which also starts anywhere else, in the same document or another.

    Takes ``doc_id`` and ``text``, as UTF-8 (null: empty). Strings are judged on the
    input, so all copies go, the first one too. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    bytes, which may begin or end inside a character. Texts under 200 bytes stay as they are.

    ``group_rows`` bounds what one task sorts of an anchor's surroundings; the result doesn't depend on it.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = rows.withColumn("key", row_key("doc_id", "text"))
    found = texts.select("key", "text").mapInArrow(_find_anchors, "key long, place int, anchor long, around long")
    alike, mixed = _labelled(found)

    cut = _surroundings(texts, mixed.where(F.col("members") <= group_rows))
    spans = cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_settle, "key long, start long, stop long")
    common = mixed.where(F.col("members") > group_rows)
    if not common.isEmpty():
        spans = spans.unionByName(_counted(materialised(_surroundings(texts, common), "common-anchors")))
    whole = alike.select("key", "place").unionByName(mixed.where("copies > 1").select("key", "place"))
    whole = whole.select("key", (F.col("place") - REACH).cast("long").alias("start"), (F.col("place") + LENGTH).cast("long").alias("stop"))
    # Repeated rows share a key and name the same spans.
    spans = whole.unionByName(spans).groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
