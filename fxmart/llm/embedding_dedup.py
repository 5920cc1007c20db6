"""Near-duplicate vectors by binary codes of a random rotation.

A rotated unit vector is kept as the signs of its coordinates, one bit each, with a
correction factor: its inner product with the vector of its own signs. Divided by that
factor, the product of one vector's signs with another rotated vector estimates their cosine
without bias, within a known error. Only pairs whose upper bound reaches the
threshold are computed exactly.

Vectors meet in buckets of several tables, each keyed by other sign bits of further
rotations. Pairs are counted in the first table in which they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import connected_components, materialised, runs, whole_groups

#: With 12 tables of 12 bits, vectors with a cosine of 0.98 meet with a probability of 0.999.
TABLES, BITS = 12, 12
#: Standard errors added to an estimate for its upper bound.
SIGMAS = 4.0
#: Larger buckets are split into blocks of about this many vectors, and every pair of blocks is compared.
BLOCK = 1024


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """The bucket of each unit vector in each table, from the signs of as many random rotations as needed."""
    size = units.shape[1]
    turns = [units @ rotation(size, 1 + i).T for i in range(-(-TABLES * BITS // size))]
    bits = (np.concatenate(turns, 1) > 0)[:, : TABLES * BITS].reshape(len(units), TABLES, BITS)
    return bits @ (1 << np.arange(BITS))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` (unit vectors) with a cosine of at least ``threshold``, computed in double precision."""
    size = left.shape[1]
    turn = rotation(size, 0)
    signs = np.where(left @ turn.T > 0, 1.0, -1.0).astype(np.float32) / np.float32(np.sqrt(size))
    factor = np.einsum("ij,ij->i", signs, left @ turn.T)
    estimate = (signs @ (right @ turn.T).T.astype(np.float32)) / factor[:, None]
    # The error is largest for unrelated vectors; for a cosine c it shrinks with the part of the other vector outside this one.
    error = SIGMAS * np.sqrt(1 - threshold**2) * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / np.sqrt(max(size - 1, 1))
    i, j = np.nonzero(estimate + error[:, None] + 1e-5 >= threshold)
    exact = np.empty(len(i))
    for k in range(0, len(i), 1 << 16):
        part = slice(k, k + (1 << 16))
        exact[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]])
    return i[exact >= threshold], j[exact >= threshold]


def joined_by(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` members, the first member that the pairs ``i``, ``j`` join it to, directly or through others."""
    root = np.arange(size)
    while len(i):
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return root


def _vectors(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)]


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that neither huge nor tiny components overflow when squared.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(1, keepdims=True))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        keys = np.zeros((batch.num_rows, TABLES), np.int64)
        vectors = _vectors(batch.column("embedding"))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            keys[at] = bucket_keys(_units(np.stack([vectors[i] for i in at])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            starts, sizes = runs(cells)
            ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
            second, number = table.column("second").to_numpy(), table.column("number").to_numpy()
            out = []
            for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
                part = table.slice(start, size)
                units = _units(np.stack(_vectors(part.column("embedding").combine_chunks())))
                keys = np.stack(part.column("keys").to_numpy())
                own, members = number[start], np.arange(size)
                # A cell holds one block, compared with itself, or two, compared with each other.
                split = second[start : start + size]
                left, right = (members[~split], members[split]) if split.any() else (members, members)
                i, j = close_pairs(units[left], units[right], threshold)
                i, j = left[i], right[j]
                new = ~(keys[i, :own] == keys[j, :own]).any(1) & (i != j)
                i, j = i[new], j[new]
                a, b = (np.concatenate([i, j]), np.concatenate([j, i])) if split.any() else (i, j)
                links = np.bincount(a, copies[start + b], size).astype(np.int64)
                met = np.flatnonzero(links)
                out.append((ids[start + met], ids[start + joined_by(i, j, size)[met]], links[met]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "links"])

    return run


def embedding_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Group vectors of equal label that are linked, directly or through others, by a cosine of ``threshold`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    ``vec_id`` of the group) and ``kept`` (whether that is its own). Null, empty and zero vectors,
    those with null or non-finite components, and rows without label or ``vec_id`` are linked with nothing;
    neither are vectors of different length.

    Equal vectors are compared once and counted as often as they occur. Each bucket gives at most
    two figures per vector, however many pairs it holds.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound, F.lit(False))
    group = F.when(usable, F.xxhash64("label", "embedding")).alias("same")
    rows = materialised(rows.select("*", group), "vectors")
    classes = rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    classes = materialised(classes, "classes")
    keyed = classes.select("vec_id", "copies", F.xxhash64("label", F.size("embedding")).alias("kind"), F.size("embedding").alias("size"), "embedding")
    keyed = materialised(keyed.mapInArrow(_buckets, "vec_id long, copies long, kind long, size int, embedding array<double>, keys array<long>"), "keyed")
    met = keyed.select("vec_id", "copies", "kind", "embedding", "keys", F.posexplode("keys").alias("number", "key"))
    counts = met.groupBy("kind", "number", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = met.join(counts, ["kind", "number", "key"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    met = met.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("kind", "number", "key", F.least("block", "other"), F.greatest("block", "other"))
    met = met.select("vec_id", "copies", "embedding", "keys", "number", (F.col("block") > F.col("other")).alias("second"), cell.alias("cell"))
    pairs = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(threshold), "a long, b long, links long")
    pairs = materialised(pairs, "links")
    links = pairs.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "first_id")
    groups = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "first_id")
    named = classes.select("same", "copies", F.col("vec_id").alias("first_id")).join(links, "first_id", "left").join(groups, "first_id", "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return rows.select("vec_id", "same").join(named, "same", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
