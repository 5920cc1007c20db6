"""Helpers shared by the corpus operators: materialising, row keys, grouped batches, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.session import fresh_folder

#: A word is a run of characters other than these (space, tab, line breaks); ``bytes.split`` uses the same set.
WORD = r"[^\x20\x09-\x0D]+"

#: Text handled at once inside a task, so that temporary arrays stay small beside very long documents.
SLICE_BYTES = 1 << 20


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared scratch folder and read it back, so later steps neither repeat nor lose it."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of a row's content that tolerates nulls; rows with equal content share it."""
    return F.xxhash64(*columns)


def text_batches(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of an Arrow batch as UTF-8 bytes (null: empty), in slices of bounded size with their first row."""
    texts = batch.column(column).cast(pa.binary())
    start, held, size = 0, [], 0
    for i, value in enumerate(texts):
        held.append(value.as_py() or b"")
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no key is split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        # Only the batch's last key may go on in the next batch.
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values in a sorted array."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return starts, np.diff(np.append(starts, len(keys)))


def document_counts(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many of ``vectors(terms)`` each numbered term occurs, added up within every task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "n"])

    totals = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    return totals


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of undirected ``edges(a, b)``; the component is its smallest node.

    Alternates two star steps until nothing changes: each node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. A chain of n
    nodes takes about log n rounds. Every step is an aggregation joined back to
    the edges, so a node with very many links is never gathered in one task.
    """
    current = materialised(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = materialised(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "edges")
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(v % 1000003)")).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
