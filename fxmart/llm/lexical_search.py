"""The best documents for each of a set of texts, by the terms they share.

Documents become vectors over the terms of the queries, so that only those move. Tasks search their documents in groups.
Within a group, every term's posting list is cut into blocks of similar documents, and each block has a summary:
the largest weight of every term in any of its documents. A query's score can't exceed the sum
over the summary, so a block is skipped only if that is below the scores already found. Terms are taken from the
rarest on; a document counts at the first term it shares with the query, so later lists only add up the terms from there on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm.common import document_counts, materialised, text_batches

#: Terms hold ASCII letters and digits and everything beyond ASCII; only A-Z become lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Queries answered in one pass over the documents; more take more passes.
QUERIES_AT_ONCE = 5_000
BLOCK, LEADERS = 64, 16
#: Cells of the matrix of documents by query terms that a task holds at once.
CELLS = 1 << 24


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_vectors(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)`` of every text with terms: how many, which of the numbered ones, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for _, texts in text_batches(batch, "text"):
                for text in texts:
                    terms = terms_of(text)
                    sizes.append(len(terms))
                    found.append(Counter(number[t] for t in terms if t in number))
            lists = [pa.array([list(part) for part in parts], pa.list_(pa.int32())) for parts in (found, [f.values() for f in found])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vectors = rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")
    return materialised(vectors.where("n_terms > 0"), "query-terms")


def similar_blocks(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that puts those nearest to the same leader together, and where its blocks begin."""
    n = len(vectors)
    if n <= BLOCK:
        return np.arange(n), np.zeros(1, np.int64)
    unit = vectors / np.maximum(np.sqrt((vectors.astype(np.float32) ** 2).sum(axis=1, keepdims=True)), 1).astype(np.float32)
    nearest = np.argmax(unit @ unit[:: -(-n // LEADERS)].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    group_starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
    within = np.arange(n) - np.repeat(group_starts, np.diff(np.append(group_starts, n)))
    return order, np.flatnonzero(within % BLOCK == 0)


class Searcher:
    """The best ``k`` documents of each query among all groups of documents seen so far."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, k: int):
        #: ``queries`` hold term numbers in rising order, which goes from the rarest term to the commonest.
        self.queries, self.weights, self.k = queries, weights, k
        self.having: dict[int, list[int]] = {}
        for q, terms in enumerate(queries):
            for t in terms.tolist():
                self.having.setdefault(t, []).append(q)
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]

    def add(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        """Search documents ``ids``, whose weight for each term is their row of ``matrix``."""
        for t, asking in self.having.items():
            posting = np.flatnonzero(matrix[:, t])
            if not len(posting):
                continue
            later = np.unique(np.concatenate([self.queries[q][np.searchsorted(self.queries[q], t) :] for q in asking]))
            vectors = matrix[np.ix_(posting, later)]
            order, starts = similar_blocks(vectors)
            posting, vectors = posting[order], vectors[order]
            summaries = np.maximum.reduceat(vectors, starts, axis=0).astype(np.int64)
            sizes = np.diff(np.append(starts, len(posting)))
            for q in asking:
                terms = self.queries[q]
                at = np.searchsorted(terms, t)
                columns, weights = np.searchsorted(later, terms[at:]), self.weights[terms[at:]]
                least = self.scores[q][-1] if len(self.scores[q]) == self.k else 1
                rows = np.flatnonzero(np.repeat(summaries[:, columns] @ weights >= least, sizes))
                if at and len(rows):
                    # Those with an earlier term of the query were dealt with there.
                    rows = rows[~matrix[np.ix_(posting[rows], terms[:at])].any(axis=1)]
                if len(rows):
                    self._keep(q, ids[posting[rows]], vectors[np.ix_(rows, columns)].astype(np.int64) @ weights)

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[q], ids[scores > 0]]), np.concatenate([self.scores[q], scores[scores > 0]])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[q], self.scores[q] = ids[best], scores[best]


def search(documents: DataFrame, queries: DataFrame, k: int = 10, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``documents(doc_id, text)`` for each of ``queries(item_id, text)``.

    A document scores, for every distinct term it shares with the query, the term's rarity times
    a weight that grows with its count and shrinks with the document's length, all in whole
    numbers. Equal scores rank by ``doc_id``. Null, empty and unmatched queries get no rows; repeated ones share an ``item_id`` and so one ranking of
    the terms of all. Documents without an id can't be named and are left out, but count in the statistics; those with a repeated id rank each by itself.
    """
    blocks = max(1, -(-queries.count() // at_once))
    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found = [_search(documents, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every task's documents for a bounded number of queries."""
    asked: dict[int, set[bytes]] = {}
    for row in queries.collect():
        asked.setdefault(row["item_id"], set()).update(terms_of((row["text"] or "").encode()))
    terms = sorted(set().union(*asked.values()))
    vectors = term_vectors(documents, {t: i for i, t in enumerate(terms)})
    totals = vectors.agg(F.count("*").alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("length")).first()
    n, length = totals["n"], max(totals["length"], 1)
    rarity = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in document_counts(vectors, len(terms)).tolist()], np.int64)
    from_rarest = np.argsort(-rarity, kind="stable")
    place = np.empty(len(terms), np.int64)
    place[from_rarest] = np.arange(len(terms))
    number = dict(zip(terms, place.tolist()))
    items = sorted(asked)
    shared = documents.sparkSession.sparkContext.broadcast(
        ([np.array(sorted(number[t] for t in asked[i]), np.int64) for i in items], rarity[from_rarest], place)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, weights, place = shared.value
        searcher = Searcher(sets, weights, k)
        at_once = max(1, CELLS // max(1, len(weights)))
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                rows = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
                counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
                size = 10 + 90 * batch.column("n_terms").to_numpy() * n // length
                matrix = np.zeros((batch.num_rows, len(weights)), np.int32)
                matrix[rows, place[batch.column("terms").flatten().to_numpy()]] = 1_000_000_000 * counts // (1000 * counts + 8 * size[rows])
                searcher.add(batch.column("doc_id").to_numpy(), matrix)
        sizes = [len(ids) for ids in searcher.ids]
        none = [np.zeros(0, np.int64)]
        columns = [np.repeat(np.array(items, np.int64), sizes), np.concatenate(none + searcher.ids), np.concatenate(none + searcher.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")
