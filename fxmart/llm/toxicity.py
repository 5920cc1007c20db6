"""Toxicity scores by vote of the nearest labelled documents.

Documents and labelled examples are TF-IDF vectors over all terms that tell toxic from
clean examples apart. The nearest examples by exact cosine come from an inverted index
whose examples lie in blocks: each term knows its largest weight in each block, which
bounds the cosine of every example there, so blocks that can't hold a nearer one are
skipped. Nearer examples count for more, and the overall share of toxic examples counts as one more vote.

An example never votes on its own text. So the examples' own votes show how often a given vote means toxic, and
a rising curve through them turns votes into likelihoods.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import document_counts, materialised, row_key, runs, text_batches

TERM = re.compile(r"[^\W\d_]+")
#: The classifier learns from at most this many labelled documents, a seeded random sample.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
#: The curve that leaves votes unchanged.
AS_IT_IS = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
BLOCK = 64


def terms_of(text: bytes) -> list[str]:
    return TERM.findall(text.decode("utf-8", "replace").lower())


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each term occurs; the empty term counts the texts."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for start, texts in text_batches(batch, "text"):
            for i, text in enumerate(texts, start):
                counts[toxic[i]].update({"", *terms_of(text)})
    terms = list(counts[0] | counts[1])
    columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])


def telling_terms(examples: DataFrame) -> tuple[list[str], float]:
    """All terms that tell the classes of ``examples(text, toxic)`` apart, best first, and the share of toxic examples."""
    counts = examples.mapInArrow(_class_counts, "term string, clean long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = materialised(counts, "term-counts")
    total = counts.where("term = ''").first()
    clean, toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    if not clean or not toxic:
        return [], toxic / max(clean + toxic, 1)
    a, b = F.col("toxic"), F.col("clean")
    n, with_term = float(clean + toxic), F.col("toxic") + F.col("clean")
    chi2 = n * F.pow(a * float(clean) - b * float(toxic), 2) / (with_term * (n - with_term) * float(clean) * float(toxic))
    telling = counts.where((with_term < n) & (F.col("term") != "")).select("term", chi2.alias("chi2"))
    # By chance, less than one of all the terms would exceed this (chi-squared, one degree of freedom).
    chance = 2 * float(np.log(counts.count()))
    telling = telling.where(F.col("chi2") > chance)
    return [r["term"] for r in telling.orderBy(F.desc("chi2"), "term").collect()], toxic / n


def term_vectors(documents: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, row_key, text_key, terms, counts)`` for every row: which of ``terms`` the whole text holds, by number, and how often."""
    number = {t: i for i, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for _, texts in text_batches(batch, "text"):
                for text in texts:
                    held.append(sorted(Counter(filter(number.__contains__, terms_of(text))).items(), key=lambda x: number[x[0]]))
            found = pa.array([[number[t] for t, _ in h] for h in held], pa.list_(pa.int32()))
            counts = pa.array([[c for _, c in h] for h in held], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found, counts], ["doc_id", "row_key", "text_key", "terms", "counts"])

    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), row_key("text").alias("text_key"), "text")
    columns = "doc_id long, row_key long, text_key long, terms array<int>, counts array<int>"
    return materialised(rows.mapInArrow(run, columns), "term-vectors")


class BlockMaxIndex:
    """Inverted index over unit vectors, with each term's largest weight in each block of examples that has the term.

    Its size grows with the terms that the examples hold, not with the number of terms times that of blocks.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        # Examples with like terms share blocks, which keeps the bounds tight.
        self.order = np.array(sorted(range(len(vectors)), key=lambda i: tuple(vectors[i][0])), np.int64)
        rows = np.repeat(np.arange(len(vectors)), [len(vectors[i][0]) for i in self.order])
        none = [np.zeros(0, np.int64)]
        terms = np.concatenate([*none, *(vectors[i][0] for i in self.order)]).astype(np.int64)
        weights = np.concatenate([np.zeros(0), *(vectors[i][1] for i in self.order)])
        self.blocks = -(-len(vectors) // BLOCK)
        lists = terms * self.blocks + rows // BLOCK
        by_list = np.argsort(lists, kind="stable")
        self.rows, self.weights = (rows[by_list] % BLOCK).astype(np.int32), weights[by_list].astype(np.float32)
        # One list per term and block that has it; the last one is an empty end mark.
        starts, _ = runs(lists[by_list])
        self.lists = np.append(lists[by_list][starts], n_terms * self.blocks)
        self.start = np.append(starts, [len(rows), len(rows)])
        self.highest = np.maximum.reduceat(self.weights, starts) if len(starts) else self.weights
        self.first = np.searchsorted(self.lists, np.arange(n_terms + 1) * self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples with a cosine above zero, nearest first."""
        at, each = _spread(self.first[terms], self.first[terms + 1], weights)
        # Summed in the same order as the cosines, so that rounding can't put a bound above an equal cosine.
        bounds = np.bincount(self.lists[at] % max(self.blocks, 1), each * self.highest[at], self.blocks)
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (cosines[-1] if len(cosines) == k else 0):
                break
            wanted = terms * self.blocks + block
            found = np.searchsorted(self.lists, wanted)
            held = self.lists[found] == wanted
            at, each = _spread(self.start[found[held]], self.start[found[held] + 1], weights[held])
            scores = np.bincount(self.rows[at], each * self.weights[at], BLOCK)
            hits = np.flatnonzero(scores)
            best, cosines = np.append(best, hits + block * BLOCK), np.append(cosines, scores[hits])
            top = np.argsort(-cosines, kind="stable")[:k]
            best, cosines = best[top], cosines[top]
        return self.order[best], cosines


def _spread(first: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each ``first`` up to its ``end``, and the weight that belongs to each."""
    sizes = end - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), np.repeat(weights, sizes)


def fitted_curve(votes: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """How likely toxic is at each vote, never falling: the mean votes and the likelihoods of groups of examples.

    Neighbouring groups merge while the one with higher votes holds a smaller share of toxic examples (isotonic
    regression). ``prior`` counts as one more example in each, so that few examples don't look certain.
    """
    groups: list[tuple[float, float, int]] = []
    for vote, is_toxic in sorted(zip(votes.tolist(), toxic.tolist())):
        total, bad, n = vote, float(is_toxic), 1
        while groups and (groups[-1][1] * n >= bad * groups[-1][2] or groups[-1][0] * n >= total * groups[-1][2]):
            last = groups.pop()
            total, bad, n = total + last[0], bad + last[1], n + last[2]
        groups.append((total, bad, n))
    total, bad, n = (np.array(x, float) for x in zip(*groups))
    return total / n, np.maximum.accumulate((bad + prior) / (n + 1))


def toxicity_scores(
    documents: DataFrame, labelled: DataFrame, max_examples: int = MAX_EXAMPLES, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """``(doc_id, row_key, score, evidence)`` for every row of ``documents(doc_id, text)``.

    ``labelled(doc_id, toxic)`` names the documents to learn from; contradicting labels
    count as toxic, null ones not at all. ``score`` is the likelihood of toxic, 0 to 1;
    ``evidence`` holds the ids of the nearest labelled documents with another text. Texts without any telling term, empty
    and null ones included, have no evidence and are judged by the share of toxic examples (0 without examples). Repeated rows each get a row.

    The model is bounded by the terms of ``max_examples`` texts, and so is what goes to the
    driver and the executors; term frequencies are those of all documents.
    """
    spark = documents.sparkSession
    sample = labelled.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    sample = sample.agg(F.max(F.col("toxic").cast("int")).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    sample = materialised(sample, "examples")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    examples = texts.join(F.broadcast(sample), "doc_id").groupBy(F.xxhash64("text").alias("same"))
    examples = examples.agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("same")
    terms, prior = telling_terms(examples)
    vectors = term_vectors(texts, terms)
    rarity = np.log((vectors.count() + 1) / (document_counts(vectors, len(terms)) + 1)) + 1

    def weigh(found, counts) -> tuple[np.ndarray, np.ndarray]:
        numbers = np.asarray(found, np.int64)
        weights = (1 + np.log(np.asarray(counts, float))) * rarity[numbers]
        return numbers, weights / np.sqrt(weights @ weights)

    known = vectors.join(F.broadcast(sample), "doc_id")
    # Equal texts make one example, so no more than one has to stand back for a text of its own.
    known = known.groupBy("text_key").agg(*[F.min_by(c, F.struct("doc_id", "row_key")).alias(c) for c in ("doc_id", "terms", "counts")], F.max("toxic").alias("toxic"))
    known = materialised(known, "known")
    rows = known.orderBy("doc_id", "text_key").collect()
    labels = {r["text_key"]: r["toxic"] for r in rows}
    rows = [r for r in rows if r["terms"]]
    index = BlockMaxIndex([weigh(r["terms"], r["counts"]) for r in rows], len(terms))
    ids, keys, toxic = (np.array([r[c] for r in rows], np.int64) for c in ("doc_id", "text_key", "toxic"))

    def voter(curve: tuple[np.ndarray, np.ndarray]):
        shared = spark.sparkContext.broadcast((index, ids, keys, toxic, rarity, curve))

        def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, ids, keys, toxic, _, curve = shared.value
            for batch in batches:
                scores, evidence = [], []
                for found, counts, own in zip(*(batch.column(c).to_pylist() for c in ("terms", "counts", "text_key"))):
                    near, cosines = index.nearest(*weigh(found, counts), neighbours + 1) if found else (np.zeros(0, np.int64), np.zeros(0))
                    others = np.flatnonzero(keys[near] != own)[:neighbours]
                    near, votes = near[others], cosines[others] ** 2
                    scores.append(float(np.interp((votes @ toxic[near] + prior) / (votes.sum() + 1), *curve)))
                    evidence.append(ids[near].tolist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row_key"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                    ["doc_id", "row_key", "score", "evidence"],
                )

        return vote

    columns = "doc_id long, row_key long, score double, evidence array<long>"
    asked = known.select("doc_id", F.col("text_key").alias("row_key"), "text_key", "terms", "counts")
    votes = asked.mapInArrow(voter(AS_IT_IS), columns).select("row_key", "score").collect()
    curve = fitted_curve(np.array([r["score"] for r in votes]), np.array([labels[r["row_key"]] for r in votes]), prior) if votes else AS_IT_IS
    return vectors.mapInArrow(voter(curve), columns)


def drop_toxic(documents: DataFrame, labelled: DataFrame, limit: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``limit`` or more, all columns unchanged; rows with equal id and text stay or go together."""
    rejected = toxicity_scores(documents, labelled).where(F.col("score") >= limit).select("row_key").distinct()
    key = row_key(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = documents.select(key.alias("row_key"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    return rows.join(rejected, "row_key", "left_anti").select("row.*")
