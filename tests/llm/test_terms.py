"""Term fingerprints, phrase collocations and ranked search against plain versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fxmart.llm import collocations, lexical_search, line_dedup, mixing, simhash, term_fingerprints, toxicity
from tests.compare import duck_rows, rows_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented() -> list[tuple[int, str | None, str | None]]:
    """Invented texts of common and rare words, with copies, a very long one, blanks and nulls."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdé1") for _ in range(rnd.randint(1, 6))) for _ in range(300)]

    def text(n: int) -> str:
        return "".join(rnd.choice(words)[: rnd.choice((1, 9))] + rnd.choice((" ", " ", " ", "\t", ", ", ".\n", " É")) for _ in range(n))

    texts = [text(rnd.randint(1, 300)) for _ in range(120)] + [text(20_000), "", " \n", None, "x", "one two THREE " * 40]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " end"]
    return [(i, t, ("de", None, "und", "en")[i % 4]) for i, t in enumerate(texts)]


ROWS = invented()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(5)


def test_collocations_match_sql(documents):
    con = duckdb.connect()
    frame = documents.toPandas()
    con.register("documents", frame)
    _, expected = duck_rows(con, Path(collocations.__file__).with_suffix(".sql").read_text())
    assert expected and rows_of(collocations.collocations(documents)) == expected
    assert collocations.collocations(documents.where("false")).count() == 0


def test_chunks_share_their_ends_only():
    text = " ".join(str(i * i) for i in range(3000)).encode()
    counted = Counter()
    for chunk in collocations.chunks_of(text, 2):
        words = chunk.split()
        counted.update(words[:-2] if chunk.endswith(collocations.GOES_ON) else words)
    assert counted == Counter(text.split())


@pytest.mark.parametrize("at_once", [1000, 4])
def test_search_finds_the_best(spark, documents, at_once):
    items = [(i, ROWS[i * 7][1]) for i in range(12)] + [(50, None), (51, ""), (52, "zzzz"), (None, "a"), (3, "b é")]
    docs = [(i, Counter(TERM.findall(lower(t)))) for i, t, _ in ROWS]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n, length = len(docs), sum(size for _, _, size in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    expected = []
    for item in {i for i, _ in items if i is not None}:
        terms = {t for i, text in items if i == item for t in TERM.findall(lower(text))}
        scores = []
        for doc, counts, size in docs:
            m = 10 + 90 * size * n // length
            each = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms & counts.keys())
            scores.append((-sum(each), doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:10], 1)]
    found = lexical_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), at_once=at_once)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert lexical_search.search(documents.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_fingerprints_follow_lexicon_terms(spark, documents):
    words = {i: set(re.findall(r"\w+", (t or "").lower())) for i, t, _ in ROWS}
    df = Counter(w for found in words.values() for w in found)
    band = {w for w, n in df.items() if 0.02 * len(ROWS) <= n <= 0.5 * len(ROWS)}
    lexicon = term_fingerprints.lexicon(documents, 0.02, 0.5)
    assert lexicon.where(f"subset <> {term_fingerprints.WHOLE}").count() == len(band)
    prints = {r.doc_id: r.fingerprint for r in term_fingerprints.fingerprints(documents.drop("lang"), lexicon).collect()}
    assert len(prints) == len(ROWS)
    for i in words:
        for j in words:
            told = (words[i] & band or words[i]) == (words[j] & band or words[j])
            assert (prints[i] == prints[j]) == told


def test_likeness(spark):
    pairs = [("01aaaaaaaa02bbbbbbbb", "01aaaaaaaa02cccccccc"), ("01aaaaaaaa", "02aaaaaaaa"), ("ff00000000", "ff00000000"), ("01aaaaaaaa", "01aaaaaaaa03bbbbbbbb")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(term_fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in rows] == [0.5, 0.0, 1.0, 0.5]


def test_toxicity_by_hand(spark):
    """Every score again from plain vectors: term choice, weights, cosines, votes without the own text, and the curve."""
    rnd = random.Random(9)
    mild, harsh = [f"mild{chr(97 + i)}" for i in range(20)], [f"harsh{chr(97 + i)}" for i in range(6)]
    texts, labels = [], []
    for i in range(400):
        words = rnd.sample(mild, 8) + (rnd.sample(harsh, 2) if i % 5 == 0 else [])
        texts.append(" ".join(words * rnd.randint(1, 2)))
        labels.append((i, int(i % 5 == 0 or i % 97 == 0)) if i < 300 else None)
    texts += ["", texts[0], texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labelled = spark.createDataFrame([x for x in labels if x], "doc_id long, toxic int")
    got = {r.doc_id: (r.score, r.evidence) for r in toxicity.toxicity_scores(docs, labelled).collect()}

    known: dict[str, tuple[int, int]] = {}
    for i, bad in (x for x in labels if x):
        first, worst = known.get(texts[i], (i, 0))
        known[texts[i]] = first, max(worst, bad)
    n, n_bad = len(known), sum(bad for _, bad in known.values())
    every = {w for t in known for w in t.split()}
    terms = []
    for w in every:
        a, b = (sum(1 for t, (_, bad) in known.items() if bad == toxic and w in t.split()) for toxic in (1, 0))
        chi2 = n * (a * (n - n_bad) - b * n_bad) ** 2 / ((a + b) * (n - a - b) * (n - n_bad) * n_bad) if a + b < n else 0
        if chi2 > 2 * math.log(len(every) + 1):
            terms.append(w)
    rarity = {w: math.log((len(texts) + 1) / (sum(w in t.split() for t in texts) + 1)) + 1 for w in terms}

    def vector(text: str) -> dict[str, float]:
        weights = {w: (1 + math.log(c)) * rarity[w] for w, c in Counter(text.split()).items() if w in rarity}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()}

    def neighbours(text: str) -> tuple[list[tuple[float, int]], float]:
        own = vector(text)
        near = [(sum(own.get(w, 0) * x for w, x in vector(t).items()), bad) for t, (_, bad) in known.items() if t != text]
        near = sorted((c, bad) for c, bad in near if c > 0)[::-1]
        return near, n_bad / n

    # Many cosines tie here, and any of the tied examples may vote, so the vote is only bounded.
    def bounds(text: str) -> tuple[float, float]:
        near, prior = neighbours(text)
        top = near[: toxicity.NEIGHBOURS]
        if not top:
            return prior, prior
        last = top[-1][0]
        sure = [(c, bad) for c, bad in top if c > last + 1e-6]
        tied = sorted(bad for c, bad in near if abs(c - last) <= 1e-6)
        left, total = len(top) - len(sure), 1 + sum(c * c for c, _ in top)
        base = prior + sum(c * c * bad for c, bad in sure)
        return (base + last**2 * sum(tied[:left])) / total, (base + last**2 * sum(tied[-left:])) / total

    assert set(harsh) <= set(terms)
    held_out = [i for i in range(300, 400)]
    assert all(got[i][0] >= 0.5 for i in held_out if i % 5 == 0) and all(got[i][0] < 0.5 for i in held_out if i % 5)
    ranked = sorted((sum(bounds(texts[i])) / 2, got[i][0]) for i in held_out if bounds(texts[i])[1] - bounds(texts[i])[0] < 1e-6)
    assert all(a[1] <= b[1] + 1e-9 for a, b in zip(ranked, ranked[1:]) if b[0] - a[0] > 1e-6)
    assert all(i not in got[i][1] for i in got) and 0 not in got[401][1] and got[400][1] == []


def test_curve_never_falls():
    votes, toxic = np.array([0.1, 0.2, 0.3, 0.4, 0.9, 0.9]), np.array([0, 1, 0, 0, 1, 1])
    at, likely = toxicity.fitted_curve(votes, toxic, 0.5)
    assert np.allclose(at, [0.1, 0.3, 0.9]) and np.allclose(likely, [0.25, 0.375, 2.5 / 3])


def test_column_names_may_hold_dots(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", i) for i in range(5)], "doc_id long, text string, source string, `a.b` int")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for kept in (toxicity.drop_toxic(docs, labels), simhash.drop_near_copies(docs), mixing.mixed_documents(docs), line_dedup.drop_repeated_lines(docs)):
        assert kept.columns == docs.columns and kept.select("`a.b`").count() >= 0
