"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fxmart.llm import bpe, embedding_dedup, exact_dedup, hmm, line_dedup, mixing, simhash, substring_dedup, toxicity, url_reputation
from fxmart.llm.common import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, key int, line int, row int, size int"


def corpus() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, shared passages and lines, blanks, nulls and a very long one."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(400)]

    def line(n: int) -> str:
        return " ".join(rnd.choice(words) for _ in range(n))

    shared, short = "\n".join(line(20) for _ in range(3)), line(4)
    texts = ["\n".join(line(rnd.randint(1, 30)) for _ in range(rnd.randint(1, 8))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1].replace("a", "b", 1), texts[2] + " x", texts[3].upper()]
    texts += [f"{t}\n{shared}\n{short}\n{line(9)}" for t in texts[10:16]] + [shared[50:], texts[4][:250] + shared[10:260]]
    texts += ["", " \n\t", "one", "\n\n", "same " * 300, "same " * 300, line(30_000)]
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (None, None), (7, texts[7]), (7, texts[8]), (900, None)]


ROWS = corpus()


@pytest.fixture(scope="module")
def documents(spark):
    return _documents(spark, ROWS)


def _documents(spark, rows):
    full = [(i, t, "en", (None, "b", "a", "c")[k % 4], len(t or ""), "x", 1, 2, 3, 4) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS).repartition(3)


def _same(got, expected) -> None:
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)} | {(200, 200), (201, 200)}


def test_every_close_pair_shares_an_anchor():
    rnd = np.random.default_rng(1)
    for _ in range(300):
        one = int(rnd.integers(0, 1 << 63))
        two = one
        for bit in rnd.choice(64, 3, replace=False):
            two ^= 1 << int(bit)
        met = [set(simhash.anchors(np.array([x], np.uint64))[0].tolist()) for x in (one, two)]
        assert met[0] & met[1]


def test_simhash_groups(documents):
    def fingerprint(text: str) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t or "") for _, t in ROWS]
    group = list(range(len(ROWS)))
    for i in range(len(ROWS)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    expected = [(i, f"{p:016x}", least[g]) for (i, _), p, g in zip(ROWS, prints, group)]
    _same([(r.doc_id, r.fingerprint, r.component_id) for r in simhash.simhash_groups(documents).collect()], expected)
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))


def test_exact_groups_and_withdrawal(spark, documents):
    texts = Counter(t or "" for _, t in ROWS)
    largest = {t: max((i for i, u in ROWS if (u or "") == t and i is not None), default=None) for t in texts}
    expected = [(i, largest[t or ""], texts[t or ""], i == largest[t or ""]) for i, t in ROWS]
    _same([(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(documents).collect()], expected)
    gone = spark.createDataFrame([(ROWS[0][1],), ("not there",)], "text string")
    live = exact_dedup.exact_groups(documents, gone).where("keep_id is not null").count()
    assert live == sum(1 for _, t in ROWS if t != ROWS[0][1] and largest[t or ""] is not None)


def test_cuckoo_index_grows_and_deletes():
    keys = np.random.default_rng(2).integers(0, 1 << 63, (20_000, 4)).astype(np.uint64)
    keys[:, :2] = keys[0, :2] + np.arange(20_000, dtype=np.uint64)[:, None] // np.uint64(2)
    index = exact_dedup.CuckooIndex(buckets=8)
    for k in range(0, 20_000, 3000):
        assert (index.find(keys[k : k + 3000]) < 0).all()
        index.insert(keys[k : k + 3000])
    assert (index.find(keys) == np.arange(20_000)).all()
    index.delete(keys[::2])
    assert (index.find(keys[::2]) < 0).all() and (index.find(keys[1::2]) >= 0).all()


@pytest.mark.parametrize("group_rows", [substring_dedup.GROUP_ROWS, 1])
def test_repeated_bytes(documents, group_rows):
    texts = [(t or "").encode() for _, t in ROWS]
    counts = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = []
    for (doc_id, _), text in zip(ROWS, texts):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        rest = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.md5(rest).hexdigest()))
    got = substring_dedup.remove_repeated_bytes(documents, group_rows).collect()
    _same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in got], expected)


def test_reaches_when_the_longest_match_is_too_short_on_the_other_side():
    rnd = np.random.default_rng(5)
    for _ in range(40):
        n = 12
        before, behind = (rnd.integers(0, 2, (n, substring_dedup.REACH)).astype(np.uint8) for _ in range(2))
        for side in (before, behind):
            for i in range(1, n):
                size = rnd.integers(0, 137)
                side[i, :size] = side[rnd.integers(0, i), :size]
        sizes = np.full(n, substring_dedup.REACH)
        left, right = substring_dedup.reaches(np.zeros(n, np.int64), before, sizes, behind, sizes)
        for i in range(n):
            pairs = []
            for j in set(range(n)) - {i}:
                a, b = (next((k for k in range(136) if s[i, k] != s[j, k]), 136) for s in (before, behind))
                pairs += [(a, b)] if a + b >= 136 else []
            assert (left[i], right[i]) == ((max(a for a, _ in pairs), max(b for _, b in pairs) + 64) if pairs else (0, 0))


def test_repeated_lines(documents):
    earlier, expected = [], {}
    for doc_id, text in sorted({(i, t) for i, t in ROWS if t is not None and i is not None}, key=lambda x: x[0]):
        if [i for i, _ in ROWS].count(doc_id) > 1:
            continue
        lines = text.split("\n")
        sizes, gone = [len(WORD.findall(x)) for x in lines], set()
        filled = [k for k, n in enumerate(sizes) if n]
        for a in range(len(filled)):
            rest = [lines[k] for k in filled[a:]]
            for other in earlier:
                same = next((n for n, (x, y) in enumerate(zip(rest, other)) if x != y), min(len(rest), len(other)))
                if sum(sizes[k] for k in filled[a : a + same]) >= 25:
                    gone |= set(range(filled[a], filled[a + same - 1] + 1))
            earlier.append(rest)
        expected[doc_id] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    single = documents.join(documents.groupBy("doc_id").count().where("count = 1"), "doc_id").select(*documents.columns)
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeats(single.where("doc_id is not null and text is not null")).collect()}
    assert got == expected
    assert line_dedup.without_repeats(documents).count() == len(ROWS)


def test_repeated_lines_go_to_the_end_of_the_run(spark):
    long, tail = " ".join(f"w{k}" for k in range(30)), [f"short {k}" for k in range(14)]
    texts = ["\n".join([long, *tail]), "\n".join(["own", long, "", *tail]), "\n".join([long, *tail[:3], "other", *tail[3:]]), "\n".join(["x"] * 60)]
    got = {r.row.doc_id: r.text for r in line_dedup.without_repeats(_documents(spark, [*enumerate(texts)])).collect()}
    assert got == {0: texts[0], 1: "own", 2: "\n".join(["other", *tail[3:]]), 3: "x"}


def test_bpe_matches_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(file), bpe.Tokenizer(open(file, encoding="utf-8").read())
    rnd = random.Random(4)
    parts = ["a", "th", "ing", "he", " ", "  ", "\n", "'s", "é", "12", "—", ".", "日", "\x1c", "\x85", "😀", "<|endoftext|>", "aaaaaaaa", "The", "---", "\x00"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], np.uint32).tolist() == ids
        assert own.decode(np.array(ids, np.uint32).tobytes()) == library.decode(ids, skip_special_tokens=False)
    got = bpe.decode(bpe.encode(documents, file), file).collect()
    _same([(r.doc_id, r.text) for r in got], [(i, t or "") for i, t in ROWS])


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 50), "en", "abcd"[min(i % 10, 3)], 0, "x", 1, 2, 3, 4) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, "x", 1, 2, 3, 4)], COLUMNS)
    taken = mixing.mix(docs)
    assert _sorted(taken) == _sorted(mixing.mix(docs))
    sizes = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in "abcd"}
    goal, weights, left = {}, dict(zip("abcd", (3, 1, 2, 3))), 1.5 * sum(sizes.values())
    while full := [s for s in weights if 2 * sizes[s] < left * weights[s] / sum(weights.values())]:
        goal |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full}
    goal |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    for r in taken.where("source is not null").groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("times")).alias("n")).collect():
        assert math.isclose(r.t, goal[r.source]) and abs(r.n - r.t) <= 100
    assert taken.agg(F.max("times")).first()[0] <= 2
    assert mixing.mixed_documents(docs).count() == taken.agg(F.sum("times")).first()[0]


def _sorted(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(6)
    words, bad = [f"{a}{b}" for a in "klmnprst" for b in "aeiou"], ["grubbly", "snark", "vexor"]  # made-up insults
    texts = [" ".join(rnd.choices(words, k=60) + (rnd.sample(bad, 2) if i % 8 == 0 else [])) for i in range(800)]
    docs = _documents(spark, [*enumerate(texts), (None, None), (5000, ""), (5001, "GRUBBLY, snark!")])
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert sum((scores[i] >= 0.5) != (i % 8 == 0) for i in range(600, 800)) <= 2
    assert scores[5001] >= 0.5 > scores[5000] == scores[None]
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id is null").count() == 1


def test_toxicity_knows_every_telling_term(spark):
    insults = [f"vex{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrst"]  # made-up insults
    toxic = [" ".join(w for k, w in enumerate(insults) if (i + k) % 8 == 0) + f" {'x' * (i + 1)}" for i in range(160)]
    clean = [f"kindly {'y' * (i + 1)}" for i in range(160)]
    docs = spark.createDataFrame([*enumerate([*toxic, *clean, *insults, "kindly"])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 160)) for i in range(320)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert min(scores[320 + k] for k in range(len(insults))) > 0.5 > scores[320 + len(insults)]


def test_block_max_index_finds_the_nearest():
    rnd = np.random.default_rng(8)
    dense = rnd.random((500, 20)) * (rnd.random((500, 20)) < 0.2)
    dense[:, 0] += 0.01
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = toxicity.BlockMaxIndex([(np.flatnonzero(v), v[v > 0]) for v in dense], 20)
    for v in dense[:50]:
        _, cosines = index.nearest(np.flatnonzero(v), v[v > 0], 10)
        assert np.allclose(cosines, np.sort(dense @ v)[::-1][:10])


def test_forward_recursion_is_exact(monkeypatch):
    rnd = np.random.default_rng(9)
    emits = rnd.random((hmm.SYMBOLS, 3))
    moves = rnd.random((3, 3))
    model = hmm.Model(np.full(3, 1 / 3), moves / moves.sum(1, keepdims=True), np.vstack([emits / emits.sum(0), np.ones(3)]))
    texts = [rnd.integers(0, 50, n).astype(np.uint16) for n in (1, 2, 7, 500, 3)]
    expected = []
    for text in texts:
        state, logs = model.start * model.emits[text[0]], 0.0
        for symbol in text[1:]:
            logs, state = logs + math.log10(state.sum()), (state / state.sum()) @ model.moves * model.emits[symbol]
        expected.append(logs + math.log10(state.sum()))
    assert np.allclose(hmm.log10_likelihoods(model, texts), expected)
    monkeypatch.setattr(hmm, "LONG", 5)
    assert np.allclose(hmm.log10_likelihoods(model, texts), expected)


def test_language_model_scores(spark, monkeypatch):
    rnd = random.Random(10)
    # Two made-up languages: a text keeps to one, which word frequencies alone can't tell.
    texts = [" ".join(rnd.choices([f"{'xy'[i % 2]}{k}" for k in range(30)], k=40)) for i in range(400)] + ["", None, "Unseen words"]
    docs = spark.createDataFrame([(i, t, i % 5 == 0 or i > 399) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    counts = Counter(w for i, t in enumerate(texts[:400]) if i % 5 for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for size in (hmm.DICTIONARY, 20):
        monkeypatch.setattr(hmm, "DICTIONARY", size)
        rows = {r.doc_id: r for r in hmm.score_texts(docs).collect()}
        for i, text in enumerate(texts):
            tokens = [*(text or "").lower().split(), ""]
            base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
            known = sum(t in counts for t in tokens)
            assert math.isclose(rows[i].base_score, base) and (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), known, total)
        if size > 20:
            assert all(rows[i].score > rows[i].base_score + 5 for i in range(0, 400, 5))


def test_embedding_groups(spark):
    rnd = np.random.default_rng(11)
    centres = rnd.standard_normal((40, 24))
    vectors = np.concatenate([centres, centres[:10] + 0.03 * rnd.standard_normal((10, 24)), centres[:5] * 3])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(100 + i, (centres[0] + 0.02 * rnd.standard_normal(24)).tolist(), 0) for i in range(30)]
    odd = [(200, None, 0), (201, [0.0] * 24, 0), (202, [None] + [1.0] * 23, 0), (203, [float("nan")] * 24, 0), (204, rows[0][1], None), (205, [], 1), (206, [1.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([x[2] for x in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.array([x[0] for x in rows])
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    assert got == {r[0]: (int(n), int(g), r[0] == g) for r, n, g in zip(rows, linked.sum(1), group)} | {o[0]: (0, o[0], True) for o in odd}


def test_embedding_groups_keep_chains_together(spark):
    rnd = np.random.default_rng(12)
    rows = []
    for label in range(10):
        one, other = np.linalg.qr(rnd.standard_normal((24, 2)))[0].T
        # Only neighbours in the chain 0-2-3-1 are linked; all four are so close that they share their buckets.
        rows += [(4 * label + k, (one + 0.001 * step * other).tolist(), label) for step, k in enumerate((0, 2, 3, 1))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(vectors, 1 - 1e-6).collect()}
    assert got == {4 * label + k: (n, 4 * label, k == 0) for label in range(10) for k, n in enumerate((1, 1, 2, 2))}


def test_urls(spark):
    urls = ["HTTP://A.Bad.com/x?y", "http://one.good.com/en/1#t", "https://sub.rule.org", "https://sub.rule.org/a/b", None, "no url", "x://h?/p", "http://new.bad.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("a.bad.com", 1)] * 60 + [("b.bad.com", 1)] * 60 + [("one.good.com", 0)] * 300 + [("x.good.com", None)], "host string, bad int")
    rules = spark.createDataFrame([("org", "/", "block"), ("rule.org", "/a", "allow")], "rule_host string, rule_path string, rule_verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, labelled, rules).collect()}
    assert got == {
        0: ("a.bad.com", "/x", None, "block"),
        1: ("one.good.com", "/en/1", None, "allow"),
        2: ("sub.rule.org", "", None, "allow"),
        3: ("sub.rule.org", "/a/b", "rule.org/a", "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("h", "", None, "allow"),
        7: ("new.bad.com", "/", None, "block"),
    }
    assert url_reputation.judge_urls(pages.limit(0), labelled.limit(0), rules).count() == 0


def test_host_reputation_equals_a_plain_computation(spark):
    rnd = random.Random(5)
    hosts = [f"{h}.{d}.{s}" for s in ("com", "net") for d in ("one", "two", "three") for h in ("a", "b", "c")]
    rates = {h: rnd.random() for h in hosts}
    labelled = [(h, int(rnd.random() < rates[h])) for h in hosts for _ in range(rnd.randint(1, 40))]

    def strength(groups):
        n, bad = (sum(g[i] for g in groups) for i in (0, 1))
        p, k = bad / n, len(groups)
        spread = sum(m * (b / m - p) ** 2 for m, b in groups)
        alike = (spread - p * (1 - p) * (k - 1)) / (p * (1 - p) * (n - sum(m * m for m, _ in groups) / n - (k - 1)))
        return min(max(1 / alike - 1, 1), 1e4) if alike > 0 else 1e4

    expected = {h: (sum(b for _, b in labelled) + 1) / (len(labelled) + 2) for h in [*hosts, "new.one.com", "new.other.org"]}
    for n_labels in (1, 2, 3):
        counts = {}
        for host, bad in labelled:
            n, b = counts.get(name := ".".join(host.split(".")[-n_labels:]), (0, 0))
            counts[name] = (n + 1, b + bad)
        worth = strength(list(counts.values()))
        for host, above in expected.items():
            n, b = counts.get(".".join(host.split(".")[-n_labels:]), (0, 0))
            expected[host] = (b + worth * above) / (n + worth)
    labels = spark.createDataFrame(labelled, "host string, bad int")
    found = url_reputation.host_reputation(spark.createDataFrame([(h,) for h in expected], "host string"), labels).collect()
    assert {r.host: r.bad_rate for r in found} == pytest.approx(expected)

    bounds = {r.host: r.bad_at_least for r in found}
    costs = {k / 100: sum((1 - b) if bounds[h] > k / 100 else 4 * b for h, b in labelled) for k in range(101)}
    limit = url_reputation.limit_by_costs(labels, labels, 4, 1)
    assert costs[limit] == min(costs.values()) < sum(4 * b for _, b in labelled)
    assert url_reputation.limit_by_costs(labels.limit(0), labels.limit(0), 4, 1) == 1


def test_repeated_rows_name_their_spans_once(spark):
    text = " ".join(str(i) for i in range(400))
    rows = spark.createDataFrame([(1, text)] * 50 + [(2, "x" + text[:300])], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeated_bytes(rows).collect()}
    assert got == {(1, len(text), 1, b""), (2, 300, 1, b"x")}


def test_empty_tables(spark, tmp_path):
    docs = _documents(spark, ROWS).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name
    assert exact_dedup.exact_groups(docs).count() == 0
    assert substring_dedup.remove_repeated_bytes(docs).count() == 0
    assert hmm.score_texts(docs.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.embedding_groups(vectors).count() == 0
