"""Scoring texts with a hidden Markov language model.

Words are counted over the whole training corpus. The most frequent words are symbols of
their own, all others share a symbol with the words of the same last byte, within which
their counts decide. Baum-Welch passes over the whole corpus train the latent states: each
task sums expected counts, which are added up across tasks. The scaled forward recursion
then gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import materialised, text_batches

#: The end of a text, counted as a token; no word is empty.
END = b""
#: Words whose counts every task holds; the counts of rarer ones are joined. Bounds the tasks' memory.
DICTIONARY = 100_000
#: Words with a symbol of their own. Bounds the model, which has one probability per state and symbol.
OWN_SYMBOLS = 16_384
SYMBOLS = OWN_SYMBOLS + 256
STATES = 8
PASSES = 5
#: For training, texts are cut into stretches of this many tokens; scoring never cuts.
STRETCH = 64
STRETCHES = 4096
#: Texts of more tokens are scored as blocks side by side instead of token after token.
LONG = 1 << 16
FLOOR = 1e-9


@dataclass
class Model:
    """Start probabilities, transitions (from, to) and emissions (symbol, state); the last emission row stands for padding."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for _, texts in text_batches(batch, "text"):
            for text in texts:
                counts.update(text.lower().split())
            counts[END] += len(texts)
            if len(counts) > 300_000:
                yield _counts(counts)
                counts = Counter()
    yield _counts(counts)


def _counts(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _encode(words: dict[bytes, int], counts: np.ndarray, shared: np.ndarray):
    """Turn texts into symbols. ``shared``: log10 of the counts that share each last byte's symbol.

    Logs of counts are summed here for dictionary words; ``rare`` lists the keys of all others, whose counts are still to come.
    """
    log_counts = np.log10(counts + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_batches(batch, "text"):
                symbols, rare, figures = [], [], []
                for text in texts:
                    tokens = [*text.lower().split(), END]
                    numbers = np.fromiter((words.get(t, -1) for t in tokens), np.int64, len(tokens))
                    unknown = np.flatnonzero(numbers < 0)
                    shares = np.flatnonzero((numbers < 0) | (numbers >= OWN_SYMBOLS))
                    last = np.fromiter((tokens[i][-1] for i in shares), np.int64, len(shares))
                    logs = np.where(numbers < 0, 0.0, log_counts[numbers])
                    within = logs[shares].sum() - shared[last].sum()
                    numbers[shares] = OWN_SYMBOLS + last
                    symbols.append(numbers.astype(np.uint16).tobytes())
                    rare.append([xxhash.xxh64_intdigest(tokens[i], 42) for i in unknown])
                    figures.append((len(tokens), len(tokens) - len(unknown), logs.sum(), within))
                n, known, logs, within = zip(*figures)
                keys = np.fromiter((k for r in rare for k in r), np.uint64).view(np.int64)
                offsets = np.cumsum([0, *map(len, rare)]).astype(np.int32)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("held_out"),
                        pa.array(n, pa.int64()),
                        pa.array(known, pa.int64()),
                        pa.array(logs, pa.float64()),
                        pa.array(within, pa.float64()),
                        pa.array(symbols, pa.binary()),
                        pa.ListArray.from_arrays(offsets, pa.array(keys)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_within", "symbols", "rare"],
                )

    return run


ENCODED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_within double, symbols binary, rare array<long>"


def expected_counts(model: Model, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of stretches, given as columns of ``tokens`` and padded at the end."""
    steps, n = tokens.shape
    emits = model.emits[tokens]
    forward, scale = np.empty((steps, n, len(model.start))), np.empty((steps, n, 1))
    at = model.start * emits[0]
    for t in range(steps):
        at = at if t == 0 else (forward[t - 1] @ model.moves) * emits[t]
        scale[t] = at.sum(1, keepdims=True)
        forward[t] = at / scale[t]
    moves, after = np.zeros_like(model.moves), np.ones((n, len(model.start)))
    for t in range(steps - 1, 0, -1):
        ahead = emits[t] * after / scale[t]
        forward[t] *= after
        moves += forward[t - 1].T @ (ahead * (lengths > t)[:, None])
        after = ahead @ model.moves.T
    forward[0] *= after
    flat = tokens.ravel()
    found = [np.bincount(flat, forward[:, :, k].ravel(), len(model.emits)) for k in range(len(model.start))]
    return forward[0].sum(0), moves * model.moves, np.stack(found, 1)


def stretches(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut token sequences into padded stretches, and hand these out in groups of bounded size."""
    parts = [t[i : i + STRETCH] for t in texts for i in range(0, len(t), STRETCH)]
    for k in range(0, len(parts), STRETCHES):
        group = parts[k : k + STRETCHES]
        lengths = np.array(list(map(len, group)))
        tokens = np.full((len(group), STRETCH), SYMBOLS)
        tokens[np.arange(STRETCH) < lengths[:, None]] = np.concatenate(group)
        yield np.ascontiguousarray(tokens.T), lengths


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s.as_py(), np.uint16) for s in column]


def train(encoded: DataFrame, passes: int = PASSES) -> Model:
    """Fit a model to all rows of ``encoded(symbols)`` by Baum-Welch."""
    context = encoded.sparkSession.sparkContext
    columns = [f"s{k}" for k in range(STATES)]
    model = _first_model(encoded)
    for _ in range(passes):
        shared = context.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
            for batch in batches:
                for tokens, lengths in stretches(_symbols(batch.column("symbols"))):
                    start, moves, emits = expected_counts(shared.value, tokens, lengths)
                    total[: SYMBOLS + 1] += emits
                    total[SYMBOLS + 1 : -1] += moves
                    total[-1] += start
            total[SYMBOLS] = 0
            rows = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array(total[rows, k].astype(np.float32)) for k in range(STATES))], ["row", *columns]
            )

        counts = encoded.select("symbols").mapInArrow(run, ", ".join(["row long", *(f"{c} float" for c in columns)]))
        total = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
        for r in counts.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).collect():
            total[r["row"]] = r[1:]
        model = _fitted(total)
        shared.unpersist()
    return model


def _fitted(total: np.ndarray) -> Model:
    """Probabilities from expected counts. Every symbol keeps a small share of its overall probability in every state."""
    emits, moves, start = total[:SYMBOLS], total[SYMBOLS + 1 : -1] + 0.1, total[-1] + 0.1
    overall = emits.sum(1, keepdims=True) + 0.01
    mixed = emits + 10 * overall / overall.sum()
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), np.vstack([mixed / mixed.sum(0), np.ones(len(start))]))


def _first_model(encoded: DataFrame) -> Model:
    """States that start as the most unlike of a few sampled texts, mixed with all of them."""
    sample = encoded.where("n_tokens > 20").orderBy(F.xxhash64("doc_id", "n_tokens"), "doc_id").limit(64).select(F.substring("symbols", 1, 4000).alias("symbols"))
    texts = [np.bincount(np.frombuffer(r["symbols"], np.uint16), minlength=SYMBOLS).astype(float) for r in sample.collect()]
    texts = texts or [np.ones(SYMBOLS)]
    unit = np.array([t / np.sqrt(t @ t) for t in texts])
    chosen = [0]
    while len(chosen) < STATES:
        chosen.append(int((unit @ unit[chosen].T).max(1).argmin()))
    overall = sum(texts) / sum(t.sum() for t in texts)
    total = np.zeros((SYMBOLS + 1 + STATES + 1, STATES))
    total[:SYMBOLS] = np.stack([texts[c] / texts[c].sum() + overall for c in chosen], 1) * 1000
    total[SYMBOLS + 1 : -1] = 1 + 20 * np.eye(STATES)
    return _fitted(total)


def log10_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion over all texts side by side."""
    out = np.array([_long_log10(model, t) if len(t) > LONG else 0.0 for t in texts])
    short = [i for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])) if len(texts[i]) <= LONG]
    if not short:
        return out
    lengths = np.array([len(texts[i]) for i in short])
    tokens = np.concatenate([texts[i] for i in short])
    starts = np.cumsum(lengths) - lengths
    going = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    state, logs = np.tile(model.start, (len(short), 1)), np.zeros(len(short))
    for t, n in enumerate(going):
        at = state[:n] if t == 0 else state[:n] @ model.moves
        at = at * model.emits[tokens[starts[:n] + t]]
        scale = at.sum(1)
        state[:n] = at / scale[:, None]
        logs[:n] += np.log10(scale)
    out[short] = logs
    return out


def _long_log10(model: Model, text: np.ndarray) -> float:
    """The same for one very long text: blocks of it advance side by side from every possible state, then are chained."""
    size = int(len(text) ** 0.5)
    blocks = -(-(len(text) - 1) // size)
    tokens = np.full(blocks * size, SYMBOLS)
    tokens[: len(text) - 1] = text[1:]
    tokens = tokens.reshape(blocks, size)
    paths, logs = np.tile(np.eye(len(model.start)), (blocks, 1, 1)), np.zeros(blocks)
    for t in range(size):
        paths = (paths @ model.moves) * model.emits[tokens[:, t]][:, None, :]
        scale = paths.sum((1, 2))
        paths /= scale[:, None, None]
        logs += np.log10(scale)
    state = model.start * model.emits[text[0]]
    total = logs.sum()
    for path in paths:
        total += np.log10(state.sum())
        state = (state / state.sum()) @ path
    return float(total + np.log10(state.sum()))


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents(doc_id, text, held_out)`` with a model learnt from the rows that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies) and ``score`` (log10 probability under the hidden Markov model). Null
    texts count as empty; an empty text is one end token. A null ``held_out`` counts as held out.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("held_out"), F.lit(True)).alias("held_out"),
    )
    counted = rows.where("not held_out").select("text").mapInArrow(_count_words, "word binary, n long").where("n > 0")
    vocabulary = materialised(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    train_tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words fall into steps of about 5 % by frequency; the dictionary takes as many whole steps as fit.
    step, cut, size = F.floor(F.log("n") * 20), None, 1
    for r in vocabulary.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        size += r["n"]
        if size > DICTIONARY:
            cut = r["step"]
            break
    outside = F.lit(False) if cut is None else (F.length("word") > 0) & (step <= cut)
    head = [(bytes(r["word"]), r["n"]) for r in vocabulary.where(~outside).collect()]
    head.sort(key=lambda x: (x[0] != END, -x[1], x[0]))
    words, counts = {w: i for i, (w, _) in enumerate(head)}, np.array([n for _, n in head] or [0])
    words.setdefault(END, 0)

    # Besides its words' counts, smoothed by one, each shared symbol leaves room for one word never seen.
    shared = np.ones(256)
    for word, n in head[OWN_SYMBOLS:]:
        shared[word[-1]] += n + 1
    last = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int").alias("last")
    for r in vocabulary.where(outside).groupBy(last).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        shared[r["last"]] += r["n"]
    encoded = rows.mapInArrow(_encode(words, counts, np.log10(shared)), ENCODED)
    encoded = materialised(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")
    model = spark.sparkContext.broadcast(train(encoded.where("not held_out")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = log10_likelihoods(model.value, _symbols(batch.column("symbols")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(logs, pa.float64())], [*kept, "log_symbols"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_within"]
    fields = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_within double, log_symbols double"
    scored = encoded.select(*kept, "symbols").mapInArrow(score, fields)
    rest = vocabulary.where(outside).select(F.xxhash64("word").alias("key"), F.log10(F.col("n") + 1.0).alias("log_n"))
    rare = encoded.select("row", F.explode("rare").alias("key")).join(rest, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum("log_n").alias("rare_logs"))
    joined = scored.join(rare, "row", "left").fillna(0, ["rare_known", "rare_logs"])
    seen = F.col("log_counts") + F.col("rare_logs")
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1)))).alias("base_score"),
        (F.col("log_symbols") + F.col("log_within") + F.col("rare_logs")).alias("score"),
    )
