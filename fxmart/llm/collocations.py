"""Phrases whose words occur together more often than apart, per language.

Texts are parsed into overlapping chunks that begin where their own words say so, hence a passage gives the same chunks wherever
it stands. Equal chunks are counted once, as a dictionary with frequencies, and phrases are counted inside
the dictionary, weighted by frequency. Neighbouring chunks share as many words as a phrase needs to cross
the border; a phrase belongs to the chunk it begins in, outside the shared end.

Longer phrases are only counted where both shorter ones inside them are frequent. That is looked up in
bit maps of fixed size, which may let an infrequent phrase through to be counted but never hold back a frequent one.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm.common import materialised, text_batches

#: Phrases never cross these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
AS_BREAK = bytes(10 if b in BREAKS else b for b in range(256))
#: One word in so many begins a new chunk.
CHUNK_WORDS = 16
#: Marks a chunk whose last words are the first ones of the next.
GOES_ON = b"\n"
#: Counts a task holds before passing them on.
HELD = 200_000
FILTER_BITS = 1 << 26
#: Bytes of chunks whose phrases are counted together.
COUNTED_BYTES = 1 << 23


def chunks_of(text: bytes, shared: int) -> Iterator[bytes]:
    """The chunks of a text in lower case (A-Z), neighbours sharing ``shared`` words."""
    for piece in text.lower().translate(AS_BREAK).split(b"\n"):
        words = piece.split()
        start = 0
        for i in range(1, len(words) - shared):
            if not zlib.crc32(words[i]) % CHUNK_WORDS:
                yield b" ".join(words[start : i + shared]) + GOES_ON
                start = i
        if words:
            yield b" ".join(words[start:])


def dictionary(documents: DataFrame, shared: int) -> DataFrame:
    """``(lang, chunk, n)``: how often each distinct chunk occurs in ``documents(lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for start, texts in text_batches(batch, "text"):
                for i, text in enumerate(texts, start):
                    counts.setdefault(langs[i], Counter()).update(chunks_of(text, shared))
                if sum(map(len, counts.values())) > HELD:
                    yield from passed_on(counts)
                    counts = {}
        yield from passed_on(counts)

    def passed_on(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, held in counts.items():
            columns = [pa.array([lang] * len(held), pa.string()), pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "n"])

    rows = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = rows.mapInArrow(run, "lang string, chunk binary, n long")
    return materialised(counts.groupBy("lang", "chunk").agg(F.sum("n").alias("n")), "chunks")


def _slots(hashes: list[np.ndarray]) -> np.ndarray:
    """Places in the bit map for phrases, given the hashes of their first words, their second words and so on."""
    mixed = hashes[0]
    for more in hashes[1:]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + more
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(FILTER_BITS)).astype(np.int64)


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    start = zlib.crc32(lang.encode())
    return np.array([zlib.crc32(w, start) for w in words], np.uint64)


def frequent_filter(counts: DataFrame, size: int) -> np.ndarray:
    """A bit map over the hashes of the phrases of ``size`` words in ``counts(lang, phrase)``, no larger however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            phrases = np.array(batch.column("phrase").cast(pa.binary()).to_pylist(), object)
            for lang in set(langs):
                words = [p.split(b" ") for p in phrases[langs == lang]]
                slots = _slots([_hashes(lang, [w[i] for w in words]) for i in range(size)])
                yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])

    slots = counts.select("lang", "phrase").mapInArrow(run, "slot long")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def count_inside(lang: str, chunks: list[bytes], times: np.ndarray, size: int, shared: int, shorter: np.ndarray | None) -> tuple[list[bytes], np.ndarray]:
    """The distinct phrases of ``size`` words in some chunks of one language, and how often they occur."""
    split = [c.split() for c in chunks]
    words = list(chain.from_iterable(split))
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    goes_on = np.fromiter((c.endswith(GOES_ON) for c in chunks), bool, len(chunks))
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.flatnonzero(within < np.repeat(lengths - np.where(goes_on, shared, size - 1), lengths))
    if size > 1 and len(starts):
        hashes = _hashes(lang, list(number))[ids]
        parts = len(words) - size + 2
        slots = _slots([hashes[i : i + parts] for i in range(size - 1)])
        frequent = (shorter[slots >> 6] >> (slots & 63) & 1).astype(bool)
        starts = starts[frequent[starts] & frequent[starts + 1]]
    keys = ids[starts]
    for i in range(1, size):
        keys = np.unique(keys * len(number) + ids[starts + i], return_inverse=True)[1]
    _, first, phrase = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.zeros(len(first), np.int64)
    np.add.at(counts, phrase, np.repeat(times, lengths)[starts])
    return [b" ".join(words[at : at + size]) for at in starts[first].tolist()], counts


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold ``COUNTED_BYTES``, so that a phrase is passed on less often."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= COUNTED_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def phrase_counts(chunks: DataFrame, size: int, shared: int, shorter: np.ndarray | None) -> DataFrame:
    """``(lang, phrase, n)`` for phrases of ``size`` words whose two parts of one word less pass the filter ``shorter``."""
    known = chunks.sparkSession.sparkContext.broadcast(shorter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            every, times = np.array(batch.column("chunk").to_pylist(), object), batch.column("n").to_numpy()
            for lang in sorted(set(langs)):
                own = langs == lang
                phrases, counts = count_inside(lang, every[own].tolist(), times[own], size, shared, known.value)
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    return chunks.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(
    documents: DataFrame, max_words: int = 3, least: int = 10, inside: int = 50, top: int = 2000
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of 2 to ``max_words`` words per language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words. The score is a million
    times ``a * a / (l * r)``, rounded down. Phrases that occur fewer than ``least`` times don't count, nor do those
    for which a longer frequent phrase around them occurs at least ``inside`` percent as often. Null texts
    are empty, null languages ``und``; without any frequent phrase there are no rows.
    """
    shared = max_words - 1
    chunks = dictionary(documents, shared)
    words = materialised(phrase_counts(chunks, 1, shared, None), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = [words.where(F.col("n") >= least)]
    for size in range(2, max_words + 1):
        counts = phrase_counts(chunks, size, shared, frequent_filter(frequent[-1], size - 1))
        frequent.append(materialised(counts.where(F.col("n") >= least), "phrase-counts"))
    every = frequent[0]
    for more in frequent[1:]:
        every = every.unionByName(more)
    phrases = every.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined("words", F.lit(1), F.col("k")).alias("left"), _joined("words", F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(every.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimal throughout: the products pass 64 bits.
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Every phrase inside a longer one, by where it begins and how many words it has.
    part = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", part)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", "a", _joined("words", F.col("at"), F.col("at") + F.col("size") - 1).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True)))

    # First within shares of a language, so that no task ranks all phrases of a large one.
    best = F.desc("score"), F.desc("a"), F.asc("phrase")
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    free = free.withColumn("share", share).withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = free.where(F.col("place") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _joined(words: str, first, last):
    return F.array_join(F.slice(words, first, last - first + 1), " ")
