"""Byte-level BPE encoding by guess and check, and decoding.

A text splits into words by the tokenizer's pattern. For each distinct word the longest
vocabulary entry is taken again and again; that guess is usually what merging would give.
A sequence of tokens is the merged form exactly if each adjacent pair is: merging the two
tokens' bytes must not join anything across their border. All pairs are tested at
once, by undoing merges on both sides of the border from the latest to the earliest.
Words that fail are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import SLICE_BYTES, text_batches

#: How byte-level tokenizers split text into words.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
AFTER_WORD = regex.compile(r"(?<=\S)\s")
NEVER = np.iinfo(np.int64).max
#: Words remembered by a task before it starts afresh.
MEMORY = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """Tables of a byte-level BPE tokenizer file. Tokens are numbered by rank: 256 bytes, then merges in order."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        names = [*letters, *("".join(p) for p in pairs)]
        rank = {name: i for i, name in enumerate(names)}
        self.ids = np.array([vocab[name] for name in names], np.uint32)
        self.bytes = [bytes(letters[c] for c in name) for name in names]
        self.left = np.array([*range(256), *(rank[a] for a, _ in pairs)])
        self.right = np.array([*range(256), *(rank[b] for _, b in pairs)])
        self.merge = {(int(a), int(b)): i for i, (a, b) in enumerate(zip(self.left[256:], self.right[256:]), 256)}
        keys = self.left[256:] << 32 | self.right[256:]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order + 256
        reached = self.compatible(self.left[256:], self.right[256:], np.arange(256, len(names)))
        usable = [*range(256), *(np.flatnonzero(reached) + 256).tolist()]
        self.rank_of = {self.bytes[r]: r for r in usable}
        self.longest = [0] * 256
        for r in usable:
            self.longest[self.bytes[r][0]] = max(self.longest[self.bytes[r][0]], len(self.bytes[r]))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.text_of = {int(i): b for i, b in zip(self.ids, self.bytes)} | {i: t.encode() for t, i in self.special.items()}
        self.words: dict[str, bytes] = {}

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the bytes of ``a`` and ``b`` leaves the border between them as it is.

        ``limit``: merges from this rank on come too late to matter.
        """
        a, b, good, left = a.copy(), b.copy(), np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER) if limit is None else limit.copy()
        while len(left):
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            joined = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER) < limit
            good[left[joined]] = False
            later = a > b
            # Equal merges happen from left to right, so one across the border precedes its like on the right.
            limit = np.where(later, a, b + 1)
            inner_a, inner_b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
            go = ~joined & ((inner_a != a) | (inner_b != b))
            a, b, limit, left = inner_a[go], inner_b[go], limit[go], left[go]
        return good

    def guess(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        whole = self.rank_of.get(word)
        if whole is not None:
            return [whole]
        out, at, end, known = [], 0, len(word), self.rank_of
        while at < end:
            size = min(self.longest[word[at]], end - at)
            while (found := known.get(word[at : at + size])) is None:
                size -= 1
            out.append(found)
            at += size
        return out

    def merged(self, word: bytes) -> list[int]:
        """Exact merging: always the earliest rule, from left to right."""
        tokens: list[int] = [self.rank_of[word[i : i + 1]] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(r, i) for i in range(len(word) - 1) if (r := self.merge.get((tokens[i], tokens[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if tokens[i] < 0 or j >= len(word) or self.merge.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[j] < len(word):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(word) and (r := self.merge.get((tokens[k], tokens[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k))
        return [t for t in tokens if t >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember their ids as little-endian 32-bit numbers."""
        texts = [w.encode() for w in words]
        guesses = [self.guess(t) for t in texts]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        tokens = np.fromiter((t for g in guesses for t in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        for i in np.unique(owner[inside[~self.compatible(tokens[inside], tokens[inside + 1])]]):
            guesses[i] = self.merged(texts[i])
        ids = self.ids
        for word, found in zip(words, guesses):
            self.words[word] = ids[found].tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.words) > MEMORY:
            self.words.clear()
        out = []
        for text in texts:
            ids = []
            for part in self.splitter.split(text) if self.splitter else [text]:
                if part in self.special:
                    ids.append(np.uint32(self.special[part]).tobytes())
                    continue
                for piece in pieces(part):
                    words = PATTERN.findall(piece)
                    if new := [w for w in set(words) if w not in self.words]:
                        self.learn(new)
                    ids.append(b"".join(map(self.words.__getitem__, words)))
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, np.uint32).tolist())).decode("utf-8", "replace")


def pieces(text: str) -> Iterator[str]:
    """Cut a very long text before white space that follows a word, where the pattern always starts a new word."""
    start = 0
    while len(text) - start > SLICE_BYTES and (cut := AFTER_WORD.search(text, start + SLICE_BYTES)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


_loaded: dict[str, Tokenizer] = {}


def _tokenizer(content: str) -> Tokenizer:
    """The tables of a tokenizer file, built once per Python process."""
    name = hashlib.sha256(content.encode()).hexdigest()
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Tokenizer(content)
    return _loaded[name]


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, n_tokens)`` for every row of ``documents(doc_id, text)``; null texts count as empty.

    ``ids`` holds little-endian unsigned 32-bit numbers. The tokenizer file is read
    on the driver and sent to the executors; its size is that of the vocabulary. Special
    tokens that stand in a text are encoded as such.
    """
    content = documents.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)
        for batch in batches:
            for start, texts in text_batches(batch, "text"):
                ids = tokenizer.encode([t.decode("utf-8", "replace") for t in texts])
                columns = [batch.column("doc_id").slice(start, len(ids)), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary, n_tokens long")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens(doc_id, ids, n_tokens)`` with the ``text`` that the ids stand for, special tokens included."""
    content = tokens.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content.value)
        for batch in batches:
            for start, ids in text_batches(batch, "ids"):
                part = batch.slice(start, len(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(map(tokenizer.decode, ids), pa.string())], [*part.schema.names, "text"])

    rows = tokens.select("doc_id", "ids", "n_tokens")
    return rows.mapInArrow(run, "doc_id long, ids binary, n_tokens long, text string")
