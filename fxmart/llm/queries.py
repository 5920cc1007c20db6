"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxmart.llm import (
    bpe,
    collocations,
    embedding_dedup,
    exact_dedup,
    hmm,
    lexical_search,
    line_dedup,
    mixing,
    simhash,
    substring_dedup,
    toxicity,
    url_reputation,
)
from fxmart.llm.common import materialised

#: Pages of these hosts and paths are blocked or allowed whatever their host's reputation.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: What a bad page that passes costs, in good pages blocked: pages are plentiful, bad ones have to be found again later.
PASSED_BAD = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its group of near copies."""
    return simhash.simhash_groups(_table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 3, 1, 2 in turn, none repeated over twice."""
    taken = mixing.mix(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def exact_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    groups = exact_dedup.exact_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the verdict of the rules or, where none fits, of its host's reputation.

    A page counts as bad if the document it shows, whose number its path carries, is labelled toxic or of low quality.
    How bad a host has to be is learnt by judging a fifth of the labelled pages by the others.
    """
    pages = _table(spark, folder, "pages")
    host, path = url_reputation.url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.try_to_number(F.regexp_extract(path, r"/([0-9]{1,18})", 1), F.lit("9" * 18)).cast("long").alias("doc_id"))
    bad = F.greatest(F.col("toxic").cast("int"), 1 - F.col("quality").cast("int"))
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, rule_verdict string")
    labelled = materialised(shown.join(labels, "doc_id"), "labelled-pages")
    checked = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    limit = url_reputation.limit_by_costs(labelled.where(~checked), labelled.where(checked), PASSED_BAD, 1)
    return url_reputation.judge_urls(pages, labelled.select("host", "bad"), rules, limit)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, for the vocabulary in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by vote of its nearest labelled documents, a fifth of which is held out by id."""
    documents = _table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(documents, labels)
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a hidden Markov model and under word frequencies, a seventh held out by id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return hmm.score_texts(_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))


def line_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that repeat an earlier run."""
    cleaned = line_dedup.without_repeats(_table(spark, folder, "documents"))
    return cleaned.select(F.col("row.doc_id").alias("doc_id"), "n_lines", "n_removed", "text")


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates of equal label and the smallest id of its group."""
    return embedding_dedup.embedding_groups(_table(spark, folder, "embeddings"))


def substring_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur anywhere else: sizes and a digest of what is left."""
    cleaned = substring_dedup.remove_repeated_bytes(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, the 2,000 phrases of two or three words that hold together best."""
    return collocations.collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
