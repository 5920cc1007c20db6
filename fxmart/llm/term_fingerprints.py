"""Fingerprints of documents from the terms that characterise them, after I-Match.

Very common terms say little about a text and very rare ones change with every typing error, so
only terms within a band of inverse document frequency count: the lexicon. It is split at random into
subsets of very different sizes. A text's distinct terms in each subset are sorted and hashed, and the
hashes side by side are its fingerprint. An edit changes the hashes of the subsets whose terms it adds or removes
and leaves the others, so the share of equal ones tells how much two texts have in common.

Everything is DataFrame functions; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import materialised
from fxmart.operators.joins import join_dimension

#: Terms are separated by whatever is neither a letter, a mark on one, nor a digit.
BETWEEN_TERMS = r"[^\p{L}\p{M}\p{N}]+"
#: Shares of all texts that a lexicon term occurs in, at least and at most: idf from ln(10) to ln(1000).
RAREST, COMMONEST = 0.001, 0.1
#: Subsets of the lexicon: of each size, ``ALIKE``; each size is half the one before.
SIZES, ALIKE = 8, 6
#: A fingerprint lists, for every subset of which the text has terms, the subset's number and their hash.
PART = "([0-9a-f]{2})[0-9a-f]{8}"
#: The subset of the empty term, which every text has and which stands for the text as a whole.
WHOLE = -1


def distinct_terms(text: Column) -> Column:
    """The empty term, then the distinct lower-case terms of a text (null: none)."""
    return F.array_distinct(F.split(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit("")))), BETWEEN_TERMS))


def subset_of(term: Column, seed: int = 0) -> Column:
    """The number of the one lexicon subset that a term falls into."""
    drawn = F.xxhash64(term, F.lit(seed))
    # A lowest set bit at place k has the chance 2 ** -(k + 1).
    place = F.bit_count(drawn.bitwiseAND(-drawn) - 1)
    return (F.least(place, F.lit(SIZES - 1)) * ALIKE + F.pmod(F.shiftrightunsigned(drawn, 32), F.lit(ALIKE))).cast("int")


def lexicon(documents: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST, seed: int = 0) -> DataFrame:
    """``(term, subset)`` for every term, by its hash, that between ``rarest`` and ``commonest`` of all ``documents(text)`` hold.

    It has at most the mean number of distinct terms of a text, divided by ``rarest``, rows,
    however many documents there are. One more row is for the empty term.
    """
    # No text is without terms. Plain explode would check that first, and so split every text twice.
    terms = documents.select(F.explode_outer(distinct_terms(F.col("text").cast("string"))).alias("term"))
    counts = materialised(terms.groupBy(F.xxhash64("term").alias("term")).agg(F.count("*").alias("n")), "term-counts")
    # The empty term counts the texts.
    total = counts.agg(F.max("n")).first()[0] or 0
    empty = F.col("term") == F.xxhash64(F.lit(""))
    within = counts.where(F.col("n").between(rarest * total, commonest * total) | empty)
    return within.select("term", F.when(empty, F.lit(WHOLE)).otherwise(subset_of(F.col("term"), seed)).alias("subset"))


def fingerprints(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """All columns of ``texts`` but ``text``, which together must identify a row, and its ``fingerprint``.

    Equal texts have equal fingerprints. Those without any lexicon term are told apart by all their
    terms; those without terms at all (null and empty ones too) are alike. Rows that
    ``texts`` already keeps together by a column of its own aren't shuffled again.
    """
    keys = [f"`{c}`" for c in texts.columns if c != "text"]
    split = texts.select(*keys, distinct_terms(F.col("text").cast("string")).alias("_terms"))
    # Behind inline, the hash of all terms is computed once for a text and not again for each of its terms.
    found = split.select(*keys, F.inline_outer(F.array(F.struct(F.xxhash64(F.sort_array("_terms")).alias("_all"), F.col("_terms").alias("_each")))))
    found = found.select(*keys, "_all", F.explode_outer("_each").alias("_term"))
    known = lexicon.select(F.col("term").alias("_term"), F.col("subset").alias("_subset"))
    terms = join_dimension(found.withColumn("_term", F.xxhash64("_term")), known, ["_term"], "inner")
    each = terms.groupBy(*keys, "_all", "_subset").agg(F.xxhash64(F.sort_array(F.collect_list("_term"))).alias("_hash"))

    part = F.concat(_digits(F.col("_subset"), 2), _digits(F.col("_hash").bitwiseAND(F.lit((1 << 32) - 1)), 8))
    parts = F.sort_array(F.collect_list(F.when(F.col("_subset") != WHOLE, F.col("_part"))))
    whole = each.withColumn("_part", part).groupBy(*keys, "_all").agg(parts.alias("_parts"))
    every_term = F.concat(F.lit("ff"), _digits(F.col("_all").bitwiseAND(F.lit((1 << 32) - 1)), 8))
    return whole.select(*keys, F.when(F.size("_parts") > 0, F.array_join("_parts", "")).otherwise(every_term).alias("fingerprint"))


def _digits(number: Column, n: int) -> Column:
    """A number as ``n`` lower-case hex digits."""
    return F.lower(F.lpad(F.hex(number), n, "0"))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, the share of equal hashes of two fingerprints among the subsets of which either text has terms."""

    def parts(fingerprint: Column, group: int) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(PART), F.lit(group))

    equal = F.size(F.array_intersect(parts(one, 0), parts(other, 0)))
    return equal / F.size(F.array_union(parts(one, 1), parts(other, 1)))
