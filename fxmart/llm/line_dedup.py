"""Removing runs of lines that repeat an earlier run, in the same document or another.

Every document is a sequence of line ids. Prefix doubling sorts all its suffixes: ranks
by the first line, then by the first two, four and so on, each from the pairs of ranks
before. Suffixes next to each other in that order that share enough lines form an
interval of the longest-common-prefix array: the copies of one repeated run. Only
suffixes that still have a copy go into the next step. Everything is built from
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm.common import WORD, materialised, row_key

#: Words that a run of lines must hold for its copies to be removed.
MIN_WORDS = 25


def _lines(documents: DataFrame) -> DataFrame:
    """``(key, doc_id, line, id, words)`` for every line; repeated rows with the same number and text are one document."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.select(row_key("doc_id", "text").alias("key"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.regexp_count("content", F.lit(WORD)).alias("words")
    return materialised(rows.select("key", "doc_id", "line", F.xxhash64("content").alias("id"), words).distinct(), "lines")


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Each line with words, numbered by ``at``, and how many such lines the runs from it on take that are to be compared.

    ``need`` is the size of the shortest run that holds ``min_words`` words; ``enough`` is false if the document ends
    before. ``most`` is the size of the longest run that would hold fewer words without its first line. A longer
    repeated run is the union of such runs inside it, down to its last line.
    """
    order, whole = Window.partitionBy("key").orderBy("line"), Window.partitionBy("key")
    placed = lines.where("words > 0").withColumn("at", F.row_number().over(order))
    placed = placed.withColumn("before", F.sum("words").over(order) - F.col("words"))
    # All lines that start less than min_words words after this one does.
    run = Window.partitionBy("key").orderBy("before").rangeBetween(0, min_words - 1)
    enough = F.sum("words").over(whole) - F.col("before") >= min_words
    sized = placed.select("key", "doc_id", "at", "line", "id", F.count("*").over(run).alias("need"), enough.alias("enough"))
    following = Window.partitionBy("key").orderBy("at")
    # The next line's shortest run ends one line after the longest run wanted here, or it is the document's rest.
    most = F.lead("need").over(following) + F.when(F.lead("enough").over(following), 0).otherwise(1)
    return sized.withColumn("most", F.greatest("need", most))


def _ranked(suffixes: DataFrame) -> DataFrame:
    """Replace the pair ``(a, b)`` by ``rank``, which sorts like the pair; suffixes whose pair occurs once are left out.

    Distinct pairs are counted before they are sorted, so a very common pair is one row there.
    """
    common = suffixes.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    common = common.repartitionByRange("a", "b").sortWithinPartitions("a", "b")
    ranks = materialised(common.withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return materialised(suffixes.join(ranks, ["a", "b"]).drop("a", "b"), "suffixes")


def repeated_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """``(key, line)`` of all lines in runs of at least ``min_words`` words that repeat an earlier run, each to its end.

    Earlier means a smaller ``doc_id`` (null is smallest) or an earlier line of the same document.
    """
    runs = _runs(lines, min_words)
    # ``last`` is the last of the depth lines that a rank stands for.
    suffixes = _ranked(runs.withColumnRenamed("id", "a").withColumn("b", F.lit(0).cast("long")).withColumn("last", F.col("line")))
    depth, found = 1, None
    place = F.struct("doc_id", "key", "at")
    while True:
        # Two stretches of depth lines cover a run of up to twice as many, so their ranks identify it.
        ending = suffixes.where(F.col("enough") & (F.col("need") < 2 * depth) & (F.col("most") >= depth)).drop("last")
        sizes = F.sequence(F.greatest("need", F.lit(depth)), F.least("most", F.lit(2 * depth - 1)))
        ending = ending.withColumn("size", F.explode(sizes))
        tails = suffixes.select("key", F.col("at").alias("tail_at"), F.col("rank").alias("tail"), F.col("last").alias("end"))
        copies = ending.withColumn("tail_at", F.col("at") + F.col("size") - depth).join(tails, ["key", "tail_at"])
        interval = ["size", "rank", "tail"]
        # Written first: Spark splits the join at a very common run only where neither side is an aggregate.
        firsts = copies.groupBy(*interval).agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
        later = copies.join(materialised(firsts.drop("n"), "first-copies"), interval).where(place != F.col("first"))
        later = later.select("key", F.explode(F.sequence("line", "end")).alias("line")).distinct()
        found = later if found is None else found.unionByName(later)
        if suffixes.where(F.col("enough") & (F.col("most") >= 2 * depth)).isEmpty():
            return found.distinct()
        onward = Window.partitionBy("key").orderBy("at").rangeBetween(depth, depth)
        suffixes = suffixes.withColumns({"b": F.first("rank").over(onward), "last": F.first("last").over(onward)})
        suffixes = _ranked(suffixes.where("b is not null").withColumnRenamed("rank", "a"))
        depth *= 2


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, text, n_lines, n_removed)`` for every row of ``documents``: the row itself and its text without repeated runs.

    Needs ``doc_id`` and ``text``. Null texts stay null with no lines. Blank lines inside a
    removed run go with it. Repeated rows with the same ``doc_id`` and text count as one document and
    are treated alike.
    """
    lines = _lines(documents)
    repeats = materialised(repeated_lines(lines, min_words), "repeats")
    touched = lines.join(repeats.select("key").distinct(), "key", "left_semi").join(repeats.withColumn("gone", F.lit(True)), ["key", "line"], "left")
    marks = touched.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("line", F.col("gone").isNull().alias("stays")))).alias("marks"))
    text = F.col("text").cast("string")
    rows = documents.select(row_key(F.col("doc_id").cast("long"), text).alias("key"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"), text.alias("text"))
    joined = rows.join(marks, "key", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: F.get("marks", i)["stays"]), "\n")
    gone = F.coalesce(F.size(F.filter("marks", lambda m: ~m["stays"])), F.lit(0))
    return joined.select(
        "row",
        F.when(F.col("marks").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.when(F.col("marks").isNull(), 0).otherwise(gone).alias("n_removed"),
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated runs removed from ``text``; documents of which no word is left are dropped.

    ``n_chars``, if there is such a column, is counted anew. Documents that had no words before stay.
    """
    cleaned = without_repeats(documents, min_words)
    cleaned = cleaned.where((F.col("n_removed") == 0) | F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(True)))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in documents.columns))
