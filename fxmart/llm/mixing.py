"""Mixing sources to target weights with a cap on repetition.

Every source gets a share of the mix in proportion to its weight, but no more than
``max_epochs`` times its own size. What capped sources cannot take is shared out
again by weight until no source is above its cap (water-filling). A source that is
to be repeated 1.4 times then contributes each document once, and a seeded four
tenths of its documents once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxmart.llm.common import WORD, materialised, row_key


def fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    The share per unit of weight ("level") rises as long as sources below it are
    clamped, and falls once others would be. So over sources in order of the level at
    which they reach their cap, the highest level met is the final one. The table has
    one row per source, so its windows need no partitioning.
    """
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = sources.withColumn("cap", F.lit(float(max_epochs)) * F.col("source_size"))
    capped = capped.withColumn("full_at", F.col("cap") / F.col("weight"))
    left = F.lit(float(total)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / weight_left)
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every))).select(
        "source", "source_size", "target"
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, rank)``: words per source, ranked from 0 by code point with null last."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("rank", rank)


def document_sizes(documents: DataFrame) -> DataFrame:
    """``(doc_id, source, row_key, size)`` with the number of words of every text (null: 0)."""
    source = F.col("source").cast("string").alias("source")
    text = F.col("text").cast("string")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    key = row_key(F.col("doc_id").cast("long"), source, text)
    return materialised(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), source, key.alias("row_key"), size.alias("size")), "sizes"
    )


def repetitions(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` with their source's ``source_size`` and ``target``, and ``times``, how often the mix takes the document.

    A source's documents are ranked from the largest on, equal sizes in seeded random
    order. The extra copies go to evenly spaced ranks, so every size is met in
    proportion and the words taken miss the target by less than one document or so. Ranks come
    from a range partitioned sort and the row counts per partition: no source, however
    large, is gathered in one task.
    """
    tie = F.xxhash64("row_key", F.lit(seed))
    order = F.col("source"), F.desc("size"), F.col("tie")
    spread = sizes.withColumn("tie", tie).repartitionByRange(*order).sortWithinPartitions(*order)
    spread = spread.withColumn("at", F.monotonically_increasing_id())
    spread = materialised(spread.withColumn("part", F.shiftright("at", 33)), "ranked")
    parts = spread.groupBy("source", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).drop("n", "first")
    epochs = targets.withColumn("epochs", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = parts.join(epochs, parts["source"].eqNullSafe(epochs["source"])).drop(epochs["source"])
    ranked = spread.join(plan, spread["source"].eqNullSafe(plan["source"]) & (spread["part"] == plan["part"]))
    ranked = ranked.drop(plan["source"], plan["part"])
    part_epoch = F.col("epochs") - F.floor("epochs")
    rank = F.col("at") + F.col("offset")
    extra = F.floor((rank + 1) * part_epoch + 0.5) - F.floor(rank * part_epoch + 0.5)
    return ranked.select(
        "doc_id", "source", "row_key", "size", "source_size", "target", (F.floor("epochs") + extra).cast("long").alias("times")
    )


def mix(
    documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often a mix takes each document; see ``repetitions`` for the columns.

    Takes ``doc_id``, ``source`` and ``text``. Sources in code point order, null last,
    get the ``weights`` in turn, over and over. The mix holds ``share`` times all words,
    or fewer if the caps allow no more. Texts without words have size 0 and follow
    their source's repetitions; a source without words takes nothing.
    """
    sizes = document_sizes(documents)
    sources = source_sizes(sizes)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    total = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    return repetitions(sizes, fill(sources.withColumn("weight", weight), total, max_epochs), seed)


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as ``mix`` takes it, columns unchanged.

    Rows that share ``doc_id``, ``source`` and text count as one document, repeated as often as they are taken together.
    """
    times = mix(documents, **settings).groupBy("row_key").agg(F.sum("times").alias("times")).where("times > 0")
    key = row_key(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    rows = documents.select(key.alias("row_key"), F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    taken = rows.groupBy("row_key").agg(F.first("row").alias("row")).join(times, "row_key")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return copies.select("row.*")
