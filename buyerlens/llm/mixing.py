"""Mixing sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place in its source. A source is taken as
often as its target asks for: whole passes over all documents, then the documents
below a threshold. The threshold comes from histograms of words over hash buckets;
only the bucket in which the budget runs out is cut finer. Documents are then
filtered by comparing their hash, without sorting, and a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.llm.storage import stored
from buyerlens.operators.ranking import prefix_sums

#: Each level of the histogram reads this many more bits of the hash.
LEVEL_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``weight`` and ``target`` to rows (source_key, source_size), one per source.

    Sources in the order of their key get the weights in turn. Targets share
    the total of all sizes by weight; none exceeds ``most`` times its source, and
    the excess goes to the others by weight until all fit. Only two sums a round
    reach the driver.
    """
    placed = prefix_sums(sizes.withColumn("place", F.lit(1)), ["source_key"], ["place"])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place_below") % len(weights) + 1).cast("int"))
    ranked = stored(placed.withColumn("weight", weight).drop("place", "place_below"), "mix-sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:  # each round only raises the rate, so sources that are full stay full
        full = F.col("weight") * F.lit(rate) >= F.col("source_size") * F.lit(float(most))
        taken, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("source_size") * F.lit(float(most)))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        new = (total - (taken or 0.0)) / open_weight if open_weight else rate
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return ranked.withColumn("target", F.least(F.col("weight") * F.lit(rate), F.col("source_size") * F.lit(float(most))))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source of ``budgets`` (source_key, budget), the hash below which documents are taken.

    Rows are (source_key, place, size). Level by level, the words of each bucket are
    summed, the bucket in which the budget runs out is found, and only its documents
    enter the next level. At the end that bucket holds documents of one hash; it is
    taken if that brings the sum nearer to the budget.
    """
    open_, done = budgets.select("source_key", "budget", F.lit(0).cast("long").alias("floor")), None
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        width = 1 << (HASH_BITS - level * LEVEL_BITS)
        above = 1 << (HASH_BITS - (level - 1) * LEVEL_BITS)
        inside = (F.col("place") >= F.col("floor")) & (F.col("place") < F.col("floor") + F.lit(above))
        buckets = (
            rows.join(open_, "source_key")
            .where(inside)
            .groupBy("source_key", "budget", (F.col("place") - F.col("place") % F.lit(width)).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
        )
        upto = Window.partitionBy("source_key").orderBy("bucket")  # at most 2 ** LEVEL_BITS buckets a source
        met = buckets.withColumn("upto", F.sum("words").over(upto)).where(F.col("upto") > F.col("budget"))
        cut = met.groupBy("source_key").agg(F.min_by(F.struct("budget", "bucket", "words", "upto", "first", "last"), "bucket").alias("b"))
        cut = cut.select("source_key", "b.*").withColumn("left", F.col("budget") - F.col("upto") + F.col("words"))
        cut = stored(cut, "mix-buckets")
        # A bucket with documents of one hash can't be cut: in or out, whichever is nearer.
        single = F.col("first") == F.col("last")
        ended = cut.where(single).select(
            "source_key", (F.col("first") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)).alias("threshold")
        )
        done = ended if done is None else done.union(ended)
        open_ = cut.where(~single).select("source_key", F.col("left").alias("budget"), F.col("bucket").alias("floor"))
        if open_.isEmpty():
            break
    return done


def _placed(key: str, text: str, source: str) -> list[Column]:
    """Each document's source and its place among that source's documents."""
    name = F.col(source).cast("string")
    return [
        # Sorts by code point, null last, and joins null with null.
        F.struct(name.isNull().alias("missing"), F.coalesce(name, F.lit("")).alias("name")).alias("source_key"),
        F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 64 - HASH_BITS).alias("place"),
    ]


def _plan(rows: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source of rows (source_key, place, size): its size, target, whole passes and threshold."""
    sizes = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    )
    targets = stored(targets, "mix-targets")
    rest = targets.select("source_key", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    cuts = _thresholds(rows, rest.where("budget > 0.5"))
    return stored(targets.join(cuts, "source_key", "left"), "mix-plan")


#: How often the mix takes a document of a planned source.
TIMES = "cast(passes + if(place < threshold, 1, 0) as int)"


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
) -> DataFrame:
    """How often the mix takes each document: rows (key, size, source_size, target, taken, times).

    ``size`` is the document's number of words and ``taken`` the number of words the
    mix takes from it, repeats counted; no document is taken more than ``most`` times,
    rounded up. Each source's sum comes as near to its target as whole documents
    allow. A null source is a source of its own; null and empty texts have size 0 and
    follow their source; rows that repeat a key and text are taken alike, and null
    keys are told apart by their text. An empty table gives no rows. Other columns
    are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), word_count(F.col(text)).alias("size"), *_placed(key, text, source))
    rows = stored(rows, "mix-documents")
    planned = rows.join(_plan(rows, weights, most), "source_key").withColumn("times", F.expr(TIMES))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return planned.select(F.col("key").alias(key), "size", "source_size", "target", taken, "times")


def mixed_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does, by the rules of ``mix_sources``."""
    placed = _placed(key, text, source)
    rows = stored(docs.select(word_count(F.col(text)).alias("size"), *placed), "mix-documents")
    carried = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), *placed)
    taken = carried.join(_plan(rows, weights, most), "source_key").withColumn("times", F.expr(TIMES)).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
