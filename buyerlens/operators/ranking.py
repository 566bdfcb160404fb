"""Exact ranks and order statistics without a single-partition window.

A window with no partition key sends every row to one task. Instead the
rows are range-partitioned on the ordering, each partition's totals are
summed (one row per partition, so the offsets table is bounded by the
partition count and safe to broadcast), and each row's exclusive prefix sum
is its partition offset plus a window sum inside its own partition.

The range-partitioned rows are checkpointed first: partition ids must be the
same in the pass that sums partition totals and in the pass that reads rows,
and a recomputed range partitioner could draw different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.sources.tables import cut_lineage


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_sums(df: DataFrame, order_by: Sequence[str], sum_columns: Sequence[str], suffix: str = "_below") -> DataFrame:
    """Add, for each ``c`` in ``sum_columns``, the total of ``c`` over rows strictly before this one.

    Rows are ordered by ``order_by`` (ascending, nulls first); rows that tie on
    every ordering column are ordered arbitrarily, so callers pass a unique
    ordering (for example one row per distinct value).
    """
    ranged = cut_lineage(df.repartitionByRange(_partitions(df), *order_by).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(c) for c in sum_columns])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_columns]
    )
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.join(F.broadcast(offsets), "_part")
    for c in sum_columns:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0)))
    return out.drop("_part", *[f"_off_{c}" for c in sum_columns])


def value_histogram(df: DataFrame, value: str, weights: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct non-null value with its row count (and optional weighted counts)."""
    extra = [F.sum(w).alias(name) for name, w in (weights or {}).items()]
    return df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"), *extra)


def order_statistic_cutoffs(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[Column]]:
    """For each column, values x_(m) with m = ceil(f * n) per fraction f, as scalar subqueries.

    x_(m) is the m-th smallest non-null value of the column (1-based), n its
    non-null count. A value v has at least f * n values strictly below it
    exactly when v > x_(m). The columns' histograms are stacked and ranked in
    one prefix-sum pass, and all cutoffs come from one aggregation.
    """
    stacked = None
    for i, c in enumerate(columns):
        hist = (
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_c", F.lit(i))
        )
        stacked = hist if stacked is None else stacked.unionByName(hist)
    ranked = prefix_sums(stacked, ["_c", "_v"], ["n"])
    # One row per column: where its rows start in the stacked order, and its count.
    spans = ranked.groupBy("_c").agg(F.min("n_below").alias("_start"), F.sum("n").alias("_total"))
    rows = ranked.join(F.broadcast(spans), "_c")
    below = F.col("n_below") - F.col("_start")
    picks = []
    for i in range(len(columns)):
        for f in fractions:
            m = F.ceil(F.lit(f) * F.col("_total"))
            hit = (F.col("_c") == i) & (below < m) & (below + F.col("n") >= m)
            picks.append(F.min(F.when(hit, F.col("_v"))))
    cut = rows.agg(F.array(*picks)).scalar()
    k = len(fractions)
    return {c: [cut.getItem(i * k + j) for j in range(k)] for i, c in enumerate(columns)}


def score_by_quantile(value: Column, cutoffs: Sequence[Column]) -> Column:
    """1 plus the number of cutoffs strictly below the value; null for a null value."""
    score = F.lit(1)
    for c in cutoffs:
        score = score + F.when(value > c, 1).otherwise(0)
    return F.when(value.isNotNull(), score).cast("int")


def exact_auc_by_column(
    df: DataFrame, columns: Sequence[str], label: str, higher_is_positive: bool = True
) -> DataFrame:
    """Exact ROC AUC of each column as a score for a 0/1 ``label``, ties counting half.

    With ``higher_is_positive`` the AUC is the probability that a random
    positive scores higher than a random negative; otherwise lower. Rows with
    a null score or label are left out. One row per column: feature,
    positives, negatives, auc (null when a class is empty). The columns'
    histograms are stacked and ranked in one prefix-sum pass.
    """
    stacked = None
    for i, c in enumerate(columns):
        hist = (
            df.where(F.col(c).isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col(c).cast("double").alias("_v"))
            .agg(
                F.sum((F.col(label) == 1).cast("long")).alias("pos"),
                F.sum((F.col(label) != 1).cast("long")).alias("neg"),
            )
            .withColumn("_c", F.lit(i))
        )
        stacked = hist if stacked is None else stacked.unionByName(hist)
    ranked = prefix_sums(stacked, ["_c", "_v"], ["neg"])
    # Rows of one column follow each other, so its first row's neg_below is its offset.
    sums = ranked.groupBy("_c").agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.min("neg_below").alias("_start"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_raw_low"),
    )
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    negatives = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    pairs = positives.cast("double") * negatives.cast("double")
    # Over all positives: negatives strictly below plus half the ties; the rest of
    # the pairs are negatives strictly above plus the other half of the ties.
    below = F.col("_raw_low") - F.col("positives") * F.col("_start")
    wins = below if higher_is_positive else pairs - below
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_c") + 1)
    found = sums.select(
        names.alias("feature"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.when(pairs > 0, wins / pairs).alias("auc"),
    )
    # Columns with no scored rows at all still get a row.
    spark = df.sparkSession
    every = spark.createDataFrame([(c,) for c in columns], "feature string")
    return every.join(found, "feature", "left").select(
        "feature",
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
        "auc",
    )


def exact_auc(df: DataFrame, score: str, label: str, higher_is_positive: bool = True) -> DataFrame:
    """Exact ROC AUC of one score column: one row with positives, negatives and auc."""
    return exact_auc_by_column(df, [score], label, higher_is_positive).drop("feature")
