"""Approximate and heavy-hitter reports for very large feeds.

Sketches are mergeable aggregation buffers: each map task builds a partial
sketch and only the sketches cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.dates import month_start

# Theta sketch size: exact below 2^14 distinct ids, about 0.8% relative error above.
THETA_LG_NOMINAL = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group's rows.
PERCENTILE_ACCURACY = 10_000
SPEND_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_buyers_monthly(silver_tx: DataFrame, lg_nominal: int = THETA_LG_NOMINAL) -> DataFrame:
    """Per calendar month: exact transaction count and a theta-sketch estimate of distinct buyers."""
    dated = silver_tx.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    return dated.groupBy(month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_nominal)).cast("bigint").alias("approx_buyers"),
    )


def approx_spend_percentiles(
    silver_tx: DataFrame,
    silver_customers: DataFrame,
    quantiles: Sequence[float] = SPEND_QUANTILES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate amount quantiles per customer region and over all matched rows ('ALL').

    Regions are taken as stored; a null region is its own group. One rollup
    computes the per-region and overall sketches in a single pass.
    """
    rows = silver_tx.where(F.col("amount").isNotNull()).select("customer_id", "amount")
    joined = rows.join(silver_customers.select("customer_id", "region"), "customer_id", "inner")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    grouped = joined.rollup("region").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.percentile_approx("amount", qs, accuracy).alias("_values"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 1, F.lit("ALL")).otherwise(F.col("region")).alias("region_group"),
        "rows",
        F.posexplode(F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("amount"))).alias("_i", "_qa"),
    ).select("region_group", F.col("_qa.quantile").alias("quantile"), "rows", F.col("_qa.amount").alias("amount"))


def heavy_hitters(silver_tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``share`` of all silver rows, with their row counts.

    Counts are exact: partial aggregation folds each id to one row per map task
    before the shuffle, and the total is a scalar subquery.
    """
    total = silver_tx.agg(F.count(F.lit(1))).scalar()
    counts = silver_tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("approx_transactions")
    )
    return counts.where(F.col("approx_transactions") >= F.lit(share) * total).select(
        "customer_id", F.col("approx_transactions").cast("bigint")
    )
