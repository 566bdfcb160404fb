"""Gold layer: recency, frequency and monetary features per customer.

Aggregation happens before the join, so the join sees one row per customer on
each side and a heavy buyer is absorbed by partial (map-side) aggregation.
Reference dates are scalar subqueries: Spark runs them once and inlines the
value, with no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.dates import days_between


def reference_date(silver_tx: DataFrame) -> Column:
    """Gold's "today": the latest transaction_date over all silver rows.

    Orphans and rows with a null customer count. Returned as a scalar
    subquery column.
    """
    return silver_tx.agg(F.max("transaction_date")).scalar()


def forecast_date(gold: DataFrame) -> Column:
    """The forecast's "today": the latest last_purchase_date in gold.

    It ignores orphan transactions, so it can precede gold's reference date.
    """
    return gold.agg(F.max("last_purchase_date")).scalar()


def as_date_column(as_of: Column | str | dt.date | None, default: Column) -> Column:
    if as_of is None:
        return default
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date") if isinstance(as_of, dt.date) else F.to_date(F.lit(as_of))


def exact_decimal(col: str) -> Column:
    """The value as a decimal; null for NaN, infinite values and those from 1e18 on, whose sums could overflow."""
    return F.col(col).try_cast("decimal(28,10)")


def beyond_decimal(col: str) -> Column:
    """How many values of a group ``exact_decimal`` can't hold."""
    return F.count_if(F.col(col).isNotNull() & exact_decimal(col).isNull())


def exact_sum(col: str) -> Column:
    """Sum of non-null values as a double, by the rule of ``exact_mean``."""
    return F.when(beyond_decimal(col) > 0, F.sum(col)).otherwise(F.sum(exact_decimal(col)).cast("double"))


def exact_mean(col: str) -> Column:
    """Mean of non-null values summed in exact decimal arithmetic, as a double.

    A double sum depends on the order rows arrive in, so two customers with
    the same true mean could get values a bit apart and rank differently from
    run to run; the decimal mean does not depend on partitioning. Where a value
    is no such decimal (NaN, infinite or from 1e18 on), the mean of the doubles stands.
    """
    return F.when(beyond_decimal(col) > 0, F.avg(col)).otherwise(F.avg(exact_decimal(col)).cast("double"))


def rfm_aggregate(silver_tx: DataFrame) -> DataFrame:
    """Per customer id: latest date, transaction count and mean non-null amount."""
    return silver_tx.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_date"),
        F.count("transaction_id").alias("frequency"),
        exact_mean("amount").alias("monetary_value"),
    )


def customer_features(
    silver_customers: DataFrame,
    silver_tx: DataFrame,
    as_of: Column | str | dt.date | None = None,
) -> DataFrame:
    """The gold feature table: one row per silver customer, buyer or not.

    Transactions match on exact customer_id; orphans drop out. Non-buyers
    (and buyers without any dated purchase) get recency from signup_date, which
    may be negative or null. ``as_of`` moves the reference date without
    filtering any transaction.
    """
    ref = as_date_column(as_of, reference_date(silver_tx))
    joined = silver_customers.select(
        "customer_id", "name", "email", "signup_date", "region"
    ).join(rfm_aggregate(silver_tx), "customer_id", "left")
    return joined.select(
        "customer_id",
        "name",
        "email",
        "signup_date",
        "region",
        "last_purchase_date",
        F.coalesce("frequency", F.lit(0).cast("bigint")).alias("frequency"),
        F.coalesce("monetary_value", F.lit(0.0)).alias("monetary_value"),
        days_between(F.coalesce("last_purchase_date", "signup_date"), ref).alias("recency"),
    )


def customers_without_purchases(gold: DataFrame, as_of: Column) -> DataFrame:
    """Gold customers with no matched transaction and their days since signup."""
    return gold.where(F.col("frequency") == 0).select(
        "customer_id",
        "signup_date",
        "region",
        days_between("signup_date", as_of).alias("days_since_signup"),
    )


def reference_dates(silver_tx: DataFrame, gold: DataFrame) -> DataFrame:
    """One row: gold's reference date, the forecast date and the gap in days."""
    spark = silver_tx.sparkSession
    return spark.range(1).select(
        reference_date(silver_tx).alias("gold_as_of"),
        forecast_date(gold).alias("forecast_date"),
    ).select("gold_as_of", "forecast_date", days_between("forecast_date", "gold_as_of").alias("gap_days"))


def first_purchase_latency(silver_customers: DataFrame, silver_tx: DataFrame) -> DataFrame:
    """Days from signup to first dated purchase for each customer who bought."""
    first = (
        silver_tx.where(F.col("transaction_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("transaction_date").alias("first_purchase_date"))
    )
    return silver_customers.select("customer_id", "signup_date").join(first, "customer_id", "inner").select(
        "customer_id",
        "signup_date",
        "first_purchase_date",
        days_between("signup_date", "first_purchase_date").alias("days_to_first_purchase"),
    )
