"""Silver layer: deduplication and typing of bronze rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.dates import parse_date_text


def smallest_first(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys, nulls after any value.

    Spark compares text byte by byte in UTF-8, which is code point order, and
    doubles numerically.
    """
    return [F.col(c).asc_nulls_last() for c in columns]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order_by``.

    One shuffle on the key. Spark runs a partial group limit before the
    exchange, so repeated rows of a key are cut map-side. Null keys form one
    group.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def refine_customers(bronze: DataFrame) -> DataFrame:
    """One row per exact customer_id; signup_date typed by the date rule.

    The survivor among rows sharing an id has the smallest
    (name, email, signup_date text, region), nulls last.
    """
    survivors = dedup_by_key(
        bronze.select("customer_id", "name", "email", "signup_date", "region"),
        ["customer_id"],
        smallest_first(["name", "email", "signup_date", "region"]),
    )
    return survivors.withColumn("signup_date", parse_date_text("signup_date"))


def refine_transactions(bronze: DataFrame) -> DataFrame:
    """One row per exact transaction_id; date renamed and typed.

    The survivor has the smallest (customer_id, product_id, amount, date text),
    nulls last. Amounts are not filtered.
    """
    survivors = dedup_by_key(
        bronze.select("transaction_id", "customer_id", "product_id", "amount", "date"),
        ["transaction_id"],
        smallest_first(["customer_id", "product_id", "amount", "date"]),
    )
    return survivors.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "amount",
        parse_date_text("date").alias("transaction_date"),
    )


def latest_snapshots(raw_customers: DataFrame) -> DataFrame:
    """Current customer register: each id's snapshot with the latest ingested_at.

    Snapshots sharing id and ingested_at are copies, so the choice among them
    does not matter; the remaining columns only make it deterministic.
    """
    cols = ["customer_id", "name", "email", "signup_date", "region", "segment", "ingested_at"]
    survivors = dedup_by_key(
        raw_customers.select(*cols),
        ["customer_id"],
        [F.col("ingested_at").desc()] + smallest_first(["name", "email", "signup_date", "region", "segment"]),
    )
    return survivors.select(
        "customer_id",
        "name",
        "email",
        parse_date_text("signup_date").alias("signup_date"),
        "region",
        "segment",
        F.col("ingested_at").alias("updated_at"),
    )


def first_arrivals(raw_transactions: DataFrame) -> DataFrame:
    """Each transaction id's earliest landed row, date typed.

    Later corrections and re-deliveries never replace the first arrival.
    """
    cols = ["transaction_id", "customer_id", "product_id", "amount", "date", "ingested_at"]
    survivors = dedup_by_key(
        raw_transactions.select(*cols),
        ["transaction_id"],
        [F.col("ingested_at").asc()] + smallest_first(["customer_id", "product_id", "amount", "date"]),
    )
    return survivors.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "amount",
        parse_date_text("date").alias("transaction_date"),
        "ingested_at",
    )


def first_arrivals_across_channels(raw_transactions: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """One silver row per transaction id from the feed and the terminal lines together.

    The earliest arrival wins (feed ``ingested_at``, lines ``received_at``);
    ties go to the feed, then to the smaller line_id. ``copies`` counts the
    id's input rows over both channels. One shuffle on the id computes both.
    """
    cols = ["transaction_id", "customer_id", "product_id", "amount", "date"]
    feed = raw_transactions.select(
        *cols,
        F.lit("feed").alias("channel"),
        F.col("ingested_at").alias("arrived_at"),
        F.lit(None).cast("bigint").alias("line_id"),
    )
    lines = parsed_lines.select(
        *cols, F.lit("lines").alias("channel"), F.col("received_at").alias("arrived_at"), "line_id"
    )
    order = [
        F.col("arrived_at").asc(),
        F.when(F.col("channel") == "feed", 0).otherwise(1).asc(),
        F.col("line_id").asc_nulls_first(),
    ] + smallest_first(["customer_id", "product_id", "amount", "date"])
    w = Window.partitionBy("transaction_id").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = feed.unionByName(lines).select(
        "*", F.row_number().over(w).alias("_rank"), F.count(F.lit(1)).over(whole).alias("copies")
    )
    return ranked.where(F.col("_rank") == 1).select(
        "transaction_id",
        "customer_id",
        "product_id",
        "amount",
        parse_date_text("date").alias("transaction_date"),
        "channel",
        "arrived_at",
        F.col("copies").cast("bigint"),
    )
