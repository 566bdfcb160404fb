"""Streaming upsert of customer register snapshots into silver customers.

Each micro-batch writes the latest snapshot of the customers it touches to a folder of
its own, which a replay replaces. Reading the table keeps each customer's latest row
(by ``ingested_at``), so out-of-order snapshots never hide newer ones and no micro-batch
reads or rewrites customers that didn't change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from buyerlens.operators.refine import dedup_by_key, latest_snapshots, smallest_first
from buyerlens.streaming.transactions import read_landing, start_stream, write_micro_batch

RAW_CUSTOMERS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("signup_date", StringType()),
        StructField("region", StringType()),
        StructField("segment", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)


SILVER_CUSTOMERS_SCHEMA = (
    "customer_id string, name string, email string, signup_date date, region string, segment string, "
    "updated_at timestamp"
)


def start_snapshot_upsert(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> StreamingQuery:
    """Start merging landed register snapshots into the silver customers table."""
    stream = read_landing(spark, landing_dir, RAW_CUSTOMERS_SCHEMA, max_files_per_trigger, recursive)
    write = write_micro_batch(table)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: write(latest_snapshots(batch), batch_id))
    return start_stream(writer, checkpoint, "snapshot_upsert", processing_time)


def read_current_customers(spark: SparkSession, table: str) -> DataFrame:
    """Each customer's latest snapshot."""
    changes = spark.read.schema(SILVER_CUSTOMERS_SCHEMA).parquet(table).drop("batch_id")
    order = [F.col("updated_at").desc()] + smallest_first(["name", "email", "region", "segment"])
    return dedup_by_key(changes, ["customer_id"], order)
