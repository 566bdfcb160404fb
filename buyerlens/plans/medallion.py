"""Batch medallion jobs: raw files to bronze, silver and gold tables.

Functions named ``*_job`` take ``(spark, data_dir)`` where ``data_dir`` holds
the raw landing tables (``raw_customers``, ``raw_transactions``,
``raw_transaction_lines``). Jobs that store a table keep it in a folder of the
session's shared work root, the same for every run over a data folder, and
return the rows read back from storage, so the caller's DataFrame does not
recompute the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators.features import customer_features
from buyerlens.operators.quality import enforce_contract
from buyerlens.operators.refine import refine_customers, refine_transactions
from buyerlens.schemas import (
    BRONZE_CUSTOMERS,
    BRONZE_TRANSACTIONS,
    CUSTOMERS_CONTRACT,
    TRANSACTIONS_CONTRACT,
    TableContract,
)
from buyerlens.sources.tables import job_dir, overwrite_table, raw_path, read_raw, read_table
from buyerlens.sources.text_files import REASON, RECORD, read_text_records
from buyerlens.sources.versioned import VersionedTable

log = logging.getLogger("buyerlens")


# -- lazy layer views over the raw landing tables ---------------------------------


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer register under the declared bronze schema (lazy)."""
    return read_raw(spark, raw_path(data_dir, "raw_customers"), BRONZE_CUSTOMERS)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction feed under the declared bronze schema (lazy)."""
    return read_raw(spark, raw_path(data_dir, "raw_transactions"), BRONZE_TRANSACTIONS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_customers(bronze_customers(spark, data_dir))


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return refine_transactions(bronze_transactions(spark, data_dir))


def gold_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return customer_features(silver_customers(spark, data_dir), silver_transactions(spark, data_dir), as_of)


# -- steps that store tables -------------------------------------------------------


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back."""
    overwrite_table(df, path, partition_by=partition_by)
    return read_table(df.sparkSession, path)


def ingest_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    contract: TableContract,
    schema,
) -> DataFrame | None:
    """Bronze ingestion of one raw table.

    Checks the source's own columns and emptiness first; a failed contract
    raises before anything is written. A missing source is logged and skipped
    (None is returned). Rows are landed unchanged under the declared schema.
    """
    if not enforce_contract(spark, source_path, contract):
        log.warning("source %s for table %s is missing; skipped", source_path, contract.table_name)
        return None
    return store(read_raw(spark, source_path, schema), target_path)


def ingest_text_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    contract: TableContract,
    schema,
    fmt: str,
) -> DataFrame | None:
    """Bronze ingestion of one raw table that arrives as CSV or JSON files, by the rules of ``ingest_table``.

    A record that can't be read, or has a value that isn't of its declared type, goes to the
    table's quarantine with the reason (``read_quarantined_records``). Both change together.
    """
    if not enforce_contract(spark, source_path, contract, fmt):
        log.warning("source %s for table %s is missing; skipped", source_path, contract.table_name)
        return None
    records = read_text_records(spark, source_path, schema, fmt)
    table = VersionedTable(spark, target_path)
    rows = table.write(records.where(F.col(REASON).isNull()).drop(REASON, RECORD))
    rejected = table.write(records.where(F.col(REASON).isNotNull()), "quarantine")
    table.switch([rows, rejected])
    return table.read()


def read_quarantined_records(spark: SparkSession, target_path: str) -> DataFrame:
    """Records that the last text ingestion kept out of the table: the reason and the record as text."""
    found = VersionedTable(spark, target_path).read("quarantine")
    return found.select(F.col(REASON).alias("reason"), F.col(RECORD).alias("record"))


def refine_and_store(bronze: DataFrame, refine, key: str, target_path: str, label: str) -> DataFrame:
    """Deduplicate and type a bronze table, counting rows on the way in and out.

    The two counts are gathered by observations during the write itself, so
    the input is not scanned again.
    """
    seen_in = Observation(f"{label}_in")
    seen_out = Observation(f"{label}_out")
    refined = refine(bronze.observe(seen_in, F.count(F.lit(1)).alias("rows"))).observe(
        seen_out, F.count(F.lit(1)).alias("rows")
    )
    out = store(refined, target_path)
    rows_in, rows_out = seen_in.get["rows"], seen_out.get["rows"]
    log.info("%s: %d rows in, %d rows out, %d duplicates removed on %s", label, rows_in, rows_out, rows_in - rows_out, key)
    return out


def run_medallion(spark: SparkSession, raw_dir: str, lake_dir: str, as_of=None) -> DataFrame:
    """The whole batch run, each step reading the table the previous one wrote.

    Every step overwrites its whole table, so running again after a stop at
    any step leaves the same five tables as one clean run. A failed bronze
    contract raises before any later step runs.
    """
    lake = lake_dir.rstrip("/")
    bronze_c = ingest_table(
        spark, raw_path(raw_dir, "raw_customers"), f"{lake}/bronze/customers", CUSTOMERS_CONTRACT, BRONZE_CUSTOMERS
    )
    bronze_t = ingest_table(
        spark,
        raw_path(raw_dir, "raw_transactions"),
        f"{lake}/bronze/transactions",
        TRANSACTIONS_CONTRACT,
        BRONZE_TRANSACTIONS,
    )
    if bronze_c is None or bronze_t is None:
        raise FileNotFoundError("a raw source is missing; gold needs both customers and transactions")
    silver_c = refine_and_store(bronze_c, refine_customers, "customer_id", f"{lake}/silver/customers", "customers")
    silver_t = refine_and_store(
        bronze_t, refine_transactions, "transaction_id", f"{lake}/silver/transactions", "transactions"
    )
    return store(customer_features(silver_c, silver_t, as_of), f"{lake}/gold/customer_features")


# -- jobs ----------------------------------------------------------------------------


def bronze_customers_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer register as bronze after the contract gate."""
    target = job_dir(spark, "bronze_customers", data_dir)
    out = ingest_table(spark, raw_path(data_dir, "raw_customers"), target, CUSTOMERS_CONTRACT, BRONZE_CUSTOMERS)
    return out if out is not None else spark.createDataFrame([], BRONZE_CUSTOMERS)


def bronze_transactions_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transaction feed as bronze after the contract gate."""
    target = job_dir(spark, "bronze_transactions", data_dir)
    out = ingest_table(
        spark, raw_path(data_dir, "raw_transactions"), target, TRANSACTIONS_CONTRACT, BRONZE_TRANSACTIONS
    )
    return out if out is not None else spark.createDataFrame([], BRONZE_TRANSACTIONS)


def silver_customers_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and type the customer register into silver."""
    return refine_and_store(
        bronze_customers(spark, data_dir),
        refine_customers,
        "customer_id",
        job_dir(spark, "silver_customers", data_dir),
        "customers",
    )


def silver_transactions_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and type the transaction feed into silver."""
    return refine_and_store(
        bronze_transactions(spark, data_dir),
        refine_transactions,
        "transaction_id",
        job_dir(spark, "silver_transactions", data_dir),
        "transactions",
    )


def gold_customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the gold customer feature table."""
    return store(gold_features(spark, data_dir), job_dir(spark, "gold_customer_features", data_dir))


def gold_features_as_of_job(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Gold features against an explicit reference date (no transaction is filtered)."""
    return gold_features(spark, data_dir, as_of)


def medallion_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to stored bronze, silver and gold in one call; returns gold."""
    return run_medallion(spark, data_dir, job_dir(spark, "lake", data_dir))
