"""Erasure of the personal data of long inactive customers from stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators.customers import customer_history, erase_personal_data
from buyerlens.plans.medallion import run_medallion, store
from buyerlens.sources.tables import job_dir, raw_path, read_table
from buyerlens.sources.versioned import VersionedTable

log = logging.getLogger("buyerlens")

#: Tables of a lake that hold names and emails, and the list of ids whose are gone.
CUSTOMER_TABLES = ("bronze/register", "bronze/customers", "silver/customers", "silver/customers_history", "gold/customer_features")
ERASED = "erased_customers"


def erase_inactive_customers(spark: SparkSession, lake: str, tables=CUSTOMER_TABLES, days: int = 365) -> list[str]:
    """Null the names and emails of customers inactive for more than ``days`` days in all ``tables`` of a lake.

    Who is inactive is read from gold and added to the list of erased ids before any table
    changes, and each table is replaced in one step. After a stop, calling it again
    finishes the work: gold keeps its recency. Purchases stay as they are.

    A replaced table's earlier files still hold the names. They are returned, for whoever
    runs the lake to delete once no reader needs them; until then the erasure is not complete.
    Raw landing files are not touched: pass them through ``erase_personal_data`` with the list
    when loading them again.
    """
    gold = read_table(spark, f"{lake}/gold/customer_features")
    inactive = gold.where(F.col("recency") > days).select("customer_id")
    if VersionedTable(spark, f"{lake}/{ERASED}").exists():
        inactive = inactive.union(read_table(spark, f"{lake}/{ERASED}"))
    erased = store(inactive.distinct(), f"{lake}/{ERASED}")
    left_over = []
    for name in tables:
        path = f"{lake}/{name}"
        store(erase_personal_data(read_table(spark, path), erased).drop("erased"), path)
        left_over += VersionedTable(spark, path).unused_folders()
    log.warning("%d folders of earlier table versions still hold erased names and emails", len(left_over))
    return left_over


def inactive_customer_erasure_job(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Load a lake, erase inactive customers from every layer and return the register as it is then.

    The ids are listed anew in each run, since the load starts again from the raw files.
    """
    lake = job_dir(spark, "erasure_lake", data_dir)
    run_medallion(spark, data_dir, lake)
    register = spark.read.parquet(raw_path(data_dir, "raw_customers"))
    store(register, f"{lake}/bronze/register")
    store(customer_history(register), f"{lake}/silver/customers_history")
    store(spark.createDataFrame([], "customer_id string"), f"{lake}/{ERASED}")
    erase_inactive_customers(spark, lake, days=days)
    erased = read_table(spark, f"{lake}/{ERASED}").select("customer_id", F.lit(True).alias("_erased"))
    rows = read_table(spark, f"{lake}/bronze/register").join(erased, "customer_id", "left")
    return rows.withColumn("erased", F.col("_erased").isNotNull()).drop("_erased")
