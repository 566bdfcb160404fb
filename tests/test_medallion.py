"""The batch run: contract gates stop before any write, and reruns leave the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from buyerlens.operators.quality import ContractError
from buyerlens.plans.medallion import run_medallion
from buyerlens.sources.tables import read_table
from compare import normalised
from folders import data_root


def _tables(spark, lake):
    names = ["bronze/customers", "bronze/transactions", "silver/customers", "silver/transactions", "gold/customer_features"]
    return {n: normalised(read_table(spark, f"{lake}/{n}").collect()) for n in names}


def test_rerun_leaves_the_same_tables(spark):
    raw = os.path.join(data_root(), "sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    first = normalised(run_medallion(spark, raw, lake).collect())
    tables = _tables(spark, lake)
    second = normalised(run_medallion(spark, raw, lake).collect())
    assert first == second
    assert _tables(spark, lake) == tables


def test_failed_contract_writes_nothing(spark):
    raw = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    spark.createDataFrame([("c1", "A", "a@x", "2024-01-01", "North")], "customer_id string, name string, email string, signup_date string, region string").write.parquet(f"{raw}/raw_customers.parquet")
    # The feed lacks the required amount column.
    spark.createDataFrame([("t1", "c1", "2024-01-02")], "transaction_id string, customer_id string, date string").write.parquet(f"{raw}/raw_transactions.parquet")
    lake = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    with pytest.raises(ContractError, match="transactions.*amount"):
        run_medallion(spark, raw, lake)
    assert not os.path.exists(f"{lake}/bronze/transactions")
    assert not os.path.exists(f"{lake}/silver")
    assert not os.path.exists(f"{lake}/gold")


def test_raw_text_formats_read_under_declared_schema(spark):
    from buyerlens.schemas import BRONZE_TRANSACTIONS
    from buyerlens.sources.tables import read_raw

    folder = tempfile.mkdtemp(prefix="text-", dir="/tmp")
    with open(f"{folder}/feed.csv", "w") as f:
        f.write("transaction_id,customer_id,date,amount,product_id,channel\n")
        f.write("t1,c1,2024-01-01T10:00:00,12.5,p,pos\n")
        f.write("t2,,unknown,,q,web\n")
    with open(f"{folder}/feed.json", "w") as f:
        f.write('{"transaction_id": "t3", "amount": 1.25, "date": "2024-02-02"}\n')
    csv_rows = read_raw(spark, f"{folder}/feed.csv", BRONZE_TRANSACTIONS, "csv").collect()
    json_rows = read_raw(spark, f"{folder}/feed.json", BRONZE_TRANSACTIONS, "json").collect()
    assert [f.name for f in read_raw(spark, f"{folder}/feed.csv", BRONZE_TRANSACTIONS, "csv").schema.fields] == [
        "transaction_id", "customer_id", "product_id", "amount", "date"
    ]
    by_id = {r.transaction_id: r for r in csv_rows}
    assert by_id["t1"].amount == 12.5 and by_id["t1"].product_id == "p"
    assert by_id["t2"].customer_id is None and by_id["t2"].amount is None
    assert json_rows[0].amount == 1.25 and json_rows[0].customer_id is None
