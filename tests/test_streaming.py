"""Streams over hand-built landing files: restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from buyerlens.streaming import customers as customer_stream


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


BATCH_1 = [
    ("t1", "a", "2024-01-01T10:00:00", 10.0, "p", _t(1, 11)),
    ("t1", "a", "2024-01-01T10:00:00", 99.0, "p", _t(1, 12)),  # a correction arriving later
    ("t2", "b", "2024-01-01T11:00:00", None, "p", _t(1, 12)),
    ("t3", None, "unknown", 5.0, "p", _t(1, 13)),
]
BATCH_2 = [
    ("t1", "a", "2024-01-01T10:00:00", 50.0, "p", _t(2, 1)),  # re-delivered after its first arrival
    ("t4", "a", "2024-01-02T09:00:00", 20.0, "p", _t(2, 10)),
    ("t5", "c", "2023-12-30 08:00:00", -3.0, "p", _t(2, 11)),  # late event
]


def test_snapshot_stream_keeps_latest(spark):
    rows = [
        ("c1", "Ann", None, "2024-01-01", "North", "Basic", _t(1)),
        ("c1", "ANN", "a@x", "2024-01-01", "South", None, _t(3)),
        ("c2", "Bo", None, "bad", "East", "Premium", _t(2)),
    ]
    df = spark.createDataFrame(rows, customer_stream.RAW_CUSTOMERS_SCHEMA)
    root = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    # The newer snapshot of c1 lands first; the older one must not overwrite it.
    df.where(F.col("ingested_at") >= _t(3)).write.parquet(f"{landing}/run-1")
    customer_stream.start_snapshot_upsert(spark, landing, table, ckpt, recursive=True).awaitTermination()
    df.where(F.col("ingested_at") < _t(3)).write.parquet(f"{landing}/run-2")
    customer_stream.start_snapshot_upsert(spark, landing, table, ckpt, recursive=True).awaitTermination()
    got = {r.customer_id: r for r in customer_stream.read_current_customers(spark, table).collect()}
    assert got["c1"].name == "ANN" and got["c1"].region == "South" and got["c1"].segment is None
    assert got["c2"].signup_date is None
