"""Landing-day loads: replays change nothing and incremental gold equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from buyerlens.sources.versioned import VersionedTable, replace_table
from compare import normalised
from folders import data_root


@pytest.fixture(scope="module")
def small(spark):
    return os.path.join(data_root(), "sf0.001")


def _rows(df, cols):
    return normalised(tuple(r) for r in df.select(*cols).collect())


def _folder(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp")


@pytest.fixture(scope="module")
def raw_tx(spark, small):
    return spark.read.parquet(os.path.join(small, "raw_transactions.parquet"))


@pytest.fixture(scope="module")
def raw_customers(spark, small):
    return spark.read.parquet(os.path.join(small, "raw_customers.parquet"))


def _coarse(mean):
    """A mean in steps of 0.00001, placed so that no mean of cents lies on the border of two."""
    return math.floor(mean * 1e5 + 0.3141592)


def test_tables_change_in_one_step(spark, monkeypatch):
    path = _folder("table")
    first = replace_table(spark.range(5), path)
    for step in ("write", "switch"):
        with monkeypatch.context() as patched:
            patched.setattr(VersionedTable, step, lambda *args, **more: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                replace_table(spark.range(3), path)
        assert VersionedTable(spark, path).read().count() == 5
    second = replace_table(spark.range(3).withColumnRenamed("id", "other"), path)
    assert second.columns == ["other"] and second.count() == 3
    # A reader that began earlier still finds its rows; only that version and the stopped write are unused.
    assert first.count() == 5 and len(VersionedTable(spark, path).unused_folders()) == 2
