"""Checked landing days: limits hold days back, corrections release them, and a stop at any step loses nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from buyerlens.plans import publishing
from buyerlens.plans.publishing import publish_transactions, read_published, read_quality_report, read_quarantine
from buyerlens.sources.versioned import VersionedTable

COLUMNS = "transaction_id string, customer_id string, product_id string, amount double, date string, ingested_at timestamp"


def landed(spark, *rows):
    """Transactions made up for the test: id, landing day in January 2024 and amount."""
    return spark.createDataFrame([(i, "c", "p", amount, "2024-01-01", dt.datetime(2024, 1, day, 12)) for i, day, amount in rows], COLUMNS)


def published(spark, path):
    return {(r.transaction_id, r.ingested_at.day, r.amount) for r in read_published(spark, path).collect()}


def test_days_beyond_the_limit_are_held_back_until_corrected(spark):
    path = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    first = [(f"a{i}", 1, 1.0 if i else None) for i in range(20)]  # one in twenty lacks its amount: just within the limit
    second = [(f"b{i}", 2, 1.0 if i > 1 else None) for i in range(20)]
    third = [("a0", 3, 3.0), ("a1", 3, 3.0), ("b0", 3, 3.0)]
    raw = landed(spark, *first, *second, *third)
    assert [d.day for d in publish_transactions(spark, raw, path)] == [1, 3]
    assert published(spark, path) == {(f"a{i}", 1, 1.0) for i in range(1, 20)} | {("a0", 3, 3.0), ("b0", 3, 3.0)}
    assert [(r.transaction_id, r.broken_rules) for r in read_quarantine(spark, path).collect()] == [("a0", ["amount_null"])]
    report = {(r.batch_date.day, r.rows, r.rows_failed, r.within_limit) for r in read_quality_report(spark, path).where("rule = 'amount_null'").collect()}
    assert report == {(1, 20, 1, True), (2, 20, 2, False), (3, 3, 0, True)}
    assert VersionedTable(spark, f"{path}/batches").read("stored").count() == raw.count()
    assert publish_transactions(spark, raw, path) == []
    corrected = landed(spark, *first, *[(i, day, 2.0) for i, day, _ in second], *third)
    publish_transactions(spark, corrected, path)
    assert published(spark, path) == {(f"a{i}", 1, 1.0) for i in range(1, 20)} | {("a0", 3, 3.0)} | {(f"b{i}", 2, 2.0) for i in range(20)}
    worse = landed(spark, *[(i, day, None) for i, day, _ in first], *second, *third)
    publish_transactions(spark, worse, path, limits={"amount_null": 0.1})
    assert published(spark, path) == {("a0", 3, 3.0), ("a1", 3, 3.0), ("b0", 3, 3.0)} | {(f"b{i}", 2, 1.0) for i in range(2, 20)}


@pytest.mark.parametrize("stop", range(4))
def test_a_stopped_run_is_taken_up_again(spark, monkeypatch, stop):
    path = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    raw = landed(spark, ("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 3.0), ("c", 2, 4.0))
    calls, switch = [], VersionedTable.switch

    def stopping(*args):
        calls.append(1)
        if len(calls) > stop:
            raise RuntimeError("stopped for the test")
        switch(*args)

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "switch", stopping)
        with pytest.raises(RuntimeError):
            publish_transactions(spark, raw, path)
    publish_transactions(spark, raw, path)
    assert published(spark, path) == {("a", 1, 1.0), ("b", 1, 2.0), ("c", 2, 4.0)}


def test_no_transactions_give_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    assert publishing.publish_transactions(spark, landed(spark, ("a", 1, 1.0)).limit(0), path) == []
    assert published(spark, path) == set()
