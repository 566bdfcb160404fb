"""Early-warning and backtest jobs: hand-worked rows and the fitted results on real tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from buyerlens.operators import churn, lifetime
from buyerlens.plans import models

DAY = dt.date(2024, 12, 31)


def ago(days: int) -> dt.date:
    return DAY - dt.timedelta(days)


@pytest.fixture(scope="module")
def silver(spark):
    """Made-up customers: one steady, one lost, one without purchases, and an unknown buyer."""
    customers = spark.createDataFrame([("a", ago(400)), ("b", ago(300)), ("c", None)], "customer_id string, signup_date date")
    bought = [("a", ago(190), 10.0), ("a", ago(90), 30.0), ("a", ago(89), None), ("b", ago(270), 5.0), ("b", None, 9.0), ("x", ago(0), 1.0)]
    return customers, spark.createDataFrame(bought, "customer_id string, transaction_date date, amount double")


def test_early_warning_rows(silver):
    rows = {(r.period, r.customer_id): tuple(r)[3:] for r in churn.early_warning_rows(*silver, DAY).collect()}
    assert rows == {
        ("train", "a"): (10, 1, 10.0, 0),
        ("train", "b"): (90, 1, 5.0, 1),
        ("test", "a"): (0, 2, 20.0, 0),
        ("current", "a"): (89, 3, 20.0, None),
    }


def test_backtest_rows(silver):
    rows = {tuple(r) for r in lifetime.backtest_rows(*silver, ago(90)).collect()}
    assert rows == {("a", 2, 310, 310, 1), ("b", 1, 30, 210, 0)}


def test_one_class_fails_clearly(silver):
    rows = churn.early_warning_rows(*silver, DAY).where("churn = 0")
    with pytest.raises(ValueError, match="active and churned"):
        churn.fit_early_warning(rows)


def test_early_warning_beats_the_constant_share(spark, sf001):
    rows = [r for r in models.churn_early_warning_job(spark, sf001).collect()]
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    train = [r for r in rows if r.period == "train"]
    share = sum(r.churn for r in train) / len(train)

    def loss(chance):
        return -sum(math.log(chance(r) if r.churn else 1 - chance(r)) for r in train) / len(train)

    assert loss(lambda r: r.churn_probability) < loss(lambda r: share)


@pytest.fixture
def raw_dir(spark, tmp_path):
    """Made-up raw tables: steady customers, and others who stop buying half a year before the end."""
    people = [(f"c{i}", f"N{i}", f"n{i}@example.org", str(ago(400)), "North", "Basic", dt.datetime(2024, 1, 1)) for i in range(40)]
    schema = "customer_id string, name string, email string, signup_date string, region string, segment string, ingested_at timestamp"
    spark.createDataFrame(people, schema).write.parquet(f"{tmp_path}/raw_customers.parquet")
    bought = [(i, day) for i in range(40) for day in range(5 * (i % 7) if i % 3 else 185 + i, 390, 20 + i)]
    sales = [(f"{i}-{d}", f"c{i}", str(ago(d)), 10.0 + i, "tea", dt.datetime(2024, 12, 31)) for i, d in bought]
    schema = "transaction_id string, customer_id string, date string, amount double, product_id string, ingested_at timestamp"
    spark.createDataFrame(sales, schema).write.parquet(f"{tmp_path}/raw_transactions.parquet")
    return str(tmp_path)


def test_early_warning_runs_in_a_session_that_observed_other_rows(spark, raw_dir):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = models.churn_early_warning_job(spark, raw_dir).collect()
    assert {r.period for r in rows} == {"train", "test", "current"}


@pytest.mark.parametrize("job", [models.customer_lifetime_value_job, models.campaign_segments_job, models.customer_value_by_segment_job])
def test_value_jobs_build_gold_once(spark, raw_dir, monkeypatch, job):
    built = []
    gold = models.gold_features
    monkeypatch.setattr(models, "gold_features", lambda *args: built.append(args) or gold(*args))
    monkeypatch.setattr(models, "fitted_gamma_gamma", lambda s, *_, **__: s.createDataFrame([(2.0, 3.0, 20.0)], "p double, q double, v double"))
    assert job(spark, raw_dir).count() > 0
    assert len(built) == 1


def test_backtest_totals_are_close(spark, sf001):
    rows = models.purchase_forecast_backtest_job(spark, sf001).collect()
    predicted, actual = sum(r.predicted_purchases for r in rows), sum(r.actual_purchases for r in rows)
    assert 0.5 < predicted / actual < 2
