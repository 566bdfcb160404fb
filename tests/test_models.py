"""Churn classifier and purchase-model fits on small hand-built data."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from buyerlens.functions import bgnbd
from buyerlens.operators import churn, lifetime
from buyerlens.operators.fitting import minimise


@pytest.fixture(scope="module")
def planted(spark):
    """Customers whose churn depends on purchase count: a signal the trees must learn."""
    random.seed(1)
    rows = []
    for i in range(600):
        freq = random.randint(0, 20)
        label = 1 if freq < 5 else 0
        if random.random() < 0.05:
            label = 1 - label
        rows.append((f"c{i:04d}", label, freq, float(random.randint(5, 80))))
    df = spark.createDataFrame(rows, "customer_id string, churn int, frequency long, monetary_value double")
    return churn.stratified_split(df)


def test_churn_model_learns_and_reloads(spark, planted):
    params = churn.BoostingParams(trees=10)
    weights = churn.class_weights(planted).first()
    train = planted.where("split = 'train'")
    model = churn.fit_churn_model(train, weights.positive_weight, params)
    test = planted.where("split = 'test'")
    metrics = churn.classification_metrics(churn.score(model, test)).first()
    assert metrics.roc_auc > 0.9 and metrics.accuracy > 0.85 and 0 <= metrics.f1 <= 1
    loss = churn.weighted_log_loss(churn.score(model, train), weights.positive_weight).first()
    assert loss.log_loss < loss.base_rate_log_loss

    path = tempfile.mkdtemp(prefix="model-", dir="/tmp") + "/churn"
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = churn.score(model, test).select("customer_id", "churn_probability").orderBy("customer_id").collect()
    b = churn.score(again, test).select("customer_id", "churn_probability").orderBy("customer_id").collect()
    assert a == b


def test_churn_fit_needs_both_classes(spark, planted):
    with pytest.raises(ValueError, match="both classes"):
        churn.fit_churn_model(planted.where("churn = 0"), None)


def test_minimise_recovers_a_known_optimum(spark):
    """A quadratic likelihood with a known minimiser, fitted through Spark aggregations."""
    df = spark.createDataFrame([(float(x),) for x in range(1, 51)], "y double")

    def frame(d):
        # Per-row log-likelihood peaking at p = 3, q = 0.5.
        return d.select("*", (-(F.col("p") - 3.0) ** 2 - (F.log("q") - F.log(F.lit(0.5))) ** 2 + F.col("y") * 0).alias("ll"))

    fit = minimise(df, frame, ["p", "q"], [1.0, 1.0])
    assert fit.converged
    assert fit.params[0] == pytest.approx(3.0, rel=1e-4)
    assert fit.params[1] == pytest.approx(0.5, rel=1e-4)


def test_bgnbd_fit_lowers_the_objective(spark):
    random.seed(2)
    rows = []
    for i in range(300):
        T = random.randint(100, 700)
        x = random.choice([0, 0, 1, 2, 3, 5, 8])
        tx = 0 if x == 0 else random.randint(1, T)
        rows.append((f"c{i}", x, tx, T))
    summary = spark.createDataFrame(rows, "customer_id string, frequency long, lifetimes_recency int, T int")
    fit = lifetime.fit_bgnbd(summary, penalizer=0.1)
    assert fit.customers == 300
    m = float(max(r[3] for r in rows))
    rows_scaled = summary.select("frequency", (F.col("lifetimes_recency") / m).alias("tx"), (F.col("T") / m).alias("T"))
    at_one = bgnbd.bgnbd_log_likelihood_frame(
        bgnbd.with_param_columns(rows_scaled, bgnbd.BGNBD_PARAM_NAMES, (1.0, 1.0, 1.0, 1.0)), x="frequency"
    ).agg(F.avg("ll")).first()[0]
    assert fit.objective <= -at_one + 0.1 * 4 + 1e-9
    forecasts = lifetime.with_expected_purchases(summary, fit.params).collect()
    assert all(r.predicted_purchases >= 0 for r in forecasts)


def test_equal_histories_are_evaluated_once_and_exactly(spark):
    random.seed(4)
    rows = [(random.choice([0, 1, 2, 9]), random.randint(0, 3) * 50, 150 + random.randint(0, 2) * 50) for _ in range(500)]
    rows = [(x, tx if x else 0, T) for x, tx, T in rows]
    points = [(0.3, 0.2, 0.5, 1.5), (2.0, 1.0, 1e-6, 1e-3)]
    grouped = np.array([(*row, n) for row, n in Counter(rows).items()], float).T
    sums = bgnbd.bgnbd_log_likelihood_sums(points, grouped[0], grouped[1] / 250, grouped[2] / 250, grouped[3])
    df = spark.createDataFrame([(x, tx / 250, T / 250) for x, tx, T in rows], "x long, tx double, T double")
    for point, found in zip(points, sums):
        one_by_one = bgnbd.bgnbd_log_likelihood_frame(bgnbd.with_param_columns(df, bgnbd.BGNBD_PARAM_NAMES, point))
        assert found == pytest.approx(one_by_one.agg(F.sum("ll")).first()[0], rel=1e-10)


def test_purchase_fit_needs_few_passes(spark, monkeypatch):
    """Nobody here is ever lost, so two parameters run towards zero; the search must not creep after them."""
    random.seed(5)
    rows = [(f"c{i}", random.randint(1, 12), 690 + i % 10, 700) for i in range(400)]
    passes = []
    sums = lifetime.minimise_means
    monkeypatch.setattr(lifetime, "minimise_means", lambda means, *rest: sums(lambda p: passes.append(1) or means(p), *rest))
    lifetime.fit_bgnbd(spark.createDataFrame(rows, "customer_id string, frequency long, lifetimes_recency int, T int"))
    assert len(passes) < 60


def test_metrics_of_hand_counted_predictions(spark):
    scored = spark.createDataFrame(
        [(1, 1.0, 0.9), (1, 0.0, 0.4), (0, 1.0, 0.6), (0, 0.0, 0.1), (0, 0.0, 0.2)],
        "churn int, prediction double, churn_probability double",
    )
    metrics = churn.classification_metrics(scored).first()
    assert (metrics.accuracy, metrics.f1) == (0.6, 0.5)
    assert metrics.roc_auc == pytest.approx(5 / 6)


def test_gamma_gamma_fit_is_a_minimum(spark):
    """Spend drawn from the model itself; the likelihood is recomputed with the standard library."""
    random.seed(3)
    rows = []
    for _ in range(500):
        x, rate = random.randint(1, 9), random.gammavariate(4.0, 1 / 15.0)
        rows.append((x, random.gammavariate(6.0 * x, 1 / (x * rate))))

    def objective(p, q, v):
        return -sum(
            math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v)
            + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(x * m + v)
            for x, m in rows
        ) / len(rows)

    fit = lifetime.fit_gamma_gamma(spark.createDataFrame(rows, "frequency long, monetary_value double"))
    assert fit.converged and fit.customers == 500
    found = [fit.p, fit.q, fit.v]
    for k in range(3):
        for step in (0.97, 1.03):
            moved = [n * step if i == k else n for i, n in enumerate(found)]
            assert objective(*moved) > objective(*found)


def test_customer_value_and_campaign_lists(spark):
    day = dt.date(2024, 6, 1)
    gold = spark.createDataFrame(
        [
            ("buyer", day - dt.timedelta(300), day, 2, 30.0),
            ("never", day - dt.timedelta(300), None, 0, 0.0),
            ("refunds", day - dt.timedelta(300), day, 3, -5.0),
            ("undated", None, day, 3, 5.0),
        ],
        "customer_id string, signup_date date, last_purchase_date date, frequency long, monetary_value double",
    )
    (row,) = lifetime.customer_value(gold, lifetime.DEFAULT_BGNBD_PARAMS, (2.0, 3.0, 20.0)).collect()
    assert row.customer_id == "buyer"
    assert row.expected_spend == pytest.approx(2 * (20 + 2 * 30) / (2 * 2 + 3 - 1))
    assert row.lifetime_value == pytest.approx(row.predicted_purchases * row.expected_spend)

    values = spark.createDataFrame([(str(i), float(i)) for i in range(1, 11)], "customer_id string, lifetime_value double")
    labels = values.select("customer_id", (F.col("lifetime_value") == 9).cast("int").alias("churn"))
    lists = {r.customer_id: r.list for r in lifetime.campaign_lists(values, labels).collect()}
    assert lists == {"8": "high_value", "9": "retention", "10": "high_value"}
