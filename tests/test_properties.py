"""Invariants on generated small tables, and a fit that must report non-convergence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyerlens.operators import lifetime
from buyerlens.operators.features import customer_features
from buyerlens.operators.refine import refine_customers, refine_transactions
from compare import normalised

IDS = st.sampled_from(["a", "b", "c", "A", " a", None])
DATES = st.sampled_from(["2024-01-01", "2024-02-30", "2024-03-05T10:00:00", "unknown", "", None, "2023-12-31 23:59"])
AMOUNTS = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 1.25, 10.0, 99.99]))

CUSTOMER_ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", None]), DATES), max_size=12)
TX_ROWS = st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3", "t4", "t5"]), IDS, AMOUNTS, DATES), max_size=20)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _customers(spark, rows):
    return spark.createDataFrame(
        [(c, n, None, d, "North") for c, n, d in rows],
        "customer_id string, name string, email string, signup_date string, region string",
    )


def _transactions(spark, rows):
    return spark.createDataFrame(
        [(t, c, "p", a, d) for t, c, a, d in rows],
        "transaction_id string, customer_id string, product_id string, amount double, date string",
    )


@SETTINGS
@given(rows=TX_ROWS)
def test_dedup_is_idempotent_and_order_free(spark, rows):
    tx = _transactions(spark, rows)
    once = refine_transactions(tx)
    assert once.count() == len({r[0] for r in rows})
    shuffled = refine_transactions(_transactions(spark, list(reversed(rows))).repartition(3))
    assert normalised(once.collect()) == normalised(shuffled.collect())
    again = refine_transactions(
        once.select("transaction_id", "customer_id", "product_id", "amount", F.col("transaction_date").cast("string").alias("date"))
    )
    assert normalised(again.collect()) == normalised(once.collect())


@SETTINGS
@given(customers=CUSTOMER_ROWS, txs=TX_ROWS)
def test_gold_has_one_row_per_customer_and_counts_matched_rows(spark, customers, txs):
    silver_c = refine_customers(_customers(spark, customers))
    silver_t = refine_transactions(_transactions(spark, txs))
    gold = customer_features(silver_c, silver_t).collect()
    ids = {c for c, _, _ in customers}
    assert sorted(r.customer_id for r in gold) == sorted(ids)
    matched = [r for r in silver_t.collect() if r.customer_id in ids]
    assert sum(r.frequency for r in gold) == len(matched)
    assert all(r.frequency >= 0 and r.monetary_value is not None for r in gold)


def test_unpenalised_fit_that_runs_off_reports_no_convergence(spark):
    # Nobody ever bought: without a penalty the likelihood keeps rising as alpha grows.
    rows = [(f"c{i}", 0, 0, 100 + i) for i in range(40)]
    summary = spark.createDataFrame(rows, "customer_id string, frequency long, lifetimes_recency int, T int")
    fit = lifetime.fit_bgnbd(summary, penalizer=0.0)
    assert fit.converged is False
