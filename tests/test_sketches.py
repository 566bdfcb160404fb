"""Approximate reports checked against exact answers computed with DuckDB."""

from __future__ import annotations

import os

from buyerlens.plans import reports
from buyerlens.plans.sql_equivalents import WITH_SILVER
from compare import duckdb_rows
from folders import data_root


def test_distinct_buyers_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r.month: r for r in reports.approx_distinct_buyers_monthly_job(spark, data_dir).collect()}
    _, exact = duckdb_rows(
        f"""{WITH_SILVER}
        SELECT date_trunc('month', transaction_date)::DATE, count(*), count(DISTINCT customer_id)
        FROM silver_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    assert set(got) == {m for m, _, _ in exact}
    for month, rows, buyers in exact:
        assert got[month].transactions == rows
        if buyers <= 100:
            assert got[month].approx_buyers == buyers
        else:
            assert abs(got[month].approx_buyers - buyers) <= 0.05 * buyers


def test_spend_percentiles_rank_within_tolerance(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = reports.approx_spend_percentiles_job(spark, data_dir).collect()
    _, rows = duckdb_rows(
        f"""{WITH_SILVER}
        SELECT c.region, t.amount FROM silver_transactions t JOIN silver_customers c USING (customer_id)
        WHERE t.amount IS NOT NULL""",
        data_dir,
    )
    groups: dict = {}
    for region, amount in rows:
        groups.setdefault(region, []).append(amount)
        groups.setdefault("ALL", []).append(amount)
    assert {(r.region_group, r.quantile) for r in got} == {(g, q) for g in groups for q in (0.25, 0.5, 0.75, 0.9, 0.99)}
    for r in got:
        values = groups[r.region_group]
        n = len(values)
        assert r.rows == n
        assert r.amount in values
        lo = sum(1 for v in values if v < r.amount) + 1
        hi = sum(1 for v in values if v <= r.amount)
        target = r.quantile * n
        slack = max(0.001 * n, 1.0)
        assert lo - slack <= target <= hi + slack, (r.region_group, r.quantile)
