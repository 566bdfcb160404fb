"""Operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from buyerlens.operators import analytics, churn, lifetime, quality
from buyerlens.operators.features import customer_features
from buyerlens.operators.ranking import exact_auc, prefix_sums
from buyerlens.operators.refine import refine_customers, refine_transactions

CUSTOMERS = [
    ("A", "2024-01-01"),
    ("A", "2024-01-01"),
    ("B", "2024-01-01"),
    ("C", "2024-01-01"),
    ("D", "2024-02-01"),
    ("E", "2024-07-10"),
    ("F", "unknown"),
    ("G", "2024-06-01"),
    ("H", "2024-03-01"),
]
TRANSACTIONS = [
    ("t1", "A", 10.0, "2024-03-01T10:00:00"),
    ("t1", "A", 11.0, "2024-03-01T10:00:00"),
    ("t2", "A", 30.0, "2024-06-20T23:59:59"),
    ("t3", "B", 5.0, "2024-04-01T00:00:00"),
    ("t4", "C", 7.0, "2024-03-31T12:00:00"),
    ("t5", "G", 8.0, "2024-05-01T08:00:00"),
    ("t6", "H", None, "unknown"),
    ("t7", "Z", 99.0, "2024-06-30T09:00:00"),
]

# customer: frequency, monetary_value, recency, churn, lifetimes_recency, T, valid
EXPECTED = {
    "A": (2, 20.0, 10, 0, 171, 171, True),
    "B": (1, 5.0, 90, 0, 91, 171, True),
    "C": (1, 7.0, 91, 1, 90, 171, True),
    "D": (0, 0.0, 150, 1, 0, 140, True),
    "E": (0, 0.0, -10, 0, 0, -20, False),
    "F": (0, 0.0, None, 0, 0, None, False),
    "G": (1, 8.0, 60, 0, -31, 19, False),
    "H": (1, 0.0, 121, 1, None, 111, False),
}


@pytest.fixture(scope="module")
def edge_gold(spark):
    cust = spark.createDataFrame(
        [(c, f"name {c}", f"{c}@example.com", s, "North") for c, s in CUSTOMERS],
        "customer_id string, name string, email string, signup_date string, region string",
    )
    tx = spark.createDataFrame(
        [(t, c, "p", a, d) for t, c, a, d in TRANSACTIONS],
        "transaction_id string, customer_id string, product_id string, amount double, date string",
    )
    return customer_features(refine_customers(cust), refine_transactions(tx))


def test_gold_edge_cases(edge_gold):
    labels = {r.customer_id: r.churn for r in churn.churn_labels(edge_gold).collect()}
    inputs = {r.customer_id: r for r in lifetime.lifetime_inputs(edge_gold).collect()}
    valid = {r.customer_id for r in lifetime.lifetime_summary(edge_gold).collect()}
    rows = {r.customer_id: r for r in edge_gold.collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (freq, money, rec, ch, lr, T, ok) in EXPECTED.items():
        r = rows[cid]
        assert (r.frequency, r.monetary_value, r.recency) == (freq, money, rec), cid
        assert labels[cid] == ch, cid
        assert (inputs[cid].lifetimes_recency, inputs[cid].T) == (lr, T), cid
        assert (cid in valid) == ok, cid
    counts = lifetime.invalid_lifetime_count(edge_gold).first()
    assert (counts.rows_in, counts.invalid) == (8, 4)


def test_conflicting_duplicate_survivor(spark):
    tx = spark.createDataFrame(
        [("t", "A", "p", 11.0, "2024-01-02"), ("t", "A", "p", 10.0, "2024-01-03"), ("t", None, "p", 1.0, "2024-01-01")],
        "transaction_id string, customer_id string, product_id string, amount double, date string",
    )
    row = refine_transactions(tx).collect()
    assert len(row) == 1 and row[0].amount == 10.0 and row[0].transaction_date == dt.date(2024, 1, 3)


def test_prefix_sums_match_running_totals(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(5)
    got = {r.k: r.w_below for r in prefix_sums(df, ["k"], ["w"]).collect()}
    running = 0
    for k, w in sorted(rows):
        assert got[k] == running
        running += w


def _brute_auc(pairs, higher=True):
    pos = [v for v, y in pairs if y == 1]
    neg = [v for v, y in pairs if y == 0]
    wins = 0.0
    for p, n in itertools.product(pos, neg):
        if p == n:
            wins += 0.5
        elif (p > n) == higher:
            wins += 1
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_pairwise_count(spark):
    random.seed(3)
    pairs = [(float(random.randint(0, 20)), random.randint(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "s double, y int")
    for higher in (True, False):
        row = exact_auc(df, "s", "y", higher_is_positive=higher).first()
        assert row.auc == pytest.approx(_brute_auc(pairs, higher), abs=1e-12)
    empty = exact_auc(df.where("y = 1"), "s", "y").first()
    assert empty.auc is None


def test_stratified_split_is_exact_and_stable(spark):
    rows = [(f"c{i:04d}", 1 if i % 3 == 0 else 0, i % 7, float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "customer_id string, churn int, frequency long, monetary_value double")
    a = {r.customer_id: r.split for r in churn.stratified_split(df.repartition(7)).collect()}
    b = {r.customer_id: r.split for r in churn.stratified_split(df.repartition(3, "frequency")).collect()}
    assert a == b
    for cls in (0, 1):
        ids = [r[0] for r in rows if r[1] == cls]
        tests = sum(1 for c in ids if a[c] == "test")
        assert tests == int(0.3 * len(ids) + 0.5)
    weights = churn.class_weights(churn.stratified_split(df)).first()
    n1 = sum(1 for r in rows if r[1] == 1)
    n0 = len(rows) - n1
    assert weights.negatives == n0 - int(0.3 * n0 + 0.5)
    assert weights.positives == n1 - int(0.3 * n1 + 0.5)


def test_rfm_quintiles_match_definition(spark):
    random.seed(11)
    rows = [(f"c{i}", random.choice([None, random.randint(-5, 40)]), random.randint(0, 6), float(random.randint(0, 9))) for i in range(200)]
    gold = spark.createDataFrame(rows, "customer_id string, recency int, frequency long, monetary_value double")
    got = {r.customer_id: r for r in analytics.rfm_quintiles(gold).collect()}

    def score(values, v):
        vals = [x for x in values if x is not None]
        return None if v is None else 1 + (5 * sum(1 for x in vals if x < v)) // len(vals)

    rec = [None if r[1] is None else -r[1] for r in rows]
    for (cid, r, f, m), neg in zip(rows, rec):
        g = got[cid]
        assert g.r_score == score(rec, neg)
        assert g.f_score == score([x[2] for x in rows], f)
        assert g.m_score == score([x[3] for x in rows], m)
        assert g.rfm_cell == (None if g.r_score is None else f"{g.r_score}{g.f_score}{g.m_score}")


def test_contract_gate_and_report(spark, tmp_path):
    from buyerlens.schemas import TableContract

    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("x",)], "customer_id string").write.parquet(path)
    contract = TableContract("customers", "t", ("customer_id", "amount", "transaction_id"))
    with pytest.raises(quality.ContractError, match="amount, transaction_id"):
        quality.enforce_contract(spark, path, contract)
    assert quality.enforce_contract(spark, str(tmp_path / "missing.parquet"), contract) is False
    report = {r.rule: (r.passed, r.detail) for r in quality.contract_report(spark, path, contract).collect()}
    assert report == {"required_columns": (False, "amount,transaction_id"), "not_empty": (True, "")}
    empty = str(tmp_path / "e.parquet")
    spark.createDataFrame([], "customer_id string").write.parquet(empty)
    with pytest.raises(quality.ContractError, match="no rows"):
        quality.enforce_contract(spark, empty, TableContract("customers", "e", ("customer_id",)))


def test_rolling_spend_matches_brute_force(spark):
    random.seed(5)
    base = dt.date(2024, 1, 1)
    rows = [
        (f"t{i}", random.choice(["a", "b", "c"]), "p", random.choice([None, float(random.randint(1, 9))]), str(base + dt.timedelta(days=random.randint(0, 90))))
        for i in range(300)
    ]
    tx = refine_transactions(
        spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string, amount double, date string")
    )
    got = {r.transaction_id: r for r in analytics.rolling_spend(tx).collect()}
    parsed = [(t, c, a, dt.date.fromisoformat(d)) for t, c, _, a, d in rows]
    for t, c, a, d in parsed:
        window = [x for x in parsed if x[1] == c and d - dt.timedelta(days=29) <= x[3] <= d]
        amounts = [x[2] for x in window if x[2] is not None]
        assert got[t].transactions_30d == len(window)
        assert got[t].spend_30d == (pytest.approx(sum(amounts)) if amounts else None)


def test_value_by_segment_matches_brute_force(spark):
    labelled = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 1), ("e", 0)], "customer_id string, churn int")
    segments = spark.createDataFrame(
        [("a", "Premium"), ("b", "Premium"), ("c", None), ("d", "Basic")], "customer_id string, segment string"
    )
    values = spark.createDataFrame([("a", 10.0), ("b", 30.0), ("d", 5.0), ("z", 99.0)], "customer_id string, lifetime_value double")
    got = {r.segment: r for r in analytics.value_by_segment(labelled, segments, values).collect()}
    assert set(got) == {"Premium", "Basic", None}
    p = got["Premium"]
    assert (p.customers, p.churned, p.churn_rate, p.valued_customers, p.total_value, p.mean_value) == (2, 1, 0.5, 2, 40.0, 20.0)
    n = got[None]
    assert (n.customers, n.churned, n.valued_customers, n.total_value, n.mean_value) == (2, 0, 0, None, None)


def test_rfm_cell_migration_matches_brute_force(spark):
    random.seed(21)
    base = dt.date(2024, 1, 1)
    customers = [(f"c{i}", base + dt.timedelta(days=random.randint(0, 120))) for i in range(40)]
    txs = [
        (f"t{j}", random.choice(customers)[0], float(random.randint(1, 50)), base + dt.timedelta(days=random.randint(0, 200)))
        for j in range(200)
    ]
    silver_c = spark.createDataFrame(
        [(c, "n", "e", s, "North") for c, s in customers],
        "customer_id string, name string, email string, signup_date date, region string",
    )
    silver_t = spark.createDataFrame(
        [(t, c, "p", a, d) for t, c, a, d in txs],
        "transaction_id string, customer_id string, product_id string, amount double, transaction_date date",
    )
    start, end = dt.date(2024, 4, 1), dt.date(2024, 6, 30)

    def cells(as_of):
        rows = {}
        for c, signup in customers:
            if signup > as_of:
                continue
            mine = [(a, d) for _, cc, a, d in txs if cc == c and d <= as_of]
            last = max((d for _, d in mine), default=None)
            money = sum(a for a, _ in mine) / len(mine) if mine else 0.0
            rows[c] = (-((as_of - (last or signup)).days), len(mine), money)

        def score(values, v):
            return 1 + (5 * sum(1 for x in values if x < v)) // len(values)

        cols = list(zip(*rows.values()))
        return {c: "".join(str(score(cols[k], v[k])) for k in range(3)) for c, v in rows.items()}

    before, after = cells(start), cells(end)
    want = {}
    for c, cell in after.items():
        key = (before.get(c), cell)
        want[key] = want.get(key, 0) + 1
    got = {(r.from_cell, r.to_cell): r.customers for r in analytics.rfm_cell_migration(silver_c, silver_t, start, end).collect()}
    assert got == want
