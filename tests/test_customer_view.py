"""Customers seen as persons, products sold together, and the erasure of personal data. All rows are made up."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from collections import Counter
from itertools import combinations

import pytest

from buyerlens.operators import customers, products
from buyerlens.plans import erasure
from buyerlens.plans.medallion import store
from buyerlens.sources.tables import new_run_dir, read_table


def _affinity(bought, least):
    """Pairs counted the plain way."""
    baskets, buyers = {}, Counter(p for _, p in bought)
    for customer, product in bought:
        baskets.setdefault(customer, set()).add(product)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b - {""}), 2))
    return {
        (a, b): (buyers[a], buyers[b], n, pytest.approx(n * len(baskets) / (buyers[a] * buyers[b])))
        for (a, b), n in pairs.items()
        if n >= least
    }


@pytest.mark.parametrize("wide_basket", [0, 8, 1000])
def test_wide_baskets_change_no_pair(spark, wide_basket):
    bought = {(f"c{c}", f"p{p}") for c in range(30) for p in range(12) if (c * 7 + p * 5) % 4 == 0}
    bought |= {(f"whole{w}", f"p{p}") for w in range(4) for p in range(40)} | {("c1", ""), ("c2", "")}
    df = spark.createDataFrame(sorted(bought), "customer_id string, product string")
    for least in (3, 6):
        rows = products.product_affinity(df, least, wide_basket).collect()
        found = {(r.product_a, r.product_b): (r.buyers_a, r.buyers_b, r.buyers_both, r.lift) for r in rows}
        assert found == _affinity(bought, least)


def test_a_wholesale_basket_forms_no_pairs(spark):
    """With 100,000 products in one basket, all pairs would be 5 billion."""
    wholesale = spark.range(100_000).selectExpr("'whole' AS customer_id", "concat('p', id) AS product")
    others = spark.range(200_000).selectExpr("concat('c', id) AS customer_id", "concat('p', id % 100000) AS product")
    pair = spark.createDataFrame([("x", "p1"), ("x", "p2")], "customer_id string, product string")
    rows = products.product_affinity(wholesale.union(others).union(pair), least_buyers=2).collect()
    assert [(r.product_a, r.product_b, r.buyers_both) for r in rows] == [("p1", "p2", 2)]


def test_recommendations_leave_out_what_was_bought(spark):
    bought = spark.createDataFrame([("a", "tea"), ("a", "milk"), ("b", "tea"), ("c", "soap")], "customer_id string, product string")
    affinity = spark.createDataFrame(
        [("milk", "tea", 4, 4, 2), ("cups", "tea", 1, 4, 1), ("cups", "milk", 1, 4, 1)],
        "product_a string, product_b string, buyers_a long, buyers_b long, buyers_both long",
    )
    rows = products.recommend_products(bought, affinity, k=1).orderBy("customer_id").collect()
    # For b, cups (1 / sqrt(1 * 4)) ties with milk (2 / sqrt(4 * 4)).
    assert [tuple(r) for r in rows] == [("a", 1, "cups", 1.0), ("b", 1, "cups", 0.5)]


def test_recommendations_in_small_groups_equal_scoring_every_candidate(spark, monkeypatch):
    monkeypatch.setattr(products, "GROUP_CUSTOMERS", 5)
    monkeypatch.setattr(products, "CELLS", 50)
    rng = random.Random(7)
    names = [f"p{i:02d}" for i in range(25)] + ["é", "字"]
    baskets = {f"c{i}": set(rng.sample(names, rng.randint(1, 9))) for i in range(60)}
    links = {(a, b): (rng.choice([4, 9, 16]), rng.choice([4, 9]), rng.randint(1, 3)) for a in names for b in names if a < b and rng.random() < 0.3}
    alike = {pair: Decimal(n / math.sqrt(x * y)).quantize(Decimal("1e-15"), ROUND_HALF_UP) for pair, (x, y, n) in links.items()}
    alike |= {(b, a): s for (a, b), s in alike.items()}
    expected = set()
    for customer, own in baskets.items():
        scores = {c: sum(alike.get((p, c), 0) for p in own) for c in names if c not in own}
        scores = {c: Decimal(s).quantize(Decimal("1e-6"), ROUND_HALF_UP) for c, s in scores.items() if s}
        best = sorted(scores, key=lambda c: (-scores[c], c))[:5]
        expected |= {(customer, rank + 1, c, float(scores[c])) for rank, c in enumerate(best)}
    bought = spark.createDataFrame([(c, p) for c, own in baskets.items() for p in own], "customer_id string, product string")
    affinity = spark.createDataFrame(
        [(*pair, *n) for pair, n in links.items()], "product_a string, product_b string, buyers_a long, buyers_b long, buyers_both long"
    )
    assert {tuple(r) for r in products.recommend_products(bought, affinity, group_links=40).collect()} == expected


def test_person_takes_latest_profile_and_all_sales(spark):
    persons = spark.createDataFrame([("a", "a"), ("b", "a"), ("z", "z")], "customer_id string, person_id string")
    snapshots = spark.sql(
        """SELECT * FROM VALUES
        ('a', 'Old', 'o@x', date'2023-02-01', 'North', 'Basic', timestamp'2023-02-01'),
        ('b', 'New', NULL, date'2023-03-01', 'East', 'Basic', timestamp'2024-02-01'),
        ('z', 'Zed', 'z@x', date'2024-01-01', 'West', NULL, timestamp'2024-01-01')
        t(customer_id, name, email, signup_date, region, segment, updated_at)"""
    )
    sales = spark.sql(
        """SELECT * FROM VALUES
        ('a', date'2024-01-01', 1.0D), (' B ', date'2024-01-05', 2.0D), ('b', NULL, NULL), ('a', date'2024-01-02', 2e20D),
        ('nobody', date'2024-01-11', 9.0D), (NULL, date'2024-01-02', 9.0D)
        t(customer_id, transaction_date, amount)"""
    )
    a, z = customers.person_profiles(persons, snapshots, sales).orderBy("person_id").collect()
    assert (a.ids, a["name"], a.email, a.region, str(a.signup_date)) == (2, "New", None, "East", "2023-02-01")
    assert (a.frequency, a.recency, a.monetary_value) == (4, 6, pytest.approx(2e20 / 3))
    assert (z.frequency, z.monetary_value, z.recency, z.last_purchase_date) == (0, 0.0, 10, None)


def test_erasure_reaches_every_layer_and_can_be_repeated(spark):
    lake = new_run_dir(spark, "erasure-test")
    people = [("gone", "Ann", "a@x", 366), ("stays", "Bo", "b@x", 365), ("new", "Cy", "c@x", None)]
    gold = spark.createDataFrame(people, "customer_id string, name string, email string, recency int")
    store(gold, f"{lake}/gold/customer_features")
    store(gold.drop("recency").union(gold.drop("recency")), f"{lake}/silver/customers")
    tables = ("silver/customers", "gold/customer_features")
    for _ in range(2):
        left_over = erasure.erase_inactive_customers(spark, lake, tables)
        for table in tables:
            rows = read_table(spark, f"{lake}/{table}").select("customer_id", "name", "email").distinct().collect()
            assert {tuple(r) for r in rows} == {("gone", None, None), ("stays", "Bo", "b@x"), ("new", "Cy", "c@x")}
            assert any(table in folder for folder in left_over)
    assert [r.customer_id for r in read_table(spark, f"{lake}/{erasure.ERASED}").collect()] == ["gone"]
