"""Approximate aggregates within their stated error, and co-purchase components against union-find."""

import datetime as dt
import math

import pytest

from tidemark.operators import graph as G
from tidemark.plans import sketches
from tidemark.plans.sql_parts import CUSTOMER

from compare import duck


def test_heavy_hitters_within_bounds(spark, sf_mid):
    got = {r.product_id: r for r in sketches.approx_heavy_hitter_products(spark, sf_mid).collect()}
    true = duck(
        "SELECT product_id, count(*) AS n FROM order_events WHERE product_id IS NOT NULL GROUP BY 1", sf_mid
    )
    n = int(true["n"].sum())
    counts = dict(zip(true["product_id"], true["n"]))
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, r in got.items():
        assert counts[pid] >= 0.009 * n
        assert counts[pid] <= r.est_rows <= counts[pid] + 0.001 * n
        assert r.n_rows == n
        assert math.isclose(r.share, r.est_rows / n)


def test_daily_customers_within_five_percent(spark, sf_mid):
    got = {r.order_date: r for r in sketches.approx_daily_customers(spark, sf_mid).collect()}
    want = duck(
        f"""SELECT CAST(event_timestamp AS DATE) AS d, count(DISTINCT {CUSTOMER}) AS c,
                   count(transaction_id) AS o
            FROM silver_orders WHERE event_timestamp IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1""",
        sf_mid,
    )
    assert len(got) == len(want)
    for d, c, o in want.itertuples(index=False):
        r = got[d.date() if hasattr(d, "date") else d]
        if c <= 100:
            assert r.customers == c
        else:
            assert abs(r.customers - c) <= 0.05 * c
        assert r.orders == o


def test_amount_quantiles_rank_error(spark, sf_mid):
    got = sketches.approx_amount_quantiles(spark, sf_mid).collect()
    amounts = duck(
        "SELECT p.category, s.amount FROM silver_orders s LEFT JOIN products p USING (product_id)",
        sf_mid,
    )
    by_cat = {}
    for cat, a in amounts.itertuples(index=False):
        if math.isnan(a):
            continue
        by_cat.setdefault(None if cat is None or (isinstance(cat, float) and math.isnan(cat)) else cat, []).append(a)
    assert {r.category for r in got} == set(by_cat)
    for r in got:
        vals = sorted(by_cat[r.category])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo <= hi
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _union_find(products, links):
    parent = {p: p for p in products}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in products:
        comps.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}


def test_components_match_union_find_on_built_rows(spark):
    # Made-up baskets: a chain a-b-c across two customers, a repeated row, a null
    # customer, a null time and a customer id written with spaces and lower case.
    t = dt.datetime
    rows = [
        ("C1", "pa", t(2026, 1, 5, 10)),
        ("C1", "pb", t(2026, 1, 5, 23)),
        (" c2", "pb", t(2026, 1, 6, 1)),
        ("C2", "pc", t(2026, 1, 6, 2)),
        ("C2", "pc", t(2026, 1, 6, 2)),
        ("C3", "pd", t(2026, 1, 6, 2)),
        ("C3", "pe", t(2026, 1, 7, 2)),
        (None, "pe", t(2026, 1, 7, 3)),
        (None, "pf", t(2026, 1, 7, 3)),
        ("C4", "pf", None),
        ("C4", "pg", None),
        ("C5", None, t(2026, 1, 8)),
    ]
    silver = spark.createDataFrame(rows, "customer_id string, product_id string, event_timestamp timestamp")
    got = {r.product_id: (r.component, r.component_size) for r in G.product_copurchase_components(silver).collect()}
    assert got == {
        "pa": ("pa", 3), "pb": ("pa", 3), "pc": ("pa", 3),
        "pd": ("pd", 1), "pe": ("pe", 1), "pf": ("pf", 1), "pg": ("pg", 1),
    }


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_components_match_union_find_on_tables(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = {r.product_id: (r.component, r.component_size) for r in sketches.product_copurchase_components(spark, d).collect()}
    items = duck(
        f"""SELECT DISTINCT {CUSTOMER} AS c, CAST(event_timestamp AS DATE) AS d, product_id AS p
            FROM silver_orders WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
              AND event_timestamp IS NOT NULL""",
        d,
    )
    products = set(duck("SELECT DISTINCT product_id FROM silver_orders WHERE product_id IS NOT NULL", d)["product_id"])
    baskets = {}
    for c, day, p in items.itertuples(index=False):
        baskets.setdefault((c, day), []).append(p)
    links = [(ps[0], p) for ps in baskets.values() for p in ps[1:]]
    assert got == _union_find(products, links)


def test_heavy_hitter_plan_has_no_cross_join(spark, sf_mid):
    plan = sketches.approx_heavy_hitter_products(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
