"""Customer sessions and the NFKC-folded label reports against plain Python over the same rows."""

import datetime as dt
import math
import os
import unicodedata
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import customers as C
from tidemark.operators import rollups as RU
from tidemark.operators.staging import stage_orders
from tidemark.plans import customers as CP

SILVER_DDL = (
    "transaction_id string, customer_id string, product_id string, amount double, quantity int, "
    "discount_code string, payment_method string, event_timestamp timestamp, ingested_at timestamp"
)
LOADED = dt.datetime(2026, 4, 1)


def cents(a):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return Decimal(0)
    return Decimal(repr(float(a))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def silver_rows(data_dir):
    t = pq.read_table(os.path.join(data_dir, "silver_orders.parquet")).to_pylist()
    for r in t:
        for k in ("event_timestamp", "ingested_at"):
            if r[k] is not None:
                r[k] = r[k].replace(tzinfo=None)
    return t


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by = defaultdict(list)
    for r in rows:
        if r["customer_id"] is None or r["event_timestamp"] is None:
            continue
        by[r["customer_id"].strip().upper()].append(r)
    out = set()
    for cust, rs in by.items():
        rs.sort(key=lambda r: r["event_timestamp"])
        cur = []
        for r in rs:
            if cur and r["event_timestamp"] - cur[-1]["event_timestamp"] >= gap:
                out.add(_session(cust, cur))
                cur = []
            cur.append(r)
        out.add(_session(cust, cur))
    return out


def _session(cust, rs):
    return (
        cust,
        rs[0]["event_timestamp"],
        rs[-1]["event_timestamp"],
        sum(r["transaction_id"] is not None for r in rs),
        float(sum(cents(r["amount"]) for r in rs)),
    )


def got_sessions(df):
    return {
        (r.customer, r.session_start, r.last_order_at, r.orders, r.revenue)
        for r in df.collect()
    }


def row(tid, cust, minutes, amount=1.0, base=dt.datetime(2026, 3, 1, 10, 0)):
    return (tid, cust, "P1", amount, 1, None, None, base + dt.timedelta(minutes=minutes), LOADED)


# Made-up orders: sessions that run across hour boundaries, a gap of exactly 30
# minutes, equal times at a session start, ids spelled with spaces and case, a
# null key, a null time and a NaN amount.
BUILT = [
    row("a1", "C1", 50),
    row("a2", "C1", 70),
    row("a3", "C1", 95),
    row("a4", "C1", 124),
    row("a5", "C1", 154),
    row("a6", "C1", 154, 2.5),
    row("a7", "c1 ", 154.5, float("nan")),
    row(None, "C1", 300),
    row("b1", " C2", 0),
    row("b2", "C2", 29.99),
    row("b3", "C2", 59.98),
    row("b4", "C2", 24 * 60),
    row("c1", None, 5),
    ("c2", "C3", "P1", 4.0, 1, None, None, None, LOADED),
    row("c3", "C3", 61, 0.125),
]


def test_sessions_match_brute_force_on_built_rows(spark):
    df = spark.createDataFrame(BUILT, SILVER_DDL)
    want = brute_sessions([dict(zip(df.columns, r)) for r in BUILT])
    assert got_sessions(C.customer_sessions(stage_orders(df))) == want
    # One customer split into many separate hour buckets and sessions.
    many = [row(f"h{i}", "HOT", 20 * i + (i % 3) * 17) for i in range(400)]
    hot = spark.createDataFrame(many, SILVER_DDL).repartition(13)
    assert got_sessions(C.customer_sessions(stage_orders(hot))) == brute_sessions(
        [dict(zip(df.columns, r)) for r in many]
    )


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sessions_match_brute_force_on_tables(spark, data_root, which):
    d = os.path.join(data_root, which)
    assert got_sessions(CP.customer_sessions(spark, d)) == brute_sessions(silver_rows(d))


def fold(v, lower):
    if v is None:
        return None
    t = unicodedata.normalize("NFKC", v)
    return " ".join(t.split()).lower() if lower else (t.strip().upper() or None)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_payment_method_mix_matches_python(spark, data_root, which):
    d = os.path.join(data_root, which)
    acc = defaultdict(lambda: [0, Decimal(0)])
    for r in silver_rows(d):
        if r["event_timestamp"] is None:
            continue
        a = acc[(r["event_timestamp"].date(), fold(r["payment_method"], True))]
        a[0] += r["transaction_id"] is not None
        a[1] += cents(r["amount"])
    day = defaultdict(int)
    for (dd, _), (n, _) in acc.items():
        day[dd] += n
    got = {
        (r.order_date, r.method): r
        for r in RU.payment_method_mix(spark.read.parquet(os.path.join(d, "silver_orders.parquet"))).collect()
    }
    assert set(got) == set(acc)
    for k, (n, rev) in acc.items():
        g = got[k]
        assert (g.orders, g.revenue) == (n, float(rev))
        assert g.order_share == (None if day[k[0]] == 0 else n / day[k[0]])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_discount_code_usage_matches_python(spark, data_root, which):
    d = os.path.join(data_root, which)
    acc = defaultdict(lambda: [0, Decimal(0)])
    for r in silver_rows(d):
        a = acc[fold(r["discount_code"], False)]
        a[0] += r["transaction_id"] is not None
        a[1] += cents(r["amount"])
    got = {
        r.code: r
        for r in RU.discount_code_usage(spark.read.parquet(os.path.join(d, "silver_orders.parquet"))).collect()
    }
    assert set(got) == set(acc)
    for k, (n, rev) in acc.items():
        g = got[k]
        assert (g.orders, g.revenue) == (n, float(rev))
        assert g.avg_order_value == (None if n == 0 else pytest.approx(float(rev) / n, rel=1e-12))


def test_labels_fold_width_space_and_case(spark):
    # Made-up spellings: full-width letters, a non-breaking space, inner runs of
    # spaces, non-breaking hyphens, and blank codes.
    vals = [
        ("Ｃａｒｄ", " flash-30 "),
        ("\u00a0Card", "FLASH30"),
        ("CARD", " "),
        ("Cash  on Delivery", "ｆｌａｓｈ-30"),
        ("Cash\u2011on\u2011Delivery", None),
        (None, ""),
    ]
    df = spark.createDataFrame(vals, "p string, d string")
    from tidemark.functions.text import discount_code_label, payment_method_label

    got = df.select(payment_method_label("p").alias("m"), discount_code_label("d").alias("c")).collect()
    # NFKC turns the non-breaking hyphen U+2011 into the hyphen U+2010; neither becomes a space.
    assert [r.m for r in got] == ["card", "card", "card", "cash on delivery", "cash\u2010on\u2010delivery", None]
    assert [r.c for r in got] == ["FLASH-30", "FLASH30", None, "FLASH-30", None, None]
    assert df.select(F.count_distinct(payment_method_label("p"))).first()[0] == 3
