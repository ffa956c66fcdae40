"""Raw text into silver, raw lines against records, and the order table, each against plain Python. Built lines are made up for the tests."""

import datetime as dt
import json
import math
import unicodedata

from tidemark.operators.audit import line_reconciliation
from tidemark.operators.quality import exact_totals, reconcile_reports
from tidemark.operators.reports import daily_revenue, order_facts, revenue_by
from tidemark.operators.staging import stage_orders
from tidemark.plans.upkeep import load_raw_lines
from tidemark.sources.versions import VersionedTable

AT = "2026-05-15 00:30:00"
LINES = "source_file string, line_no int, line string, landed_at timestamp"


def stored(spark, path, df):
    table = VersionedTable(spark, str(path))
    table.adopt(df)
    return table


def test_faults_and_survivors_of_raw_lines(spark, tmp_path):
    order = lambda key, **more: json.dumps({"transaction_id": key, "amount": 5.0, "transaction_date": "2026-03-01 10:00:00", **more})
    made = [order("a"), order("a", amount=4.0, channel="web"), order("b", channel=["x"]), "  ", "{oops", order(None), order("held"), '{"transaction_id": "c", "amount": "5"}']
    lines = spark.createDataFrame([("f", n, line, dt.datetime(2026, 3, 9)) for n, line in enumerate(made)], LINES)
    path = str(tmp_path / "given")
    spark.createDataFrame([("held", 1.0)], "transaction_id string, amount double").write.parquet(path)
    rejects = VersionedTable(spark, str(tmp_path / "rejects"))
    got = load_raw_lines(lines, stored(spark, tmp_path / "silver", spark.read.parquet(path)), rejects, AT).collect()
    assert {(r.transaction_id, r.amount, r.channel) for r in got} == {("a", 4.0, "web"), ("b", 5.0, None), ("c", 0.0, None)}
    assert {(r.line_no, r.reason) for r in rejects.read().collect()} == {(3, "blank"), (4, "malformed"), (5, "missing_key")}


def value(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def test_order_facts_hold_each_order_once(spark, sf_small):
    silver, products = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("silver_orders", "products"))
    named = {r.product_id: (r.product_name, r.category) for r in products.collect()}
    label = lambda x: x if x is None else " ".join(unicodedata.normalize("NFKC", x).split()).lower()
    code = lambda x: x if x is None else unicodedata.normalize("NFKC", x).strip().upper() or None
    first = {}
    for r in silver.where("transaction_id is not null").orderBy("ingested_at").collect():
        first.setdefault(r.transaction_id, r)
    got = order_facts(silver, products).collect()
    assert len(got) == len(first) and {r.transaction_id for r in got} == first.keys()
    for r in got:
        s = first[r.transaction_id]
        assert (r.product_id, r.quantity, r.product_name, r.category) == (s.product_id, s.quantity, *named.get(s.product_id, (None, None)))
        assert (r.payment_method, r.discount_code) == (label(s.payment_method), code(s.discount_code))
        assert r.customer == (s.customer_id and s.customer_id.strip().upper()) and r.order_date == (s.event_timestamp and s.event_timestamp.date())
        assert r.amount is None if math.isnan(s.amount) else abs(r.amount - s.amount) <= 0.00501


def test_reports_agree_with_very_large_amounts(spark):
    ddl = "transaction_id string, customer_id string, product_id string, amount double, quantity int, event_timestamp timestamp"
    amounts = [0.01, 1e15, 1e17, 12.34, float("nan"), 0.1, 0.2]
    silver = spark.createDataFrame([(f"t{n}", "c", f"p{n % 2}", a, 1, dt.datetime(2026, 1, 1 + n % 3)) for n, a in enumerate(amounts)], ddl)
    stg = stage_orders(silver)
    written = exact_totals(daily_revenue(stg), revenue_by(stg, "order_date"), "order_date")
    products = revenue_by(stg, "product_id")
    assert reconcile_reports(stg, written, products).first().status == "pass"
    off = daily_revenue(stg).selectExpr("order_date", "if(total_revenue < 100, total_revenue + 0.01, total_revenue) as total_revenue")
    assert reconcile_reports(stg, exact_totals(off, revenue_by(stg, "order_date"), "order_date"), products).first().status == "error"
