"""Stand-in catalog and orders: shape, referential integrity, pricing, determinism, landing round trip."""

import math

from pyspark.sql import functions as F

from tidemark.operators import synth as SY
from tidemark.plans import synth


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_shaped_like_products(spark, sf_small):
    products = spark.read.parquet(f"{sf_small}/products.parquet")
    cat = synth.synth_catalog(spark, sf_small)
    real = products.agg(F.count("*"), F.min("base_price"), F.max("base_price")).first()
    got = cat.agg(F.count("*"), F.countDistinct("product_id"), F.min("base_price"), F.max("base_price")).first()
    assert got[0] == got[1] == real[0]
    assert real[1] <= got[2] <= got[3] <= real[2]
    real_cats = {r.category for r in products.select("category").distinct().collect()}
    assert {r.category for r in cat.select("category").distinct().collect()} <= real_cats
    words = {w for r in products.select("product_name").collect() for w in r.product_name.split()}
    for r in cat.limit(50).collect():
        first, last = r.product_name.split(f" {r.category} ", 1)
        assert {first, last} <= words
        assert r.base_price == round(r.base_price, 2)


def test_same_tables_on_any_partitioning(spark, sf_small):
    products = spark.read.parquet(f"{sf_small}/products.parquet")
    a = SY.synth_orders(SY.synth_catalog(products, synth.SYNTH_AT), synth.SYNTH_AT, ["card", "cash"], ["X", None])
    b = SY.synth_orders(SY.synth_catalog(products.repartition(7), synth.SYNTH_AT).repartition(3), synth.SYNTH_AT, ["card", "cash"], ["X", None])
    assert _rows(a) == _rows(b)


def test_orders_reference_catalog_and_price(spark, sf_small):
    cat = synth.synth_catalog(spark, sf_small)
    orders = synth.synth_orders(spark, sf_small)
    joined = orders.join(cat, "product_id", "left")
    assert joined.where(F.col("base_price").isNull()).count() == 0
    assert orders.select("transaction_id").distinct().count() == orders.count() > 0
    for r in joined.collect():
        assert 1 <= r.quantity <= 5
        assert math.isclose(r.amount, round(r.base_price * r.quantity + 1e-9, 2), abs_tol=0.005)
        assert 10000 <= int(r.customer_id[5:]) <= 99999
        assert r.transaction_date == "2026-05-10 09:15:00"


def test_landing_round_trip(spark, sf_small):
    landed = synth.mock_order_landing(spark, sf_small)
    orders = synth.synth_orders(spark, sf_small)
    assert _rows(landed.drop("year", "month", "day")) == _rows(orders)
    assert {(r.year, r.month, r.day) for r in landed.select("year", "month", "day").distinct().collect()} == {(2026, 5, 10)}
