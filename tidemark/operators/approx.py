"""Approximate and sketch-style aggregates: heavy hitters, daily distinct customers,
amount quantiles, and per-product price outliers.

All of them aggregate with map-side partial buffers (counts, HyperLogLog++ registers,
quantile summaries, value→count maps), so a hot product or day costs one small
buffer per task in the shuffle rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import customer_key


def heavy_hitter_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products carrying at least ``min_share`` of the non-null product rows.

    Per-product counts are a partial hash aggregation: each task ships at most one
    count per distinct product it saw, so the count is exact at the price of an
    approximate sketch. ``est_rows`` is that count, ``n_rows`` the exact total.
    """
    counts = (
        events.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    # The total is a scalar subquery over the (small) per-product counts: one
    # number, evaluated once, with no join and nothing collected to the driver.
    n_rows = counts.agg(F.sum("est_rows").cast("bigint")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(min_share) * n_rows).select(
        "product_id",
        "est_rows",
        (F.col("est_rows") / n_rows).alias("share"),
        n_rows.alias("n_rows"),
    )


def approx_daily_customers(stg: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct customers per order day by HyperLogLog++, exact on small days.

    Days whose estimate is under ``exact_below`` are recounted exactly (their rows
    are few by definition), so small counts carry no estimation error; larger days
    keep the sketch estimate (relative standard error ``rsd``).
    """
    rows = stg.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_date", customer_key("customer_id").alias("customer"), "order_id"
    )
    est = rows.groupBy("order_date").agg(
        F.approx_count_distinct("customer", rsd).alias("approx"),
        F.count("order_id").alias("orders"),
    )
    small = est.where(F.col("approx") < exact_below).select("order_date")
    exact = (
        rows.join(F.broadcast(small), "order_date", "left_semi")
        .groupBy("order_date")
        .agg(F.count_distinct("customer").alias("exact"))
    )
    return est.join(exact, "order_date", "left").select(
        "order_date",
        F.coalesce("exact", "approx").cast("bigint").alias("customers"),
        "orders",
    )


def approx_amount_quantiles(stg: DataFrame, products: DataFrame, k: int = 1600) -> DataFrame:
    """Approximate p50, p90, p99 of order amount per category, each an amount of the category.

    KLL sketches of size ``k`` (rank error about 0.2 % at 1600) are built per category and day
    and then merged, so no task merges the sketches of all of a large category's input.
    """
    from tidemark.operators.rollups import with_category

    rows = with_category(stg, products).where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    days = rows.groupBy("category", "order_date").agg(F.count("amount").alias("n"), F.kll_sketch_agg_double("amount", k).alias("sketch"))
    merged = days.groupBy("category").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", k).alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("category", "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"))


def unit_price_outliers(silver: DataFrame, low: float = 0.5, high: float = 1.5, min_rows: int = 5) -> DataFrame:
    """Orders whose unit price is above ``high`` × or below ``low`` × the product's lower median.

    The lower median is ``percentile_disc(0.5)``, exact: its buffer is a value→count
    map merged across tasks, so a hot product costs its distinct prices, not its rows.
    Products with fewer than ``min_rows`` usable rows are not judged.
    """
    usable = silver.where(
        F.col("product_id").isNotNull()
        & (F.col("quantity") >= 1)
        & ~F.isnan("amount")
        & (F.col("amount") > 0)
        & (F.col("amount") < float("inf"))
    ).withColumn("unit_price", F.col("amount") / F.col("quantity"))
    medians = usable.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_price)").alias("median_unit_price"),
    )
    judged = medians.where(F.col("n") >= min_rows).select("product_id", "median_unit_price")
    return (
        usable.join(judged, "product_id")
        .where(
            (F.col("unit_price") > F.lit(high) * F.col("median_unit_price"))
            | (F.col("unit_price") < F.lit(low) * F.col("median_unit_price"))
        )
        .select("transaction_id", "product_id", "unit_price", "median_unit_price", "ingested_at")
    )
