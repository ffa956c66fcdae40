"""Multi-level revenue rollups, per-category rankings and normalised label mixes.

Rollups use Spark's ``ROLLUP`` / ``CUBE`` grouping so every level is computed from
one scan; ``grouping_id`` tells a rolled-up level from a genuine null group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents, revenue_sum
from tidemark.functions.text import discount_code_label, payment_method_label
from tidemark.functions.times import month_start


def with_category(stg: DataFrame, products: DataFrame) -> DataFrame:
    """Staged rows with the catalog category; null for null or unknown products."""
    return stg.join(products.select("product_id", "category"), "product_id", "left")


def monthly_category_rollup(stg: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (month, category), per month, and in total."""
    rows = with_category(stg, products).withColumn("month", month_start("transaction_timestamp"))
    g = rows.rollup("month", "category").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("order_id").alias("total_orders"),
        revenue_sum("amount").alias("total_revenue"),
    )
    level = F.when(F.col("gid") == 0, "month_category").when(F.col("gid") == 1, "month").otherwise("total")
    return g.select(level.alias("level"), "month", "category", "total_orders", "total_revenue")


def revenue_cube(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and revenue for every subset of (category, payment method, discount code).

    ``grouping_id`` has bit 2 for category, bit 1 for payment method and bit 0 for
    discount code; a set bit means that dimension is rolled up.
    """
    rows = silver.join(products.select("product_id", "category"), "product_id", "left")
    return (
        rows.cube("category", "payment_method", "discount_code")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.count("transaction_id").alias("orders"),
            revenue_sum("amount").alias("revenue"),
        )
        .select("grouping_id", "category", "payment_method", "discount_code", "orders", "revenue")
    )


def product_rank_by_category(stg: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` top-revenue catalog products of each category, ranked 1..k without ties."""
    from tidemark.operators.reports import product_sales

    sales = product_sales(stg).join(products.select("product_id", "category"), "product_id", "inner")
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    return (
        sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", "total_revenue", "total_orders")
    )


def payment_method_mix(silver: DataFrame) -> DataFrame:
    """Per (day, normalised payment method): orders, revenue and the share of that day's orders.

    Rows are first reduced to one per (day, raw spelling); the NFKC folding then
    runs on those few rows and a second grouping merges spellings.
    """
    raw = (
        silver.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("order_date"), F.col("payment_method").alias("raw"))
        .agg(
            F.count("transaction_id").alias("n"),
            F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev"),
        )
    )
    per = raw.groupBy("order_date", payment_method_label("raw").alias("method")).agg(
        F.sum("n").cast("bigint").alias("orders"), F.sum("rev").cast("double").alias("revenue")
    )
    day_orders = F.sum("orders").over(Window.partitionBy("order_date"))
    return per.withColumn(
        "order_share",
        F.when(day_orders == 0, F.lit(None).cast("double")).otherwise(F.col("orders") / day_orders),
    )


def discount_code_usage(silver: DataFrame) -> DataFrame:
    """Per normalised discount code (null = no code): orders, revenue and average order value."""
    raw = silver.groupBy(F.col("discount_code").alias("raw")).agg(
        F.count("transaction_id").alias("n"),
        F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev"),
    )
    per = raw.groupBy(discount_code_label("raw").alias("code")).agg(
        F.sum("n").cast("bigint").alias("orders"), F.sum("rev").alias("rev")
    )
    return per.select(
        "code",
        "orders",
        F.col("rev").cast("double").alias("revenue"),
        F.when(F.col("orders") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("rev").cast("double") / F.col("orders"))
        .alias("avg_order_value"),
    )
