"""Approximate aggregates, price outliers and the co-purchase graph over the order tables.

The approximate jobs have tolerances rather than exact answers, so only the exact
one (price outliers) carries a DuckDB restatement; the others are tested against
exact counts within their stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import approx as AP
from tidemark.operators import graph as G
from tidemark.plans.reports import staged
from tidemark.session import table


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.heavy_hitter_products(table(spark, data_dir, "order_events"), 0.01)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_daily_customers(staged(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_amount_quantiles(staged(spark, data_dir), table(spark, data_dir, "products"))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.unit_price_outliers(table(spark, data_dir, "silver_orders"))


def product_copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.product_copurchase_components(table(spark, data_dir, "silver_orders"))


UNIT_PRICE_OUTLIERS_SQL = """
WITH u AS (
  SELECT transaction_id, product_id, amount / quantity AS unit_price, ingested_at
  FROM silver_orders
  WHERE product_id IS NOT NULL AND quantity >= 1 AND NOT isnan(amount)
    AND amount > 0 AND isfinite(amount)
),
m AS (
  SELECT product_id, quantile_disc(unit_price, 0.5) AS median_unit_price, count(*) AS n
  FROM u GROUP BY product_id
)
SELECT u.transaction_id, u.product_id, u.unit_price, m.median_unit_price, u.ingested_at
FROM u JOIN m USING (product_id)
WHERE m.n >= 5 AND (u.unit_price > 1.5 * m.median_unit_price OR u.unit_price < 0.5 * m.median_unit_price)
"""
