"""Report jobs: each takes ``(spark, data_dir)``, reads the order tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reports as R
from tidemark.operators.staging import staged_view
from tidemark.plans.sql_parts import CENTS, CUSTOMER, REVENUE
from tidemark.session import table


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view over the silver table, published as ``stg_orders``."""
    return staged_view(table(spark, data_dir, "silver_orders"))


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.newest_first(R.daily_revenue(staged(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(staged(spark, data_dir), k=20, by="total_revenue")


def top_products_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_products(staged(spark, data_dir), k=10, by="total_quantity_sold")


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_sales(staged(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_orders(staged(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.customer_order_summary(staged(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_customers(staged(spark, data_dir), k=100)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.revenue_by_category(staged(spark, data_dir), table(spark, data_dir, "products"))


# DuckDB SQL stating what each report returns, used by the tests as a second
# implementation over the same Parquet tables (registered as views by name).

STG_ORDERS_SQL = """
SELECT transaction_id AS order_id, customer_id, product_id, amount,
       CAST(quantity AS BIGINT) AS quantity, event_timestamp AS transaction_timestamp,
       CAST(event_timestamp AS DATE) AS order_date
FROM silver_orders
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS order_date,
       COUNT(DISTINCT transaction_id) AS total_orders,
       {REVENUE} AS total_revenue
FROM silver_orders GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

PRODUCT_SALES_SQL = f"""
SELECT product_id, COUNT(transaction_id) AS total_orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       {REVENUE} AS total_revenue
FROM silver_orders GROUP BY product_id
"""

TOP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_SALES_SQL}) t
ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20
"""

TOP_PRODUCTS_BY_VOLUME_SQL = f"""
SELECT * FROM ({PRODUCT_SALES_SQL}) t
ORDER BY total_quantity_sold DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10
"""

TOTAL_ORDERS_SQL = f"""
SELECT COUNT(DISTINCT transaction_id) AS total_orders, {REVENUE} AS total_revenue
FROM silver_orders
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT {CUSTOMER} AS customer, COUNT(DISTINCT transaction_id) AS orders,
       {REVENUE} AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       MIN(event_timestamp) AS first_order_at, MAX(event_timestamp) AS last_order_at
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""
SELECT {CUSTOMER} AS customer, COUNT(DISTINCT transaction_id) AS orders,
       {REVENUE} AS revenue
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY 1
ORDER BY revenue DESC, customer ASC LIMIT 100
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT CAST(s.event_timestamp AS DATE) AS order_date, p.category,
       COUNT(DISTINCT s.transaction_id) AS total_orders,
       CAST(SUM(s.quantity) AS BIGINT) AS total_quantity,
       {REVENUE} AS total_revenue
FROM silver_orders s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2
"""
