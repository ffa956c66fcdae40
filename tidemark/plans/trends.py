"""Time-series and rollup report jobs over silver, each with the DuckDB SQL that restates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import rollups as RU
from tidemark.operators import timeseries as TS
from tidemark.plans.reports import PRODUCT_SALES_SQL, staged
from tidemark.plans.sql_parts import CENTS, REVENUE
from tidemark.session import table


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.cumulative_daily_revenue(staged(spark, data_dir))


def day_over_day_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.day_over_day_revenue_change(staged(spark, data_dir))


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.hourly_order_profile(staged(spark, data_dir))


def weekly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.weekly_category_share(staged(spark, data_dir), table(spark, data_dir, "products"))


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.product_daily_sales(staged(spark, data_dir))


def monthly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.monthly_category_rollup(staged(spark, data_dir), table(spark, data_dir, "products"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.revenue_cube(table(spark, data_dir, "silver_orders"), table(spark, data_dir, "products"))


def product_rank_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.product_rank_by_category(staged(spark, data_dir), table(spark, data_dir, "products"))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.payment_method_mix(table(spark, data_dir, "silver_orders"))


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.discount_code_usage(table(spark, data_dir, "silver_orders"))


DAILY_CENTS = f"""
  SELECT CAST(event_timestamp AS DATE) AS order_date, COALESCE(SUM({CENTS}), 0) AS rev
  FROM silver_orders WHERE event_timestamp IS NOT NULL GROUP BY 1"""

CUMULATIVE_DAILY_REVENUE_SQL = f"""
WITH d AS ({DAILY_CENTS}),
f AS (SELECT MIN(order_date) AS first FROM d),
w AS (
  SELECT a.order_date, SUM(b.rev) AS rev7
  FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
  GROUP BY a.order_date)
SELECT d.order_date, CAST(d.rev AS DOUBLE) AS total_revenue,
       CAST(SUM(d.rev) OVER (ORDER BY d.order_date ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS running_revenue,
       CAST(w.rev7 AS DOUBLE) / LEAST(7, d.order_date - f.first + 1) AS avg_7d
FROM d JOIN w USING (order_date) CROSS JOIN f
"""

DAY_OVER_DAY_REVENUE_CHANGE_SQL = f"""
WITH d AS ({DAILY_CENTS}),
f AS (SELECT MIN(order_date) AS first FROM d),
x AS (
  SELECT d.order_date, d.rev,
         CASE WHEN d.order_date - 1 < f.first THEN NULL ELSE COALESCE(p.rev, 0) END AS p,
         CASE WHEN d.order_date - 7 < f.first THEN NULL ELSE COALESCE(w.rev, 0) END AS w
  FROM d CROSS JOIN f
  LEFT JOIN d p ON p.order_date = d.order_date - 1
  LEFT JOIN d w ON w.order_date = d.order_date - 7)
SELECT order_date, CAST(rev AS DOUBLE) AS total_revenue, CAST(p AS DOUBLE) AS prev_day_revenue,
       CAST(rev - p AS DOUBLE) AS dod_change, CAST(w AS DOUBLE) AS week_ago_revenue,
       CASE WHEN w IS NULL OR w = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / CAST(w AS DOUBLE) END AS wow_ratio
FROM x
"""

HOURLY_ORDER_PROFILE_SQL = f"""
WITH t AS (
  SELECT isodow(event_timestamp) AS weekday, hour(event_timestamp) AS hour,
         CAST(event_timestamp AS DATE) AS d, transaction_id, amount
  FROM silver_orders WHERE event_timestamp IS NOT NULL),
c AS (SELECT weekday, hour, COUNT(transaction_id) AS orders, COALESCE(SUM({CENTS}), 0) AS rev
      FROM t GROUP BY 1, 2),
n AS (SELECT weekday, COUNT(DISTINCT d) AS nd FROM t GROUP BY 1)
SELECT CAST(weekday AS INT) AS weekday, CAST(hour AS INT) AS hour, orders,
       CAST(rev AS DOUBLE) AS revenue, CAST(rev AS DOUBLE) / nd AS avg_revenue_per_day
FROM c JOIN n USING (weekday)
"""

WEEKLY_CATEGORY_SHARE_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('week', s.event_timestamp) AS DATE) AS week, p.category,
         COALESCE(SUM({CENTS}), 0) AS rev
  FROM silver_orders s LEFT JOIN products p ON s.product_id = p.product_id
  WHERE s.event_timestamp IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, SUM(rev) OVER (PARTITION BY week) AS wk FROM r)
SELECT week, category, CAST(rev AS DOUBLE) AS revenue, CAST(wk AS DOUBLE) AS week_revenue,
       CASE WHEN wk = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / CAST(wk AS DOUBLE) END AS share
FROM w
"""

PRODUCT_DAILY_SALES_SQL = f"""
SELECT product_id, CAST(event_timestamp AS DATE) AS order_date, COUNT(transaction_id) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, {REVENUE} AS revenue
FROM silver_orders WHERE product_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_CATEGORY_ROLLUP_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', s.event_timestamp) AS DATE) AS month, p.category,
         s.transaction_id, s.amount
  FROM silver_orders s LEFT JOIN products p ON s.product_id = p.product_id)
SELECT CASE GROUPING(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, category, COUNT(DISTINCT transaction_id) AS total_orders, {REVENUE} AS total_revenue
FROM r GROUP BY ROLLUP (month, category)
"""

REVENUE_CUBE_SQL = f"""
WITH r AS (
  SELECT p.category, s.payment_method, s.discount_code, s.transaction_id, s.amount
  FROM silver_orders s LEFT JOIN products p ON s.product_id = p.product_id)
SELECT CAST(GROUPING(category, payment_method, discount_code) AS INT) AS grouping_id,
       category, payment_method, discount_code, COUNT(transaction_id) AS orders, {REVENUE} AS revenue
FROM r GROUP BY CUBE (category, payment_method, discount_code)
"""

PRODUCT_RANK_BY_CATEGORY_SQL = f"""
WITH ps AS ({PRODUCT_SALES_SQL}),
j AS (SELECT p.category, ps.* FROM ps JOIN products p ON ps.product_id = p.product_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rank FROM j)
SELECT category, CAST(rank AS INT) AS rank, product_id, total_revenue, total_orders FROM r WHERE rank <= 5
"""
