"""Customer report jobs over silver, each with the DuckDB SQL that restates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import customers as C
from tidemark.plans.reports import staged
from tidemark.plans.sql_parts import CENTS, CUSTOMER, REVENUE
from tidemark.session import table

# Cut-off of the RFM scoring: orders before this time count.
RFM_AS_OF = "2026-04-01 00:00:00"


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_rfm_scores(staged(spark, data_dir), RFM_AS_OF)


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_id_variants(table(spark, data_dir, "order_events"), table(spark, data_dir, "silver_orders"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_cohort_retention(staged(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.new_vs_returning_daily(staged(spark, data_dir))


def repeat_order_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repeat_order_intervals(staged(spark, data_dir))


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_sessions(staged(spark, data_dir))


TIMED_CUSTOMERS = f"""
  SELECT {CUSTOMER} AS customer, event_timestamp AS t, transaction_id, amount
  FROM silver_orders WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH r AS ({TIMED_CUSTOMERS}),
a AS (
  SELECT customer, MAX(t) AS last, COUNT(DISTINCT transaction_id) AS frequency, {REVENUE} AS monetary
  FROM r WHERE t < TIMESTAMPTZ '{RFM_AS_OF}+00' GROUP BY 1),
s AS (
  SELECT *, CAST(trunc((epoch_us(TIMESTAMPTZ '{RFM_AS_OF}+00') - epoch_us(last)) / 86400000000.0) AS INT)
         AS recency_days
  FROM a)
SELECT customer, recency_days, frequency, monetary,
       CAST(CASE WHEN recency_days <= 7 THEN 5 WHEN recency_days <= 14 THEN 4 WHEN recency_days <= 30 THEN 3
                 WHEN recency_days <= 60 THEN 2 ELSE 1 END AS INT) AS r_score,
       CAST(CASE WHEN frequency <= 1 THEN 1 WHEN frequency = 2 THEN 2 WHEN frequency <= 4 THEN 3
                 WHEN frequency <= 9 THEN 4 ELSE 5 END AS INT) AS f_score,
       CAST(CASE WHEN monetary < 50 THEN 1 WHEN monetary < 200 THEN 2 WHEN monetary < 500 THEN 3
                 WHEN monetary < 2000 THEN 4 ELSE 5 END AS INT) AS m_score
FROM s
"""

CUSTOMER_ID_VARIANTS_SQL = r"""
WITH raw AS (
  SELECT customer_id AS raw FROM order_events WHERE customer_id IS NOT NULL
  UNION ALL SELECT customer_id FROM silver_orders WHERE customer_id IS NOT NULL)
SELECT upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS customer,
       COUNT(DISTINCT raw) AS spellings, COUNT(*) AS rows
FROM raw GROUP BY 1 HAVING COUNT(DISTINCT raw) >= 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH r AS (
  SELECT DISTINCT {CUSTOMER} AS customer, CAST(date_trunc('month', event_timestamp) AS DATE) AS m
  FROM silver_orders WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT customer, m, MIN(m) OVER (PARTITION BY customer) AS cohort_month FROM r),
a AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_after,
         COUNT(*) AS active_customers
  FROM c GROUP BY 1, 2)
SELECT a.cohort_month, a.months_after, a.active_customers, s.active_customers AS cohort_size,
       a.active_customers / s.active_customers AS retention
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_after = 0
"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH r AS (
  SELECT {CUSTOMER} AS customer, CAST(event_timestamp AS DATE) AS order_date,
         COALESCE(SUM({CENTS}), 0) AS rev
  FROM silver_orders WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, order_date = MIN(order_date) OVER (PARTITION BY customer) AS is_new FROM r)
SELECT order_date,
       COUNT(*) FILTER (WHERE is_new) AS new_customers,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(SUM(rev) FILTER (WHERE is_new), 0) AS DOUBLE) AS new_revenue,
       CAST(COALESCE(SUM(rev) FILTER (WHERE NOT is_new), 0) AS DOUBLE) AS returning_revenue
FROM f GROUP BY order_date
"""

REPEAT_ORDER_INTERVALS_SQL = f"""
WITH r AS ({TIMED_CUSTOMERS} AND transaction_id IS NOT NULL),
g AS (SELECT customer, t, epoch_us(t) - epoch_us(LAG(t) OVER (PARTITION BY customer ORDER BY t)) AS gap FROM r)
SELECT customer, COUNT(*) AS orders,
       (epoch_us(MAX(t)) - epoch_us(MIN(t))) / 3600000000.0 / (COUNT(*) - 1) AS mean_gap_hours,
       COALESCE(MAX(gap), 0) / 3600000000.0 AS max_gap_hours
FROM g GROUP BY customer HAVING COUNT(*) >= 2
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH r AS ({TIMED_CUSTOMERS}),
f AS (
  SELECT *, CASE WHEN LAG(t) OVER w IS NULL OR epoch_us(t) - epoch_us(LAG(t) OVER w) >= 1800000000
                 THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY customer ORDER BY t)),
s AS (SELECT *, SUM(new) OVER (PARTITION BY customer ORDER BY t, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT customer, MIN(t) AS session_start, MAX(t) AS last_order_at, COUNT(transaction_id) AS orders,
       {REVENUE} AS revenue
FROM s GROUP BY customer, sid
"""
