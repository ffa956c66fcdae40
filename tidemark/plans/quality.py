"""Quality-check jobs over silver and its reports, each with the DuckDB SQL that restates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as Q
from tidemark.operators import reports as R
from tidemark.plans.reports import DAILY_REVENUE_SQL, PRODUCT_SALES_SQL, TOP_PRODUCTS_SQL, staged
from tidemark.plans.sql_parts import REVENUE
from tidemark.session import checkpoint_dir, table

# Time the freshness rule is judged at.
FRESHNESS_AS_OF = "2026-03-10 12:00:00"


def report_tables(stg: DataFrame, silver: DataFrame) -> dict[str, DataFrame]:
    """The tables the declared report rules read: both gold reports, each computed once, and silver."""
    checkpoint_dir(silver.sparkSession)
    return {
        "daily_revenue": R.daily_revenue(stg).checkpoint(),
        "top_products": R.top_products(stg, k=20, by="total_revenue").checkpoint(),
        "silver_orders": silver,
    }


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.freshness(table(spark, data_dir, "silver_orders"), "ingested_at", FRESHNESS_AS_OF)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders")
    return Q.run_checks(report_tables(staged(spark, data_dir), silver), Q.REPORT_RULES, FRESHNESS_AS_OF)


def silver_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders")
    return Q.run_checks({"silver_orders": silver}, Q.SILVER_KEY_RULES).select(
        "column_name", "rule", "failures", "status"
    )


def silver_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders")
    return (
        silver.where(F.col("transaction_id").isNotNull())
        .groupBy(F.col("transaction_id").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ingested_at").alias("loads"))
        .where(F.col("n_rows") > 1)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return Q.reconcile_reports(stg, R.revenue_by(stg, "order_date"), R.revenue_by(stg, "product_id"))


def silver_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_audit(table(spark, data_dir, "silver_orders"))


def silver_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_schema(spark, table(spark, data_dir, "silver_orders").schema)


FRESH_AT = f"TIMESTAMPTZ '{FRESHNESS_AS_OF}+00'"

SOURCE_FRESHNESS_SQL = f"""
WITH m AS (SELECT MAX(ingested_at) AS max_loaded_at FROM silver_orders),
a AS (SELECT max_loaded_at, (epoch_us({FRESH_AT}) - epoch_us(max_loaded_at)) / 1000000.0 AS age_seconds FROM m)
SELECT max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 43200 THEN 'pass'
            WHEN age_seconds <= 86400 THEN 'warn' ELSE 'error' END AS status
FROM a
"""


def _not_null(t: str, c: str) -> str:
    return f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {t}"


def _unique(t: str, c: str) -> str:
    return (
        f"SELECT '{t}', '{c}', 'unique', (SELECT COUNT(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING COUNT(*) > 1))"
    )


QUALITY_GATE_SQL = f"""
WITH daily_revenue AS ({DAILY_REVENUE_SQL}),
top_products AS ({TOP_PRODUCTS_SQL}),
fresh AS ({SOURCE_FRESHNESS_SQL}),
u AS (
  {_not_null("daily_revenue", "order_date")}
  UNION ALL {_unique("daily_revenue", "order_date")}
  UNION ALL {_not_null("daily_revenue", "total_revenue")}
  UNION ALL {_not_null("top_products", "product_id")}
  UNION ALL {_unique("top_products", "product_id")}
  UNION ALL {_not_null("top_products", "total_revenue")})
SELECT table_name, column_name, rule, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM u
UNION ALL
SELECT 'silver_orders', 'ingested_at', 'freshness', CAST(CASE WHEN status = 'pass' THEN 0 ELSE 1 END AS BIGINT), status
FROM fresh
"""

SILVER_KEY_CHECKS_SQL = f"""
WITH u AS (
  SELECT 'transaction_id' AS column_name, 'not_null' AS rule,
         (SELECT COUNT(*) FROM silver_orders WHERE transaction_id IS NULL) AS failures
  UNION ALL
  SELECT 'transaction_id', 'unique', (SELECT COUNT(*) FROM (SELECT transaction_id FROM silver_orders
         WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'amount', 'not_null', (SELECT COUNT(*) FROM silver_orders WHERE amount IS NULL))
SELECT column_name, rule, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM u
"""

SILVER_REPEATED_KEYS_SQL = """
SELECT transaction_id AS value, COUNT(*) AS n_rows, COUNT(DISTINCT ingested_at) AS loads
FROM silver_orders WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

REPORT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {REVENUE} AS silver_revenue FROM silver_orders),
d AS (SELECT CAST(COALESCE(SUM(CAST(total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS daily_revenue_sum
      FROM ({DAILY_REVENUE_SQL})),
p AS (SELECT CAST(COALESCE(SUM(CAST(total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS product_revenue_sum
      FROM ({PRODUCT_SALES_SQL}))
SELECT silver_revenue, daily_revenue_sum, product_revenue_sum,
       CASE WHEN silver_revenue = daily_revenue_sum AND silver_revenue = product_revenue_sum
            THEN 'pass' ELSE 'error' END AS status
FROM s, d, p
"""

SILVER_SCHEMA_VALIDATION_SQL = """
WITH a AS (
  SELECT column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
              WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
              WHEN 'DATE' THEN 'date' ELSE lower(column_type) END AS actual_type
  FROM (DESCRIBE silver_orders)),
e AS (
  SELECT * FROM (VALUES ('transaction_id', 'string'), ('customer_id', 'string'), ('product_id', 'string'),
    ('amount', 'double'), ('quantity', 'int'), ('discount_code', 'string'), ('payment_method', 'string'),
    ('event_timestamp', 'timestamp'), ('ingested_at', 'timestamp')) t(column_name, expected_type))
SELECT COALESCE(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'unexpected'
            WHEN a.actual_type = e.expected_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM e FULL OUTER JOIN a ON lower(e.column_name) = lower(a.column_name)
"""

SILVER_LOAD_AUDIT_SQL = f"""
SELECT ingested_at, COUNT(*) AS rows, COUNT(DISTINCT transaction_id) AS orders,
       COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS unparsed_times,
       COUNT(*) FILTER (WHERE amount = 0) AS zero_amounts,
       {REVENUE} AS revenue,
       MIN(CAST(event_timestamp AS DATE)) AS first_event_day,
       MAX(CAST(event_timestamp AS DATE)) AS last_event_day
FROM silver_orders GROUP BY ingested_at
"""
