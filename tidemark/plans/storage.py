"""Landing and table jobs: land bronze, create and append silver, merge schemas, expose files, publish gold.

Each job writes real files below the session's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh folder per run, and returns the stored
table read back by name, so what is checked is what was written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reports as R
from tidemark.operators.clean import SILVER_COLUMNS, as_timestamp
from tidemark.plans.audits import SURVIVOR_ORDER_SQL
from tidemark.plans.reports import DAILY_REVENUE_SQL, staged
from tidemark.session import scratch_path, table
from tidemark.sources import bronze as B
from tidemark.sources import tables as TB

# Load time of the landed batch.
LANDING_AT = dt.datetime(2026, 5, 10, 9, 15, 0)
# The stored table holds loads before this time; the batch holds loads from BATCH_FROM on.
TABLE_BEFORE = "2026-02-15 00:00:00"
BATCH_FROM = "2026-02-01 00:00:00"


def _name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table behind the dashboards, stored as a gold table and rebuilt in full."""
    facts = R.order_facts(table(spark, data_dir, "silver_orders"), table(spark, data_dir, "products"))
    return TB.publish_table(facts, _name("gold_order_fact"), scratch_path(spark, "gold"))


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "bronze")
    B.land_bronze(table(spark, data_dir, "order_events"), root, LANDING_AT)
    return B.read_bronze(spark, root)


def silver_create(spark: SparkSession, data_dir: str) -> DataFrame:
    name = _name("silver")
    rows = table(spark, data_dir, "silver_orders").select(*SILVER_COLUMNS)
    return TB.create_or_append(rows, name, scratch_path(spark, name), TB.SILVER_PROPERTIES)


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders").select(*SILVER_COLUMNS)
    name = _name("silver")
    TB.create_or_append(
        silver.where(F.col("ingested_at") < as_timestamp(TABLE_BEFORE)),
        name,
        scratch_path(spark, name),
        TB.SILVER_PROPERTIES,
    )
    batch = silver.where(F.col("ingested_at") >= as_timestamp(BATCH_FROM))
    TB.append_new_keys(batch, name)
    return TB.append_new_keys(batch, name)


def silver_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders").select(*SILVER_COLUMNS)
    early = F.col("ingested_at") < as_timestamp(TABLE_BEFORE)
    name = _name("silver")
    TB.create_or_append(silver.where(early).drop("discount_code"), name, scratch_path(spark, name))
    return TB.append_merging(silver.where(~early), name)


def silver_external_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/silver_orders.parquet"
    TB.register_source(spark, "silver_source", path)
    return TB.register_source(spark, "silver_source", path).select(*SILVER_COLUMNS)


def gold_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "gold_daily_revenue")
    name = _name("gold_daily_revenue")
    report = R.daily_revenue(staged(spark, data_dir))
    TB.publish_table(report, name, root)
    return TB.publish_table(report, name, root)


def _silver_cols(prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c}" for c in SILVER_COLUMNS)


BRONZE_LANDING_SQL = """
SELECT transaction_id, customer_id, product_id, amount, quantity, transaction_date,
       discount_code, payment_method, 2026 AS year, 5 AS month, 10 AS day
FROM order_events
"""

SILVER_CREATE_SQL = f"SELECT {_silver_cols()} FROM silver_orders"

SILVER_EXTERNAL_SCAN_SQL = SILVER_CREATE_SQL

SILVER_APPEND_SQL = f"""
WITH t AS (SELECT {_silver_cols()} FROM silver_orders WHERE ingested_at < TIMESTAMPTZ '{TABLE_BEFORE}+00'),
b AS (SELECT {_silver_cols()}, ROW_NUMBER() OVER (
        PARTITION BY transaction_id ORDER BY ingested_at NULLS LAST, {SURVIVOR_ORDER_SQL}) AS rn
      FROM silver_orders
      WHERE ingested_at >= TIMESTAMPTZ '{BATCH_FROM}+00' AND transaction_id IS NOT NULL)
SELECT * FROM t
UNION ALL
SELECT {_silver_cols()} FROM b
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM t WHERE t.transaction_id = b.transaction_id)
"""

SILVER_SCHEMA_MERGE_SQL = f"""
SELECT transaction_id, customer_id, product_id, amount, quantity, payment_method,
       event_timestamp, ingested_at,
       CASE WHEN ingested_at < TIMESTAMPTZ '{TABLE_BEFORE}+00' THEN NULL ELSE discount_code END AS discount_code
FROM silver_orders
"""

GOLD_TABLE_REFRESH_SQL = DAILY_REVENUE_SQL
