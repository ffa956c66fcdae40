"""Streaming jobs over the order tables: ingest, event-day revenue with lateness, sliding windows, dedup.

The streams read the Parquet tables as file streams and run to completion with an
``availableNow`` trigger, each with its own checkpoint under the session's shared
checkpoint folder. The same functions run continuously with a processing-time
trigger in production.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import clean as CL
from tidemark.plans.audits import SURVIVOR_ORDER_SQL, cleaned_sql
from tidemark.plans.refine import SILVER_COLS_SQL
from tidemark.plans.sql_parts import REVENUE, strict_time
from tidemark.session import scratch_path, table
from tidemark.sources import tables as TB
from tidemark.streaming import jobs as S


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """One Parquet table of ``data_dir``, of one file or many, read as a file stream with the table's own schema.

    A micro-batch takes all files that are there unless ``files_per_trigger`` bounds it. The path is
    written as a pattern, because a file stream takes a plain path for a folder.
    """
    reader = spark.readStream.schema(table(spark, data_dir, name).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(data_dir, f"{name}.parque[t]"))


def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-ingest")
    target = f"silver_stream_{uuid.uuid4().hex[:12]}"
    TB.create_table(spark.createDataFrame([], CL.SILVER_DDL), target, os.path.join(root, "silver"))
    q = S.start_ingest(
        table_stream(spark, data_dir, "order_events"),
        target,
        os.path.join(root, "quarantine"),
        os.path.join(root, "checkpoint"),
    )
    q.awaitTermination()
    TB.register_partitioned(spark, f"{target}_rejected", os.path.join(root, "quarantine"))
    return TB.read_source(spark, target)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.event_day_revenue(table(spark, data_dir, "order_events"), 3)


def streaming_hourly_revenue_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-sliding")
    q = S.start_complete_snapshot(
        S.sliding_revenue(table_stream(spark, data_dir, "silver_orders")),
        os.path.join(root, "result"),
        os.path.join(root, "checkpoint"),
        f"sliding_{uuid.uuid4().hex[:12]}",
    )
    q.awaitTermination()
    return S.latest_snapshot(spark, os.path.join(root, "result"))


def streaming_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream-dedup")
    q = S.start_append(
        S.dedup_within_watermark(table_stream(spark, data_dir, "order_events")),
        os.path.join(root, "result"),
        os.path.join(root, "checkpoint"),
        f"dedup_{uuid.uuid4().hex[:12]}",
    )
    q.awaitTermination()
    return spark.read.parquet(os.path.join(root, "result"))


STREAMING_BRONZE_INGEST_SQL = f"""
WITH c AS ({cleaned_sql("landed_at", ", source_file")} WHERE transaction_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
        ORDER BY ingested_at, source_file, {SURVIVOR_ORDER_SQL}) AS rn FROM c)
SELECT {SILVER_COLS_SQL} FROM r WHERE rn = 1
"""

STREAMING_HOURLY_REVENUE_SLIDING_SQL = f"""
WITH r AS (SELECT transaction_id, amount, event_timestamp FROM silver_orders WHERE event_timestamp IS NOT NULL),
w AS (
  SELECT r.*, time_bucket(INTERVAL 15 MINUTE, CAST(event_timestamp AS TIMESTAMP)) - k * INTERVAL 15 MINUTE AS window_start
  FROM r, range(4) t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       COUNT(transaction_id) AS orders, {REVENUE} AS revenue
FROM w GROUP BY window_start
"""

STREAMING_DAILY_REVENUE_SQL = f"""
WITH r AS (
  SELECT transaction_id, landed_at, {strict_time()} AS event_time,
         CASE WHEN amount >= 0 THEN amount ELSE 0.0 END AS amount
  FROM order_events),
k AS (SELECT * FROM r WHERE event_time IS NOT NULL),
b AS (SELECT landed_at, MAX(event_time) AS bmax FROM k GROUP BY landed_at),
m AS (SELECT landed_at, MAX(bmax) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 3 DAY AS watermark FROM b),
f AS (SELECT k.*, COALESCE(k.event_time < m.watermark, false) AS late FROM k JOIN m USING (landed_at)),
firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                 ORDER BY landed_at, event_time, amount NULLS LAST) AS rn
                 FROM f WHERE NOT late AND transaction_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS orders, {REVENUE} AS revenue
      FROM firsts GROUP BY 1),
l AS (SELECT CAST(event_time AS DATE) AS event_date, COUNT(*) AS late_rows FROM f WHERE late GROUP BY 1),
d AS (SELECT DISTINCT CAST(event_time AS DATE) AS event_date FROM f)
SELECT d.event_date, CAST(COALESCE(c.orders, 0) AS BIGINT) AS orders, COALESCE(c.revenue, 0.0) AS revenue,
       CAST(COALESCE(l.late_rows, 0) AS BIGINT) AS late_rows
FROM d LEFT JOIN c USING (event_date) LEFT JOIN l USING (event_date)
"""
