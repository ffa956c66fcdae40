"""Refinement jobs: bronze to silver, repairs, merges, snapshots and retention over the order tables.

Repairs, merges and loads change a stored table and return what it holds; the other jobs
return the rows they would write. DuckDB SQL that restates each job follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog as CAT
from tidemark.operators import clean as CL
from tidemark.operators import reports as R
from tidemark.operators.staging import stage_orders
from tidemark.plans.audits import SURVIVOR_ORDER_SQL, cleaned_sql
from tidemark.plans.reports import DAILY_REVENUE_SQL
from tidemark.plans.upkeep import add_order_versions, deliver_changes, load_raw_lines
from tidemark.session import scratch_path, table
from tidemark.sources.versions import VersionedTable

# Load time of the daily run that refines bronze into silver.
RUN_AT = "2026-05-15 00:30:00"
# Snapshot time of the as-of report.
SNAPSHOT_AT = "2026-02-15 00:00:00"
# Retention: silver rows expire 30 days after their load, judged at this time.
RETENTION_AS_OF = "2026-03-10 00:00:00"
# The order history is built from what landed before this time, then extended by the rest.
HISTORY_EXTENDED_AT = "2026-03-01 00:00:00"


def stored_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Silver as a stored table whose first version is the given files, where they are."""
    stored = VersionedTable(spark, scratch_path(spark, "silver"))
    stored.adopt(table(spark, data_dir, "silver_orders"))
    return stored


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.new_silver_rows(table(spark, data_dir, "order_events"), table(spark, data_dir, "silver_orders"), RUN_AT)


def silver_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired rows replace the stored table's in one commit."""
    stored = stored_silver(spark, data_dir)
    stored.replace(CL.repair_duplicates(stored.read()))
    return stored.read()


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updated and new orders get into the stored table in one commit."""
    stored = stored_silver(spark, data_dir)
    stored.replace(CL.upsert_latest(stored.read(), table(spark, data_dir, "order_events")))
    return stored.read()


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the merge of the latest versions changed in the stored table, apart from load times."""
    stored, feed = stored_silver(spark, data_dir), VersionedTable(spark, scratch_path(spark, "silver-changes"))
    stored.replace(CL.upsert_latest(stored.read(), table(spark, data_dir, "order_events")))
    return deliver_changes(stored, feed, [c for c in CL.SILVER_COLUMNS if c != "ingested_at"]).drop("version")


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order that landed, from a stored history that a second load extends."""
    history, records = VersionedTable(spark, scratch_path(spark, "order-history")), table(spark, data_dir, "order_events")
    add_order_versions(history, records.where(F.col("landed_at") < CL.as_timestamp(HISTORY_EXTENDED_AT)))
    return add_order_versions(history, records.where(F.col("landed_at") >= CL.as_timestamp(HISTORY_EXTENDED_AT)))


RECORD_COLS_SQL = "transaction_id, customer_id, product_id, amount, quantity, transaction_date, discount_code, payment_method"
ORDER_VERSION_HISTORY_SQL = f"""
WITH states AS (
  SELECT {RECORD_COLS_SQL}, landed_at, struct_pack({", ".join(f"{c} := {c}" for c in RECORD_COLS_SQL.split(", "))}) AS r
  FROM order_events WHERE transaction_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id, landed_at ORDER BY transaction_date NULLS LAST, {SURVIVOR_ORDER_SQL.split(", ", 1)[1]}) = 1),
changed AS (
  SELECT * FROM states
  QUALIFY r IS DISTINCT FROM LAG(r) OVER (PARTITION BY transaction_id ORDER BY landed_at))
SELECT {RECORD_COLS_SQL}, landed_at AS valid_from, LEAD(landed_at) OVER (PARTITION BY transaction_id ORDER BY landed_at) AS valid_to
FROM changed
"""


def raw_text_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that raw landing text adds to the stored table, which gains the column ``channel``."""
    rejects = VersionedTable(spark, scratch_path(spark, "rejected-lines"))
    return load_raw_lines(table(spark, data_dir, "event_lines"), stored_silver(spark, data_dir), rejects, RUN_AT)


def daily_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = table(spark, data_dir, "silver_orders")
    snapshot = silver.where(F.col("ingested_at") <= CL.as_timestamp(SNAPSHOT_AT))
    return R.daily_revenue(stage_orders(snapshot))


def retention_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.retain(table(spark, data_dir, "silver_orders"), "ingested_at", RETENTION_AS_OF, 30)


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.price_orders(table(spark, data_dir, "order_events"), table(spark, data_dir, "products"))


def assign_time_ordered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.assign_line_keys(table(spark, data_dir, "landed_lines"), seed=42)


SILVER_COLS_SQL = (
    "transaction_id, customer_id, product_id, amount, quantity, discount_code, payment_method, "
    "event_timestamp, ingested_at"
)

BRONZE_TO_SILVER_SQL = f"""
WITH c AS ({cleaned_sql(f"TIMESTAMPTZ '{RUN_AT}+00'")}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn FROM c)
SELECT {SILVER_COLS_SQL} FROM r
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM silver_orders s WHERE s.transaction_id IS NOT DISTINCT FROM r.transaction_id)
"""

SILVER_DEDUP_REPAIR_SQL = f"""
SELECT {SILVER_COLS_SQL} FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY transaction_id, CASE WHEN transaction_id IS NULL THEN ingested_at END
    ORDER BY ingested_at NULLS LAST, {SURVIVOR_ORDER_SQL}) AS rn
  FROM silver_orders)
WHERE rn = 1
"""

SILVER_UPSERT_LATEST_SQL = f"""
WITH c AS ({cleaned_sql("landed_at")} WHERE transaction_id IS NOT NULL),
cand AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
                 ORDER BY ingested_at DESC NULLS LAST, {SURVIVOR_ORDER_SQL}) AS rn FROM c)
  WHERE rn = 1)
SELECT {SILVER_COLS_SQL} FROM silver_orders s
WHERE s.transaction_id IS NULL OR NOT EXISTS (SELECT 1 FROM cand WHERE cand.transaction_id = s.transaction_id)
UNION ALL
SELECT {SILVER_COLS_SQL} FROM cand
"""

CHANGE_COLS_SQL = SILVER_COLS_SQL.replace(", ingested_at", "")
SILVER_CHANGE_FEED_SQL = f"""
WITH merged AS ({SILVER_UPSERT_LATEST_SQL}),
sides AS (SELECT {CHANGE_COLS_SQL}, -1 AS n FROM silver_orders UNION ALL SELECT {CHANGE_COLS_SQL}, 1 FROM merged)
SELECT CASE WHEN SUM(n) > 0 THEN 'added' ELSE 'removed' END AS change, CAST(ABS(SUM(n)) AS BIGINT) AS copies, {CHANGE_COLS_SQL}
FROM sides GROUP BY {CHANGE_COLS_SQL} HAVING SUM(n) <> 0
"""

DAILY_REVENUE_AS_OF_SQL = DAILY_REVENUE_SQL.replace(
    "FROM silver_orders", f"FROM silver_orders WHERE ingested_at <= TIMESTAMPTZ '{SNAPSHOT_AT}+00'"
)

RETENTION_EXPIRY_SQL = f"""
SELECT {SILVER_COLS_SQL} FROM silver_orders
WHERE ingested_at > TIMESTAMPTZ '{RETENTION_AS_OF}+00' - INTERVAL 30 DAY
"""

PRICE_ORDERS_SQL = """
SELECT e.transaction_id, e.customer_id, e.product_id, e.quantity, p.base_price,
       CAST(ROUND(CAST(p.base_price AS DECIMAL(30,10)) * CAST(e.quantity AS DECIMAL(10,0)), 2) AS DOUBLE) AS amount,
       e.transaction_date, e.source_file
FROM order_events e JOIN products p ON e.product_id = p.product_id
"""

ASSIGN_TIME_ORDERED_KEYS_SQL = """
WITH h AS (
  SELECT source_file, line_no, md5('42:' || source_file || '#' || CAST(line_no AS VARCHAR)) AS h,
         lpad(lower(to_hex(epoch_ms(landed_at))), 12, '0') AS ms
  FROM landed_lines)
SELECT source_file, line_no,
       substr(ms, 1, 8) || '-' || substr(ms, 9, 4) || '-7' || substr(h, 1, 3) || '-' ||
       lower(to_hex(8 + (CAST(('0x' || substr(h, 4, 1)) AS INT) % 4))) || substr(h, 5, 3) || '-' ||
       substr(h, 8, 12) AS row_key
FROM h
"""
