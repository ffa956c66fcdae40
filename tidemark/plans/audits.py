"""Bronze audit jobs over the landed order records, each with the DuckDB SQL that restates it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit as A
from tidemark.plans.sql_parts import CENTS, strict_time
from tidemark.session import table

EVENT = strict_time("transaction_date")
# Raw text of files that landed earlier is gone.
TEXT_KEPT_SINCE = "2026-03-09 00:00:00"


def unknown_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unknown_product_orders(table(spark, data_dir, "order_events"), table(spark, data_dir, "products"))


def amount_price_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.amount_price_mismatch(table(spark, data_dir, "silver_orders"), table(spark, data_dir, "products"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_arrival_report(table(spark, data_dir, "order_events"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_conflicts(table(spark, data_dir, "order_events"))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.data_quality_profile(table(spark, data_dir, "order_events"), table(spark, data_dir, "products"))


def silver_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.silver_bronze_reconciliation(
        table(spark, data_dir, "order_events"), table(spark, data_dir, "silver_orders")
    )


def bronze_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed before the kept text begins are left out."""
    kept = F.col("landed_at") >= F.lit(TEXT_KEPT_SINCE).cast("timestamp")
    return A.line_reconciliation(table(spark, data_dir, "event_lines").where(kept), table(spark, data_dir, "order_events").where(kept))


def landing_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.landing_gaps(table(spark, data_dir, "order_events"))


def late_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_revenue_restatement(table(spark, data_dir, "order_events"))


UNKNOWN_PRODUCT_ORDERS_SQL = """
SELECT e.transaction_id, e.product_id, e.source_file, e.landed_at
FROM order_events e
WHERE e.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
"""

AMOUNT_PRICE_MISMATCH_SQL = """
WITH j AS (
  SELECT s.transaction_id, s.product_id, s.quantity, s.amount,
         ROUND(CAST(p.base_price AS DECIMAL(30,10)) * CAST(s.quantity AS DECIMAL(10,0)), 2) AS exp,
         ROUND(TRY_CAST(s.amount AS DECIMAL(38,10)), 2) AS got
  FROM silver_orders s JOIN products p ON s.product_id = p.product_id
  WHERE s.quantity IS NOT NULL)
SELECT transaction_id, product_id, quantity, amount, CAST(exp AS DOUBLE) AS expected,
       CASE WHEN is_nan THEN CAST('NaN' AS DOUBLE) ELSE CAST(got - exp AS DOUBLE) END AS diff
FROM (SELECT *, lower(CAST(amount AS VARCHAR)) = 'nan' AS is_nan FROM j) WHERE is_nan OR got <> exp
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(landed_at AS DATE) AS landing_day,
         CAST(trunc((epoch_us(landed_at) - epoch_us({EVENT})) / 1000000.0) AS BIGINT) AS lag
  FROM order_events)
SELECT landing_day, COUNT(*) AS rows_total, COUNT(lag) AS rows_timed,
       COUNT(*) FILTER (WHERE lag > 10800) AS late_3h,
       COUNT(*) FILTER (WHERE lag > 259200) AS late_3d,
       COUNT(*) FILTER (WHERE lag < 0) AS early,
       MAX(lag) AS max_lag_seconds
FROM t GROUP BY landing_day
"""

DUPLICATE_CONFLICTS_SQL = """
WITH v AS (
  SELECT DISTINCT transaction_id, customer_id, product_id, amount, quantity, transaction_date,
         discount_code, payment_method
  FROM order_events WHERE transaction_id IS NOT NULL),
vc AS (SELECT transaction_id, COUNT(*) AS versions FROM v GROUP BY 1),
a AS (
  SELECT transaction_id, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files,
         MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
  FROM order_events WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT a.transaction_id, a.rows, vc.versions, a.files, a.first_landed_at, a.last_landed_at
FROM a JOIN vc ON a.transaction_id = vc.transaction_id
WHERE vc.versions >= 2
"""

DATA_QUALITY_PROFILE_SQL = f"""
WITH f AS (
  SELECT CAST(e.landed_at AS DATE) AS landing_day,
         e.transaction_id IS NULL AS null_key,
         e.customer_id IS NULL AS null_customer,
         p.product_id IS NULL AS unknown_product,
         (e.amount IS NULL OR isnan(e.amount) OR e.amount < 0) AS bad_amount,
         (e.quantity IS NULL OR e.quantity NOT BETWEEN 1 AND 100) AS bad_quantity,
         ({strict_time("e.transaction_date")}) IS NULL AS bad_time
  FROM order_events e LEFT JOIN products p ON e.product_id = p.product_id),
d AS (
  SELECT landing_day, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE null_key) AS null_key,
         COUNT(*) FILTER (WHERE null_customer) AS null_customer,
         COUNT(*) FILTER (WHERE unknown_product) AS unknown_product,
         COUNT(*) FILTER (WHERE bad_amount) AS bad_amount,
         COUNT(*) FILTER (WHERE bad_quantity) AS bad_quantity,
         COUNT(*) FILTER (WHERE bad_time) AS bad_time
  FROM f GROUP BY 1),
g AS (
  SELECT CAST(landed_at AS DATE) AS landing_day, COUNT(*) AS n
  FROM order_events
  GROUP BY transaction_id, customer_id, product_id, amount, quantity, transaction_date,
           discount_code, payment_method, landed_at, source_file),
r AS (SELECT landing_day, CAST(SUM(n - 1) AS BIGINT) AS repeat_row FROM g GROUP BY 1),
w AS (SELECT d.*, COALESCE(r.repeat_row, 0) AS repeat_row FROM d LEFT JOIN r USING (landing_day)),
u AS (
  SELECT landing_day, 'null_key' AS rule, null_key AS failures, rows FROM w
  UNION ALL SELECT landing_day, 'null_customer', null_customer, rows FROM w
  UNION ALL SELECT landing_day, 'unknown_product', unknown_product, rows FROM w
  UNION ALL SELECT landing_day, 'bad_amount', bad_amount, rows FROM w
  UNION ALL SELECT landing_day, 'bad_quantity', bad_quantity, rows FROM w
  UNION ALL SELECT landing_day, 'bad_time', bad_time, rows FROM w
  UNION ALL SELECT landing_day, 'repeat_row', repeat_row, rows FROM w)
SELECT landing_day, rule, CAST(failures AS BIGINT) AS failures, rows, failures / rows AS rate FROM u
"""

SILVER_BRONZE_RECONCILIATION_SQL = f"""
WITH b AS (
  SELECT transaction_id, MIN(CAST({EVENT} AS DATE)) AS bday
  FROM order_events WHERE transaction_id IS NOT NULL GROUP BY 1),
s AS (
  SELECT transaction_id, CAST(MIN(event_timestamp) AS DATE) AS sday
  FROM silver_orders WHERE transaction_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT b.transaction_id AS bt, s.transaction_id AS st, b.bday, s.sday
  FROM b FULL OUTER JOIN s ON b.transaction_id = s.transaction_id),
x AS (
  SELECT bday AS order_date, 1 AS in_b, 0 AS in_s, CASE WHEN st IS NULL THEN 1 ELSE 0 END AS missing,
         0 AS only_s FROM j WHERE bt IS NOT NULL
  UNION ALL
  SELECT sday, 0, 1, 0, CASE WHEN bt IS NULL THEN 1 ELSE 0 END FROM j WHERE st IS NOT NULL)
SELECT order_date, CAST(SUM(in_b) AS BIGINT) AS bronze_orders, CAST(SUM(in_s) AS BIGINT) AS silver_orders,
       CAST(SUM(missing) AS BIGINT) AS missing_in_silver, CAST(SUM(only_s) AS BIGINT) AS only_in_silver
FROM x GROUP BY order_date
"""

_FOLDER = r"'year=(\d+)/month=(\d+)/day=(\d+)/'"
LANDING_DATE = (
    f"make_date(CAST(regexp_extract(source_file, {_FOLDER}, 1) AS INT), "
    f"CAST(regexp_extract(source_file, {_FOLDER}, 2) AS INT), "
    f"CAST(regexp_extract(source_file, {_FOLDER}, 3) AS INT))"
)

LANDING_GAP_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT landed_at AS t FROM order_events),
p AS (SELECT LAG(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM t)
SELECT gap_start, gap_end,
       CAST(trunc((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0) AS BIGINT) AS gap_seconds,
       CASE WHEN epoch_us(gap_end) - epoch_us(gap_start) <= 86400000000 THEN 'warn' ELSE 'error' END AS status
FROM p
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 43200000000
"""

SURVIVOR_ORDER_SQL = (
    "event_timestamp NULLS LAST, amount NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, "
    "quantity NULLS LAST, discount_code NULLS LAST, payment_method NULLS LAST"
)


def cleaned_sql(ingested_at: str, extra: str = "") -> str:
    """Bronze rows cleaned into the silver layout, stamped with the SQL expression ``ingested_at``."""
    return f"""
  SELECT transaction_id, customer_id, product_id,
         CASE WHEN amount >= 0 THEN amount ELSE 0.0 END AS amount,
         quantity, discount_code, payment_method,
         {EVENT} AS event_timestamp, {ingested_at} AS ingested_at, landed_at{extra}
  FROM order_events"""


LATE_REVENUE_RESTATEMENT_SQL = f"""
WITH c AS ({cleaned_sql("landed_at")}),
r AS (
  SELECT *, MIN(landed_at) OVER (PARTITION BY transaction_id) AS first_landed,
         ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
  FROM c),
s AS (
  SELECT *, CAST(event_timestamp AS DATE) AS order_date,
         first_landed > CAST(CAST(event_timestamp AS DATE) + 1 AS TIMESTAMP) + INTERVAL 30 MINUTE AS late,
         {CENTS} AS c
  FROM r WHERE rn = 1 AND event_timestamp IS NOT NULL)
SELECT order_date,
       CAST(COALESCE(SUM(c), 0) AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(c) FILTER (WHERE late), 0) AS DOUBLE) AS late_revenue,
       COUNT(transaction_id) FILTER (WHERE late) AS late_orders,
       CASE WHEN COALESCE(SUM(c), 0) = 0 THEN NULL
            ELSE CAST(COALESCE(SUM(c) FILTER (WHERE late), 0) AS DOUBLE) / CAST(SUM(c) AS DOUBLE) END AS late_share
FROM s GROUP BY order_date
"""
