"""Composed jobs: the daily medallion run and the file-by-file incremental bronze load.

Silver is read through a *reader*, a function returning its current rows, and
written through a table name. In the usual set-up both are the same table
(``lambda: spark.table(name)``); the jobs below also serve a silver made of
archived files plus a live table that takes the appends.

Both jobs are safe to rerun after a stop: rows are only ever added for keys
silver does not hold (a null-safe anti join), so work repeated after a crash
adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import clean as CL
from tidemark.operators import quality as Q
from tidemark.operators import reports as R
from tidemark.operators.staging import publish_view, stage_orders
from tidemark.plans.audits import SURVIVOR_ORDER_SQL, cleaned_sql
from tidemark.plans.quality import FRESH_AT, QUALITY_GATE_SQL
from tidemark.plans.refine import BRONZE_TO_SILVER_SQL, RUN_AT, SILVER_COLS_SQL
from tidemark.session import scratch_path, table
from tidemark.sources import bronze as B
from tidemark.sources import tables as TB

# Landing time before which the incremental load stops, before being restarted.
STOP_BEFORE = "2026-04-01 00:00:00"

Reader = Callable[[], DataFrame]


def _empty_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    if not TB.table_exists(spark, name):
        TB.create_table(spark.createDataFrame([], ddl), name, location)


def run_daily(
    spark: SparkSession,
    bronze: DataFrame,
    silver: Reader,
    silver_table: str,
    gold_names: dict[str, str],
    gold_root: str,
    at: dt.datetime | str,
) -> DataFrame:
    """Refine bronze into silver, rebuild and gate both reports, publish gold only on a pass.

    A stored silver table whose columns differ from the expected layout fails the load before
    anything is written. Each report is computed once, into a version folder of its own; the checks read
    that version, and the gold tables switch to it only when no rule has status ``error``
    and the reports' revenue equals silver's. Otherwise they keep their previous content,
    and the rejected version stays in its folder. Returns the gate report. One run time
    ``at`` stamps the load and judges freshness.
    """
    held = silver()
    for stored in (held, TB.read_source(spark, silver_table)):
        Q.require_schema(spark, stored.schema)
    TB.append_rows(CL.new_silver_rows(bronze, held, at), silver_table)
    updated = silver()
    stg = publish_view(stage_orders(updated), "stg_orders")
    folders = {
        "daily_revenue": TB.write_version(R.daily_revenue(stg), f"{gold_root}/daily_revenue"),
        "top_products": TB.write_version(R.top_products(stg, k=20, by="total_revenue"), f"{gold_root}/top_products"),
    }
    written = {key: spark.read.parquet(folder) for key, folder in folders.items()}
    report = Q.run_checks({**written, "silver_orders": updated}, Q.REPORT_RULES, at)
    rows = report.collect()
    daily = Q.exact_totals(written["daily_revenue"], R.revenue_by(stg, "order_date"), "order_date")
    totals = Q.reconcile_reports(stg, daily, R.revenue_by(stg, "product_id"))
    if not any(r["status"] == "error" for r in [*rows, *totals.collect()]):
        for key, folder in folders.items():
            TB.switch_table(spark, gold_names[key], folder)
    return spark.createDataFrame(rows, report.schema)


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` holds at least one row (reads at most one row)."""
    return not df.isEmpty()


def refine(
    spark: SparkSession,
    bronze_root: str,
    silver_table: str,
    silver_location: str,
    at: dt.datetime | str,
    properties: dict[str, str] | None = None,
) -> int:
    """The cleaning job: read every landed file under ``bronze_root`` and add its new orders to silver.

    Creates the silver table (with ``properties``) on the first run and appends
    afterwards, only keys silver does not hold yet, so a rerun appends nothing. An
    existing landing root without files is a no-op; a missing root raises. Returns
    the number of rows appended.
    """
    bronze = B.read_bronze(spark, bronze_root)
    if not has_rows(bronze):
        return 0
    exists = TB.table_exists(spark, silver_table)
    held = spark.table(silver_table) if exists else spark.createDataFrame([], CL.SILVER_DDL)
    before = spark.table(silver_table).count() if exists else 0
    rows = CL.new_silver_rows(bronze, held, at)
    if exists:
        TB.append_rows(rows, silver_table)
    else:
        TB.create_table(rows, silver_table, silver_location, properties or TB.SILVER_PROPERTIES)
    return TB.read_source(spark, silver_table).count() - before


LOG_DDL = "source_file string, landed_at timestamp"


def load_files(
    spark: SparkSession,
    bronze: DataFrame,
    silver: Reader,
    silver_table: str,
    log_table: str,
    landed_before: dt.datetime | str | None = None,
) -> None:
    """Load every landing file not yet in ``log_table`` into silver, as if file by file in landing order.

    Each key is appended from the earliest landed file holding it (ties on file
    name), as that file's survivor, unless silver already holds it (null equals
    null). Appending the files of one call together gives the same rows as one
    commit per file, since a later file never changes what an earlier one
    appended. The rows are appended first and the files logged after, so a stop
    in between only repeats work that the key check turns into no rows.
    """
    log = spark.table(log_table)
    pending = bronze.join(log.select("source_file"), "source_file", "left_anti")
    if landed_before is not None:
        pending = pending.where(F.col("landed_at") < CL.as_timestamp(landed_before))
    cleaned = CL.clean_records(pending, F.col("landed_at"), keep=("source_file",))
    first = CL.keep_first(
        cleaned,
        [CL.KEY],
        CL.survivor_order([F.col("ingested_at").asc_nulls_last(), F.col("source_file").asc_nulls_last()]),
    )
    rows = CL.not_in(first, silver()).select(*CL.SILVER_COLUMNS)
    files = pending.select("source_file", "landed_at").distinct()
    files_path = scratch_path(spark, "pending-files")
    files.write.mode("errorifexists").parquet(files_path)
    TB.append_rows(rows, silver_table)
    TB.append_rows(spark.read.parquet(files_path), log_table)


def _archived_plus_live(spark: SparkSession, data_dir: str, live: str) -> Reader:
    archived = table(spark, data_dir, "silver_orders").select(*CL.SILVER_COLUMNS)
    return lambda: archived.unionByName(TB.read_source(spark, live))


def daily_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    tag = uuid.uuid4().hex[:12]
    live = f"silver_live_{tag}"
    _empty_table(spark, live, CL.SILVER_DDL, scratch_path(spark, live))
    gold = {"daily_revenue": f"gold_daily_revenue_{tag}", "top_products": f"gold_top_products_{tag}"}
    return run_daily(
        spark,
        table(spark, data_dir, "order_events"),
        _archived_plus_live(spark, data_dir, live),
        live,
        gold,
        scratch_path(spark, "gold"),
        RUN_AT,
    )


def incremental_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tag = uuid.uuid4().hex[:12]
    live, log = f"silver_live_{tag}", f"loaded_files_{tag}"
    _empty_table(spark, live, CL.SILVER_DDL, scratch_path(spark, live))
    _empty_table(spark, log, LOG_DDL, scratch_path(spark, log))
    bronze = table(spark, data_dir, "order_events")
    silver = _archived_plus_live(spark, data_dir, live)
    load_files(spark, bronze, silver, live, log, landed_before=STOP_BEFORE)
    load_files(spark, bronze, silver, live, log)
    return TB.read_source(spark, live)


DAILY_MEDALLION_RUN_SQL = (
    f"""WITH silver_updated AS (
  SELECT {SILVER_COLS_SQL} FROM silver_orders
  UNION ALL ({BRONZE_TO_SILVER_SQL})),
"""
    + QUALITY_GATE_SQL.strip()[len("WITH"):]
    .replace("FROM silver_orders", "FROM silver_updated")
    .replace(FRESH_AT, f"TIMESTAMPTZ '{RUN_AT}+00'")
)

INCREMENTAL_BRONZE_LOAD_SQL = f"""
WITH c AS ({cleaned_sql("landed_at", ", source_file")}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id
        ORDER BY ingested_at NULLS LAST, source_file NULLS LAST, {SURVIVOR_ORDER_SQL}) AS rn FROM c)
SELECT {SILVER_COLS_SQL} FROM r
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM silver_orders s WHERE s.transaction_id IS NOT DISTINCT FROM r.transaction_id)
"""
