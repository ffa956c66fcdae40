"""Structured Streaming over landing files and silver: exactly-once ingest, sliding windows, deduplication.

Every stream keeps its progress in a checkpoint folder (under the session's shared
``spark.checkpoint.dir``), so a restarted query resumes after the last committed
micro-batch. Sinks are idempotent per batch id: a batch replayed after a crash
writes the same rows again, never extra ones.

Event-day revenue with a lateness limit comes in two forms with one result.
:func:`start_event_day_revenue` runs incrementally, one landing time per
micro-batch, and keeps its watermark, counted keys and per-day partials as small
per-batch state folders. Spark's built-in watermark drops late rows without
counting them, hence ``foreachBatch``. :func:`event_day_revenue` computes the same
result over recorded landing batches at once: each batch's watermark is a
running maximum over earlier batches, a few window and join steps instead of one
micro-batch per landing file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.money import cents, revenue_sum
from tidemark.functions.times import parse_event_time
from tidemark.operators import clean as CL
from tidemark.session import path_exists
from tidemark.sources import tables as TB


def ingest_batch(batch: DataFrame, target_table: str, quarantine_root: str, batch_id: int) -> None:
    """Load one micro-batch of landed records into ``target_table`` with exactly-once keys.

    Rows are cleaned with ``ingested_at`` = their file's ``landed_at``. Null-key rows
    go to ``quarantine_root/batch=<id>`` (overwritten on replay). Each other key is
    loaded once: from the earliest landed file of the batch holding it, as that
    file's survivor, and only if the target does not hold it yet.
    """
    cleaned = CL.clean_records(batch, F.col("landed_at"), keep=("source_file",))
    (
        cleaned.where(F.col(CL.KEY).isNull())
        .write.mode("overwrite")
        .parquet(os.path.join(quarantine_root, f"batch={batch_id}"))
    )
    first = CL.keep_first(
        cleaned.where(F.col(CL.KEY).isNotNull()),
        [CL.KEY],
        CL.survivor_order([F.col("ingested_at").asc_nulls_last(), F.col("source_file").asc_nulls_last()]),
    )
    spark = batch.sparkSession
    held = TB.read_source(spark, target_table)
    rows = first.join(held.select(F.col(CL.KEY).alias("_held")), F.col(CL.KEY) == F.col("_held"), "left_anti")
    TB.append_rows(rows.select(*CL.SILVER_COLUMNS), target_table)


def start_ingest(
    source: DataFrame, target_table: str, quarantine_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest stream from a streaming DataFrame of landed records (files in landing order)."""
    writer = (
        source.writeStream.foreachBatch(
            lambda df, batch_id: ingest_batch(df, target_table, quarantine_root, batch_id)
        )
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{target_table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sliding_revenue(silver_stream: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Orders and revenue per sliding event-time window; no row is dropped for lateness."""
    rows = silver_stream.where(F.col("event_timestamp").isNotNull())
    w = F.window("event_timestamp", size, slide)
    return rows.groupBy(w.alias("w")).agg(
        F.count("transaction_id").alias("orders"), revenue_sum("amount").alias("revenue")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "revenue"
    )


def start_complete_snapshot(result: DataFrame, root: str, checkpoint: str, name: str) -> StreamingQuery:
    """Run an aggregating stream in complete mode, storing each batch's full result under ``root/batch=<id>``."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The result stored by the newest batch of :func:`start_complete_snapshot`."""
    stored = spark.read.parquet(root)
    return stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar()).drop("batch")


def dedup_within_watermark(events_stream: DataFrame, delay: str = "3 days") -> DataFrame:
    """Drop repeated transaction ids, keeping state per id only while it is within ``delay`` of the watermark.

    Rows without an id or a readable event time cannot be told apart or aged, so all of them are kept.
    """
    rows = events_stream.withColumn("event_time", parse_event_time("transaction_date"))
    known = F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull()
    first = rows.where(known).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["transaction_id"])
    return first.unionByName(rows.where(~known))


def start_append(result: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append a stream's rows to Parquet files at ``path`` (the file sink commits each batch once)."""
    return (
        result.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def event_day_revenue(events: DataFrame, delay_days: int = 3) -> DataFrame:
    """Event-day orders and revenue of a landing stream with a lateness limit, and the late rows per day.

    Rows landed at one time form a batch. A batch's watermark is the greatest event
    time of all earlier batches minus ``delay_days`` (none for the first); rows
    below it are late and dropped. Each key counts once, at its first kept row in
    landing order (within a batch: smallest event time, then amount). Amounts are
    clamped at 0, rounded to cents, NaN skipped.
    """
    rows = events.select(
        "transaction_id",
        "landed_at",
        parse_event_time("transaction_date").alias("event_time"),
        CL.clamp_non_negative(F.col("amount").cast("double")).alias("amount"),
    ).where(F.col("event_time").isNotNull())
    # Running maximum over earlier batches in two levels, so no window sorts all
    # batches in one task: within a landing day, and across days (one row per day).
    batches = rows.groupBy("landed_at").agg(F.max("event_time").alias("batch_max")).withColumn(
        "_day", F.to_date("landed_at")
    )
    before = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    within = batches.withColumn("_in_day", F.max("batch_max").over(before))
    days = batches.groupBy("_day").agg(F.max("batch_max").alias("day_max"))
    prior = days.select(
        "_day",
        F.max("day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    marks = within.join(prior, "_day").select(
        "landed_at",
        (F.greatest("_in_day", "_prior") - F.expr(f"INTERVAL {int(delay_days)} DAYS")).alias("watermark"),
    )
    flagged = rows.join(marks, "landed_at").withColumn(
        "late", F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
    )
    kept = flagged.where(~F.col("late") & F.col("transaction_id").isNotNull())
    first = CL.keep_first(
        kept, ["transaction_id"], [F.col("landed_at").asc(), F.col("event_time").asc(), F.col("amount").asc_nulls_last()]
    )
    counted = first.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("orders"), revenue_sum("amount").alias("revenue")
    )
    late = (
        flagged.where("late")
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    days = flagged.select(F.to_date("event_time").alias("event_date")).distinct()
    return days.join(counted, "event_date", "left").join(late, "event_date", "left").select(
        "event_date",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
    )



def _before(spark: SparkSession, path: str, batch_id: int, ddl: str) -> DataFrame:
    """Rows stored by batches before ``batch_id`` under ``path/batch=<id>`` (none yet: empty)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(f"{ddl}, batch int").parquet(path).where(F.col("batch") < batch_id).drop("batch")


def event_day_revenue_batch(batch: DataFrame, root: str, batch_id: int, delay_days: int = 3) -> None:
    """One micro-batch of the lateness-limited event-day revenue.

    State lives in three folders under ``root``, one sub-folder per batch id: the
    batch's greatest event time (``marks``), the keys it counted (``seen``) and its
    per-day partial result (``partials``). A batch reads only the state of earlier
    batches and overwrites its own, so a batch replayed after a stop gives the same
    state. The result is the per-day sum of the partials (:func:`event_day_revenue_result`).
    """
    spark = batch.sparkSession
    rows = batch.select(
        "transaction_id",
        parse_event_time("transaction_date").alias("event_time"),
        CL.clamp_non_negative(F.col("amount").cast("double")).alias("amount"),
    ).where(F.col("event_time").isNotNull())
    marks = _before(spark, os.path.join(root, "marks"), batch_id, "batch_max timestamp")
    watermark = marks.agg(F.max("batch_max") - F.expr(f"INTERVAL {int(delay_days)} DAYS")).scalar()
    flagged = rows.withColumn("late", F.coalesce(F.col("event_time") < watermark, F.lit(False)))
    seen = _before(spark, os.path.join(root, "seen"), batch_id, "transaction_id string")
    fresh = flagged.where(~F.col("late") & F.col("transaction_id").isNotNull()).join(
        seen, "transaction_id", "left_anti"
    )
    first = CL.keep_first(
        fresh, ["transaction_id"], [F.col("event_time").asc(), F.col("amount").asc_nulls_last()]
    ).cache()
    day = F.to_date("event_time").alias("event_date")
    counted = first.groupBy(day).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents("amount")).alias("revenue_cents")
    )
    late = flagged.where("late").groupBy(day).agg(F.count(F.lit(1)).alias("late_rows"))
    days = flagged.select(day).distinct()
    partial = days.join(counted, "event_date", "left").join(late, "event_date", "left")
    tag = f"batch={batch_id}"
    partial.write.mode("overwrite").parquet(os.path.join(root, "partials", tag))
    first.select("transaction_id").write.mode("overwrite").parquet(os.path.join(root, "seen", tag))
    rows.agg(F.max("event_time").alias("batch_max")).write.mode("overwrite").parquet(
        os.path.join(root, "marks", tag)
    )
    first.unpersist()


def start_event_day_revenue(source: DataFrame, root: str, checkpoint: str, delay_days: int = 3) -> StreamingQuery:
    """Run the lateness-limited event-day revenue over a landing stream (one landing time per micro-batch)."""
    return (
        source.writeStream.foreachBatch(
            lambda df, batch_id: event_day_revenue_batch(df, root, batch_id, delay_days)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def event_day_revenue_result(spark: SparkSession, root: str) -> DataFrame:
    """The current result of :func:`start_event_day_revenue`: per event day, orders, revenue and late rows."""
    p = spark.read.schema(
        "event_date date, orders bigint, revenue_cents decimal(38,2), late_rows bigint, batch int"
    ).parquet(os.path.join(root, "partials"))
    return p.groupBy("event_date").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue_cents"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
