"""Streaming: ingest gives the same table whether stopped and restarted or not; watermark dedup keeps one row per id."""

import datetime as dt
import os
import time
import uuid
from tidemark.streaming import jobs as S

DDL = (
    "transaction_id string, customer_id string, product_id string, amount double, quantity int, "
    "transaction_date string, discount_code string, payment_method string, landed_at timestamp, source_file string"
)


def _file(spark, folder, i, rows):
    spark.createDataFrame(rows, DDL).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    time.sleep(1.1)


def _landing(spark, folder):
    # Made-up landing files: key "a" lands twice, "b" arrives in a later file with a new amount,
    # a null key goes to quarantine.
    t = dt.datetime
    files = [
        [("a", "C1", "p", 5.0, 1, "2026-01-05 10:00:00", None, "card", t(2026, 1, 5, 12), "f1"),
         ("a", "C1", "p", 4.0, 1, "2026-01-05 10:00:00", None, "card", t(2026, 1, 5, 12), "f1"),
         (None, "C2", "p", 1.0, 1, "2026-01-05 11:00:00", None, "card", t(2026, 1, 5, 12), "f1")],
        [("b", "C3", "q", 2.0, 2, "2026-01-06 09:00:00", "X", "cash", t(2026, 1, 6, 12), "f2"),
         ("a", "C1", "p", 1.0, 1, "2026-01-05 10:00:00", None, "card", t(2026, 1, 6, 12), "f2")],
        [("b", "C3", "q", 9.0, 2, "2026-01-06 09:00:00", "X", "cash", t(2026, 1, 7, 12), "f3"),
         ("c", "C4", "q", -3.0, None, "bad", None, None, t(2026, 1, 7, 12), "f3")],
    ]
    return files


def test_watermark_dedup_keeps_one_row_per_id(spark, scratch):
    from tidemark.plans import streams

    d = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    got = streams.streaming_dedup_watermark(spark, d)
    events = spark.read.parquet(f"{d}/order_events.parquet")
    known = "transaction_id IS NOT NULL AND try_to_timestamp(transaction_date, 'yyyy-MM-dd HH:mm:ss') IS NOT NULL"
    ids = events.where(known).select("transaction_id").distinct()
    first = got.where("transaction_id IS NOT NULL AND event_time IS NOT NULL")
    assert first.count() == first.select("transaction_id").distinct().count() == ids.count()
    # Rows that cannot be told apart or aged all stay.
    assert got.count() - first.count() == events.count() - events.where(known).count() > 0


def test_event_day_stream_matches_batch_result(spark, scratch):
    # Made-up landing batches: a late row, a key repeated across batches, a null key,
    # an unparsed time and a negative amount.
    t = dt.datetime
    batches = [
        [("a", "C1", "p", 5.0, 1, "2026-01-10 10:00:00", None, "card", t(2026, 1, 10, 12), "f1"),
         (None, "C2", "p", 2.5, 1, "2026-01-10 11:00:00", None, "card", t(2026, 1, 10, 12), "f1")],
        [("b", "C3", "q", 2.0, 2, "2026-01-06 09:00:00", "X", "cash", t(2026, 1, 11, 12), "f2"),
         ("a", "C1", "p", 1.0, 1, "2026-01-10 10:00:00", None, "card", t(2026, 1, 11, 12), "f2"),
         ("c", "C4", "q", -3.0, None, "2026-01-11 08:00:00", None, None, t(2026, 1, 11, 12), "f2")],
        [("d", "C5", "q", 7.0, 1, "2026-01-07 23:00:00", None, None, t(2026, 1, 12, 12), "f3"),
         ("e", "C5", "q", 1.0, 1, "bad", None, None, t(2026, 1, 12, 12), "f3")],
    ]
    root = os.path.join(scratch, uuid.uuid4().hex[:8])
    src = os.path.join(root, "landing")
    for i, rows in enumerate(batches):
        _file(spark, src, i, rows)
    schema = spark.createDataFrame([], DDL).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    S.start_event_day_revenue(stream, os.path.join(root, "state"), os.path.join(root, "ckpt")).awaitTermination()
    got = sorted(tuple(r) for r in S.event_day_revenue_result(spark, os.path.join(root, "state")).collect())
    landed = spark.read.option("recursiveFileLookup", "true").parquet(src)
    want = sorted(tuple(r) for r in S.event_day_revenue(landed, 3).collect())
    assert got == want
    assert (dt.date(2026, 1, 6), 0, 0.0, 1) in got


def test_table_of_many_files_streams_like_one(spark, sf_small, scratch):
    from tidemark.plans import streams

    for name in ("order_events", "silver_orders"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (streams.streaming_bronze_ingest, streams.streaming_hourly_revenue_sliding):
        assert rows(job(spark, scratch)) == rows(job(spark, sf_small)) != []
    events = spark.read.parquet(f"{sf_small}/order_events.parquet")
    kept = streams.streaming_dedup_watermark(spark, scratch)
    assert kept.where("transaction_id is null").count() == events.where("transaction_id is null").count() > 0


def test_state_folders_in_uri_form(spark, scratch):
    # Made-up batches: the order of the first batch comes again in the second.
    row = ("a", "C1", "p", 5.0, 1, "2026-01-05 10:00:00", None, "card", dt.datetime(2026, 1, 5, 12), "f1")
    batch = spark.createDataFrame([row], DDL)
    for k in range(2):
        S.event_day_revenue_batch(batch, f"file://{scratch}/state", k)
    assert [r.orders for r in S.event_day_revenue_result(spark, f"file://{scratch}/state").collect()] == [1]
