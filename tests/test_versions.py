"""Versioned tables: commits, expiry, rewriting and compaction, judged by the files that are left. All rows are made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import upkeep as U
from tidemark.sources.files import bare_path, remove_own
from tidemark.sources.versions import VersionedTable

DDL = "transaction_id string, customer_id string, amount double"
WEEK = dt.timedelta(days=7)


def rows(df):
    return sorted(map(str, (tuple(r) for r in df.collect())))


def data_files(root):
    return {f for f in glob.glob(f"{root}/**/*.parquet", recursive=True) if "/log/" not in f}


@pytest.fixture()
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table+1"))


def test_each_version_stays_readable_until_it_expires(spark, stored):
    day = lambda n: dt.datetime(2026, 3, n)
    stored.append(spark.createDataFrame([("a", "c1", 1.0), (None, None, None)], DDL), day(1))
    stored.append(spark.createDataFrame([("b", "c2", 2.0)], DDL), day(2))
    stored.replace(spark.createDataFrame([("z", "c9", 9.0)], DDL), day(3))
    assert [stored.read(n).count() for n in (1, 2, 3)] == [2, 3, 1] and rows(stored.read()) == rows(stored.read(3))
    assert [(r.committed_at, r.rows) for r in stored.row_counts().orderBy("committed_at").collect()] == [(day(1), 2), (day(2), 3), (day(3), 1)]
    # A version exactly seven days old stays; the first goes, but the second still uses its file.
    assert stored.expire(day(9), WEEK) == [1]
    with pytest.raises(LookupError):
        stored.read(1)
    assert stored.read(2).count() == 3
    before = data_files(stored.root)
    assert stored.expire(day(9), WEEK) == [] and data_files(stored.root) == before
    # The newest version never expires, and only its file is left.
    assert stored.expire(day(30), WEEK) == [2]
    assert data_files(stored.root) == {bare_path(f.path) for f in stored.version().files}
    assert stored.unused_files().count() == 0


def test_stop_before_the_commit_changes_nothing(spark, stored):
    stored.append(spark.createDataFrame([("a", "c1", 1.0)], DDL))
    stored.write_files(spark.createDataFrame([("b", "c1", 1.0)], DDL))
    os.makedirs(f"{stored.root}/log/{2:012d}/_temporary")
    assert stored.read().count() == 1 and stored.unused_files().count() > 0
    stored.append(spark.createDataFrame([("c", "c1", 1.0)], DDL))
    assert stored.read().count() == 2


def test_append_adds_columns_and_skips_empty_batches(spark, stored):
    stored.append(spark.createDataFrame([("a", "c1", 1.0)], DDL))
    stored.append(spark.createDataFrame([("b", "c1", 2.0, "app")], DDL + ", channel string"))
    assert {(r.transaction_id, r.channel) for r in stored.read().collect()} == {("a", None), ("b", "app")}
    assert stored.append(spark.createDataFrame([], DDL)).count() == 0
    assert len(stored.versions()) == 2


def test_only_files_of_this_run_are_deleted(spark, stored, tmp_path):
    given = str(tmp_path / "given")
    spark.createDataFrame([("a", "c1", 1.0)], DDL).write.parquet(given)
    stored.adopt(spark.read.parquet(given), dt.datetime(2026, 1, 1))
    stored.replace(stored.read(), dt.datetime(2026, 2, 1))
    assert stored.expire(dt.datetime(2026, 3, 1), WEEK) == [1]
    assert data_files(given) and remove_own(spark, sorted(data_files(given))) == []


def test_compaction_gives_few_files_of_separate_keys(spark, stored):
    made = [(f"k{n:04d}" if n % 10 else None, f"c{n}", float("nan") if n % 7 == 0 else n / 3) for n in range(2000)]
    for n in range(8):
        stored.append(spark.createDataFrame(made[n::8], DDL).repartition(3))
    before = stored.version()
    want = rows(stored.read())
    stored.compact("transaction_id", file_bytes=sum(f.bytes for f in before.files) // 3)
    assert rows(stored.read()) == want and len(stored.version().files) < len(before.files)
    spans = stored.read().where("transaction_id is not null").groupBy(F.input_file_name()).agg(F.min("transaction_id").alias("a"), F.max("transaction_id").alias("b"))
    spans = sorted((r.a, r.b) for r in spans.collect())
    assert len(spans) > 1 and all(b <= a for (_, b), (a, _) in zip(spans, spans[1:], strict=False))


def test_erasure_leaves_no_file_with_the_customer(spark, stored):
    stored.append(spark.createDataFrame([("a", " c1", 1.0), ("b", "C2", 2.0)], DDL).coalesce(1))
    stored.append(spark.createDataFrame([("c", "C3", 3.0)], DDL).coalesce(1))
    stored.append(spark.createDataFrame([("d", "c1 ", 4.0)], DDL).coalesce(1))
    untouched = {f.path for f in stored.version(2).files} - {f.path for f in stored.version(1).files}
    got = U.erase_customer({"orders": stored}, "C1").collect()
    assert [tuple(r) for r in got] == [("orders", 2, 4)]
    assert [stored.read(n).count() for n in (1, 2, 3)] == [2, 3, 4]
    assert untouched <= {f.path for f in stored.version().files}
    held = [r.customer_id for f in data_files(stored.root) for r in spark.read.schema(DDL).parquet(f).collect()]
    assert sorted(map(str, held)) == ["C2", "C3", "None", "None"]
    assert U.erase_customer({"orders": stored}, "C1").first().rows_erased == 0


def test_refresh_replaces_only_touched_days(spark, stored, tmp_path):
    ddl = "transaction_id string, customer_id string, product_id string, amount double, quantity int, event_timestamp timestamp"
    order = lambda key, at, amount=1.0: (key, "c", "p", amount, 1, at)
    old = [order("a", dt.datetime(2026, 1, 1, 5)), order("b", dt.datetime(2026, 1, 2, 5)), order("c", None), order("d", dt.datetime(2026, 1, 4))]
    new = [order("e", dt.datetime(2026, 1, 2, 23, 59, 59)), order("f", None, 5.0), order("g", dt.datetime(2026, 1, 5))]
    silver, added = spark.createDataFrame(old, ddl), spark.createDataFrame(new, ddl)
    U.build_daily_report(stored, silver)
    before = {f.part: f.path for f in stored.version().files}
    got = U.refresh_daily_report(stored, silver.union(added), added)
    assert {str(r.order_date): (r.total_orders, r.total_revenue) for r in got.collect()} == {"2026-01-02": (2, 2.0), "None": (2, 6.0), "2026-01-05": (1, 1.0)}
    after = {f.part: f.path for f in stored.version().files}
    assert {p for p in before if after[p] == before[p]} == {"2026-01-01", "2026-01-04"}
    full = VersionedTable(spark, str(tmp_path / "full"))
    U.build_daily_report(full, silver.union(added))
    assert rows(stored.read()) == rows(full.read())


def tasks_of(spark, group, work):
    """How many tasks Spark ran for ``work``."""
    spark.sparkContext.setJobGroup(group, group)
    work()
    spark.sparkContext.setJobGroup("", "")
    told = spark.sparkContext.statusTracker()
    stages = {s for j in told.getJobIdsForGroup(group) for s in told.getJobInfo(j).stageIds}
    return sum(i.numCompletedTasks for s in stages if (i := told.getStageInfo(s)))


def test_change_feed_goes_on_where_it_stopped(spark, stored, tmp_path):
    feed = VersionedTable(spark, str(tmp_path / "feed"))
    columns = ["transaction_id", "amount"]
    deliver = lambda: {tuple(r)[:4] for r in U.deliver_changes(stored, feed, columns).collect()}
    stored.append(spark.createDataFrame([("a", "c", 1.0), ("a", "c", 1.0), ("n", "c", float("nan"))], DDL))
    assert deliver() == set()
    stored.replace(spark.createDataFrame([("a", "d", 1.0), ("n", "c", float("nan")), (None, "c", None)], DDL))
    assert deliver() == {("removed", 1, "a", 1.0), ("added", 1, None, None)} and deliver() == set()
    stored.append(spark.createDataFrame([("b", "c", 2.0)], DDL))
    assert deliver() == {("added", 1, "b", 2.0)}


def test_order_history_ends_versions_that_a_later_load_replaces(spark, tmp_path):
    history = VersionedTable(spark, str(tmp_path / "history"))
    ddl = "transaction_id string, customer_id string, product_id string, amount double, quantity int, transaction_date string, discount_code string, payment_method string, landed_at timestamp"
    record = lambda key, amount, at: (key, "c", None, amount, 1, "d", None, "card", at)
    load = lambda *found: U.add_order_versions(history, spark.createDataFrame([record(*x) for x in found], ddl))
    brief = lambda df: sorted((r.transaction_id, str(r.amount), r.valid_from, r.valid_to) for r in df.collect())
    jan, feb, mar, apr = (dt.datetime(2026, m, 5) for m in (1, 2, 3, 4))
    first = load(("a", 1.0, jan), ("a", 1.0, feb), ("b", float("nan"), jan), ("b", float("nan"), feb), ("c", 3.0, feb), ("c", 2.0, feb), (None, 1.0, jan))
    assert brief(first) == [("a", "1.0", jan, None), ("b", "nan", jan, None), ("c", "2.0", feb, None)]
    files = {f.path for f in history.version().files}
    later = [("a", 1.0, mar), ("b", 5.0, mar), ("b", float("nan"), apr), ("d", 4.0, apr)]
    want = [("a", "1.0", jan, None), ("b", "5.0", mar, apr), ("b", "nan", jan, mar), ("b", "nan", apr, None), ("c", "2.0", feb, None), ("d", "4.0", apr, None)]
    assert brief(load(*later)) == want
    assert files & {f.path for f in history.version().files}, "a month without ended versions keeps its files"
    number = history.version().number
    assert brief(load(*later)) == want and history.version().number == number
