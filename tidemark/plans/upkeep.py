"""Jobs that keep stored tables in order: loads of raw text, manifests, file expiry, report refresh and erasure.

Each takes the stored tables as :class:`~tidemark.sources.versions.VersionedTable` and changes
them in single commits, so a job that stops can be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.functions.text import customer_key
from tidemark.operators import clean as CL
from tidemark.operators import reports as R
from tidemark.operators.audit import bronze_file_manifest
from tidemark.operators.history import order_versions
from tidemark.operators.lines import LINE_KEY, read_lines
from tidemark.operators.staging import stage_orders
from tidemark.session import checkpoint_dir, scratch_path, spread
from tidemark.sources.bronze import BRONZE_SCHEMA, RECORD_FIELDS, landed_file
from tidemark.sources.files import list_files, remove_own, shared_listing
from tidemark.sources.versions import NO_PART, VersionedTable

#: A landed record as :func:`~tidemark.sources.bronze.store_landed` keeps it.
LANDED_SCHEMA = StructType([*BRONZE_SCHEMA, StructField("landed_at", TimestampType()), StructField("source_file", StringType())])


def load_raw_lines(lines: DataFrame, silver: VersionedTable, rejects: VersionedTable, at: dt.datetime | str, extra: tuple[str, ...] = ("channel",)) -> DataFrame:
    """Load raw order lines into silver; returns the rows that were appended.

    Lines that give no order go to ``rejects`` with a reason, once each. Of the others, one row
    per new order is appended, together with the columns ``extra`` if silver lacks them. Loading
    the same lines again appends nothing.
    """
    read = read_lines(lines, extra)
    bad = read.where("fault is not null").select(*LINE_KEY, "landed_at", "line", F.col("fault").alias("reason"))
    if rejects.versions():
        bad = bad.join(rejects.read().select(*LINE_KEY), LINE_KEY, "left_anti")
    rejects.append(bad, at)
    cleaned = CL.clean_records(read.where("fault is null"), at, keep=extra)
    order = CL.survivor_order() + [F.col(c).asc_nulls_last() for c in extra]
    return silver.append(CL.not_in(CL.keep_first(cleaned, [CL.KEY], order), silver.read()), at)


def update_manifest(spark: SparkSession, landing_root: str, manifest: VersionedTable, at: dt.datetime | str | None = None) -> DataFrame:
    """Add a row for every landed file that the manifest lacks; returns these rows. Known files are listed, but not opened."""
    landed = spark.read.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if not manifest.versions():
        with shared_listing(spark):
            return manifest.append(bronze_file_manifest(landed.parquet(landing_root)), at)
    files = list_files(spark, landing_root).withColumn("source_file", landed_file(F.col("path")))
    new = files.join(manifest.read().select("source_file"), "source_file", "left_anti")
    pending = [r.path for r in new.select("path").collect()]
    with shared_listing(spark):
        found = landed.parquet(*pending) if pending else spark.createDataFrame([], LANDED_SCHEMA)
    return manifest.append(bronze_file_manifest(found), at)


def expire_landed_files(spark: SparkSession, landing_root: str, manifest: VersionedTable, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Delete landed files that are ``days`` old or older by the manifest; returns one row for each.

    Only the manifest and the listing are read. Files that an earlier run landed are reported
    too, but left to the store's own retention rule.
    """
    checkpoint_dir(spark)
    limit = CL.as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    files = list_files(spark, landing_root).select("path", landed_file(F.col("path")).alias("source_file"))
    due = manifest.read().where(F.col("landed_at") <= limit).join(files, "source_file").select("source_file", "landed_at", "rows", "path").checkpoint()
    remove_own(spark, [r.path for r in due.select("path").collect()])
    return due.drop("path").distinct()


def day_part(day: Column) -> Column:
    return day.cast("string")


def build_daily_report(report: VersionedTable, silver: DataFrame, at: dt.datetime | str | None = None) -> None:
    """Store the daily revenue report in full, with files of its own for every day."""
    daily = R.daily_revenue(stage_orders(silver))
    report.replace(spread(daily, F.col("order_date")), at, day_part(F.col("order_date")))


def on_days(times: str, days: list[dt.date | None]) -> Column:
    """Whether a time falls on one of ``days``; None stands for rows without a time. The outer days reach the scan as a range."""
    dated = sorted(d for d in days if d is not None)
    hit = F.lit(False)
    if dated:
        first, after = (F.lit(str(d)).cast("timestamp") for d in (dated[0], dated[-1] + dt.timedelta(days=1)))
        hit = (F.col(times) >= first) & (F.col(times) < after) & F.to_date(times).isin(dated)
    return hit | F.col(times).isNull() if None in days else hit


def refresh_daily_report(report: VersionedTable, silver: DataFrame, new_rows: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Replace the days of a stored report that ``new_rows`` touch; returns these days as stored.

    ``silver`` holds the new rows already. Only its rows on the touched days are read; the days
    of one load are few. Other days keep their files.
    """
    days = [r[0] for r in new_rows.select(F.to_date("event_timestamp")).distinct().collect()]
    if days:
        touched = R.daily_revenue(stage_orders(silver.where(on_days("event_timestamp", days))))
        report.replace_parts(spread(touched, F.col("order_date")), day_part(F.col("order_date")), [str(d) if d else NO_PART for d in days], at)
    dated = [d for d in days if d is not None]
    return report.read().where(F.col("order_date").isin(dated) | (F.col("order_date").isNull() if None in days else F.lit(False)))


def erase_customer(tables: dict[str, VersionedTable], customer: str | None) -> DataFrame:
    """Clear ``customer_id`` in every row of a customer, however spelled, in all versions of the tables.

    One row per table: ``rows_erased`` in its newest version, and ``rows_total``. Files without
    the customer are not rewritten.
    """
    rows = []
    for name, stored in tables.items():
        erased = stored.rewrite_rows(customer_key("customer_id") == customer, {"customer_id": F.lit(None)}) if customer is not None else 0
        rows.append((name, erased, stored.read().count()))
        spark = stored.spark
    return spark.createDataFrame(rows, "table_name string, rows_erased long, rows_total long")


def deliver_changes(stored: VersionedTable, feed: VersionedTable, columns: list[str]) -> DataFrame:
    """Add to ``feed`` what changed in a stored table since the version delivered last; returns these rows.

    One row per combination of ``columns`` that the two versions hold a different number of times:
    ``change`` (added or removed), ``copies``, the columns and the ``version`` delivered. The first
    delivery starts from the oldest version that can be read. If nothing changed, nothing is stored.
    """
    versions = [v.number for v in stored.versions()]
    last = (feed.read().agg(F.max("version")).first()[0] if feed.versions() else None) or versions[0]
    sides = stored.read(last).select(*columns, F.lit(-1).alias("_n")).unionByName(stored.read(versions[-1]).select(*columns, F.lit(1).alias("_n")))
    changed = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return feed.append(changed.select(change, F.abs("_n").alias("copies"), *columns, F.lit(versions[-1]).cast("long").alias("version")))


def add_order_versions(history: VersionedTable, records: DataFrame) -> DataFrame:
    """Add landed records to the stored history of orders; returns the history.

    Versions that a new one replaces get their end. Current versions are stored by the month in
    which they began, apart from ended ones, so a load rewrites only the months whose versions it
    ends. Loads come in landing order: records that landed before an order's current version are
    taken as loaded. A load that changes no order commits nothing.
    """
    states = records.where(F.col(CL.KEY).isNotNull()).select(*RECORD_FIELDS, F.col("landed_at").alias("valid_from"), F.lit(False).alias("stored"))
    part = F.when(F.col("valid_to").isNull(), F.date_format("valid_from", "yyyy-MM")).otherwise("ended")
    if not history.versions():
        history.replace(order_versions(states).drop("stored"), part=part)
        return history.read()
    newest = history.version()
    current = history.rows_of(newest._replace(files=[f for f in newest.files if f.part != "ended"])).drop("valid_to").withColumn("stored", F.lit(True))
    since = current.select(CL.KEY, F.col("valid_from").alias("since"))
    fresh = states.join(since, CL.KEY, "left").where("since is null or valid_from >= since").drop("since")
    touched = current.join(fresh.select(CL.KEY).distinct(), CL.KEY, "left_semi")
    path = scratch_path(history.spark, "order-versions")
    order_versions(touched.unionByName(fresh)).where("not stored or valid_to is not null").write.parquet(path)
    found = history.spark.read.parquet(path)
    if not found.isEmpty():
        ended = found.where("stored")
        months = [r.month for r in ended.select(F.date_format("valid_from", "yyyy-MM").alias("month")).distinct().collect()]
        kept = current.where(F.date_format("valid_from", "yyyy-MM").isin(months)).join(ended.select(CL.KEY), CL.KEY, "left_anti")
        kept = kept.withColumn("valid_to", F.lit(None).cast("timestamp"))
        history.replace_parts(found.unionByName(kept).drop("stored"), part, months)
    return history.read()
