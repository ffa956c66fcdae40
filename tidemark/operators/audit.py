"""Audits of landed bronze records: catalog misses, late arrivals, conflicting versions,
rule profiles, per-file manifests, landing gaps and bronze-to-silver reconciliation.

All of them are grouped aggregations or keyed joins. The product catalog is a fixed
dimension, so joins against it let Spark's size-checked broadcast pick a broadcast
hash join while it stays under ``spark.sql.autoBroadcastJoinThreshold`` and fall back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents
from tidemark.functions.times import parse_event_time, seconds_between, whole_seconds_between

RECORD_FIELDS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "amount",
    "quantity",
    "transaction_date",
    "discount_code",
    "payment_method",
]


def unknown_product_orders(events: DataFrame, products: DataFrame) -> DataFrame:
    """Bronze rows whose non-null ``product_id`` is not exactly a catalog id; repeats kept."""
    ids = products.select("product_id")
    return (
        events.where(F.col("product_id").isNotNull())
        .join(ids, "product_id", "left_anti")
        .select("transaction_id", "product_id", "source_file", "landed_at")
    )


def amount_price_mismatch(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Silver rows of catalog products whose cent amount differs from list price × quantity.

    Both sides are compared as exact cent decimals, so a sub-cent amount that rounds
    to the expected value is not reported; NaN amounts always are.
    """
    expected = F.round(
        F.col("base_price").cast("decimal(30,10)") * F.col("quantity").cast("decimal(10,0)"), 2
    ).cast(MONEY)
    got = cents("amount")
    nan = F.isnan("amount")
    return (
        silver.where(F.col("quantity").isNotNull())
        .join(products.select("product_id", "base_price"), "product_id", "inner")
        .withColumn("_exp", expected)
        .withColumn("_got", got)
        .where(nan | (F.col("_got") != F.col("_exp")))
        .select(
            "transaction_id",
            "product_id",
            "quantity",
            "amount",
            F.col("_exp").cast("double").alias("expected"),
            F.when(nan, F.lit(float("nan")))
            .otherwise((F.col("_got") - F.col("_exp")).cast("double"))
            .alias("diff"),
        )
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per UTC landing day: all rows, timed rows, rows more than 3 hours / 3 days late, early rows, worst lag."""
    lag = seconds_between("landed_at", parse_event_time("transaction_date"))
    return (
        events.select(F.to_date("landed_at").alias("landing_day"), lag.alias("lag"))
        .groupBy("landing_day")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count("lag").alias("rows_timed"),
            F.count_if(F.col("lag") > 10800).alias("late_3h"),
            F.count_if(F.col("lag") > 259200).alias("late_3d"),
            F.count_if(F.col("lag") < 0).alias("early"),
            F.max("lag").cast("bigint").alias("max_lag_seconds"),
        )
    )


def duplicate_conflicts(events: DataFrame) -> DataFrame:
    """Order keys landed with two or more distinct payloads (null equals null, NaN equals NaN).

    Pure repeats collapse first: one partial aggregation per (key, payload, file)
    shrinks re-landed files before the per-key distinct counts.
    """
    payload = F.struct(*RECORD_FIELDS)
    per_version = (
        events.where(F.col("transaction_id").isNotNull())
        .groupBy(*RECORD_FIELDS, "source_file")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count_distinct(payload).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .where(F.col("versions") >= 2)
    )


# Rule names of the bronze quality profile, in report order.
PROFILE_RULES = [
    "null_key",
    "null_customer",
    "unknown_product",
    "bad_amount",
    "bad_quantity",
    "bad_time",
    "repeat_row",
]


def data_quality_profile(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per (UTC landing day, rule): failing rows, all rows and their ratio; zero counts included."""
    known = products.select("product_id", F.lit(True).alias("_known"))
    day = F.to_date("landed_at").alias("landing_day")
    flagged = events.join(known, "product_id", "left").select(
        day,
        F.col("transaction_id").isNull().alias("null_key"),
        F.col("customer_id").isNull().alias("null_customer"),
        F.col("_known").isNull().alias("unknown_product"),
        (F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") < 0)).alias("bad_amount"),
        (F.col("quantity").isNull() | ~F.col("quantity").between(1, 100)).alias("bad_quantity"),
        parse_event_time("transaction_date").isNull().alias("bad_time"),
    )
    per_day = flagged.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.count_if(F.col(r)).alias(r) for r in PROFILE_RULES[:-1]),
    )
    all_cols = RECORD_FIELDS + ["landed_at", "source_file"]
    repeats = (
        events.groupBy(*all_cols)
        .count()
        .groupBy(F.to_date("landed_at").alias("landing_day"))
        .agg(F.sum(F.col("count") - 1).cast("bigint").alias("repeat_row"))
    )
    wide = per_day.join(repeats, "landing_day", "left")
    stacked = wide.select(
        "landing_day",
        "rows",
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("failures"))
                    for r in PROFILE_RULES
                )
            )
        ).alias("r"),
    )
    return stacked.select(
        "landing_day",
        "r.rule",
        "r.failures",
        "rows",
        (F.col("r.failures") / F.col("rows")).alias("rate"),
    )


def silver_bronze_reconciliation(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Per event day: distinct keys in bronze and silver, and keys missing from either side.

    A bronze key's day is the smallest parsed event day over its rows; a silver key's
    day is the day of its smallest event time. One full outer join on the key.
    """
    b = (
        events.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(F.to_date(parse_event_time("transaction_date"))).alias("bday"))
        .withColumn("_b", F.lit(True))
    )
    s = (
        silver.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.to_date(F.min("event_timestamp")).alias("sday"))
        .withColumn("_s", F.lit(True))
    )
    j = b.join(s, "transaction_id", "full_outer")
    sides = j.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("bday").alias("order_date"),
                    F.col("_b").isNotNull().alias("in_b"),
                    F.lit(False).alias("in_s"),
                    (F.col("_b").isNotNull() & F.col("_s").isNull()).alias("missing"),
                    F.lit(False).alias("only"),
                ),
                F.struct(
                    F.col("sday").alias("order_date"),
                    F.lit(False).alias("in_b"),
                    F.col("_s").isNotNull().alias("in_s"),
                    F.lit(False).alias("missing"),
                    (F.col("_s").isNotNull() & F.col("_b").isNull()).alias("only"),
                ),
            )
        ).alias("x")
    ).select("x.*").where(F.col("in_b") | F.col("in_s"))
    return sides.groupBy("order_date").agg(
        F.count_if("in_b").alias("bronze_orders"),
        F.count_if("in_s").alias("silver_orders"),
        F.count_if("missing").alias("missing_in_silver"),
        F.count_if("only").alias("only_in_silver"),
    )


def bronze_file_manifest(events: DataFrame) -> DataFrame:
    """One audit row per landed file: landing time and folder date, rows, keys and event-time range."""
    from tidemark.sources.bronze import folder_columns, landing_date

    ev = parse_event_time("transaction_date")
    return (
        events.groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("transaction_id").alias("distinct_keys"),
            F.count_if(F.col("transaction_id").isNull()).alias("null_keys"),
            F.min(ev).alias("min_event_at"),
            F.max(ev).alias("max_event_at"),
        )
        .select(
            "source_file",
            "landed_at",
            landing_date(*folder_columns("source_file")).alias("landing_date"),
            "rows",
            "distinct_keys",
            "null_keys",
            "min_event_at",
            "max_event_at",
        )
    )


def line_reconciliation(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per landing file: raw lines against bronze records, matched on all eight fields.

    Equal lines and equal records are counted per file before they are compared, so each is
    matched at most once and a file read twice leaves its records over. Null equals null and
    NaN equals NaN. Blank lines are no lines, but their file is reported.
    """
    from tidemark.operators.lines import read_lines

    read = read_lines(lines.select("source_file", "line"))
    sides = read.select("source_file", *RECORD_FIELDS, F.coalesce(F.col("fault") != "blank", F.lit(True)).cast("long").alias("l"), F.lit(0).alias("r")).unionByName(
        records.select("source_file", *RECORD_FIELDS, F.lit(0).cast("long").alias("l"), F.lit(1).alias("r"))
    )
    equal = sides.groupBy("source_file", *RECORD_FIELDS).agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    files = equal.groupBy("source_file").agg(F.sum("l").alias("lines"), F.sum("r").alias("records"), F.sum(F.least("l", "r")).alias("matched"))
    unread, unbacked = F.col("lines") - F.col("matched"), F.col("records") - F.col("matched")
    return files.select(
        "*", unread.alias("unread_lines"), unbacked.alias("unbacked_records"), F.when((unread == 0) & (unbacked == 0), "pass").otherwise("error").alias("status")
    )


def landing_gaps(events: DataFrame, threshold_seconds: int = 43200, error_seconds: int = 86400) -> DataFrame:
    """Consecutive distinct landing times more than ``threshold_seconds`` apart, graded warn / error.

    Neighbours are found without a global sort: within each UTC landing day a
    window orders that day's distinct times; across days, a window over the
    per-day first and last times (one row per day) links each day to the next
    non-empty day, however many empty days lie between.
    """
    t = events.select(F.col("landed_at").alias("t")).distinct().withColumn("d", F.to_date("t"))
    within = t.withColumn("prev", F.lag("t").over(Window.partitionBy("d").orderBy("t"))).where(
        F.col("prev").isNotNull()
    )
    days = t.groupBy("d").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    across = days.withColumn("prev", F.lag("last").over(Window.orderBy("d"))).where(
        F.col("prev").isNotNull()
    )
    pairs = within.select(F.col("prev").alias("gap_start"), F.col("t").alias("gap_end")).unionByName(
        across.select(F.col("prev").alias("gap_start"), F.col("first").alias("gap_end"))
    )
    secs = whole_seconds_between("gap_end", "gap_start")
    return (
        pairs.withColumn("gap_seconds", secs)
        .where(
            (F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(threshold_seconds * 1_000_000)
        )
        .withColumn(
            "status",
            F.when(
                (F.unix_micros("gap_end") - F.unix_micros("gap_start")) <= F.lit(error_seconds * 1_000_000),
                "warn",
            ).otherwise("error"),
        )
        .select("gap_start", "gap_end", "gap_seconds", "status")
    )


def late_revenue_restatement(events: DataFrame) -> DataFrame:
    """Per order day: survivor revenue, and the part whose key first landed after the next day's 00:30 run."""
    from tidemark.operators.clean import clean_records, deduplicate

    # The first landing per key is a partial aggregation and the survivor a
    # WindowGroupLimit, so a key with very many rows (the null key) never lands
    # whole in one task; the two one-row-per-key sides are then joined.
    rows = clean_records(events, F.col("landed_at"))
    first = rows.groupBy(F.col("transaction_id").alias("_k")).agg(F.min("ingested_at").alias("first_landed"))
    picked = deduplicate(rows)
    survivors = (
        picked.join(first, picked["transaction_id"].eqNullSafe(first["_k"]))
        .drop("_k")
        .withColumn("order_date", F.to_date("event_timestamp"))
        .where(F.col("order_date").isNotNull())
    )
    first_run = F.to_timestamp(F.date_add("order_date", 1)) + F.expr("INTERVAL 30 MINUTES")
    late = F.col("first_landed") > first_run
    c = cents("amount")
    agg = survivors.groupBy("order_date").agg(
        F.sum(c).alias("rev"),
        F.sum(F.when(late, c)).alias("late_rev"),
        F.count(F.when(late, F.col("transaction_id"))).alias("late_orders"),
    )
    zero = F.lit(0).cast(MONEY)
    return agg.select(
        "order_date",
        F.coalesce("rev", zero).cast("double").alias("revenue"),
        F.coalesce("late_rev", zero).cast("double").alias("late_revenue"),
        "late_orders",
        F.when(F.coalesce("rev", zero) == 0, F.lit(None).cast("double"))
        .otherwise(F.coalesce("late_rev", zero).cast("double") / F.col("rev").cast("double"))
        .alias("late_share"),
    )
