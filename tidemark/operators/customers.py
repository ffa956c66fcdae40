"""Customer reports: RFM bands, spelling variants, cohorts, new vs returning, sessions and repeat gaps.

Customers are keyed by the trimmed, upper-cased id. One customer may hold a large
share of all rows, so every report first reduces rows to one per (customer, day) or
(customer, month) with a partially aggregated ``groupBy``; the per-customer windows
that follow then see at most one row per day or month, never every order of the
hot customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents, revenue_sum
from tidemark.functions.text import customer_key
from tidemark.functions.times import month_start


def customer_rows(stg: DataFrame) -> DataFrame:
    """Staged rows with a non-null customer and event time, keyed by ``customer``."""
    return stg.where(
        F.col("customer_id").isNotNull() & F.col("transaction_timestamp").isNotNull()
    ).withColumn("customer", customer_key("customer_id"))


def _band(col: str, edges: list[tuple[int | float, int]], otherwise: int, op: str):
    expr = None
    for edge, score in edges:
        cond = F.col(col) <= edge if op == "<=" else F.col(col) < edge
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(otherwise).cast("int")


def customer_rfm_scores(stg: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Recency, frequency and monetary value per customer before ``as_of``, with fixed 1–5 bands."""
    from tidemark.operators.clean import as_timestamp

    at = as_timestamp(as_of)
    per = (
        customer_rows(stg)
        .where(F.col("transaction_timestamp") < at)
        .groupBy("customer")
        .agg(
            F.max("transaction_timestamp").alias("last"),
            F.count_distinct("order_id").alias("frequency"),
            revenue_sum("amount").alias("monetary"),
        )
    )
    recency = ((F.unix_micros(at) - F.unix_micros("last")) / F.lit(86_400_000_000)).cast("int")
    return (
        per.withColumn("recency_days", recency)
        .select(
            "customer",
            "recency_days",
            "frequency",
            "monetary",
            _band("recency_days", [(7, 5), (14, 4), (30, 3), (60, 2)], 1, "<=").alias("r_score"),
            _band("frequency", [(1, 1), (2, 2), (4, 3), (9, 4)], 5, "<=").alias("f_score"),
            _band("monetary", [(50, 1), (200, 2), (500, 3), (2000, 4)], 5, "<").alias("m_score"),
        )
    )


def customer_id_variants(*customer_ids: DataFrame) -> DataFrame:
    """Customers whose id appears in two or more raw spellings, with row counts across all inputs.

    Rows are first counted per raw spelling (a partial aggregation), so the
    normalised grouping only sees one row per spelling.
    """
    raw = None
    for df in customer_ids:
        part = df.select(F.col("customer_id").alias("raw")).where(F.col("raw").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    per_spelling = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(customer_key("raw").alias("customer"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def customer_cohort_retention(stg: DataFrame) -> DataFrame:
    """Monthly first-order cohorts and how many of their customers order again each later month."""
    months = customer_rows(stg).select("customer", month_start("transaction_timestamp").alias("m")).distinct()
    with_cohort = months.withColumn("cohort_month", F.min("m").over(Window.partitionBy("customer")))
    with_cohort = with_cohort.withColumn(
        "months_after", F.months_between("m", "cohort_month").cast("int")
    )
    active = with_cohort.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = active.where(F.col("months_after") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return active.join(size, "cohort_month").select(
        "cohort_month",
        "months_after",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def new_vs_returning_daily(stg: DataFrame) -> DataFrame:
    """Per day: new and returning customers and their revenue; new means this is their first order day."""
    per_day = customer_rows(stg).groupBy("customer", F.col("order_date")).agg(
        F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev")
    )
    first = F.min("order_date").over(Window.partitionBy("customer"))
    flagged = per_day.withColumn("is_new", F.col("order_date") == first)
    zero = F.lit(0).cast(MONEY)
    return flagged.groupBy("order_date").agg(
        F.count_if("is_new").alias("new_customers"),
        F.count_if(~F.col("is_new")).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("rev"))), zero).cast("double").alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("rev"))), zero)
        .cast("double")
        .alias("returning_revenue"),
    )


def repeat_order_intervals(stg: DataFrame) -> DataFrame:
    """Per customer with two or more orders: count, mean gap and longest gap between consecutive orders, in hours.

    Gaps are found in two levels so no task sorts one customer's whole history:
    within each (customer, hour) bucket a window gives the inner gaps, and across
    buckets a window over one row per non-empty bucket gives the gaps between them.
    """
    rows = customer_rows(stg).where(F.col("order_id").isNotNull())
    t = F.col("transaction_timestamp")
    bucketed = rows.select("customer", t.alias("t"), F.date_trunc("hour", t).alias("b"))
    inner = bucketed.withColumn(
        "gap", F.unix_micros("t") - F.unix_micros(F.lag("t").over(Window.partitionBy("customer", "b").orderBy("t")))
    )
    buckets = inner.groupBy("customer", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.max("gap").alias("inner_gap"),
    )
    linked = buckets.withColumn(
        "cross_gap",
        F.unix_micros("first") - F.unix_micros(F.lag("last").over(Window.partitionBy("customer").orderBy("b"))),
    )
    per = linked.groupBy("customer").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    )
    hour = F.lit(3_600_000_000.0)
    return per.where(F.col("orders") >= 2).select(
        "customer",
        "orders",
        ((F.unix_micros("last") - F.unix_micros("first")) / hour / (F.col("orders") - 1)).alias("mean_gap_hours"),
        (F.coalesce("max_gap", F.lit(0)) / hour).alias("max_gap_hours"),
    )


def customer_sessions(stg: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per customer: a gap of ``gap_minutes`` or more between consecutive orders starts a new one.

    Session starts are found in two levels so no task sorts one customer's whole
    history. Within each (customer, hour) bucket a window gives each row's gap to
    the previous row; one row per non-empty bucket then tells whether the bucket
    opens with a new session and which start it inherits from earlier buckets.
    Each row takes the latest start at or before it, and a partially aggregated
    grouping on (customer, start) builds the sessions.
    """
    gap = gap_minutes * 60_000_000
    rows = customer_rows(stg).select(
        "customer",
        F.col("transaction_timestamp").alias("t"),
        F.date_trunc("hour", "transaction_timestamp").alias("b"),
        "order_id",
        "amount",
    )
    in_bucket = Window.partitionBy("customer", "b").orderBy("t")
    gaps = rows.withColumn("gap", F.unix_micros("t") - F.unix_micros(F.lag("t").over(in_bucket)))
    buckets = gaps.groupBy("customer", "b").agg(
        F.min("t").alias("first"),
        F.max("t").alias("last"),
        F.max(F.when(F.col("gap") >= gap, F.col("t"))).alias("inner_start"),
    )
    earlier = Window.partitionBy("customer").orderBy("b")
    before = F.unix_micros(F.lag("last").over(earlier))
    opens = F.coalesce(F.unix_micros("first") - before >= gap, F.lit(True))
    linked = buckets.withColumn("opens", opens).withColumn(
        "bucket_start", F.coalesce("inner_start", F.when(F.col("opens"), F.col("first")))
    )
    carried = linked.select(
        "customer",
        "b",
        "opens",
        F.max("bucket_start").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    )
    starts = gaps.join(carried, ["customer", "b"])
    is_start = (F.col("gap") >= gap) | (F.col("gap").isNull() & F.col("opens"))
    # The default range frame takes in rows with equal times, so ties share a start
    # however a later sort orders them.
    tagged = starts.withColumn(
        "start", F.coalesce(F.max(F.when(is_start, F.col("t"))).over(in_bucket), F.col("carried"))
    )
    return tagged.groupBy("customer", "start").agg(
        F.min("t").alias("session_start"),
        F.max("t").alias("last_order_at"),
        F.count("order_id").alias("orders"),
        revenue_sum("amount").alias("revenue"),
    ).select("customer", "session_start", "last_order_at", "orders", "revenue")
