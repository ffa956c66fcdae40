"""Time-shaped reports over staged silver rows: running totals, day-over-day change,
weekday × hour profile, weekly category shares and per-product daily series.

Reports that need calendar neighbours (running total, 7-day mean, previous day) work
on the daily report, which has one row per calendar day: its size is bounded by the
time span, not by the number of orders, so ordering it in one window is cheap even
when the order table is huge. Sums stay in exact cents until the final cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import MONEY, cents, revenue_sum
from tidemark.functions.times import iso_week_start, iso_weekday


def daily_cents(stg: DataFrame) -> DataFrame:
    """Per non-null order date: revenue in exact cents (``rev``), 0 when all amounts are NaN."""
    return (
        stg.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev"))
    )


def cumulative_daily_revenue(stg: DataFrame) -> DataFrame:
    """Daily revenue with its running total and the mean over the last seven calendar days.

    Missing days count as 0.0 in the mean; days before the first order day are not counted.
    """
    d = daily_cents(stg).withColumn("_n", F.unix_date("order_date"))
    everything = Window.orderBy("_n")
    running = everything.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    week = everything.rangeBetween(-6, 0)
    first = F.min("_n").over(Window.partitionBy())
    days_counted = F.least(F.lit(7), F.col("_n") - first + 1)
    return d.select(
        "order_date",
        F.col("rev").cast("double").alias("total_revenue"),
        F.sum("rev").over(running).cast("double").alias("running_revenue"),
        (F.sum("rev").over(week).cast("double") / days_counted).alias("avg_7d"),
    )


def day_over_day_revenue_change(stg: DataFrame) -> DataFrame:
    """Each day's revenue against the previous calendar day and the same weekday a week earlier.

    A neighbour day inside the covered span but without orders counts as 0.0; one
    before the first order day is null.
    """
    d = daily_cents(stg)
    first = d.agg(F.min("order_date")).scalar()
    prev = d.select(F.date_add("order_date", 1).alias("order_date"), F.col("rev").alias("prev"))
    week = d.select(F.date_add("order_date", 7).alias("order_date"), F.col("rev").alias("week"))
    zero = F.lit(0).cast(MONEY)

    def neighbour(col: str, days: int):
        return F.when(F.date_sub("order_date", days) < first, F.lit(None).cast(MONEY)).otherwise(
            F.coalesce(F.col(col), zero)
        )

    j = (
        d.join(prev, "order_date", "left")
        .join(week, "order_date", "left")
        .withColumn("p", neighbour("prev", 1))
        .withColumn("w", neighbour("week", 7))
    )
    return j.select(
        "order_date",
        F.col("rev").cast("double").alias("total_revenue"),
        F.col("p").cast("double").alias("prev_day_revenue"),
        (F.col("rev") - F.col("p")).cast("double").alias("dod_change"),
        F.col("w").cast("double").alias("week_ago_revenue"),
        F.when(F.col("w").isNull() | (F.col("w") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("rev").cast("double") / F.col("w").cast("double"))
        .alias("wow_ratio"),
    )


def hourly_order_profile(stg: DataFrame) -> DataFrame:
    """Orders and revenue per (ISO weekday, UTC hour), and revenue per distinct date of that weekday."""
    timed = stg.where(F.col("transaction_timestamp").isNotNull()).select(
        iso_weekday("transaction_timestamp").alias("weekday"),
        F.hour("transaction_timestamp").alias("hour"),
        F.to_date("transaction_timestamp").alias("d"),
        "order_id",
        "amount",
    )
    cells = timed.groupBy("weekday", "hour").agg(
        F.count("order_id").alias("orders"),
        F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev"),
    )
    dates = timed.groupBy("weekday").agg(F.count_distinct("d").alias("n_dates"))
    return cells.join(dates, "weekday").select(
        "weekday",
        "hour",
        "orders",
        F.col("rev").cast("double").alias("revenue"),
        (F.col("rev").cast("double") / F.col("n_dates")).alias("avg_revenue_per_day"),
    )


def weekly_category_share(stg: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue, its ISO week's total and its share (null when the week total is 0)."""
    cat = products.select("product_id", "category")
    per = (
        stg.where(F.col("transaction_timestamp").isNotNull())
        .join(cat, "product_id", "left")
        .groupBy(iso_week_start("transaction_timestamp").alias("week"), "category")
        .agg(F.coalesce(F.sum(cents("amount")), F.lit(0).cast(MONEY)).alias("rev"))
    )
    wk = F.sum("rev").over(Window.partitionBy("week"))
    return per.select(
        "week",
        "category",
        F.col("rev").cast("double").alias("revenue"),
        wk.cast("double").alias("week_revenue"),
    ).withColumn(
        "share",
        F.when(F.col("week_revenue") == 0, F.lit(None).cast("double")).otherwise(
            F.col("revenue") / F.col("week_revenue")
        ),
    )


def product_daily_sales(stg: DataFrame) -> DataFrame:
    """Per (product, UTC day) with sales: orders, units and revenue."""
    return (
        stg.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            revenue_sum("amount").alias("revenue"),
        )
    )


def sliding_hourly_revenue(stg: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Revenue in ``size`` windows sliding every ``slide``; one row per window holding a row."""
    return (
        stg.where(F.col("transaction_timestamp").isNotNull())
        .groupBy(F.window("transaction_timestamp", size, slide).alias("w"))
        .agg(F.count("order_id").alias("orders"), revenue_sum("amount").alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "orders",
            "revenue",
        )
    )
