"""Staging: rename, cast and date silver rows for the reports.

Staging is a lazy view, never materialised: Catalyst inlines it into each report,
so a report reads only the silver columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


STAGING_VIEW = "stg_orders"


def stage_orders(silver: DataFrame) -> DataFrame:
    """One staging row per silver row, repeats and null keys included; no filter."""
    return silver.select(
        F.col("transaction_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("amount").cast("double").alias("amount"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("event_timestamp").alias("transaction_timestamp"),
        F.to_date("event_timestamp").alias("order_date"),
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view that SQL and other queries read by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def staged_view(silver: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Stage silver and publish it as the named staging view; returns the view."""
    return publish_view(stage_orders(silver), name)
