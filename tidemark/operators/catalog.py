"""Catalog lookups: pricing orders from list prices and expiring landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import line_key, uuid7


def price_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of catalog products priced exactly: ``amount = round(base_price × quantity, 2)`` half-up.

    An inner join on the exact product id; the catalog side is a fixed dimension,
    broadcast by Spark while it is under the size-checked broadcast threshold.
    """
    price = products.select("product_id", "base_price")
    amount = F.round(
        F.col("base_price").cast("decimal(30,10)") * F.col("quantity").cast("decimal(10,0)"), 2
    ).cast("double")
    return orders.join(price, "product_id", "inner").select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "base_price",
        amount.alias("amount"),
        "transaction_date",
        "source_file",
    )


def expired_files(events: DataFrame, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Landed files whose landing time is at or before ``as_of - days``, with their row counts."""
    from tidemark.operators.clean import as_timestamp

    limit = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (
        events.where(F.col("landed_at") <= limit)  # one value per file, so the filter reaches the scan
        .groupBy("source_file")
        .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"))
    )


def assign_line_keys(lines: DataFrame, seed: int = 42) -> DataFrame:
    """A reproducible UUIDv7 ``row_key`` per landed line, ordered by its file's landing time."""
    return lines.select(
        "source_file",
        "line_no",
        uuid7(F.unix_millis("landed_at"), line_key(), seed).alias("row_key"),
    )
