"""Stand-in tables built from the real catalog: a seeded catalog, orders over it, and their landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import discount_code_label, payment_method_label
from tidemark.operators import synth as SY
from tidemark.session import scratch_path, table
from tidemark.sources import bronze as B

# Time the stand-in tables are made at; the orders share it, as one generated batch does.
SYNTH_AT = dt.datetime(2026, 5, 10, 9, 15, 0)
SEED = 42


def synth_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return SY.synth_catalog(table(spark, data_dir, "products"), SYNTH_AT, SEED)


def usual_labels(events: DataFrame, label: Column, most: int = 5) -> list[str]:
    """The most frequent values of a label column, for stand-in orders to draw from."""
    counts = events.select(label.alias("label")).where("label is not null").groupBy("label").count()
    return [r.label for r in counts.orderBy(F.desc("count"), "label").limit(most).collect()]


def synth_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    events = table(spark, data_dir, "order_events")
    methods, codes = usual_labels(events, payment_method_label("payment_method")), usual_labels(events, discount_code_label("discount_code"))
    return SY.synth_orders(synth_catalog(spark, data_dir), SYNTH_AT, methods or [None], [*codes, None, None], SEED)


def mock_order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stand-in orders as JSON Lines under the load-date folders and read them back."""
    root = scratch_path(spark, "mock-bronze")
    B.land_bronze(synth_orders(spark, data_dir), root, SYNTH_AT)
    return B.read_bronze(spark, root)
