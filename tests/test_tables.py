"""Stored-table behaviour: properties, idempotent keyed appends, late files, atomic publishing."""

import datetime as dt
import os

DDL = "transaction_id string, amount double, ingested_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, DDL)


def test_scale_conf_grows_with_input():
    from tidemark.session import scale_conf

    small = scale_conf(1 << 30, 8)
    big = scale_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 51_200
    assert int(scale_conf(100 << 40, 8000, shuffled_bytes=1 << 40)["spark.sql.shuffle.partitions"]) == 16_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
