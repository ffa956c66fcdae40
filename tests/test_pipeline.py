"""Daily run and incremental load: restarts, reruns and a failing gate."""

import datetime as dt
import os
import uuid

import pytest

from tidemark.operators import clean as CL
from tidemark.operators import quality as Q


def _rows(df):
    return sorted((tuple(str(v) for v in r)) for r in df.collect())


def test_unfit_columns_fail_the_load(spark):
    layout = spark.createDataFrame([], CL.SILVER_DDL).schema
    Q.require_schema(spark, layout)
    changed = spark.createDataFrame([], CL.SILVER_DDL).drop("amount").selectExpr("*", "1 AS extra").schema
    with pytest.raises(ValueError, match=r"amount \(missing\), extra \(unexpected\)"):
        Q.require_schema(spark, changed)

