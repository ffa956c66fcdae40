"""Bronze landing and scans, and the quality rules with passing and failing cases."""

import datetime as dt
import glob
import os

import pytest

from tidemark.operators import quality as Q

REC = (
    "transaction_id string, customer_id string, product_id string, amount double, quantity int, "
    "transaction_date string, discount_code string, payment_method string"
)


def _records(spark):
    # Made-up records, one with nulls and one with NaN.
    return spark.createDataFrame(
        [
            ("T1", "C1", "P1", 10.5, 1, "2026-03-01 10:00:00", None, "card"),
            ("T2", None, "P2", float("nan"), None, "2026-03-01 11:00:00", "SPRING", None),
        ],
        REC,
    )


def test_not_null_and_unique_rules(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", float("nan")), (None, 2.0), ("c", 3.0), ("c", 4.0)],
                               "k string, v double")
    nn = {r.column_name: r.failures for r in Q.check_not_null(df, ["k", "v"]).collect()}
    assert nn == {"k": 1, "v": 1}
    assert Q.check_unique(df, "k").first().failures == 2
    empty = spark.createDataFrame([], "k string, v double")
    assert {r.failures for r in Q.check_not_null(empty, ["k", "v"]).collect()} == {0}
    assert Q.check_unique(empty, "k").first().failures == 0


@pytest.mark.parametrize(
    "hours,status", [(11.99, "pass"), (12, "pass"), (12.01, "warn"), (24, "warn"), (24.01, "error")]
)
def test_freshness_boundaries(spark, hours, status):
    loaded = dt.datetime(2026, 3, 10, 0, 0)
    as_of = loaded + dt.timedelta(hours=hours)
    df = spark.createDataFrame([(loaded,)], "ingested_at timestamp")
    assert Q.freshness(df, "ingested_at", as_of).first().status == status


def test_empty_source_is_stale_and_gate_blocks(spark):
    empty = spark.createDataFrame([], "ingested_at timestamp, k string")
    assert Q.freshness(empty, "ingested_at", "2026-03-10 00:00:00").first().status == "error"
    rules = [Q.Rule("t", "k", "not_null"), Q.Rule("t", "ingested_at", "freshness")]
    report = Q.run_checks({"t": empty}, rules, "2026-03-10 00:00:00")
    with pytest.raises(Q.QualityGateError):
        Q.gate(report)
    fresh = spark.createDataFrame([(dt.datetime(2026, 3, 9, 20), "x")], "ingested_at timestamp, k string")
    assert len(Q.gate(Q.run_checks({"t": fresh}, rules, "2026-03-10 00:00:00"))) == 2
