"""Every query with a SQL restatement must return the same rows as DuckDB over the same tables."""

import os

import pytest

from tidemark.plans import reference_sql
from tidemark.plans.registry import JOBS

from compare import assert_same_rows, duck

ORDERED = {"daily_revenue", "top_products", "top_products_by_volume", "top_customers"}


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_query_matches_sql(spark, sf_mid, name):
    got = JOBS[name](spark, sf_mid)
    want = duck(reference_sql.ALL[name], sf_mid)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with nulls and repeated keys")
    got = JOBS[name](spark, odd)
    want = duck(reference_sql.ALL[name], odd)
    assert_same_rows(got, want, ordered=name in ORDERED)
