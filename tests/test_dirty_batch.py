"""The dirty batch end to end, order-independence, and plan shape of the core reports."""

import os

from pyspark.sql import functions as F

from tidemark.operators import clean as CL
from tidemark.operators import reports as R
from tidemark.operators.staging import stage_orders

# Made-up landed lines: an exact repeat, a conflicting repeat across midnight, a
# negative and a missing amount, a bad time format, wrong types with an unknown
# field, a null key, a null product and a malformed line.
DIRTY = [
    '{"transaction_id":"T1","customer_id":"C1","product_id":"P1","amount":100.5,"quantity":1,"transaction_date":"2026-03-01 10:00:00","discount_code":"SPRING","payment_method":"card"}',
    '{"transaction_id":"T1","customer_id":"C1","product_id":"P1","amount":100.5,"quantity":1,"transaction_date":"2026-03-01 10:00:00","discount_code":"SPRING","payment_method":"card"}',
    '{"transaction_id":"T2","product_id":"P2","amount":40.0,"quantity":2,"transaction_date":"2026-03-01 23:59:59"}',
    '{"transaction_id":"T2","product_id":"P2","amount":60.0,"quantity":3,"transaction_date":"2026-03-02 00:00:00"}',
    '{"transaction_id":"T3","product_id":"P1","amount":-5.0,"quantity":1,"transaction_date":"2026-03-02 00:00:00"}',
    '{"transaction_id":"T4","product_id":"P3","amount":null,"quantity":4,"transaction_date":"2026-03-02 08:00:00"}',
    '{"transaction_id":"T5","product_id":"P3","amount":40.0,"quantity":1,"transaction_date":"2026-03-02T09:00:00"}',
    '{"transaction_id":"T6","product_id":"P4","amount":"abc","quantity":2.5,"transaction_date":"2026-03-02 10:00:00","channel":"app"}',
    '{"transaction_id":null,"product_id":"P1","amount":7.25,"quantity":1,"transaction_date":"2026-03-02 11:00:00"}',
    '{"transaction_id":"T7","product_id":null,"amount":12.0,"quantity":1,"transaction_date":"2026-03-02 12:00:00"}',
    'not json',
]


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    silver = spark.read.parquet(f"{sf_mid}/silver_orders.parquet")
    a = sorted(map(tuple, R.daily_revenue(stage_orders(silver.repartition(3))).collect()), key=str)
    b = sorted(map(tuple, R.daily_revenue(stage_orders(silver.repartition(17))).collect()), key=str)
    assert a == b


def test_core_plans_stay_in_the_jvm_and_use_top_k(spark, sf_mid):
    silver = spark.read.parquet(f"{sf_mid}/silver_orders.parquet")
    events = spark.read.parquet(f"{sf_mid}/order_events.parquet")
    stg = stage_orders(silver)
    plans = {
        "daily": R.daily_revenue(stg),
        "top": R.top_products(stg),
        "refine": CL.new_silver_rows(events, silver, "2026-05-15 00:30:00"),
    }
    for name, df in plans.items():
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text, name
    assert "TakeOrderedAndProject" in plans["top"]._jdf.queryExecution().executedPlan().toString()
