"""Gold reports over staged silver orders.

All reports are plain grouped aggregations: Spark combines partial sums map-side,
so a hot product or customer costs one partial row per task, not a skewed shuffle.
Exact distinct counts are rewritten by Catalyst into a two-level aggregation keyed
by (group, order id), which spreads a hot group's ids across the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.money import cents, exact_sum, revenue_sum, revenue_sum_nullable
from tidemark.functions.text import customer_key, discount_code_label, payment_method_label
from tidemark.operators.clean import repair_duplicates


def revenue_by(stg: DataFrame, key: str) -> DataFrame:
    """Revenue per ``key`` to the cent, as a decimal: what the reports' doubles are rounded from."""
    return stg.groupBy(key).agg(exact_sum("amount").alias("total_revenue"))


def daily_revenue(stg: DataFrame) -> DataFrame:
    """Per order date: distinct non-null orders and revenue; null date kept as a row."""
    return stg.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        revenue_sum("amount").alias("total_revenue"),
    )


def newest_first(daily: DataFrame) -> DataFrame:
    """Order the daily report newest day first, the null date last."""
    return daily.orderBy(F.col("order_date").desc_nulls_last())


def product_sales(stg: DataFrame) -> DataFrame:
    """Per product (null is one group): rows with an order id, units and revenue."""
    return stg.groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        revenue_sum("amount").alias("total_revenue"),
    )


def top_products(stg: DataFrame, k: int = 20, by: str = "total_revenue") -> DataFrame:
    """The ``k`` products with the largest ``by``; nulls rank last, ties on product id.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``k`` and only those reach the final merge.
    """
    return product_sales(stg).orderBy(
        F.col(by).desc_nulls_last(), F.col("product_id").asc_nulls_last()
    ).limit(k)


def total_orders(stg: DataFrame) -> DataFrame:
    """One row: distinct non-null order ids and total revenue (0 and 0.0 when empty)."""
    return stg.agg(
        F.count_distinct("order_id").alias("total_orders"),
        revenue_sum("amount").alias("total_revenue"),
    )


def customer_order_summary(stg: DataFrame) -> DataFrame:
    """Per normalised customer: orders, revenue, units, first and last order time."""
    return (
        stg.where(F.col("customer_id").isNotNull())
        .withColumn("customer", customer_key("customer_id"))
        .groupBy("customer")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            revenue_sum("amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.min("transaction_timestamp").alias("first_order_at"),
            F.max("transaction_timestamp").alias("last_order_at"),
        )
    )


def top_customers(stg: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most revenue; ties on the customer key."""
    return (
        stg.where(F.col("customer_id").isNotNull())
        .withColumn("customer", customer_key("customer_id"))
        .groupBy("customer")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            revenue_sum("amount").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("customer").asc())
        .limit(k)
    )


def revenue_by_category(stg: DataFrame, products: DataFrame) -> DataFrame:
    """Per (order date, category): distinct orders, units and revenue.

    The catalog is a fixed dimension (its size does not grow with orders), so the
    left join broadcasts it when it is under the broadcast threshold and falls
    back to a shuffle join otherwise; unknown or null products get a null category.
    """
    cat = products.select("product_id", "category")
    return (
        stg.join(cat, "product_id", "left")
        .groupBy("order_date", "category")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            revenue_sum("amount").alias("total_revenue"),
        )
    )


__all__ = [
    "daily_revenue",
    "newest_first",
    "product_sales",
    "top_products",
    "total_orders",
    "customer_order_summary",
    "top_customers",
    "revenue_by_category",
    "revenue_sum_nullable",
]


def with_label(df: DataFrame, column: str, label: Callable[[str], Column]) -> DataFrame:
    """Replace a text column by its label, which is worked out once per spelling and joined back."""
    spellings = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_spelling")).distinct()
    labels = spellings.select("_spelling", label("_spelling").alias("_label"))
    return df.join(labels, F.col(column) == F.col("_spelling"), "left").withColumn(column, F.col("_label")).drop("_spelling", "_label")


def order_facts(silver: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order: its first load, with the product's name and category and normalised labels.

    Rows without an order key are left out; an order whose product is unknown stays, with nulls.
    """
    orders = repair_duplicates(silver.where(F.col("transaction_id").isNotNull())).select(
        "transaction_id",
        F.to_date("event_timestamp").alias("order_date"),
        customer_key("customer_id").alias("customer"),
        "product_id",
        "quantity",
        cents("amount").cast("double").alias("amount"),
        "payment_method",
        "discount_code",
    )
    named = orders.join(products.select("product_id", "product_name", "category"), "product_id", "left")
    labelled = with_label(with_label(named, "payment_method", payment_method_label), "discount_code", discount_code_label)
    return labelled.select(
        "transaction_id", "order_date", "customer", "product_id", "product_name", "category", "quantity", "amount", "payment_method", "discount_code"
    )
