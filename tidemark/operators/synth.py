"""Seeded stand-in tables: a product catalog shaped like a real one, orders over it, and their landing.

Every value is drawn from the MD5 of ``"<seed>:<field>:<row key>"``, so a row's
values depend only on the seed and its key, never on partitioning or task order,
and a rerun with the same seed gives the same tables. Nothing is generated on the
driver: rows come from the real catalog (one stand-in per product) and from
``explode(sequence(...))`` per stand-in product, so the work spreads with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import uuid7
from tidemark.operators.clean import as_timestamp

_SPAN = float(2**48)


def draw(seed: int, field: str, key: Column) -> Column:
    """A uniform integer in ``[0, 2**48)`` for one field of the row with unique text ``key``."""
    h = F.md5(F.concat(F.lit(f"{seed}:{field}:"), key))
    return F.conv(F.substring(h, 1, 12), 16, 10).cast("bigint")


def uniform(seed: int, field: str, key: Column) -> Column:
    """A uniform double in ``[0, 1)``."""
    return draw(seed, field, key) / F.lit(_SPAN)


def pick(values: list, seed: int, field: str, key: Column) -> Column:
    """One element of ``values``, each equally likely."""
    arr = F.array(*(F.lit(v).cast("string") for v in values))
    return F.element_at(arr, (draw(seed, field, key) % len(values) + 1).cast("int"))


def synth_catalog(products: DataFrame, at: dt.datetime | str, seed: int = 42) -> DataFrame:
    """One stand-in product per row of ``products``: new UUIDv7 id, composed name, a real category, a price.

    A name is put together from the last and first word of the real product's name around the new category.
    Categories are drawn from the distinct categories of ``products`` and prices
    uniformly between its smallest and largest ``base_price``, rounded to cents.
    """
    key = F.col("product_id")
    cats = products.select("category").distinct()
    n_cats = cats.agg(F.count(F.lit(1))).scalar()
    lo = products.agg(F.min("base_price")).scalar()
    hi = products.agg(F.max("base_price")).scalar()
    # The category list is small (one row per label), so numbering it in one task is cheap.
    ranked = cats.select("category", F.dense_rank().over(Window.orderBy("category")).alias("_cat"))
    rows = products.select(
        uuid7(F.unix_millis(as_timestamp(at)), F.concat(F.lit("product:"), key), seed).alias("product_id"),
        (draw(seed, "category", key) % n_cats + 1).cast("int").alias("_cat"),
        F.split(F.trim("product_name"), r"\s+").alias("_words"),
        F.round(lo + (hi - lo) * uniform(seed, "price", key), 2).alias("base_price"),
    )
    return rows.join(ranked, "_cat").select(
        "product_id",
        F.concat_ws(" ", F.element_at("_words", -1), "category", F.element_at("_words", 1)).alias("product_name"),
        "category",
        "base_price",
    )


def synth_orders(
    catalog: DataFrame,
    at: dt.datetime | str,
    payment_methods: list[str],
    discount_codes: list[str | None],
    seed: int = 42,
    max_per_product: int = 4,
) -> DataFrame:
    """Stand-in orders over ``catalog``: 0 to ``max_per_product`` per product, all sharing time ``at``.

    Each order has a full UUIDv7 transaction id after ``TXN-``, a customer
    ``CUST-10000`` to ``CUST-99999``, one of the given payment methods and discount codes, quantity 1 to 5, and amount = list price ×
    quantity rounded to cents, computed in decimal.
    """
    at_ts = as_timestamp(at)
    pid = F.col("product_id")
    n = (draw(seed, "orders", pid) % (max_per_product + 1)).cast("int")
    per = catalog.where(n > 0).select(
        "product_id", "base_price", F.explode(F.sequence(F.lit(1), n)).alias("_i")
    )
    key = F.concat(F.col("product_id"), F.lit("#"), F.col("_i").cast("string"))
    qty = (draw(seed, "quantity", key) % 5 + 1).cast("int")
    price = F.col("base_price").cast("decimal(18,2)")
    return per.select(
        F.concat(F.lit("TXN-"), uuid7(F.unix_millis(at_ts), F.concat(F.lit("order:"), key), seed)).alias(
            "transaction_id"
        ),
        F.concat(F.lit("CUST-"), (draw(seed, "customer", key) % 90000 + 10000).cast("string")).alias("customer_id"),
        "product_id",
        F.round(price * qty, 2).cast("double").alias("amount"),
        qty.alias("quantity"),
        F.date_format(at_ts, "yyyy-MM-dd HH:mm:ss").alias("transaction_date"),
        pick(discount_codes, seed, "discount", key).alias("discount_code"),
        pick(payment_methods, seed, "payment", key).alias("payment_method"),
    )
