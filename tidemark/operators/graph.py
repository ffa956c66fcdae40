"""Connected components of products linked by shared customer-day baskets.

Edges never enumerate all pairs of a basket: each product of a (customer, day)
basket is linked only to the basket's smallest product, which keeps connectivity
with one edge per basket item. Components are then found with the alternating
large-star / small-star rounds of Kiveris et al. ("Connected Components in
MapReduce and Beyond", SoCC 2014), each round a few keyed aggregations and joins.
Lineage is cut every round with ``checkpoint()`` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import customer_key
from tidemark.session import checkpoint_dir


def basket_edges(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Product nodes and star edges ``(src, dst)`` linking basket items to the basket's smallest product."""
    nodes = silver.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("node")).distinct()
    items = (
        silver.where(
            F.col("product_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("event_timestamp").isNotNull()
        )
        .select(
            customer_key("customer_id").alias("c"),
            F.to_date("event_timestamp").alias("d"),
            F.col("product_id").alias("p"),
        )
        .distinct()
    )
    mins = items.groupBy("c", "d").agg(F.min("p").alias("m"))
    edges = (
        items.join(mins, ["c", "d"])
        .where(F.col("p") != F.col("m"))
        .select(F.col("p").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )
    return nodes, edges


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood."""
    both = _both_ways(e)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(m, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    both = _both_ways(e)
    smaller = both.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    linked = smaller.join(m, "src")
    return (
        linked.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .unionByName(linked.select("src", F.col("m").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    Rounds repeat until an edge set stops changing; the final edges form stars
    pointing at each component's minimum.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    e = edges.select("src", "dst").checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(label, nodes["node"] == label["src"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def product_copurchase_components(silver: DataFrame) -> DataFrame:
    """Per product: its co-purchase component (smallest product id) and the component's size."""
    nodes, edges = basket_edges(silver)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), "component", "component_size"
    )
