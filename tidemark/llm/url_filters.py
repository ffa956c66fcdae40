"""URL filters as a sort-merge range join, in DataFrame operations only.

A rule names a host and the start of a path. With a host's labels reversed
("blog.example.com" becomes "com.example.blog."), a host and all its subdomains share
one prefix, so a rule covers one interval of sorted keys, and the intervals of two rules
are either nested or apart. URLs and interval bounds are sorted together and swept once:
between two bounds the stack of open rules stays the same, and a URL takes the stack of
the last bound before it. Among the open rules whose path the URL's path starts with, the
longest one decides.

Rows are dealt to tasks by ranges of (key, id), so a host with a third of all URLs spreads
over many tasks; each range takes over the stack that was open where it begins.

A null URL, or one without "://", has an empty host and path and matches no rule. Rules
with a null or empty host match nothing; of repeated rules one is used. Between rules of
equal length the one on the deeper host wins, then "block" over "allow".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir, table

#: Verdict, host and path of the rules that the page filter applies.
PAGE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
AFTER_ALL = "\U0010ffff"


def lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The lower-cased text between the first "://" and the next "/", "?", "#" or the end."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """A host's labels from the last to the first, each followed by a dot."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def rule_bounds(rules: DataFrame) -> DataFrame:
    """Every place in key order where the set of open rules changes, with the stack that is open from there on.

    Rules of one host form one entry. The entries that can be open at a bound are those on the
    hosts above it, so a bound finds them by its own key's prefixes: as many as a host has labels.
    """
    hosts = (
        rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .select(host_key(lower_ascii(F.col("host"))).alias("k"), F.struct(
            (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("depth"), "verdict",
            F.concat("host", "path").alias("rule"), "path",
        ).alias("rule"))
        .groupBy("k").agg(F.collect_set("rule").alias("own"))
    )
    labels = F.split(F.col("k"), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    stacks = (
        hosts.select("k", F.explode(above).alias("up"))
        .join(hosts.select(F.col("k").alias("up"), "own"), "up")
        .groupBy("k").agg(F.array_sort(F.collect_list(F.struct(F.length("up").alias("n"), "up", "own"))).alias("open"))
    )
    flat = lambda entries: F.flatten(F.transform(entries, lambda e: e["own"]))
    opening = stacks.select(F.col("k").alias("key"), flat(F.col("open")).alias("stack"), F.length("k").alias("order"))
    closing = stacks.select(
        F.concat("k", F.lit(AFTER_ALL)).alias("key"), flat(F.slice("open", 1, F.size("open") - 1)).alias("stack"), (-F.length("k")).alias("order")
    )
    return opening.unionByName(closing)


def match_rules(urls: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, winning rule and verdict of every URL; ``rules`` has ``verdict``, ``host`` and ``path``."""
    spark = urls.sparkSession
    checkpoint_dir(spark)
    rows = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    bounds = rule_bounds(rules)
    together = rows.select(host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url"), F.lit(0).alias("order"), "id", "host", "path").unionByName(
        bounds.select("key", F.lit(0).alias("is_url"), "order", "stack"), allowMissingColumns=True
    )
    # The ranges are written down once: a second sampling could cut them elsewhere.
    dealt = together.repartitionByRange("key", "is_url", "order", "id").withColumn("part", F.spark_partition_id()).checkpoint()

    order = ["key", "is_url", "order"]
    last = dealt.where("is_url = 0").groupBy("part").agg(F.max_by("stack", F.struct(*order)).alias("left_open"))
    parts = dealt.select("part").distinct().join(last, "part", "left")
    begun = parts.select("part", F.last("left_open", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("begun"))
    swept = dealt.withColumn(
        "open", F.last("stack", ignorenulls=True).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    ).where("is_url = 1")
    fits = F.filter(F.coalesce("open", "begun"), lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(r["size"], r["depth"], r["verdict"], r["rule"])))
    return swept.join(begun, "part").withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL by ``PAGE_RULES``."""
    return match_rules(table(spark, data_dir, "pages"), spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string"))
