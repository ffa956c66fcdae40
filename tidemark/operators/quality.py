"""Data-quality rules: not-null, unique, freshness, schema layout and report reconciliation.

Each rule is one aggregation that returns a tiny report DataFrame; several rules over
one table are computed in a single scan. Only these report rows ever reach the
driver (when a gate decides whether to publish).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.money import exact_sum
from tidemark.functions.times import seconds_between

REPORT_DDL = "table_name string, column_name string, rule string, failures bigint, status string"


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``failures`` = null rows (NaN is not null)."""
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in cols))
    return counts.select(
        F.explode(
            F.array(
                *(
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                    for c in cols
                )
            )
        ).alias("r")
    ).select("r.*")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row: ``column_name`` and ``failures`` = distinct non-null values held by more than one row.

    The per-value count is a partially aggregated shuffle, so a hot value costs
    one row per task.
    """
    repeated = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .where(F.col("count") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(col).alias("column_name"), "failures"
    )


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Every non-null value of ``col`` held by two or more rows, with ``n_rows``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def pass_or_error(failures: str = "failures"):
    return F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.lit("error"))


def freshness(
    df: DataFrame,
    col: str,
    as_of: dt.datetime | str,
    warn_after: dt.timedelta = dt.timedelta(hours=12),
    error_after: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """One row: newest ``col``, its age in seconds at ``as_of`` and pass / warn / error.

    Strict comparisons: exactly ``warn_after`` passes, exactly ``error_after`` warns.
    An empty table is an error.
    """
    from tidemark.operators.clean import as_timestamp

    age = seconds_between(as_timestamp(as_of), F.col("max_loaded_at"))
    return (
        df.agg(F.max(col).alias("max_loaded_at"))
        .withColumn("age_seconds", age)
        .withColumn(
            "status",
            F.when(F.col("age_seconds").isNull(), "error")
            .when(F.col("age_seconds") <= warn_after.total_seconds(), "pass")
            .when(F.col("age_seconds") <= error_after.total_seconds(), "warn")
            .otherwise("error"),
        )
    )


@dataclass(frozen=True)
class Rule:
    """A declared check: ``rule`` is ``not_null``, ``unique`` or ``freshness``."""

    table_name: str
    column_name: str
    rule: str


def run_checks(
    tables: dict[str, DataFrame],
    rules: list[Rule],
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """One report row per rule: ``table_name, column_name, rule, failures, status``.

    Not-null rules of one table share one aggregation. Freshness has failures 0
    when it passes and 1 otherwise; its status may be ``warn``.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for r in rules:
        if r.rule == "not_null":
            by_table.setdefault(r.table_name, []).append(r.column_name)
    for name, cols in by_table.items():
        parts.append(
            check_not_null(tables[name], cols)
            .withColumn("table_name", F.lit(name))
            .withColumn("rule", F.lit("not_null"))
            .withColumn("status", pass_or_error())
        )
    for r in rules:
        if r.rule == "unique":
            parts.append(
                check_unique(tables[r.table_name], r.column_name)
                .withColumn("table_name", F.lit(r.table_name))
                .withColumn("rule", F.lit("unique"))
                .withColumn("status", pass_or_error())
            )
        elif r.rule == "freshness":
            if as_of is None:
                raise ValueError("a freshness rule needs as_of")
            parts.append(
                freshness(tables[r.table_name], r.column_name, as_of).select(
                    F.lit(r.column_name).alias("column_name"),
                    F.when(F.col("status") == "pass", 0).otherwise(1).cast("bigint").alias("failures"),
                    F.lit(r.table_name).alias("table_name"),
                    F.lit("freshness").alias("rule"),
                    "status",
                )
            )
        elif r.rule != "not_null":
            raise ValueError(f"unknown rule {r.rule!r}")
    out = parts[0].select("table_name", "column_name", "rule", "failures", "status")
    for p in parts[1:]:
        out = out.unionByName(p.select("table_name", "column_name", "rule", "failures", "status"))
    return out


# The report checks declared for the two gold reports, and silver's freshness rule.
REPORT_RULES = [
    Rule("daily_revenue", "order_date", "not_null"),
    Rule("daily_revenue", "order_date", "unique"),
    Rule("daily_revenue", "total_revenue", "not_null"),
    Rule("top_products", "product_id", "not_null"),
    Rule("top_products", "product_id", "unique"),
    Rule("top_products", "total_revenue", "not_null"),
    Rule("silver_orders", "ingested_at", "freshness"),
]

# The key and amount checks on silver itself.
SILVER_KEY_RULES = [
    Rule("silver_orders", "transaction_id", "not_null"),
    Rule("silver_orders", "transaction_id", "unique"),
    Rule("silver_orders", "amount", "not_null"),
]


class QualityGateError(RuntimeError):
    """Raised when a gate report holds an ``error`` status; nothing is published."""


def gate(report: DataFrame) -> list:
    """Collect the (small) report and raise :class:`QualityGateError` on any error status."""
    rows = report.collect()
    failed = [r for r in rows if r["status"] == "error"]
    if failed:
        raise QualityGateError(
            "quality gate failed: "
            + ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}" for r in failed)
        )
    return rows


# The nine-column silver layout, in order, with Spark type names.
SILVER_LAYOUT = [
    ("transaction_id", "string"),
    ("customer_id", "string"),
    ("product_id", "string"),
    ("amount", "double"),
    ("quantity", "int"),
    ("discount_code", "string"),
    ("payment_method", "string"),
    ("event_timestamp", "timestamp"),
    ("ingested_at", "timestamp"),
]


def validate_schema(
    spark: SparkSession, schema: T.StructType, expected: list[tuple[str, str]] = SILVER_LAYOUT
) -> DataFrame:
    """One row per expected or present column: types and ok / missing / unexpected / type_mismatch.

    Names compare case-insensitively; column order is not checked. Works on the
    schema only, so no data is read.
    """
    present = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}
    want = {n.lower(): (n, t) for n, t in expected}
    rows = []
    for low, (name, t) in want.items():
        actual = present.get(low, (None, None))[1]
        status = "missing" if actual is None else ("ok" if actual == t else "type_mismatch")
        rows.append((name, t, actual, status))
    for low, (name, t) in present.items():
        if low not in want:
            rows.append((name, None, t, "unexpected"))
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string"
    )


def require_schema(spark: SparkSession, schema: T.StructType, expected: list[tuple[str, str]] = SILVER_LAYOUT) -> None:
    """Raise ``ValueError``, naming the columns, unless every column is ``ok``."""
    wrong = validate_schema(spark, schema, expected).where("status != 'ok'").collect()
    if wrong:
        raise ValueError("columns do not fit: " + ", ".join(f"{r.column_name} ({r.status})" for r in wrong))


def exact_totals(report: DataFrame, exact: DataFrame, key: str) -> DataFrame:
    """A report's ``total_revenue`` to the cent.

    A double can't hold the cents of very large sums. So where it equals the ``exact`` sum of the
    same key, rounded to a double, that sum stands for it.
    """
    sums = exact.select(F.col(key).alias("_key"), F.col("total_revenue").alias("_exact"))
    same = F.col("total_revenue") == F.col("_exact").cast("double")
    money = F.when(same, F.col("_exact")).otherwise(F.col("total_revenue").try_cast("decimal(38,2)"))
    return report.join(sums, F.col(key).eqNullSafe(F.col("_key")), "left").select(key, money.alias("total_revenue"))


def reconcile_reports(silver_stg: DataFrame, daily: DataFrame, products: DataFrame) -> DataFrame:
    """Silver revenue against the sums of the daily and product reports; pass when equal to the cent.

    The reports' ``total_revenue`` is a decimal, as ``revenue_by`` and :func:`exact_totals` give it.
    """
    total = silver_stg.agg(exact_sum("amount").alias("s"))
    zero = F.lit(0).cast("decimal(38,2)")
    summed = lambda report: F.coalesce(report.agg(F.sum("total_revenue").cast("decimal(38,2)")).scalar(), zero)
    return total.select("s", summed(daily).alias("d"), summed(products).alias("p")).select(
        F.col("s").cast("double").alias("silver_revenue"),
        F.col("d").cast("double").alias("daily_revenue_sum"),
        F.col("p").cast("double").alias("product_revenue_sum"),
        F.when((F.col("s") == F.col("d")) & (F.col("s") == F.col("p")), "pass").otherwise("error").alias("status"),
    )


def load_audit(silver: DataFrame) -> DataFrame:
    """One row per silver load (``ingested_at``): what it wrote, for load tracking.

    Counts rows, distinct non-null keys, null keys, rows whose event time did not
    parse and zero amounts (where negative or missing amounts were stored), plus
    revenue and the span of event days. A single partially aggregated group-by, so
    a large load costs one buffer per task.
    """
    from tidemark.functions.money import revenue_sum

    return silver.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_keys"),
        F.count_if(F.col("event_timestamp").isNull()).alias("unparsed_times"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
        revenue_sum("amount").alias("revenue"),
        F.min(F.to_date("event_timestamp")).alias("first_event_day"),
        F.max(F.to_date("event_timestamp")).alias("last_event_day"),
    )
