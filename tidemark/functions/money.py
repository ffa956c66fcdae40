"""Money and value-cleaning column expressions.

Revenue is summed in cents as ``decimal(28,2)`` rather than as raw doubles: each
amount is rounded half-up to two places first and NaN is skipped, so sums are
exact, repeatable and independent of partitioning and summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """Amount rounded half-up to cents as ``decimal(28,2)``; null, NaN and infinite amounts give null."""
    a = _col(amount)
    return F.when(a.isNull() | F.isnan(a), F.lit(None)).otherwise(
        F.coalesce(F.round(a.try_cast("decimal(38,10)"), 2), a.try_cast("decimal(38,2)")).try_cast(MONEY)
    )


def exact_sum(amount: Column | str) -> Column:
    """Sum of cent-rounded amounts, NaN skipped, as a decimal; 0 when nothing is summable."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast(MONEY))


def revenue_sum(amount: Column | str) -> Column:
    """:func:`exact_sum` as a double."""
    return exact_sum(amount).cast("double")


def revenue_sum_nullable(amount: Column | str) -> Column:
    """Like :func:`revenue_sum` but null when no amount in the group is summable."""
    return F.sum(cents(amount)).cast("double")


def clamp_non_negative(amount: Column | str) -> Column:
    """Keep an amount that is at least 0, otherwise 0.0 (null and negatives become 0.0).

    NaN is kept, because ``NaN >= 0`` is true in Spark.
    """
    a = _col(amount)
    return F.when(a >= 0, a).otherwise(F.lit(0.0))
