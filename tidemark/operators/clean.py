"""Bronze to silver: clean landed records, keep one survivor per order key, skip keys silver holds.

Every step is a column expression or a keyed shuffle:

* cleaning is one projection (casts, amount clamp, strict time parse, load stamp);
* deduplication is ``row_number() == 1`` over ``(key)`` ordered by the survivor
  order. Spark plans this as a partial ``WindowGroupLimit`` before the exchange, so
  each task forwards at most one row per key and a hot key (for example the null
  key) costs one row per task in the shuffle, not all of its rows;
* "not yet in silver" is a null-safe ``left_anti`` join on the key, so the null key
  matches itself and a rerun appends nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.money import clamp_non_negative
from tidemark.functions.times import parse_event_time

KEY = "transaction_id"

# The nine silver columns, in table order.
SILVER_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "amount",
    "quantity",
    "discount_code",
    "payment_method",
    "event_timestamp",
    "ingested_at",
]
SILVER_DDL = (
    "transaction_id string, customer_id string, product_id string, amount double, "
    "quantity int, discount_code string, payment_method string, "
    "event_timestamp timestamp, ingested_at timestamp"
)

# Columns that pick the survivor among rows of one key, ascending, nulls last.
SURVIVOR_ORDER = [
    "event_timestamp",
    "amount",
    "product_id",
    "customer_id",
    "quantity",
    "discount_code",
    "payment_method",
]


def as_timestamp(at: dt.datetime | str | Column) -> Column:
    """A fixed load time as a timestamp literal (naive datetimes are UTC)."""
    if isinstance(at, Column):
        return at
    if isinstance(at, dt.datetime):
        if at.tzinfo is not None:
            at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        at = at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(at)).cast("timestamp")


# Types of the cleaned columns; all others keep their type.
CLEAN_TYPES = {
    "transaction_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "amount": "double",
    "quantity": "int",
    "discount_code": "string",
    "payment_method": "string",
}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each named column to its type in one projection."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def stamp_ingestion(df: DataFrame, at: dt.datetime | str | Column | None = None) -> DataFrame:
    """Add ``ingested_at``: one load time for the whole write (the current time when ``at`` is None)."""
    return df.withColumn("ingested_at", F.current_timestamp() if at is None else as_timestamp(at))


def drop_raw(df: DataFrame) -> DataFrame:
    """Remove the raw event-time text once ``event_timestamp`` is derived."""
    return df.drop("transaction_date")


def clean_records(
    bronze: DataFrame, ingested_at: dt.datetime | str | Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Silver-shaped rows from bronze records; text is kept byte for byte.

    ``amount`` below 0 or null becomes 0.0 (NaN is kept), ``event_timestamp`` is
    the strictly parsed ``transaction_date`` and ``ingested_at`` is one value for
    the whole write (a column may be passed to stamp each row differently).
    Columns named in ``keep`` are carried through after the nine silver columns.
    The steps are separate functions, but Catalyst collapses them into one projection.
    """
    stamped = stamp_ingestion(bronze, ingested_at)
    typed = cast_columns(stamped.select(*CLEAN_TYPES, "transaction_date", "ingested_at", *keep), CLEAN_TYPES)
    cleaned = typed.withColumns(
        {
            "amount": clamp_non_negative("amount"),
            "event_timestamp": parse_event_time("transaction_date"),
        }
    )
    return drop_raw(cleaned).select(*SILVER_COLUMNS, *keep)


def survivor_order(first: list[Column] | None = None) -> list[Column]:
    """Window ordering: optional leading columns, then :data:`SURVIVOR_ORDER` ascending, nulls last."""
    return list(first or []) + [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER]


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (nulls form one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One survivor per order key: smallest by the survivor order, nulls last."""
    return keep_first(df, keys or [KEY], survivor_order())


def not_in(df: DataFrame, existing: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``existing`` (null equals null)."""
    held = existing.select(F.col(key).alias("_held"))
    return df.join(held, df[key].eqNullSafe(held["_held"]), "left_anti")


def new_silver_rows(
    bronze: DataFrame, silver: DataFrame, ingested_at: dt.datetime | str | Column
) -> DataFrame:
    """Cleaned survivors of ``bronze`` whose key ``silver`` does not hold: exactly the rows to append."""
    survivors = deduplicate(clean_records(bronze, ingested_at))
    return not_in(survivors, silver).select(*SILVER_COLUMNS)


def repair_duplicates(silver: DataFrame) -> DataFrame:
    """Keep the first load of each order key: earliest ``ingested_at``, then the survivor order.

    Rows with a null key are not one order, so they keep one row per distinct load time.
    """
    load_of_null = F.when(F.col(KEY).isNull(), F.col("ingested_at"))
    return keep_first(
        silver.withColumn("_null_load", load_of_null),
        [KEY, "_null_load"],
        survivor_order([F.col("ingested_at").asc_nulls_last()]),
    ).select(*SILVER_COLUMNS)


def latest_versions(bronze: DataFrame) -> DataFrame:
    """Per non-null key, the cleaned bronze row landed last (``ingested_at`` = its ``landed_at``)."""
    cleaned = clean_records(bronze.where(F.col(KEY).isNotNull()), F.col("landed_at"))
    return keep_first(cleaned, [KEY], survivor_order([F.col("ingested_at").desc_nulls_last()]))


def upsert_latest(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Merged table: each bronze key's latest version replaces all silver rows of that key.

    Silver rows of other keys, and rows with a null key, are kept unchanged. Applying
    the same bronze again gives the same table.
    """
    latest = latest_versions(bronze).select(*SILVER_COLUMNS)
    kept = silver.join(bronze.select(KEY).where(F.col(KEY).isNotNull()).distinct(), KEY, "left_anti")
    return kept.select(*SILVER_COLUMNS).unionByName(latest)


def retain(df: DataFrame, time_col: str, as_of: dt.datetime | str, days: int = 30) -> DataFrame:
    """Rows whose ``time_col`` is strictly after ``as_of - days``; rows at the limit expire."""
    limit = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.where(F.col(time_col) > limit)


def expire_load_partitions(spark, table_name: str, as_of: dt.datetime | str, days: int = 30) -> list[str]:
    """Expire a silver table partitioned by ``load_date`` (the UTC date of ``ingested_at``).

    A load day expires once all of it is at least ``days`` old at ``as_of``, i.e. the
    whole partition lies at or before ``as_of - days``; it is dropped as a
    partition, without rewriting the rest of the table.
    """
    from tidemark.sources.tables import drop_partitions_through

    limit = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    last_day = (limit - dt.timedelta(days=days) - dt.timedelta(days=1)).date().isoformat()
    return drop_partitions_through(spark, table_name, "load_date", last_day)
