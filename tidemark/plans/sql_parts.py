"""Shared DuckDB expressions for the SQL that restates each query.

These are the same rules the Spark code applies, written for DuckDB over the same
Parquet tables: money rounded half-up to cents with NaN skipped, strict event-time
parsing, and the customer key.
"""

CENTS = "ROUND(TRY_CAST(amount AS DECIMAL(38,10)), 2)"
REVENUE = f"CAST(COALESCE(SUM({CENTS}), 0) AS DOUBLE)"
CUSTOMER = r"upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'))"


def strict_time(col: str = "transaction_date") -> str:
    """Timestamp from text of the exact form yyyy-MM-dd HH:mm:ss, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"
    )


def micros(col: str) -> str:
    return f"epoch_us(CAST({col} AS TIMESTAMP))"
