"""Text normalisation for keys and labels.

Customer ids only need trimming and upper-casing, which stay JVM-side. Labels such
as payment methods and discount codes also need Unicode NFKC folding (full-width
letters, non-breaking spaces), which Spark has no built-in for; that one step is an
Arrow-batched pandas UDF, and callers apply it after pre-aggregating on the raw
label so it runs once per distinct spelling, not once per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex white space at either end of a value.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Value with white space removed at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def customer_key(c: Column | str = "customer_id") -> Column:
    """Customer id trimmed of white space and upper-cased: ``' c0123 '`` and ``'C0123'`` are one customer."""
    return F.upper(strip_space(c))


def _fold(value: str | None, case: str, collapse: bool, empty_is_null: bool) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value)
    text = " ".join(text.split()) if collapse else text.strip()
    if empty_is_null and text == "":
        return None
    return text.lower() if case == "lower" else text.upper()


@pandas_udf(StringType())
def _fold_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, "lower", True, False), na_action="ignore")


@pandas_udf(StringType())
def _fold_upper_empty_null(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, "upper", False, True), na_action="ignore")


def payment_method_label(c: Column | str) -> Column:
    """NFKC, trimmed, inner white space collapsed to one space, lower-cased; null stays null.

    Hyphen characters are kept as they are.
    """
    return _fold_lower(_col(c))


def discount_code_label(c: Column | str) -> Column:
    """NFKC, trimmed and upper-cased, inner characters kept; null or empty gives null."""
    return _fold_upper_empty_null(_col(c))
