"""Reproducible time-ordered keys (UUID version 7) computed as column expressions.

A key is 48 bits of epoch milliseconds, the version nibble ``7``, 12 bits of entropy,
the variant bits ``10`` and 62 more bits of entropy. The entropy is taken from the
MD5 of ``"<seed>:<row key text>"``, so the same row always gets the same key on any
partitioning, and keys sort by time to the millisecond.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid7(millis: Column, key_text: Column, seed: int = 42) -> Column:
    """Lower-case 8-4-4-4-12 UUIDv7 text from epoch ``millis`` and a row's unique ``key_text``."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), key_text))
    ms = F.lpad(F.lower(F.hex(millis)), 12, "0")
    variant = F.lower(F.hex(F.conv(F.substring(h, 4, 1), 16, 10).cast("int") % 4 + 8))
    return F.concat_ws(
        "-",
        F.substring(ms, 1, 8),
        F.substring(ms, 9, 4),
        F.concat(F.lit("7"), F.substring(h, 1, 3)),
        F.concat(variant, F.substring(h, 5, 3)),
        F.substring(h, 8, 12),
    )


def line_key(source_file: Column | str = "source_file", line_no: Column | str = "line_no") -> Column:
    """Unique text of a landed line: ``<source_file>#<line_no>``."""
    sf = F.col(source_file) if isinstance(source_file, str) else source_file
    ln = F.col(line_no) if isinstance(line_no, str) else line_no
    return F.concat(sf, F.lit("#"), ln.cast("string"))
