"""Remove passages of three or more lines that an earlier document already has.

Every three consecutive lines form a window; windows overlap, so a longer passage is a row
of windows. All windows are shuffled once, as digests with their places, and sorted. A window
found more than once keeps its first occurrence, in order of document id and line, and all later
occurrences go; covered lines are merged, so a repeated passage
goes as one piece. Blank lines are skipped when windows are formed, and go with the passage
around them. White space at the ends of a line does not matter.

A passage can also stand on a single line. Lines of over 162 characters are therefore first
broken into three or more short ones, at sentence ends and, in long sentences, between words;
from here on, "line" means these. A text of one or two lines is a window as a whole.

Null and empty texts stay as they are. Rows with the same id and text count as one document:
they are cut alike and never make each other's lines repeats. Rows that share only the id are
documents of their own, in order of the CRC-32 of their texts; so are rows without an id.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidemark.llm.corpus import slices, text_batches, with_id
from tidemark.session import table

WINDOW = 3
SHORT = 80
#: Sentences, joined until they have 40 characters, so that three of them are a passage and not just "Yes. No. Why?".
SENTENCES = re.compile(r"""(?s).{40,}?(?:[.!?]["'”’)]*(?=\s)|[。！？])\s*|.+""")
PIECES = re.compile(rf"(?s).{{1,{SHORT}}}(?:\s+|$)|.{{{SHORT}}}")


def short_lines(text: str) -> list[list[str]]:
    """The lines of a text, each as the short lines that it is broken into. These depend on nothing outside the line."""
    found = []
    for line in text.split("\n"):
        own = line.strip()
        parts = [line]
        if len(own) > 2 * (SHORT + 1):
            parts = [p for s in SENTENCES.findall(own) for p in PIECES.findall(s)]
            at = line.index(own)
            parts[0], parts[-1] = line[:at] + parts[0], parts[-1] + line[at + len(own) :]
        found.append(parts)
    return found


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The digest of each window in two halves, its document's id and CRC-32, and its place: first and last line in one number."""
    schema = with_id(docs, id_col, [StructField(c, LongType()) for c in ("crc", "place", "high", "low")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            digests, rows, crcs, places = [], [], [], []
            for row, text in enumerate(part.column(1).to_pylist()):
                parts = chain.from_iterable(short_lines(text or ""))
                lines = [(k, xxhash.xxh3_128_digest(line.encode())) for k, x in enumerate(parts) if (line := x.strip())]
                windows = max(len(lines) - WINDOW + 1, min(len(lines), 1))
                for a in range(windows):
                    own = lines[a : a + WINDOW]
                    digests.append(xxhash.xxh3_128_digest(b"".join(d for _, d in own)))
                    places.append(own[0][0] << 32 | own[-1][0])
                rows += [row] * windows
                crcs += [zlib.crc32((text or "").encode())] * windows
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T.copy()
            ids = part.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in (crcs, places, *halves))], names=schema.names)

    return text_batches(docs.select(id_col, text_col)).mapInArrow(run, schema).withColumnRenamed(id_col, "id")


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the places of windows whose first occurrence is elsewhere."""
    first_to_last = Window.partitionBy("high", "low").orderBy("id", "crc", "place")
    later = line_windows(docs, id_col, text_col).withColumn("n", F.dense_rank().over(first_to_last)).where("n > 1")
    return later.groupBy("id", "crc").agg(F.collect_set("place").alias("places"))


def cut_lines(text: str | None, places: list[int]) -> tuple[str | None, int, int, int]:
    """The text without the covered lines, its lines, removed lines and removed pieces; blank lines are not counted."""
    whole = short_lines(text or "")
    lines = [*chain.from_iterable(whole)]
    solid = np.array([bool(x.strip()) for x in lines])
    cover = np.zeros(len(lines) + 1, np.int64)
    for place in places:
        cover[place >> 32] += 1
        cover[(place & 0xFFFFFFFF) + 1] -= 1
    gone = np.cumsum(cover)[:-1] > 0
    pieces = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
    kept = text
    if pieces:
        left = iter(~gone)
        rest = ([x for x in parts if next(left)] for parts in whole)
        kept = "\n".join("".join(parts) for parts in rest if parts)
    return kept, int(solid.sum()), int((solid & gone).sum()), pieces


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", result: str = "lines") -> DataFrame:
    """``docs`` with one more column, a struct of the cut ``text``, ``n_lines``, ``n_removed`` and ``n_pieces``."""

    fields = ["text", "n_lines", "n_removed", "n_pieces"]

    @F.arrow_udf("text string, n_lines long, n_removed long, n_pieces long")
    def cut(text: pa.Array, places: pa.Array) -> pa.Array:
        rows = (cut_lines(t.as_py(), p.as_py() or ()) for t, p in zip(text, places, strict=True))
        kinds = pa.struct(list(zip(fields, [pa.string(), pa.int64(), pa.int64(), pa.int64()], strict=True)))
        return pa.array([dict(zip(fields, row, strict=True)) for row in rows], kinds)

    later = repeated_windows(docs, id_col, text_col).select(F.col("id").alias("__id"), F.col("crc").alias("__crc"), F.col("places").alias("__places"))
    crc = F.crc32(F.encode(F.coalesce(docs[text_col], F.lit("")), "UTF-8"))
    joined = docs.join(later, docs[id_col].eqNullSafe(later["__id"]) & (crc == later["__crc"]), "left")
    return joined.select(*(docs[c] for c in docs.columns if c != result), cut(docs[text_col], later["__places"]).alias(result))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    return remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "lines.*")
