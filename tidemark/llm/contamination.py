"""Benchmark decontamination with a positional inverted index over the training texts.

The index is stored: each row holds the postings of a run of documents, with every word's
sorted positions. A test item is cut into windows of consecutive words. In each index row a
window's rarest word gives the candidate places; the position lists of its other words,
shifted by their place in the window, are intersected with them from rare to frequent.
What is left are exact occurrences, or occurrences whose words are moved by up to ``slop``
places for proximity matches. Searching needs no shuffle, and a frequent word costs no more
than its occurrences near rare ones.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Null or empty
texts and items have no words and match nothing. An item shorter than a window is one
window. Matches never cross documents; repeated rows each get their own result.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tidemark.llm.corpus import arrow_type, slices, text_batches, texts
from tidemark.session import scratch_path, table

#: Word bytes as they are, A-Z lower-cased, everything else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Free positions between two documents; more than a window and its slop can span.
GAP = 128
MAX_SLOP = 32


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 4 << 20) -> DataFrame:
    """Postings of all documents, one row for each run of about ``slice_bytes`` of text.

    ``terms`` are the row's distinct words, ``counts`` their occurrences and ``positions`` the
    sorted positions of the first word, then of the second, and so on.
    """
    ids = docs.schema[id_col].dataType
    binary = [StructField(k, BinaryType()) for k in ("terms", "counts", "positions")]
    schema = StructType(
        [StructField("row", StringType()), StructField("ids", ArrayType(ids)), StructField("sizes", ArrayType(IntegerType())), *binary]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=slice_bytes):
            local: defaultdict[bytes, int] = defaultdict(count().__next__)
            found, sizes = [], []
            for text in texts(part.column(1)):
                own = words(text)
                sizes.append(len(own))
                found.append(np.fromiter(map(local.__getitem__, own), np.int32, len(own)))
            starts = first_positions(np.array(sizes))
            terms = np.concatenate(found)
            places = (np.arange(len(terms)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)).astype(np.int32)
            order = np.argsort(terms, kind="stable")
            values = [
                [uuid.uuid4().hex], pa.array([part.column(0).to_pylist()], pa.list_(arrow_type(StructField("", ids)))), [sizes],
                [b" ".join(local)], [np.bincount(terms, minlength=len(local)).astype(np.int32).tobytes()], [places[order].tobytes()],
            ]
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, arrow_type(f)) for v, f in zip(values, schema, strict=True)], names=schema.names
            )

    return text_batches(docs.select(id_col, text_col)).mapInArrow(run, schema)


def first_positions(sizes: np.ndarray) -> np.ndarray:
    """Where each document's words begin in its index row."""
    return np.cumsum(sizes + GAP) - sizes - GAP


class TestWindows:
    """The windows of a block of test items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.terms: defaultdict[bytes, int] = defaultdict(count().__next__)
        owners: defaultdict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            own = [self.terms[w] for w in words((text or "").encode())]
            for k in range(max(1, len(own) - size + 1) if own else 0):
                owners[tuple(own[k : k + size])].add(item)
        self.terms = dict(self.terms)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        self.windows = np.full((len(owners), size), -1, np.int64)
        for k, w in enumerate(owners):
            self.windows[k, : len(w)] = w
        self.owners = list(owners.values())

    def find(self, terms: list[bytes], counts: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each window that occurs in an index row, with the positions where it starts."""
        ends = np.cumsum(counts, dtype=np.int64)
        low, many = np.zeros(len(self.terms) + 1, np.int64), np.zeros(len(self.terms) + 1, np.int64)
        for local, term in enumerate(terms):
            if (k := self.terms.get(term)) is not None:
                low[k], many[k] = ends[local] - counts[local], counts[local]
        many[-1] = np.iinfo(np.int64).max  # beyond the end of a short window
        occurrences = many[self.windows]
        for w in np.flatnonzero(occurrences.min(1, initial=many[-1]) > 0):
            places = np.argsort(occurrences[w], kind="stable")[: self.lengths[w]]
            starts = None
            for at in places:
                k = self.windows[w, at]
                own = positions[low[k] : low[k] + many[k]]
                if starts is None:
                    starts = own.astype(np.int64) - at
                else:
                    near = np.searchsorted(own, starts + at - slop)
                    there = own[np.minimum(near, len(own) - 1)]
                    starts = starts[(near < len(own)) & (there <= starts + at + slop)]
                if not len(starts):
                    break
            else:
                yield w, starts


def search(index: DataFrame, windows: TestWindows, slop: int = 0) -> DataFrame:
    """Per indexed document: its words, the numbers of those inside a match, and the matching items."""
    if not 0 <= slop <= MAX_SLOP:
        raise ValueError(f"slop must be between 0 and {MAX_SLOP}")
    fields = [
        StructField("row", StringType()), StructField("place", IntegerType()), StructField("id", index.schema["ids"].dataType.elementType),
        StructField("n_words", LongType()), StructField("hit_words", ArrayType(IntegerType())), StructField("items", ArrayType(StringType())),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row, ids, sizes, terms, counts, positions = (batch.column(c)[k] for c in range(6))
                sizes = np.array(sizes.as_py(), np.int64)
                starts = first_positions(sizes)
                covered = np.zeros(int((sizes + GAP).sum()) + 1, np.int32)
                items = [set() for _ in sizes]
                numbers = [np.frombuffer(x.as_buffer(), np.int32) for x in (counts, positions)]
                for w, at in windows.find(terms.as_py().split(), *numbers, slop):
                    at = np.maximum(at, 0)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + windows.lengths[w], -1)
                    for doc in np.unique(np.searchsorted(starts, at, "right") - 1):
                        items[doc] |= windows.owners[w]
                hit = np.cumsum(covered) > 0
                hits = [np.flatnonzero(hit[a : a + n]) if own else [] for a, n, own in zip(starts, sizes, items, strict=True)]
                values = [[row.as_py()] * len(sizes), range(len(sizes)), ids.values, sizes, hits, [sorted(x - {None}) for x in items]]
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v, arrow_type(f)) for v, f in zip(values, fields, strict=True)],
                    names=[f.name for f in fields],
                )

    return index.select("row", "ids", "sizes", "terms", "counts", "positions").mapInArrow(run, StructType(fields))


def find_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0, item_col: str = "item_id", text_col: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Matches of all test items in all indexed documents.

    Items are searched in blocks of about ``block_bytes`` of text, so what a task holds is
    bounded however large the benchmark is; a document's matches in all blocks are merged.
    """
    total = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = None
    for b in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == b).select(F.col(item_col).cast("string"), text_col)
        part = search(index, TestWindows([tuple(r) for r in items.collect()], window), slop)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("row", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found


def stored_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of ``docs``, written to the shared folder and read back."""
    path = scratch_path(docs.sparkSession, "positional-index")
    positional_index(docs, id_col, text_col).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie inside a ten-word passage of a benchmark item."""
    found = find_contamination(stored_index(table(spark, data_dir, "documents")), table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
    )
