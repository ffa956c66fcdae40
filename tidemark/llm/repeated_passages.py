"""Remove every byte of 200-byte strings that occur more than once in a corpus.

Sorting all suffixes of a large corpus in one place is not possible, so equal strings are
first brought together. Every 200-byte string has an anchor: its 32-byte piece with the
smallest hash, at the same offset wherever the string occurs. Strings that follow each other
in a text mostly share an anchor and form one stretch. Only stretches whose anchor occurs
elsewhere can repeat, and equal stretches need no further look. The different ones around
one anchor are sorted together as a shard by an induced suffix array, whose permuted common
prefixes show each 200-byte string that occurs twice. Thousands of different
stretches around one longer text, as in a notice that many documents hold, would outgrow a
shard: there, the digests of all 200-byte strings are counted instead, which spreads over tasks.

Strings never cross documents. Null and empty texts and texts under 200 bytes lose nothing.
Rows that repeat an id count as one document's copies: each loses what any of them loses at
the same place, and equal rows are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidemark.llm.corpus import remove_scratch, slices, texts
from tidemark.llm.suffix_array import common_prefixes, suffix_array
from tidemark.session import scratch_path, table

ANCHOR = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A text is looked through in pieces of this many string starts, so that memory does not grow with its length.
PIECE = 1 << 20
#: Stretches are sorted together until a shard holds this many bytes.
SHARD = 1 << 20
#: More different stretches than this under one key, about 1.5 MB, are not sorted in one place.
MANY = 4096
#: Rows made from stretches are handed to Spark in batches of about this many.
ROWS = 1 << 16
#: Ends a stretch in a shard; no UTF-8 text holds this byte.
BREAK = b"\xff"


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Anchor, first start and last start of each run of ``length``-byte strings that share an anchor."""
    for piece in range(0, len(text) - length + 1, PIECE):
        data = text[piece : piece + PIECE + length - 1]
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        n = len(data) - ANCHOR + 1
        h = words[:n] * MIX
        for k in range(8, ANCHOR, 8):
            h = ((h ^ (h >> np.uint64(31))) + words[k : k + n]) * MIX
        place = np.uint64(2 * PIECE - 1)
        h = (h & ~place) | np.arange(n, dtype=np.uint64)
        wide, width = length - ANCHOR + 1, 1
        while 2 * width <= wide:
            h = np.minimum(h[:-width], h[width:])
            width *= 2
        if width < wide:
            h = np.minimum(h[: len(h) - wide + width], h[wide - width :])
        anchor = (h & place).astype(np.int64)
        firsts = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        lasts = np.append(firsts[1:], len(anchor)) - 1
        yield from zip((anchor[firsts] + piece).tolist(), (firsts + piece).tolist(), (lasts + piece).tolist(), strict=True)


def anchored(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Per stretch: its anchor's hash, its own digest, document, place and size."""
    schema = StructType([
        StructField("anchor", LongType()), StructField("stretch", BinaryType()), StructField("id", docs.schema[id_col].dataType),
        StructField("at", LongType()), StructField("size", LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = [
                (xxhash.xxh3_64_intdigest(text[k : k + ANCHOR]), xxhash.xxh3_128_digest(text[a : b + length]), row, a, b + length - a)
                for row, text in enumerate(texts(part.column(1)))
                for k, a, b in stretches(text, length)
            ]
            if rows:
                anchors, digests, row, at, size = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(anchors, np.uint64).view(np.int64)), pa.array(digests, pa.binary()), part.column(0).take(pa.array(row)), pa.array(at), pa.array(size)],
                    names=schema.names,
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def sides(text: bytes, length: int) -> set[int]:
    """Keys under which a stretch is sorted. A repeated string reaches far beyond its anchor on one side at least,
    so two stretches that share one also share the key of that side's wider surroundings."""
    (anchor, *_), *_ = stretches(text, length)
    reach = (length - ANCHOR) // 2
    found = {xxhash.xxh3_64_intdigest(text[anchor : anchor + ANCHOR + reach], 1)} if anchor + ANCHOR + reach <= len(text) else set()
    return found | ({xxhash.xxh3_64_intdigest(text[anchor - reach : anchor + ANCHOR], 2)} if anchor >= reach else set())


def repeats_in_shard(parts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each stretch, the ranges covered by ``length``-byte strings that another place of the shard has too."""
    data = np.frombuffer(BREAK.join(parts) + BREAK, np.uint8)
    before, common = common_prefixes(data, suffix_array(data))
    sizes = np.array([len(p) + 1 for p in parts])
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes - 1, sizes) - np.arange(len(data))
    twice = (common >= length) & (left >= length)
    repeated = twice.copy()
    repeated[before[twice]] = True
    found = []
    for a, n in zip(starts, sizes, strict=True):
        at = np.flatnonzero(repeated[a : a + n])
        cuts = np.flatnonzero(np.diff(at) > 1) + 1
        found.append([(int(r[0]), int(r[-1]) + length) for r in np.split(at, cuts) if len(r)])
    return found


def sort_shards(rows: DataFrame, length: int) -> DataFrame:
    """Repeated ranges of stretches; ``rows`` (key, stretch, text) come sorted by key, and equal keys stay together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[bytes, bytes] = {}
        group: dict[bytes, bytes] = {}
        key = None

        def out() -> Iterator[pa.RecordBatch]:
            ranges = repeats_in_shard(list(shard.values()), length) if shard else []
            found = [(d, a, b) for d, own in zip(shard, ranges, strict=True) for a, b in own]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["stretch", "from", "to"])
            shard.clear()

        for batch in batches:
            for k, digest, text in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                if k != key:
                    if len(group) > 1:
                        shard.update(group)
                    key, group = k, {}
                    if sum(map(len, shard.values())) > SHARD:
                        yield from out()
                group[digest] = text
        if len(group) > 1:
            shard.update(group)
        yield from out()

    return rows.mapInArrow(run, "stretch binary, from long, to long")


def stretch_texts(docs: DataFrame, holders: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``key``, ``stretch`` and text of one occurrence of each stretch, once for each of its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, own in zip(texts(part.column(1)), part.column(2).to_pylist(), strict=True):
                for s in own:
                    piece = text[s["at"] : s["at"] + s["size"]]
                    if xxhash.xxh3_128_digest(piece) == s["stretch"]:  # else another row of this id holds it
                        rows += [(key - 2**63, s["stretch"], piece) for key in sides(piece, length)]
            if rows:
                keys, digests, pieces = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.binary()), pa.array(pieces, pa.binary())], names=["key", "stretch", "text"])

    wanted = holders.groupBy(F.col("id").alias("holder")).agg(F.collect_list(F.struct("stretch", "at", "size")).alias("own"))
    joined = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(wanted, F.col("id").eqNullSafe(F.col("holder"))).select("id", "text", "own")
    return joined.mapInArrow(run, "key long, stretch binary, text binary")


def count_strings(rows: DataFrame, length: int, path: str) -> DataFrame:
    """Repeated ranges of stretches (stretch, text), from counts of every ``length``-byte string in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS // length):
                part = batch.slice(a, ROWS // length)
                found = part.column(1).to_pylist()
                sizes = np.array([len(x) - length + 1 for x in found])
                strings = [xxhash.xxh3_128_digest(x[k : k + length]) for x in found for k in range(len(x) - length + 1)]
                owner = np.repeat(np.arange(len(found)), sizes)
                starts = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays([pa.array(strings, pa.binary()), part.column(0).take(pa.array(owner)), pa.array(starts)], names=["string", "stretch", "from"])

    rows.select("stretch", "text").distinct().mapInArrow(run, "string binary, stretch binary, from long").write.parquet(path)
    strings = rows.sparkSession.read.parquet(path)
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    # Starts that follow each other have the same distance from their rank, and become one range.
    rank = F.row_number().over(Window.partitionBy("stretch").orderBy("from"))
    found = strings.join(twice, "string").select("stretch", "from", (F.col("from") - rank).alias("run"))
    return found.groupBy("stretch", "run").agg(F.min("from").alias("from"), (F.max("from") + length).alias("to")).drop("run")


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per document, the byte ranges covered by strings that occur more than once."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "stretches")
    anchored(docs, id_col, text_col, length).write.parquet(f"{path}/all")
    found = spark.read.parquet(f"{path}/all")
    common = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", (F.col("n") > MANY).alias("often"))
    found.join(common, "anchor").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    remove_scratch(spark, f"{path}/all")

    kinds = shared.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at", "size")).alias("place"), F.max("often").alias("often"))
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    differing = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("anchor")
    kinds.where("often").groupBy("anchor").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > MANY).select("anchor").write.parquet(f"{path}/large")
    large = spark.read.parquet(f"{path}/large")
    spread = not large.isEmpty()
    few = differing.join(large, "anchor", "left_anti") if spread else differing
    keyed = stretch_texts(docs, kinds.join(few, "anchor").select("stretch", "place.*"), id_col, text_col, length)
    if spread:
        stretch_texts(docs, kinds.where("often").join(large, "anchor").select("stretch", "place.*"), id_col, text_col, length).write.parquet(f"{path}/keyed")
        other = spark.read.parquet(f"{path}/keyed")
        crowded = other.groupBy("key").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > MANY).select("key")
        keyed = keyed.unionByName(other.join(crowded, "key", "left_anti"))
    partly = sort_shards(keyed.repartition("key").sortWithinPartitions("key"), length)
    if spread:
        partly = partly.unionByName(count_strings(other.join(crowded, "key"), length, f"{path}/strings"))
    wholly = kinds.where("n > 1").select("stretch", F.lit(0).cast("long").alias("from"), F.col("place.size").alias("to"))
    ranges = partly.unionByName(wholly).groupBy("stretch").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    placed = shared.select("stretch", "id", "at").join(ranges, "stretch")
    return placed.select("id", "at", F.explode("ranges").alias("r")).groupBy("id").agg(
        F.collect_set(F.struct((F.col("at") + F.col("r.from")).alias("from"), (F.col("at") + F.col("r.to")).alias("to"))).alias("ranges")
    )


def cut_ranges(text: bytes, ranges: list[dict]) -> tuple[bytes, int]:
    """What is left of a text without the ranges, and the number of pieces cut out."""
    kept, at, pieces, end = [], 0, 0, -1
    for a, b in sorted((r["from"], min(r["to"], len(text))) for r in ranges):
        pieces += a > end
        if a > at:
            kept.append(text[at:a])
        at = end = max(at, b)
    return b"".join([*kept, text[at:]]), pieces


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per document: its bytes, removed bytes, removed pieces, and what is left, as bytes."""
    found = repeated_ranges(docs, id_col, text_col, length).withColumnRenamed("id", "own")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(found, F.col("id").eqNullSafe(F.col("own")), "left")
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), *(StructField(k, LongType()) for k in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            own = texts(part.column(1))
            cut = [cut_ranges(t, r or ()) for t, r in zip(own, part.column(2).to_pylist(), strict=True)]
            numbers = [map(len, own), (len(t) - len(k) for t, (k, _) in zip(own, cut, strict=True)), (p for _, p in cut)]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.int64()) for x in numbers), pa.array([k for k, _ in cut], pa.binary())], names=schema.names)

    return rows.select("id", "text", "ranges").mapInArrow(run, schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when all 200-byte repeats go."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
