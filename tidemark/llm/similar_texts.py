"""Join texts whose five-word shingles overlap, by recursive splitting on shared shingles.

Texts of equal words are one class from the start. In each run, every remaining text
follows a path: at each step it goes to the bucket of one of its own shingles, sampled by a
hash that all texts share, so two texts stay together with a chance equal to their Jaccard
similarity. A bucket is split only while it is large ("Scalable and Robust Set Similarity
Join", Christiani, Pagh and Sivertsen, ICDE 2018). Runs are repeated until even a pair that
is split at every step is found with the chance asked for.

Small buckets are compared pair by pair. Buckets that stay large hold many similar texts;
they are compared in blocks, each pair of blocks in a task of its own, so nothing is left
out and no group has to fit in one task. A pair that meets in several runs counts in the
first. Sampled minima screen the pairs and the full shingle sets decide; links leave a task
as one row per text, never as a list of pairs.

A text of fewer than five words is one shingle. Null texts and texts without words match
nothing and are their own class. Repeated rows count as copies. Texts are told apart by a
digest of their words, not by id, so rows that share an id may hold different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tidemark.llm.corpus import LOWER, slices, text_batches, texts, whole_groups, with_id
from tidemark.operators.graph import connected_components
from tidemark.session import checkpoint_dir, table

SHINGLE = 5
DEPTH = 2
#: Odd multipliers that mix 64-bit hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of five words."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1) if len(h) else 0
    out = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        out = (out ^ h[k : k + n]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def words_digest(words: list[bytes]) -> bytes | None:
    return xxhash.xxh3_128_digest(b" ".join(words)) if words else None


@F.arrow_udf(BinaryType())
def text_digest(column: pa.Array) -> pa.Array:
    return pa.array([words_digest(t.translate(LOWER).split()) for t in texts(column)], pa.binary())


def sampled(tokens: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, the smallest hash over the set: equal for two sets with a chance of their similarity."""
    best = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(tokens), 4096):
        np.minimum(best, ((tokens[a : a + 4096, None] ^ seeds) * MIX).min(0), out=best)
    return best


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair that is split at every step has met with the chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def sketches(docs: DataFrame, id_col: str, text_col: str, runs: int) -> DataFrame:
    """Per text: a digest of its words, and the sampled minima that steer its paths."""
    schema = with_id(docs, id_col, [StructField("words", BinaryType()), StructField("minima", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(17).integers(0, 2**63, runs * DEPTH).astype(np.uint64)
        for part in slices(batches):
            words, minima = [], []
            for text in texts(part.column(1)):
                own = text.translate(LOWER).split()
                words.append(words_digest(own))
                minima.append(sampled(shingles(own), seeds).tobytes() if own else None)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(words, pa.binary()), pa.array(minima, pa.binary())], names=schema.names)

    return text_batches(docs.select(id_col, text_col)).mapInArrow(run, schema)


def bucket_paths(classes: DataFrame, runs: int) -> DataFrame:
    """Each class's bucket after each step of each run, as one number a step."""
    steps = ", ".join(f"b{d} long" for d in range(DEPTH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, runs, DEPTH)
            path, out = np.broadcast_to(np.arange(1, runs + 1, dtype=np.uint64) * MIX, m.shape[:2]), []
            for d in range(DEPTH):
                path = (path ^ m[:, :, d]) * MIX
                path = path ^ (path >> np.uint64(31))
                out.append(pa.array(path.ravel().view(np.int64)))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(m)), runs)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.tile(np.arange(runs, dtype=np.int32), len(m))), *out], names=["id", "run", *(f"b{d}" for d in range(DEPTH))])

    return classes.select("id", "minima").mapInArrow(run, f"id {classes.schema['id'].dataType.simpleString()}, run int, {steps}")


def split_buckets(paths: DataFrame, bucket_rows: int) -> DataFrame:
    """The bucket in which each path ends: the first with few texts, or the last one. Texts that end alone are left out."""
    ended, left = None, paths
    for d in range(DEPTH):
        sizes = left.groupBy(f"b{d}").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        left = left.join(sizes, f"b{d}")
        small = (F.col("size") <= bucket_rows) if d < DEPTH - 1 else F.lit(True)
        part = left.where(small).select("id", "run", F.col(f"b{d}").alias("bucket"), F.ceil(F.col("size") / bucket_rows).cast("int").alias("blocks"))
        ended = part if ended is None else ended.unionByName(part)
        left = left.where(~small).drop("size")
    return ended


def block_pairs(ended: DataFrame, runs: int) -> DataFrame:
    """One row for each text and pair of blocks that it is compared in; ``met`` holds its buckets in all runs."""
    own = ended.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("by_run"), F.collect_list(F.struct("run", "bucket", "blocks")).alias("all"))
    rows = own.select("id", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.element_at("by_run", r), F.lit(0))).alias("met"), F.inline("all"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "run"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return rows.select(F.xxhash64("bucket", low, high).alias("task"), "id", "run", "block", (low == high).alias("same"), "met")


def first_meetings(met: np.ndarray, run: int, block: np.ndarray, same: bool) -> np.ndarray:
    """Pairs of a group that are compared here: not in an earlier run, and each pair of blocks once."""
    new = np.triu(np.ones((len(met), len(met)), bool), 1)
    if not same:
        new &= block[:, None] != block[None, :]
    for r in range(run):
        new &= (met[:, None, r] != met[None, :, r]) | (met[:, None, r] == 0)
    return new


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from the tokens that at least two sets share."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, step = np.zeros((len(sets), len(sets)), np.float32), 4096
    for a in range(0, int(shared.sum()), step):
        i, j = np.searchsorted(column, [a, a + step])
        part = np.zeros((len(sets), min(step, int(shared.sum()) - a)), np.float32)
        part[owner[i:j], column[i:j] - a] = 1
        total += part @ part.T
    return total


def smallest_linked(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's linked component."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def screen(pairs: DataFrame, similarity: float) -> DataFrame:
    """Keep a text in a task only if its sampled minima agree with another's there as those of similar texts do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches):
            minima = np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            met = batch.column(5).flatten().to_numpy().reshape(batch.num_rows, -1)
            runs, blocks, same = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3, 4))
            n = minima.shape[1]
            least = n * similarity - 5 * math.sqrt(n * similarity * (1 - similarity))
            keep = np.zeros(batch.num_rows, bool)
            for a, b in zip(bounds, bounds[1:], strict=False):
                if b - a > 1:
                    alike = sum((minima[a:b, None, k] == minima[None, a:b, k]).astype(np.int16) for k in range(n)) >= least
                    alike &= first_meetings(met[a:b], runs[a], blocks[a:b], same[a])
                    keep[a:b] = alike.any(0) | alike.any(1)
            yield batch.filter(pa.array(keep)).select(range(6))

    return pairs.mapInArrow(run, StructType(pairs.schema.fields[:6]))


def compare(rows: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison within each task: per text its links to others (copies included) and one linked text."""
    kind = rows.schema["id"].dataType
    schema = StructType([StructField("id", kind), StructField("links", LongType()), StructField("linked", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in whole_groups(batches):
            for a, b in zip(bounds, bounds[1:], strict=False):
                part = batch.slice(a, b - a)
                sets = [shingles(t.translate(LOWER).split()) for t in texts(part.column(7))]
                both = overlaps(sets)
                sizes = np.array([len(s) for s in sets])
                met = part.column(5).flatten().to_numpy().reshape(len(sets), -1)
                new = first_meetings(met, part.column(2)[0].as_py(), part.column(3).to_numpy(), part.column(4)[0].as_py())
                linked = new & (both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3)
                linked |= linked.T
                links = linked @ part.column(6).to_numpy()
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(links, pa.int64()), part.column(1).take(pa.array(smallest_linked(linked)))], names=schema.names)

    return rows.mapInArrow(run, schema)


def join_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, recall: float = 0.9999, bucket_rows: int = 1024
) -> DataFrame:
    """Every row's ``class_id`` (smallest id among the texts linked to it, directly or through others) and ``n_links``,
    the number of other rows whose similarity to it is at least ``similarity``."""
    checkpoint_dir(docs.sparkSession)
    runs = runs_needed(similarity, recall)
    found = sketches(docs, id_col, text_col, runs).withColumnRenamed(id_col, "id").checkpoint()
    classes = (
        found.where("words is not null").groupBy(F.col("words").alias("id"))
        .agg(F.min(found["id"]).alias("least"), F.count(F.lit(1)).alias("copies"), F.first("minima").alias("minima"))
    ).where("least is not null").checkpoint()

    pairs = block_pairs(split_buckets(bucket_paths(classes, runs).checkpoint(), bucket_rows), runs)
    pairs = pairs.join(classes.select("id", "minima"), "id").select("task", "id", "run", "block", "same", "met", "minima")
    likely = screen(pairs.repartition("task").sortWithinPartitions("task"), similarity)

    wanted = likely.join(classes.select("id", "copies"), "id")
    rows = wanted.join(docs.select(text_digest(text_col).alias("id"), F.col(text_col).alias("text")).dropDuplicates(["id"]), "id")
    rows = rows.select("task", "id", "run", "block", "same", "met", "copies", "text").repartition("task").sortWithinPartitions("task")
    links = compare(rows, similarity).checkpoint()

    edges = links.where("id != linked").select(F.col("id").alias("src"), F.col("linked").alias("dst")).distinct()
    grouped = connected_components(links.select(F.col("id").alias("node")).distinct(), edges)
    counted = links.groupBy("id").agg(F.sum("links").alias("links")).join(grouped, F.col("id") == F.col("node")).select("id", "links", "component")
    counted = classes.select("id", "least", "copies").join(counted, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    smallest = counted.groupBy("component").agg(F.min("least").alias("class_id"))
    known = counted.join(smallest, "component").select(F.col("id").alias("words"), "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return found.select("id", "words").join(known, "words", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(table(spark, data_dir, "documents"))
