"""Group vectors around k centroids, finding the nearest centroid by the threshold algorithm.

Every dimension has a list of the centroids, sorted by value. A vector walks each list outward
from its own value, all lists in step, and measures every centroid that it meets. The squared
gaps at the frontier of the walk add up to the least distance that a centroid not yet met can
have. Once that sum exceeds the best measured distance, the search ends.

Components are integers, so sums, means and distances are exact and don't depend on how the
rows are dealt. Each round is one pass over the vectors: a task adds up its vectors by
centroid, and only k rows a task are shuffled. Nothing but the centroids reaches the driver.

Vectors count if they have exactly the given number of components, none of them null, NaN or
infinite; others are left out. A component beyond ``LIMIT`` counts as ``LIMIT``, so that
distances fit 64 bits. Repeated ids are rows of their own. With fewer than k vectors there is
one centroid for each; with none the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tidemark.llm.corpus import with_id
from tidemark.session import table

LIMIT = 1 << 27
FAR = np.iinfo(np.int64).max
#: Vectors are searched in blocks of this many, which keeps a task's arrays small.
BLOCK = 4096


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and the components of those times ``scale``, rounded down."""
    whole = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    parts = column.filter(whole).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(parts).all(axis=1)
    kept = whole.to_numpy(zero_copy_only=False).copy()
    kept[kept] = finite
    return kept, np.clip(np.floor(parts[finite] * scale), -LIMIT, LIMIT).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one on a tie, and its squared distance."""
    k, size = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # One value beyond all others at either end, which no walk chooses.
    ends = np.full((1, size), 8 * LIMIT)
    values = np.concatenate([-ends, np.take_along_axis(centroids, order, axis=0), ends])
    order = np.concatenate([order[:1], order, order[:1]])
    lists = np.arange(size)

    measured = np.full((len(vectors), k), FAR)
    above = np.empty(vectors.shape, np.int64)
    for j in lists:
        above[:, j] = np.searchsorted(values[:, j], vectors[:, j])
    below, walking, at = above - 1, np.arange(len(vectors)), vectors
    while len(walking):
        down, up = at - values[below, lists], values[above, lists] - at
        lower = down <= up
        gap = np.where(lower, down, up)
        met = np.zeros((len(walking), k), bool)
        met[np.arange(len(walking))[:, None], order[np.where(lower, below, above), lists]] = True
        for c in range(k):
            new = walking[met[:, c] & (measured[walking, c] == FAR)]
            measured[new, c] = np.square(vectors[new] - centroids[c]).sum(axis=1)
        best = measured[walking].min(axis=1)
        on = (np.square(gap).sum(axis=1) <= best) & (measured[walking] == FAR).any(axis=1)
        below, above = (below - lower)[on], (above + ~lower)[on]
        walking, at = walking[on], at[on]
    number = measured.argmin(axis=1)
    return number, measured[np.arange(len(vectors)), number]


class CentroidClusters:
    """Vectors of ``df`` and the centroids fitted to them so far (an array of k rows)."""

    def __init__(self, df: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> None:
        self.rows, self.id_col, self.size, self.scale = df.select(id_col, vector_col), id_col, size, scale
        self.centroids = np.empty((0, size), np.int64)

    def begin(self, k: int, seed: int) -> None:
        """Take as centroids the k vectors whose ids, after the seed and a colon, have the smallest SHA-256 in hex."""
        size, scale = self.size, self.scale
        schema = with_id(self.rows, self.id_col, [StructField("parts", ArrayType(LongType()))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept, vectors = integer_vectors(batch.column(1), size, scale)
                parts = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * size, vectors.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), parts], names=schema.names)

        rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(self.id_col).cast("string")), 256)
        first = self.rows.mapInArrow(run, schema).orderBy(rank.asc_nulls_last(), "parts").limit(k).collect()
        self.centroids = np.array([r.parts for r in first], np.int64).reshape(-1, size)

    def totals(self) -> tuple[list[int], list[list[int]], list[int]]:
        """Per centroid: how many vectors are nearest to it, their sums by component and the sum of their distances."""
        size, scale, centroids = self.size, self.scale, self.centroids
        k = len(centroids)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Distances are added up in halves of 32 bits, which can't overflow.
            sums = np.zeros((k, size + 3), np.int64)
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    _, vectors = integer_vectors(batch.column(1).slice(start, BLOCK), size, scale)
                    number, distance = nearest(vectors, centroids)
                    for c in np.unique(number):
                        mine = number == c
                        halves = (distance[mine] >> 32).sum(), (distance[mine] & 0xFFFFFFFF).sum()
                        sums[c] += np.array([*vectors[mine].sum(axis=0), *halves, mine.sum()])
            c, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(place), pa.array(sums[c, place])], names=["cluster", "place", "total"])

        found = self.rows.mapInArrow(run, "cluster long, place long, total long")
        sums = np.zeros((k, size + 3), object)
        for cluster, place, total in found.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            sums[cluster, place] = int(total)
        return list(sums[:, -1]), [list(s[:size]) for s in sums], [(int(s[size]) << 32) + int(s[size + 1]) for s in sums]

    def improve(self) -> None:
        """Move every centroid to the mean of its vectors, rounded down; one without vectors stays."""
        counts, sums, _ = self.totals()
        for c, n in enumerate(counts):
            if n:
                self.centroids[c] = [total // n for total in sums[c]]

    def assign(self) -> DataFrame:
        """Each vector's id, the number of its ``cluster`` and its squared ``distance`` to the centroid."""
        size, scale, centroids = self.size, self.scale, self.centroids
        schema = with_id(self.rows, self.id_col, [StructField("cluster", LongType()), StructField("distance", LongType())])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    kept, vectors = integer_vectors(part.column(1), size, scale)
                    found = nearest(vectors, centroids)
                    yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(kept)), *map(pa.array, found)], names=schema.names)

        return self.rows.mapInArrow(run, schema)


def cluster_vectors(
    df: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> CentroidClusters:
    """Fit k centroids in the given number of rounds."""
    clusters = CentroidClusters(df, id_col, vector_col, size, scale)
    clusters.begin(k, seed)
    if len(clusters.centroids):
        for _ in range(rounds):
            clusters.improve()
    return clusters


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whole embedding with its cluster, its distance, the summed distances and a digest of its centroid."""
    clusters = cluster_vectors(table(spark, data_dir, "embeddings"))
    inertia = clusters.totals()[2]
    about = [
        (c, min(inertia[c], FAR), min(sum(inertia), FAR), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(clusters.centroids.tolist())
    ]
    per_cluster = spark.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    found = clusters.assign().join(F.broadcast(per_cluster), "cluster")
    return found.select("vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
