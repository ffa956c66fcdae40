"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over every byte of a text. Their strongest response within each of
many overlapping chunks is kept, the chunks' responses are averaged over the whole text,
and a small dense layer turns them into one probability of good quality. A chunk of varied
prose excites most filters and a chunk that repeats itself only a few, so repetition shows
as well as odd characters.

The network is trained on a bounded sample of labelled documents; scoring reads every byte
of every text, tile by tile, so memory does not grow with a text's length. Null and empty
texts get the score of a text of padding. Without labels of both kinds every score is the
share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.corpus import fold, slices, text_batches, texts
from tidemark.session import table

WIDTH, FILTERS, HIDDEN = 6, 16, 12
#: Filter responses are first maximised over cells; a chunk is so many cells, and the next chunk starts STEP cells on.
CELL, CHUNK, STEP = 64, 8, 6
TILE = 1 << 17
#: Texts with at least this score count as good.
GOOD_SCORE = 0.7


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each padded with zero bytes to whole cells, and each text's number of cells.

    A text also begins with as many zero bytes as a filter reaches on, so no filter sees two texts.
    """
    cells = np.array([-(-(len(t) + WIDTH - 1) // CELL) for t in texts])
    lead = b"\0" * (WIDTH - 1)
    data = b"".join((lead + t).ljust(c * CELL, b"\0") for t, c in zip(texts, cells, strict=True))
    return np.frombuffer(data + lead, np.uint8), cells


def chunk_bounds(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end cell of every chunk, and each text's number of chunks. The chunks of a text cover all its cells."""
    chunks = 1 + np.maximum(0, -(-(cells - CHUNK) // STEP))
    first = np.cumsum(cells) - cells
    k = np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    start = np.repeat(first, chunks) + k * STEP
    return start, np.minimum(start + CHUNK, np.repeat(first + cells, chunks)), chunks


class ByteNetwork:
    """The network's weights, its scoring and its training step."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.p = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "dense": rng.normal(0, 0.4, (FILTERS + 1, HIDDEN)).astype(np.float32),
            "dense_bias": np.zeros(HIDDEN, np.float32),
            "out": rng.normal(0, 0.4, HIDDEN).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }
        self.constant: float | None = None

    def prepare(self) -> None:
        """Add up the filters of neighbouring bytes, so that one lookup serves two bytes."""
        w = self.p["filters"]
        self.pairs = [(w[k][None, :, :] + w[k + 1][:, None, :]).reshape(65536, FILTERS) for k in range(0, WIDTH, 2)]

    def cell_responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in each cell."""
        n = len(data) - WIDTH + 1
        out = np.empty((n // CELL, FILTERS), np.float32)
        for a in range(0, n, TILE):
            b = min(a + TILE, n)
            part = data[a : b + WIDTH - 1].astype(np.uint16)
            both = part[:-1] | part[1:] << 8
            r = self.pairs[0][both[: b - a]]
            for k in (1, 2):
                r += self.pairs[k][both[2 * k : 2 * k + b - a]]
            out[a // CELL : b // CELL] = r.reshape(-1, CELL, FILTERS).max(1)
        return out

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Per text, the mean over its chunks of each filter's strongest response in the chunk, and how far it fills one."""
        data, cells = padded(texts)
        start, end, chunks = chunk_bounds(cells)
        strongest = np.vstack([self.cell_responses(data), np.zeros((1, FILTERS), np.float32)])
        best = np.maximum.reduceat(strongest, np.stack([start, end], 1).ravel())[::2]
        return self.averaged(best, chunks, texts)

    @staticmethod
    def averaged(best: np.ndarray, chunks: np.ndarray, texts: list[bytes]) -> np.ndarray:
        mean = np.add.reduceat(np.maximum(best, 0), np.cumsum(chunks) - chunks) / chunks[:, None]
        fill = np.log2([1 + min(len(t), CELL * CHUNK) for t in texts]) / 2
        return np.column_stack([mean, fill]).astype(np.float32)

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled @ self.p["dense"] + self.p["dense_bias"], 0)
        return hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.p["out"] + self.p["out_bias"], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each whole text."""
        return np.full(len(texts), self.constant) if self.constant is not None else self.combine(self.pooled(texts))[1]

    def gradients(self, texts: list[bytes], y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        data, cells = padded(texts)
        start, end, chunks = chunk_bounds(cells)
        n = len(data) - WIDTH + 1
        w = self.p["filters"]
        r = sum(w[k][data[k : k + n]] for k in range(WIDTH)).reshape(-1, CELL, FILTERS)
        place = r.argmax(1) + (np.arange(len(r)) * CELL)[:, None]
        top = r.max(1)
        options = np.minimum(start[:, None] + np.arange(CHUNK), end[:, None] - 1)
        which = np.take_along_axis(options, top[options].argmax(1), 1)
        best, at = np.take_along_axis(top, which, 0), np.take_along_axis(place, which, 0)
        pooled = self.averaged(best, chunks, texts)
        hidden, p = self.combine(pooled)

        d_out = ((p - y) * weight / weight.sum()).astype(np.float32)
        d_hidden = np.outer(d_out, self.p["out"]) * (hidden > 0)
        d_best = np.repeat(d_hidden @ self.p["dense"][:-1].T / chunks[:, None], chunks, 0) * (best > 0)
        d_filters = np.zeros_like(w)
        columns = np.broadcast_to(np.arange(FILTERS), at.shape)
        for k in range(WIDTH):
            np.add.at(d_filters[k], (data[at + k], columns), d_best)
        return {
            "filters": d_filters, "dense": pooled.T @ d_hidden, "dense_bias": d_hidden.sum(0), "out": hidden.T @ d_out, "out_bias": d_out.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], y: np.ndarray, epochs: int, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
        """Adam over shuffled batches; both kinds of label weigh the same in total."""
        if not len(y) or y.min() == y.max():
            self.constant = float(y.mean()) if len(y) else 0.5
            return self
        rng = np.random.default_rng(seed)
        weight = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        m, v = ({k: np.zeros_like(x) for k, x in self.p.items()} for _ in range(2))
        steps, t = epochs * -(-len(y) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for a in range(0, len(y), batch):
                i = order[a : a + batch]
                t += 1
                for k, g in self.gradients([texts[j] for j in i], y[i], weight[i]).items():
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.999 * v[k] + 0.001 * g * g
                    self.p[k] -= rate * (1 - t / (steps + 1)) * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
        return self


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_label: int = 1200,
    most_bytes: int = 1 << 15,
    epochs: int = 6,
) -> ByteNetwork:
    """Fit the network on the whole texts of at most ``rows_per_label`` documents of each label, drawn by a hash of their id.

    Documents of over ``most_bytes`` are not drawn, which bounds what the driver holds.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).dropDuplicates(["id"])
    sizes = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("size")).where(F.col("size") <= most_bytes)
    fit = known.join(sizes, "id", "left_semi")
    drawn = [fit.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(rows_per_label) for y in (0, 1)]
    texts = text_batches(docs).select(F.col(id_col).alias("id"), text.alias("text")).where(F.octet_length("text") <= most_bytes)
    rows = texts.join(drawn[0].unionByName(drawn[1]), "id").orderBy("id", "text").collect()
    parts, y = [bytes(r["text"]) for r in rows], np.array([float(r["y"]) for r in rows])
    # Short texts are rare among the labels; the ends of longer ones teach what few words of each kind look like.
    sizes = np.random.default_rng(3).integers(8, 256, len(parts))
    return ByteNetwork().fit(parts + [p[-n:] for p, n in zip(parts, sizes, strict=True)], np.tile(y, 2), epochs)


def score_column(network: ByteNetwork, text_col: str = "text") -> Column:
    """The score of every whole text: the probability of good quality."""

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        network.prepare()
        parts = slices([pa.RecordBatch.from_arrays([column], ["text"])], text=0)
        return pa.array(np.concatenate([[], *(network.score(texts(p.column(0))) for p in parts)]), pa.float64())

    return score(F.col(text_col))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    network = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_column(network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
