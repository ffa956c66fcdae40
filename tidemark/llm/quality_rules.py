"""Quality rules: text statistics judged by an isolation forest.

Each document gets the counts that common web-text rules use. Two hard rules reject
very short and mostly repeated texts. The rest is judged by an isolation forest (Liu,
Ting and Zhou, "Isolation Forest", ICDM 2008): random splits of the statistics isolate
unusual documents after few steps, so a short mean path marks an anomaly. The path
length below which a document is rejected is calibrated on labelled rows. Every labelled
row takes part in both; path lengths have three decimals, so counts by path stay few.

Null and empty texts have no words and fail the length rule. Repeated rows get equal
results. With no labelled rows, or none of low quality, only the hard rules decide.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField

from tidemark.llm.corpus import map_texts
from tidemark.session import checkpoint_dir, table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
#: Levels of a tree, which bound its size however many rows it is grown from.
TREE_DEPTH = 8
SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"!?;:"


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    w = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    twice = times[which] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(twice) + k] |= twice
    return int(covered.sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text. Words are runs of bytes other than ASCII white space."""
    words = text.split()
    solid = b"".join(words)
    lines = [x for x in text.split(b"\n") if x.strip()]
    having = lambda marks: len(solid) - len(solid.translate(None, marks))
    chars = len(solid.decode("utf-8", "replace"))
    return (
        len(words), chars, having(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), having(CAPITALS), having(MARKS),
    )


def features(c: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as shares, so that a text's length alone never makes it unusual.

    Repetition is left to the hard rule: sound texts repeat lines too, and would look unusual here.
    """
    words, chars = (np.maximum(np.asarray(c[k], float), 1) for k in ("n_words", "word_chars"))
    return np.stack(
        [np.log1p(c["n_symbols"] / words), np.sqrt(c["n_capitals"] / chars), np.log1p(c["n_marks"] / words), np.log(chars / words)],
        axis=1,
    )


def usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean steps to isolate one of ``n`` points by random splits."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), (n == 2) * 1.0)


def grow_tree(rows: np.ndarray, tree_rows: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random splits of ``rows``, as arrays of split column, split value and leaf path by node. The order of rows does not matter.

    Trees of few rows tell anomalies best, as in larger ones extreme values take up the splits. So
    every row counts as a share of one where there are more than ``tree_rows``, and a split
    lies between the smallest and the largest value that so many rows would have on average.
    """
    share = min(1, tree_rows / max(len(rows), 1))
    size = 2**TREE_DEPTH
    column, value, path = np.full(size, -1), np.zeros(size), np.zeros(size)
    todo = [(1, rows, 0)]
    while todo:
        node, x, depth = todo.pop()
        weight = share * len(x)
        outer = int((len(x) - weight) / (weight + 1))
        ordered = np.sort(x, 0)
        low, high = (ordered[outer], ordered[-1 - outer]) if weight >= 2 else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        if depth == TREE_DEPTH - 1 or not len(varied):
            path[node] = depth + usual_path(weight)
            continue
        k = rng.choice(varied)
        at = rng.uniform(low[k], high[k])
        column[node], value[node] = k, at
        todo += [(2 * node, x[x[:, k] < at], depth + 1), (2 * node + 1, x[x[:, k] >= at], depth + 1)]
    return column, value, path


class IsolationForest:
    """Trees made by :func:`grow_tree`."""

    def __init__(self, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.trees = trees

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path over all trees, to three decimals; short paths mark anomalies."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, path in self.trees:
            node = np.ones(len(rows), np.int64)
            for _ in range(TREE_DEPTH - 1):
                k = column[node]
                node = np.where(k >= 0, 2 * node + (rows[every, k] >= value[node]), node)
            total += path[node]
        return np.round(total / max(len(self.trees), 1), 3)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rule statistics of every whole text."""
    work = lambda found: [list(c) for c in zip(*map(statistics, found), strict=True)]
    return map_texts(docs, id_col, text_col, [StructField(k, LongType()) for k in COUNTS], lambda: work)


def hard_rules(min_words: int, max_repeat_percent: int) -> F.Column:
    """True where a text is too short or mostly repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def grow_forest(rows: DataFrame, id_col: str, trees: int, tree_rows: int) -> IsolationForest:
    """Trees grown side by side from all ``rows``.

    Rows are dealt to the trees by a hash of their id. Each goes to one tree at least, and to
    more where the trees would otherwise have fewer than about ``tree_rows`` rows.
    """
    found = rows.count()
    if not found:
        return IsolationForest([])
    shares = min(trees, math.ceil(trees * tree_rows / found))
    dealt = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(shares)), lambda n: F.pmod(F.xxhash64(id_col, n), F.lit(trees))))

    def grow(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        tree = grow_tree(features({k: part[k].to_numpy() for k in COUNTS}), tree_rows, np.random.default_rng(key))
        return pd.DataFrame({"tree": key, **{k: [v] for k, v in zip(("split", "at", "path"), tree, strict=True)}})

    grown = rows.select(*COUNTS, F.explode(dealt).alias("tree")).groupBy("tree").applyInPandas(grow, "tree long, split array<long>, at array<double>, path array<double>")
    return IsolationForest([tuple(map(np.asarray, r[1:])) for r in sorted(grown.collect())])


def calibrated_threshold(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, max_loss: float) -> float:
    """The path length that rejects most low-quality rows while losing at most ``max_loss`` of the good ones.

    ``good`` and ``bad`` count the rows of either kind that have each of the ascending ``paths``.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    lost, caught = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    return float(paths[np.argmax(np.where(lost <= max_loss, caught - lost, -1))])


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    trees: int = 200,
    tree_rows: int = 64,
    max_loss: float = 0.005,
) -> DataFrame:
    """Every document's statistics, ``base_failed``, mean ``path_length`` and ``kept``.

    The forest and its threshold come from all labelled documents that pass the hard rules.
    Texts are read once: their statistics are kept in the session's checkpoint folder.
    """
    checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs, id_col, text_col).withColumn("base_failed", hard_rules(min_words, max_repeat_percent)).checkpoint()
    good = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg((F.min(label_col) > 0).alias("good"))
    known = stats.where(~F.col("base_failed")).join(good, id_col)
    forest = grow_forest(known, id_col, trees, tree_rows)

    @F.pandas_udf(DoubleType())
    def path_length(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.path_length(features({k: c.to_numpy() for k, c in zip(COUNTS, columns, strict=True)})))

    by_path = known.groupBy(path_length(*COUNTS).alias("path")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    counts = by_path.orderBy("path").toPandas()
    threshold = calibrated_threshold(*(counts[k].to_numpy() for k in ("path", "good", "bad")), max_loss)
    return stats.withColumn("path_length", path_length(*COUNTS)).withColumn(
        "kept", (~F.col("base_failed") & (F.col("path_length") >= F.lit(threshold))).cast(BooleanType())
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    judged = judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "path_length")
