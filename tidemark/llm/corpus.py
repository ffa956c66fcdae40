"""Walk a text column as UTF-8 bytes inside tasks, and shared schema helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Maps the bytes A-Z to a-z and leaves every other byte as it is.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Texts are taken from Arrow batches in slices of about this many bytes, so a batch of long texts stays small.
SLICE_BYTES = 4 << 20


#: Spark hands texts to Python in batches of about this many bytes, whatever the number of rows.
BATCH_BYTES = 8 << 20


def text_batches(df: DataFrame) -> DataFrame:
    """``df``, after bounding the session's Arrow batches by bytes: ten thousand long texts would fill an executor."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch into slices whose texts (column number ``text``) hold about ``limit`` bytes; one text is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def with_id(df: DataFrame, id_col: str, fields: list[StructField]) -> StructType:
    """Result schema: the id column as ``df`` has it, then ``fields``."""
    return StructType([StructField(id_col, df.schema[id_col].dataType), *fields])


def map_texts(
    df: DataFrame, id_col: str, text_col: str, fields: list[StructField], start: Callable[[], Callable[[list[bytes]], list[list]]]
) -> DataFrame:
    """One result row per document, computed from whole texts without a shuffle.

    ``start()`` runs once per task and returns a function from a list of texts to one
    list of values for each of ``fields``.
    """
    schema = with_id(df, id_col, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in slices(batches):
            columns = work(texts(part.column(1)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, arrow_type(f)) for c, f in zip(columns, fields, strict=True))],
                names=schema.names,
            )

    return text_batches(df.select(id_col, text_col)).mapInArrow(run, schema)


def arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote under the shared folder and no longer reads, in whatever store it lies."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffled files as soon as the query that wrote them ends, for jobs that store each step's result."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def fold(id_col: str, n: int) -> F.Column:
    """The remainder of the CRC-32 of the id's text by ``n``: a stable split of the documents."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % n


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Join sorted batches so that no run of equal keys is cut.

    Yields each batch with the bounds of its runs. ``key`` is a column of integers.
    """
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        others = np.flatnonzero(keys != keys[-1])
        last = int(others[-1]) + 1 if len(others) else 0
        if last == 0 and kept and kept[-1].column(key)[-1].as_py() == keys[0]:
            kept.append(batch)
            continue
        kept.append(batch.slice(0, last))
        yield from bounded(kept, key)
        kept = [batch.slice(last)]
    yield from bounded(kept, key)


def bounded(parts: list[pa.RecordBatch], key: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    parts = [p for p in parts if p.num_rows]
    if parts:
        whole = pa.concat_batches(parts)
        keys = whole.column(key).to_numpy()
        yield whole, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
