"""New folders for stored data, listings of their files, and removal of what this run wrote."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that this process made, by their bare path. Only files in them are ever deleted.
_made: dict[str, str] = {}


def bare_path(path: str) -> str:
    """A path without scheme and host, so that two spellings of it compare equal."""
    return re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", path)


def new_folder(root: str, label: str) -> str:
    """The path of a fresh folder under ``root``, remembered as made by this run."""
    folder = os.path.join(root, f"{label}-{uuid.uuid4().hex}")
    _made[bare_path(folder)] = folder
    return folder


def same_path(path: Column) -> Column:
    """:func:`bare_path` of a column, with percent escapes resolved."""
    return F.url_decode(F.replace(F.regexp_replace(path, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark lists many folders with one task per core, not one per folder.

    Each task reports some kilobytes of its own to the driver, which for folders with one file is most of what it sends.
    """
    setting, tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), tasks)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def list_files(spark: SparkSession, *paths: str, pattern: str = "*.parquet") -> DataFrame:
    """``path`` and ``bytes`` of the given files and of every file under the given folders; no file is opened."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    with shared_listing(spark):
        found = spark.read.schema(schema).format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(list(paths))
    return found.select("path", F.col("length").alias("bytes"))


def remove_own(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete those of ``paths`` that lie in folders made by this run; returns the deleted ones.

    Files of earlier runs stay: they are for the store's own retention rules.
    """
    removed, store = [], {}
    for path in paths:
        name = bare_path(path)
        folder = next((f for f in map(str, PurePosixPath(name).parents) if f in _made), None)
        if folder:
            own = spark._jvm.org.apache.hadoop.fs.Path(_made[folder] + name[len(folder) :])
            if folder not in store:
                store[folder] = own.getFileSystem(spark._jsc.hadoopConfiguration())
            if store[folder].delete(own, False):
                removed.append(path)
    return removed
