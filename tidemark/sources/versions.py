"""Stored tables kept as versions: every change is one commit, and old versions can be read until they expire.

A table has a root folder. Data files are written once, into a new folder for each change, and
never altered. The log says which files make up each version. A commit writes the whole log,
which has one row per version, as a single file under the next number. Readers take the log
with the highest number, so they see a change in full or not at all, and a stop before the
commit leaves the table as it was.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import path_exists
from tidemark.sources.files import bare_path, list_files, new_folder, remove_own, same_path

LOG_DDL = "number long, committed_at long, schema string, files array<struct<path: string, bytes: long, part: string>>"
EPOCH = dt.datetime(1970, 1, 1)
#: Part of rows whose part value is null.
NO_PART = "__HIVE_DEFAULT_PARTITION__"


class DataFile(NamedTuple):
    """A data file; ``part`` names the part of the table it belongs to, if the table is stored in parts."""

    path: str
    bytes: int
    part: str | None = None


class Version(NamedTuple):
    """One version: its commit time in microseconds since 1970, its schema as JSON and its files."""

    number: int
    committed_at: int
    schema: str
    files: list[DataFile]

    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


def as_micros(at: dt.datetime | str | None) -> int:
    """Microseconds since 1970 of a time; one without a zone is UTC, and None is now."""
    at = dt.datetime.now(dt.timezone.utc) if at is None else at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(at)
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (at - EPOCH) // dt.timedelta(microseconds=1)


def merged_schema(old: StructType, new: StructType) -> StructType:
    """The old columns, then those that only ``new`` has."""
    have = {f.name.lower() for f in old}
    return StructType([*old, *(f for f in new if f.name.lower() not in have)])


class VersionedTable:
    """The table whose files and log lie under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def _logs(self) -> str | None:
        folder = os.path.join(self.root, "log")
        return list_files(self.spark, folder).agg(F.max("path")).first()[0] if path_exists(self.spark, folder) else None

    def versions(self) -> list[Version]:
        """Every version that can be read, oldest first."""
        latest = self._logs()
        rows = self.spark.read.schema(LOG_DDL).parquet(latest).collect() if latest else []
        return sorted(Version(r.number, r.committed_at, r.schema, [DataFile(*f) for f in r.files]) for r in rows)

    def version(self, number: int | None = None) -> Version:
        """The version with this number, or the newest one."""
        found = [v for v in self.versions() if number in (None, v.number)]
        if not found:
            raise LookupError(f"{self.root} has no version {'' if number is None else number}".rstrip())
        return found[-1]

    def rows_of(self, version: Version) -> DataFrame:
        """The rows of a version; columns that a file lacks read null."""
        schema = version.columns()
        if not version.files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f.path for f in version.files))

    def read(self, number: int | None = None) -> DataFrame:
        """The rows of the newest version, or of the one with this number."""
        return self.rows_of(self.version(number))

    def write_files(self, df: DataFrame, part: Column | None = None) -> list[DataFile]:
        """Write ``df`` to new files, in a folder of its own for each value of ``part``. They belong to no version yet."""
        folder = new_folder(self.root, "data")
        if part is None:
            df.write.parquet(folder)
        else:
            df.withColumn("__part", part).write.partitionBy("__part").parquet(folder)
        named = re.compile(r"/__part=([^/]*)/[^/]*\Z")
        files = list_files(self.spark, folder).collect()
        return [DataFile(f.path, f.bytes, m[1] if (m := named.search(f.path)) else None) for f in files]

    def _write_log(self, versions: Iterable[Version]) -> None:
        latest = self._logs()
        number = int(latest.split("/")[-2]) + 1 if latest else 1
        while path_exists(self.spark, folder := os.path.join(self.root, "log", f"{number:012d}")):
            number += 1
        self.spark.createDataFrame(list(versions), LOG_DDL).coalesce(1).write.parquet(folder)

    def commit_series(self, changes: Iterable[tuple[list[DataFile], dt.datetime | str | None]], schema: StructType) -> None:
        """Add a version for each list of files and commit time, in order, in one write of the log."""
        held = self.versions()
        first = held[-1].number + 1 if held else 1
        added = [Version(first + n, as_micros(at), schema.json(), files) for n, (files, at) in enumerate(changes)]
        self._write_log([*held, *added])

    def commit(self, files: list[DataFile], schema: StructType, at: dt.datetime | str | None = None) -> None:
        """Make ``files`` the newest version."""
        self.commit_series([(files, at)], schema)

    def adopt(self, df: DataFrame, at: dt.datetime | str | None = None) -> None:
        """Make the files that ``df`` was read from the newest version, where they are. They are never removed."""
        files = list_files(self.spark, *df.inputFiles(), pattern="*").collect()
        self.commit([DataFile(f.path, f.bytes) for f in files], df.schema, at)

    def append(self, df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
        """Add rows, and columns that the table lacks, in one commit; returns the rows as stored. No rows, no commit."""
        held = self.versions()
        files = self.write_files(df)
        stored = self.spark.read.schema(df.schema).parquet(*(f.path for f in files))
        if held and stored.isEmpty():
            remove_own(self.spark, [f.path for f in files])
            return self.spark.createDataFrame([], df.schema)
        schema = merged_schema(held[-1].columns(), df.schema) if held else df.schema
        self.commit([*(held[-1].files if held else []), *files], schema, at)
        return stored

    def replace(self, df: DataFrame, at: dt.datetime | str | None = None, part: Column | None = None) -> None:
        """Replace all rows in one commit."""
        self.commit(self.write_files(df, part), df.schema, at)

    def replace_parts(self, df: DataFrame, part: Column, parts: Iterable[str], at: dt.datetime | str | None = None) -> None:
        """Replace the named parts by the rows of ``df``, which belong to them. Other parts keep their files."""
        gone = set(parts)
        kept = [f for f in self.version().files if f.part not in gone]
        self.commit([*kept, *self.write_files(df, part)], df.schema, at)

    def compact(self, key: str, file_bytes: int = 256 << 20, at: dt.datetime | str | None = None) -> None:
        """Rewrite the newest version into files of about ``file_bytes``, each a range of ``key``, in one commit.

        The other columns break ties, so one value that many rows share, null included, spreads over files.
        """
        version = self.version()
        df = self.rows_of(version)
        order = [key, *(f.name for f in df.schema if f.name != key and f.dataType.typeName() not in ("map", "variant"))]
        n = max(1, math.ceil(sum(f.bytes for f in version.files) / file_bytes))
        self.replace(df.repartitionByRange(n, *order).sortWithinPartitions(*order), at)

    def expire(self, as_of: dt.datetime | str, max_age: dt.timedelta) -> list[int]:
        """Drop versions committed more than ``max_age`` before ``as_of``, but never the newest; returns their numbers.

        Files that no remaining version uses are deleted if this run wrote them.
        """
        versions = self.versions()
        limit = as_micros(as_of) - max_age // dt.timedelta(microseconds=1)
        return self._drop([v for v in versions[:-1] if v.committed_at < limit], versions)

    def _drop(self, dropped: list[Version], versions: list[Version]) -> list[int]:
        gone = {v.number for v in dropped}
        kept = [v for v in versions if v.number not in gone]
        if gone:
            self._write_log(kept)
            used = {f.path for v in kept for f in v.files}
            remove_own(self.spark, sorted({f.path for v in dropped for f in v.files} - used))
        return sorted(gone)

    def rewrite_rows(self, match: Column, changes: dict[str, Column]) -> int:
        """Change the rows that ``match`` in every version; returns how many the newest one has.

        Only files with such rows are written anew, each into files of its own, so every
        version keeps its other files and rows. The old files are deleted if this run wrote them.
        """
        versions = self.versions()
        files = {bare_path(f.path): f for v in versions for f in v.files}
        if not files:
            return 0
        schema = versions[-1].columns()
        rows = self.spark.read.schema(schema).parquet(*(f.path for f in files.values()))
        path = same_path(F.col("_metadata.file_path"))
        hit = {r.path: r["count"] for r in rows.where(match).groupBy(path.alias("path")).count().collect()}
        if not hit:
            return 0
        names = self.spark.createDataFrame([(p, str(n)) for n, p in enumerate(hit)], "__path string, __part string")
        old = self.spark.read.schema(schema).parquet(*(files[p].path for p in hit)).withColumn("__file", path)
        changed = old.withColumns({c: F.when(match, new).otherwise(F.col(c)) for c, new in changes.items()})
        numbered = changed.join(F.broadcast(names), F.col("__file") == F.col("__path")).select(*schema.names, "__part")
        paths, new = list(hit), {p: [] for p in hit}
        for f in self.write_files(numbered, F.col("__part")):
            new[paths[int(f.part)]].append(f)
        swap = lambda f: [n._replace(part=f.part) for n in new[bare_path(f.path)]] if bare_path(f.path) in new else [f]
        self._write_log([v._replace(files=[n for f in v.files for n in swap(f)]) for v in versions])
        remove_own(self.spark, [files[p].path for p in hit])
        return sum(hit.get(bare_path(f.path), 0) for f in versions[-1].files)

    def unused_files(self) -> DataFrame:
        """``path`` and ``bytes`` of the files under the table's root that no version uses, for the store's own clean-up."""
        used = self.spark.createDataFrame([(bare_path(f.path),) for v in self.versions() for f in v.files], "used string")
        data = list_files(self.spark, self.root).where(~F.col("path").contains("/log/"))
        return data.join(used, same_path(F.col("path")) == F.col("used"), "left_anti")

    def row_counts(self) -> DataFrame:
        """``committed_at`` and ``rows`` of every version, from one pass over their files."""
        versions = self.versions()
        uses = [(v.number, v.committed_at, bare_path(f.path) if f else None) for v in versions for f in v.files or [None]]
        log = self.spark.createDataFrame(uses, "number long, micros long, path string")
        schema = versions[-1].columns() if versions else StructType()
        paths = sorted({f.path for v in versions for f in v.files})
        if not paths:
            return log.groupBy("number", "micros").agg(F.lit(0).cast("long").alias("rows")).select(F.timestamp_micros("micros").alias("committed_at"), "rows")
        held = self.spark.read.schema(schema).parquet(*paths).groupBy(same_path(F.col("_metadata.file_path")).alias("path")).count()
        counts = log.join(held, "path", "left").groupBy("number", "micros").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
        return counts.select(F.timestamp_micros("micros").alias("committed_at"), "rows")
