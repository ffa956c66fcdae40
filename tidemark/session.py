"""Session helpers: UTC time zone, table loading and the shared checkpoint folder."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

ORDER_TABLES = ("products", "order_events", "silver_orders", "landed_lines")


def ensure_utc(spark: SparkSession) -> None:
    """All event and load times are UTC; dates are cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` with UTC session time."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when it is unset: jobs that cut lineage must write to storage every
    executor can reach, never a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's output."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def spread(df: DataFrame, *by: Column) -> DataFrame:
    """Deal rows by ``by`` to as many tasks as a shuffle has, which AQE does not merge: each writes its share of many small files."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def scale_conf(input_bytes: int, total_cores: int, shuffled_bytes: int | None = None) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about 512 MB of shuffled data each, at least two per core.
    Column pruning and partial aggregation leave about a quarter of the input to shuffle,
    unless ``shuffled_bytes`` says otherwise. AQE then coalesces small partitions, splits
    skewed ones and turns joins with a small runtime side into broadcasts, within a size limit.
    """
    shuffle = max(2 * total_cores, math.ceil((input_bytes / 4 if shuffled_bytes is None else shuffled_bytes) / (512 << 20)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(512 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
        # DataFrames travel in Tungsten's binary format; Kryo shrinks what still goes
        # through object serialization (broadcast hash relations, ML vectors).
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    }
