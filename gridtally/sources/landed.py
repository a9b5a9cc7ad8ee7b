"""Landed tables: how the jobs open their inputs.

Every job reads Parquet tables from one folder, one file or directory per table, named after
the table (``meter_log``, ``tag_log``, ``device_messages``, ...).  Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "meter_log",
    "tag_log",
    "device_messages",
    "point_batches",
    "subscriptions",
    "msg_routes",
    "route_changes",
)


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lies; the folder may be in any store that Spark reads.

    Tables end in ``.parquet``; a local folder may also hold them under their plain names.
    """
    plain = f"{folder.rstrip('/')}/{name}"
    return plain if os.path.isdir(plain) else f"{plain}.parquet"


# Record identity of the landed tables whose rows are decoded one by one.  Hash partitioning
# on it is deterministic, so a re-run task after a lost executor sees the same rows, and it
# keeps landed copies of a record together.
RECORD_KEYS = {
    "meter_log": ("topic", "kpartition", "koffset"),
    "tag_log": ("topic", "kpartition", "koffset"),
    "device_messages": ("msg_id",),
}


def spread(df: DataFrame, keys) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Per-record work (JSON decoding) runs in the scan's tasks.  A large table is read in many
    splits and needs nothing; a table held in a few big row groups would otherwise be decoded
    by a few tasks, so it is hash-partitioned on ``keys`` across the default parallelism.  The
    check reads only the planned split count, never the data.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open landed table ``name`` under ``folder``; record tables are spread when needed."""
    df = spark.read.parquet(table_path(folder, name))
    keys = RECORD_KEYS.get(name)
    return spread(df, keys) if keys else df


def table_schema(spark: SparkSession, folder: str, name: str):
    """The schema of a landed table, for opening it as a file stream."""
    return read_table(spark, folder, name).schema
