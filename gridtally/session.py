"""Spark session helpers shared by jobs, tests and tools."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "gridtally", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    On a cluster the setting points at storage that the driver and every executor share, and a
    missing setting is an error: a folder of one machine would lose the others' files.  Only a
    session whose executor is the driver's own process gets a fresh private folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    master = spark.sparkContext.master
    if not re.match(r"local(\[|$)", master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all of {master} shares")
    folder = tempfile.mkdtemp(prefix="gridtally-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables a job writes itself."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}"


_written: list[str] = []


def intermediate_path(spark: SparkSession, label: str) -> str:
    """A new path under the checkpoint folder that ``intermediates`` clears with the tables."""
    path = scratch_path(spark, f"{label}-{uuid.uuid4().hex}")
    _written.append(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage where a plan branches, so an expensive input (JSON decoding, an earlier
    scan) is computed once and its readers get column pruning and filter pushdown.  The
    folder is new for every call; it lives in the shared checkpoint location, so a lost
    executor does not lose it.  ``intermediates`` removes such tables once a result is written.
    """
    spark = df.sparkSession
    path = intermediate_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, *paths: str) -> None:
    """Remove intermediate tables or files, named by ``intermediate_path``, that no plan needs any more."""
    unknown = set(paths) - set(_written)
    if unknown:
        raise ValueError(f"not written by this session: {sorted(unknown)}")
    jvm = spark.sparkContext._jvm
    for path in paths:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _written.remove(path)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove on leaving the intermediate tables that jobs wrote within the block.

    Write the job's result inside the block, since its plan reads those tables::

        with intermediates(spark):
            energy_chain(spark, folder).write.parquet(target)
    """
    before = len(_written)
    try:
        yield
    finally:
        discard(spark, *_written[before:])
