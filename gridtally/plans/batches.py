"""Jobs over replay files of point batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import batches as B
from gridtally.operators import deltas as D
from gridtally.sources.landed import read_table


def timeseries_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay documents loaded in file order as keyed records, one per point group."""
    return B.load_file_order(read_table(spark, folder, "point_batches"))


def point_batch_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One keyed record per point of every batch, values kept as text."""
    return B.explode_points(read_table(spark, folder, "point_batches"))


def point_batch_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points in replay order with parsed values and a reject reason."""
    groups = B.file_order(read_table(spark, folder, "point_batches"))
    pts = groups.select("seq", "batch_id", "group_pos", F.posexplode("points").alias("point_pos", "_p")).select(
        "seq",
        "batch_id",
        "group_pos",
        F.col("point_pos").cast("int"),
        F.col("_p.id").alias("point_id"),
        F.col("_p.value").alias("value_text"),
        F.col("_p.time").alias("time"),
        B.parse_point_value(F.col("_p.value")).alias("value"),
    )
    reason = F.when(F.col("point_id").isNull(), "null_id").when(
        F.col("value").isNull() | F.isnan("value") | (F.abs("value") == float("inf")), "bad_value"
    )
    return pts.withColumn("reason", reason)


def point_batch_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Realtime deltas per point over replayed batches in file order; unparseable points are
    quarantined."""
    pts = point_batch_points(spark, folder).where(F.col("reason").isNull())
    anchored = D.with_anchor_by(pts, ("point_id",), ("seq", "point_pos"))
    return D.accepted(anchored).select(
        "batch_id",
        "group_pos",
        "point_pos",
        "point_id",
        (F.col("value") - F.col("anchor.value")).alias("delta"),
        "time",
        F.lit(1).alias("status"),
        F.lit("realtime").alias("time_type"),
    )
