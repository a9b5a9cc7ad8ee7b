"""Replay files of point batches: loading them in file order, exploding points, and parsing
point values written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.session import materialize

#: ``monotonically_increasing_id`` counts the rows of a partition in its lower bits.
PARTITION_BITS = 33

# A finite decimal written as text, with an optional exponent (after trimming spaces).
POINT_VALUE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def file_order(batches: DataFrame) -> DataFrame:
    """Add ``seq``: 1-based position of each (document, group) in file order.

    Documents load by (source_file, line_no, batch_id); groups follow in list order.  The rows are
    sorted across the cluster and written once; each sorted partition then counts on from the
    rows of those before it.
    """
    groups = batches.select(
        "batch_id", "source_file", "line_no", F.posexplode("data").alias("group_pos", "_g")
    ).select(
        "batch_id",
        "source_file",
        "line_no",
        F.col("group_pos").cast("int"),
        F.col("_g._t").alias("type_tag"),
        F.col("_g.data").alias("points"),
    )
    ordered = groups.orderBy("source_file", "line_no", "batch_id", "group_pos").withColumn("_at", F.monotonically_increasing_id())
    ordered = materialize(ordered, "file-order").withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row for each partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at") - F.shiftleft("_part", PARTITION_BITS)
    return ordered.join(F.broadcast(starts), "_part").withColumn("seq", F.col("_start") + within + 1).drop("_part", "_at", "_start")


def load_file_order(batches: DataFrame) -> DataFrame:
    """Keyed records, one per (document, group), under the key every replayed group gets."""
    return file_order(batches).select(
        "seq",
        "batch_id",
        "group_pos",
        F.lit("").alias("meter_id"),
        F.lit("elec").alias("item_type"),
        "type_tag",
        "points",
        F.coalesce(F.size("points"), F.lit(0)).cast("int").alias("n_points"),
    ).withColumn("n_points", F.greatest(F.col("n_points"), F.lit(0)))


def explode_points(batches: DataFrame) -> DataFrame:
    """One row per point of every group, values kept verbatim as text."""
    groups = batches.select("batch_id", F.posexplode("data").alias("group_pos", "_g"))
    return groups.select(
        "batch_id", F.col("group_pos").cast("int"), F.posexplode("_g.data").alias("point_pos", "_p")
    ).select(
        "batch_id",
        "group_pos",
        F.col("point_pos").cast("int"),
        F.lit("").alias("meter_id"),
        F.lit("elec").alias("item_type"),
        F.col("_p.id").alias("point_id"),
        F.col("_p.value").alias("value"),
        F.col("_p.time").alias("time"),
    )


def parse_point_value(text):
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(POINT_VALUE_TEXT), trimmed.try_cast("double"))
