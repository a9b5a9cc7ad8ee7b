"""Exporting typed rows as tagged JSON envelopes, every field present (nulls as JSON null)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def key_json() -> Column:
    return F.to_json(
        F.struct(F.lit("bms.type").alias("_t"), F.col("meter_id").alias("id"), F.col("item_type").alias("itemType")),
        JSON_OPTIONS,
    )


def delta_value_json() -> Column:
    return F.to_json(
        F.struct(
            F.lit("bms.delta").alias("_t"),
            F.col("point_id").alias("id"),
            F.col("delta").alias("value"),
            F.col("time_type").alias("timeType"),
            F.col("ts_ms").alias("timestamp"),
            F.col("elapsed_ms").alias("timestampDelta"),
            F.col("status").alias("status"),
        ),
        JSON_OPTIONS,
    )


def encode_deltas(deltas: DataFrame) -> DataFrame:
    """Delta rows as (record id, key JSON, value JSON)."""
    return deltas.select("topic", "kpartition", "koffset", key_json().alias("key_json"), delta_value_json().alias("value_json"))


def publish_fanout(deltas: DataFrame, targets) -> DataFrame:
    """Drop the key and send each delta's value unchanged to every target topic."""
    return deltas.select(
        "topic",
        "kpartition",
        "koffset",
        F.explode(F.array(*[F.lit(t) for t in targets])).alias("target_topic"),
        delta_value_json().alias("payload"),
    )
