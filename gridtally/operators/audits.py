"""Registry and data-quality jobs over landed records: meter inventory, reporting gaps,
duplicate deliveries and gateway traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.scan import pack_key, running_max

KEY_COLS = ("meter_id", "item_type")
ARRIVAL = ("koffset", "topic", "kpartition")


def meter_inventory(readings: DataFrame) -> DataFrame:
    """One row per meter key: reading count, distinct points, time range, last value by
    arrival and the sorted distinct topics.  All partial aggregates."""
    return readings.groupBy(*KEY_COLS).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.count_distinct("point_id").cast("bigint").alias("n_points"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        F.max(F.struct(*ARRIVAL, "value"))["value"].alias("last_value"),
        F.array_sort(F.collect_set("topic")).alias("topics"),
    )


def reading_gaps(readings: DataFrame, threshold_ms: int = 3_600_000) -> DataFrame:
    """Stretches longer than ``threshold_ms`` between neighbouring distinct reading times of a
    key.  The previous distinct time comes from the blocked running maximum."""
    times = readings.select(*KEY_COLS, "ts_ms").distinct().withColumn("_gk", pack_key(KEY_COLS))
    prev = running_max(times, "_gk", "ts_ms", ("ts_ms",), "ts_ms", "_prev").drop("_gk")
    return prev.where(F.col("ts_ms") - F.col("_prev") > F.lit(threshold_ms)).select(
        *KEY_COLS,
        F.col("_prev").alias("gap_start_ms"),
        F.col("ts_ms").alias("gap_end_ms"),
        (F.col("ts_ms") - F.col("_prev")).alias("gap_ms"),
    )


def duplicate_delivery(records: DataFrame) -> DataFrame:
    """Landing copies and producer retries per topic partition.

    A retry is a record whose key and value texts (both non-null, compared exactly) equal those
    of a record with a smaller offset in the same partition: per (partition, key, value) group
    of distinct records, all but the first are retries.
    """
    per_part = records.groupBy("topic", "kpartition").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("koffset").cast("bigint").alias("n_records"),
        F.min("koffset").alias("first_koffset"),
        F.max("koffset").alias("last_koffset"),
    )
    distinct_records = records.select("topic", "kpartition", "koffset", "key_json", "value_json").dropDuplicates(
        ["topic", "kpartition", "koffset"]
    )
    retries = (
        distinct_records.where(F.col("key_json").isNotNull() & F.col("value_json").isNotNull())
        .groupBy("topic", "kpartition", "key_json", "value_json")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("topic", "kpartition")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("n_retries"))
    )
    return per_part.join(retries, ["topic", "kpartition"], "left").select(
        "topic",
        "kpartition",
        "n_rows",
        "n_records",
        (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
        F.coalesce("n_retries", F.lit(0)).cast("bigint").alias("n_retries"),
        "first_koffset",
        "last_koffset",
    )


def gateway_daily_activity(messages: DataFrame) -> DataFrame:
    """Daily traffic per gateway from landed broker messages (copies by ``msg_id`` once)."""
    topic = F.lower(F.regexp_replace("topic", "/$", ""))
    parts = F.split(topic, "/", -1)
    n = F.size(parts)
    is_site = (n == 4) & (F.element_at(parts, 1) == "site")
    is_bms = (n == 3) & (F.element_at(parts, 1) == "bms") & (F.element_at(parts, 3) == "up")
    site = F.when(is_site, F.element_at(parts, 2))
    gateway = F.when(is_site, F.element_at(parts, 4)).when(is_bms, F.element_at(parts, 2))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    distinct = messages.dropDuplicates(["msg_id"])
    return (
        distinct.select(
            site.alias("site"),
            gateway.alias("gateway"),
            day.alias("day"),
            "msg_id",
            "dup",
            "payload",
            "received_at",
        )
        .groupBy("site", "gateway", "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_messages"),
            F.count(F.when(F.col("dup"), 1)).cast("bigint").alias("n_redelivered"),
            F.count(F.when(F.col("payload").isNull() | (F.col("payload") == "[]"), 1)).cast("bigint").alias("n_empty"),
            F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("bigint").alias("payload_bytes"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
