"""Device messages as streams: readings for the delta stream, and batches released after quiet time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.ingest import decode_flat_payloads
from gridtally.operators.routing import route_by_filter

#: Points of one message are numbered below this.
POINTS = 1 << 20


def device_readings(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Points of the streamed flat messages that any active subscription receives, as readings.

    ``streaming.deltas.deltas_stream`` turns them into deltas.  They are numbered by message and place
    in it, so a message that several subscriptions receive, or that is landed again, counts once.
    """
    routed = route_by_filter(messages.select("msg_id", "topic", "payload", "received_at"), subscriptions)
    points, _ = decode_flat_payloads(routed.select("msg_id", "payload", "received_at"))
    return points.select(
        F.lit("devices").alias("topic"),
        F.lit(0).alias("kpartition"),
        (F.col("msg_id") * POINTS + F.col("pos")).alias("koffset"),
        F.col("point_id").alias("meter_id"),
        F.lit("elec").alias("item_type"),
        "point_id",
        "value",
        F.unix_millis("received_at").alias("ts_ms"),
        F.col("received_at").alias("record_ts"),
    )


def debounced_stream(channel_messages: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Each channel's batch of messages once the channel has been quiet for its waiting time.

    ``channel_messages`` has ``channel_id``, ``msg_id``, ``received_at``, ``payload``, ``wait_ms`` and
    ``topic_filters``; a message repeated within a channel counts once.  The result is what ``operators.handover.hand_over`` takes.
    """
    alone = F.when(F.col("wait_ms") == 0, F.col("msg_id"))
    gap = F.concat(F.greatest("wait_ms", F.lit(1)).cast("string"), F.lit(" milliseconds"))
    rows = channel_messages.withColumn("alone", alone).withWatermark("received_at", delay)
    grouped = rows.groupBy("channel_id", "alone", F.session_window("received_at", gap)).agg(
        F.sort_array(F.collect_set(F.struct("received_at", "msg_id", "payload"))).alias("messages"), F.first("topic_filters").alias("topic_filters")
    )
    return grouped.select(
        "channel_id",
        F.col("messages")[0]["msg_id"].alias("first_msg_id"),
        F.transform("messages", lambda m: m["msg_id"]).alias("msg_ids"),
        F.transform("messages", lambda m: m["payload"]).alias("payloads"),
        "topic_filters",
    )
