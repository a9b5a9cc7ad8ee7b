"""Tenant tags: the changelog as a current table, validity intervals, and joins of readings to
the tag in force.

Tags arrive on a changelog topic keyed like the readings, ``(meter_id, item_type)``; a null
value deletes the key's tag.  Text is kept verbatim, so ids that differ in case or spaces are
different keys, and tags match on the record key, never on the tag's own ``bms_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.scan import pack_key
from gridtally.operators.windows import ARRIVAL

KEY_COLS = ("meter_id", "item_type")
TAG_KEY = "_tag_key"
TAG_FIELDS = ("tenant_id", "project_id", "tag_status")


def current_tags(tag_records: DataFrame) -> DataFrame:
    """The current tag per key: the last record by ``koffset`` (then ``kpartition``) decides,
    and a delete leaves the key out.  A ``groupBy`` with partial aggregation, not a window."""
    last = tag_records.groupBy(*KEY_COLS).agg(
        F.max(
            F.struct("koffset", "kpartition", "is_delete", "bms_id", "tenant_id", "project_id", "tag_status", "tag_ts")
        ).alias("r")
    )
    return last.where(~F.col("r.is_delete")).select(
        *KEY_COLS,
        F.col("r.bms_id").alias("bms_id"),
        F.col("r.tenant_id").alias("tenant_id"),
        F.col("r.project_id").alias("project_id"),
        F.col("r.tag_status").alias("tag_status"),
        F.col("r.koffset").alias("koffset"),
        F.col("r.tag_ts").alias("tag_ts"),
    )


def validity_intervals(tag_records: DataFrame, order: Sequence[str] = ("koffset", "kpartition")) -> DataFrame:
    """One interval per tag record: from its record time to the key's next record (tag or
    delete), open (null ``valid_to``) for the key's last record.  Deletes open nothing.

    A key holds a handful of tag records, so the window per key stays small.
    """
    w = Window.partitionBy(*KEY_COLS).orderBy(*order)
    return (
        tag_records.withColumn("valid_to", F.lead("tag_ts").over(w))
        .where(~F.col("is_delete"))
        .select(
            *KEY_COLS,
            *TAG_FIELDS,
            F.col("tag_ts").alias("valid_from"),
            "valid_to",
            "koffset",
        )
    )


def join_current_tags(readings: DataFrame, tags: DataFrame) -> DataFrame:
    """Left-join readings to the current tag of their key; untagged readings keep null tags.

    A null item type never matches.  Catalyst picks the strategy; with adaptive execution a
    small tag table is broadcast and a hot meter's partition is split.
    """
    t = tags.select(*KEY_COLS, *TAG_FIELDS)
    return readings.join(t, list(KEY_COLS), "left")


def why_untagged(rows: DataFrame, tag_records: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """The rows that no tenant's tag was in force for, with ``reason``: ``untagged`` when their key
    has no tag record at all, ``not_yet`` when all come later, else ``deleted``."""
    first = tag_records.groupBy(*KEY_COLS).agg(F.min("tag_ts").alias("_first_tag"))
    loose = join_tags_as_of(rows, tag_records, time_col).where("tenant_id is null").join(first, list(KEY_COLS), "left")
    reason = F.when(F.col("_first_tag").isNull(), "untagged").when(F.col("_first_tag") > F.col(time_col), "not_yet").otherwise("deleted")
    return loose.select(*rows.columns, reason.alias("reason"))


def join_tags_as_of(readings: DataFrame, tag_records: DataFrame, time_col: str = "record_ts") -> DataFrame:
    """Left-join each reading to the tag record of its key in force at ``time_col``.

    The record in force is the latest with ``tag_ts <= time`` (ties: larger ``koffset``); a
    delete in force, or none, gives null tag columns.  Records are ordered by (time, koffset)
    into half-open validity ranges, and the readings are range-joined on the key, so each
    reading meets only its own key's few ranges; adaptive execution splits a hot key's rows.
    A null item type never matches.
    """
    w = Window.partitionBy(*KEY_COLS).orderBy("tag_ts", "koffset", "kpartition")
    ranges = tag_records.where(F.col("item_type").isNotNull()).select(
        F.col("meter_id").alias("_tm"),
        F.col("item_type").alias("_ti"),
        F.col("tag_ts").alias("_from"),
        F.lead("tag_ts").over(w).alias("_to"),
        *[F.when(~F.col("is_delete"), F.col(c)).alias(f"_t_{c}") for c in TAG_FIELDS],
    )
    cond = (
        (F.col("meter_id") == F.col("_tm"))
        & (F.col("item_type") == F.col("_ti"))
        & (F.col("_from") <= F.col(time_col))
        & (F.col("_to").isNull() | (F.col(time_col) < F.col("_to")))
    )
    joined = readings.join(ranges, cond, "left")
    return joined.select(
        *readings.columns, *[F.col(f"_t_{c}").alias(c) for c in TAG_FIELDS]
    )
