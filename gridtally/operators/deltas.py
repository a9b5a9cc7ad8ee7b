"""Consumption deltas from cumulative meter registers.

Every meter key ``(meter_id, item_type)`` keeps an *anchor*: the last accepted reading.  The
first reading of a key becomes the anchor and emits nothing.  A later reading is accepted when
its value is at least the anchor's (and, for hourly, daily and weekly deltas, when it falls in a later
period); it then emits ``value - anchor.value`` and the elapsed time, and becomes the anchor.
A lower reading changes nothing, so after a register reset a key stays silent until it regains
its old level.  Rows are taken in arrival order: ``koffset``, then ``topic``, ``kpartition``.

Realtime deltas need no sequential state machine.  Accepted values never decrease and rejected
values are below the anchor, so the anchor in force before a reading is the row with the
largest value among all earlier rows, ties going to the latest arrival: a running maximum of
``struct(value, koffset, topic, kpartition, ...)``.  That runs as the parallel prefix scan of
``operators.scan``, entirely in the JVM and without funnelling a hot meter into one task.

Hourly, daily and weekly deltas also require a later period than the anchor's, which breaks that
identity; they walk each key's readings in order, as ``operators.anchors`` describes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.anchors import ARRIVAL, KEY_COLS, anchor_steps, deltas_of
from gridtally.operators.scan import DEFAULT_SHIFT, pack_key, running_max
from gridtally.session import materialize

SCAN_KEY = "_meter_key"

DELTA_COLUMNS = (
    "topic",
    "kpartition",
    "koffset",
    "meter_id",
    "item_type",
    "point_id",
    "delta",
    "ts_ms",
    "elapsed_ms",
    "status",
    "time_type",
)


def with_anchor(readings: DataFrame, drop_landed_copies: bool = True, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Add ``anchor``: the realtime anchor in force before each reading, null for a key's first.

    ``anchor`` is a struct ``(value, koffset, topic, kpartition, ts_ms)``.  With
    ``drop_landed_copies`` exact copies of a record are removed in the same shuffle.
    """
    df = readings.withColumn(SCAN_KEY, pack_key(KEY_COLS)).withColumn(
        "_candidate", F.struct("value", "koffset", "topic", "kpartition", "ts_ms")
    )
    out = running_max(
        df,
        SCAN_KEY,
        "koffset",
        ARRIVAL,
        "_candidate",
        "anchor",
        shift=shift,
        distinct_on=ARRIVAL if drop_landed_copies else None,
    )
    return out.drop("_candidate")


def accepted(anchored: DataFrame) -> DataFrame:
    return anchored.where(F.col("anchor").isNotNull() & (F.col("value") >= F.col("anchor.value")))


def rejected(anchored: DataFrame) -> DataFrame:
    return anchored.where(F.col("anchor").isNotNull() & (F.col("value") < F.col("anchor.value")))


def realtime_deltas(readings: DataFrame, time_type: str = "realtime", shift: int = DEFAULT_SHIFT) -> DataFrame:
    """One delta per accepted reading: value and time elapsed since the previous anchor."""
    return accepted(with_anchor(readings, shift=shift)).select(
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "item_type",
        "point_id",
        (F.col("value") - F.col("anchor.value")).alias("delta"),
        "ts_ms",
        (F.col("ts_ms") - F.col("anchor.ts_ms")).alias("elapsed_ms"),
        F.lit(1).alias("status"),
        F.lit(time_type).alias("time_type"),
    )


def rejected_readings_audit(readings: DataFrame) -> DataFrame:
    """Every reading the realtime rule rejects, with the anchor in force and the drop."""
    return rejected(with_anchor(readings)).select(
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "item_type",
        "value",
        "ts_ms",
        F.col("anchor.value").alias("anchor_value"),
        F.col("anchor.koffset").alias("anchor_koffset"),
        (F.col("anchor.value") - F.col("value")).alias("drop"),
    )


def stalled_meters(readings: DataFrame) -> DataFrame:
    """Keys whose last reading in arrival order is rejected, with the trailing run of rejects.

    Rows after the final anchor are exactly the rejected rows that see the final anchor, so
    the trailing run is an aggregate over (key, anchor) joined to each key's last row.  Both
    are ``groupBy`` aggregates with partial aggregation, so a hot meter stays parallel.
    """
    a = with_anchor(readings)
    last = (
        a.groupBy(SCAN_KEY)
        .agg(F.max(F.struct("koffset", "topic", "kpartition", "value", "ts_ms", "anchor")).alias("last"))
        .where(F.col("last.anchor").isNotNull() & (F.col("last.value") < F.col("last.anchor.value")))
        .select(SCAN_KEY, F.col("last.anchor").alias("anchor"), "last")
    )
    trailing = (
        rejected(a)
        .groupBy(SCAN_KEY, "anchor")
        .agg(
            F.count(F.lit(1)).alias("n_trailing"),
            F.min(F.struct("koffset", "topic", "kpartition", "ts_ms")).alias("first"),
        )
    )
    return last.join(trailing, [SCAN_KEY, "anchor"]).select(
        F.col(f"{SCAN_KEY}.meter_id").alias("meter_id"),
        F.col(f"{SCAN_KEY}.item_type").alias("item_type"),
        F.col("anchor.value").alias("anchor_value"),
        F.col("anchor.ts_ms").alias("anchor_ts_ms"),
        F.col("last.value").alias("last_value"),
        F.col("last.ts_ms").alias("last_ts_ms"),
        F.col("n_trailing").cast("bigint").alias("n_trailing"),
        F.col("first.ts_ms").alias("since_ts_ms"),
    )


def period_deltas(
    readings: DataFrame,
    chains: Sequence[str] = ("hourly",),
    boundary: str = "calendar",
    zone: str = "+08:00",
) -> DataFrame:
    """Deltas of the named chains (``realtime``, ``hourly``, ``daily``, ``weekly``) from one pass.

    Each chain keeps its own anchor per key; a rejection in one chain never moves another.
    Landed copies may be present and count once.
    """
    return deltas_of(anchor_steps(readings, chains, boundary, zone))


def with_anchor_by(
    rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], carry: Sequence[str] = (), shift: int = DEFAULT_SHIFT
) -> DataFrame:
    """``with_anchor`` for any key and arrival order (the first order column must be a bigint
    position).  ``anchor`` is ``struct(value, *order_cols, *carry)``; rows must be distinct
    in ``order_cols`` within a key."""
    key = "_anchor_key"
    df = rows.withColumn(key, pack_key(key_cols)).withColumn("_candidate", F.struct("value", *order_cols, *carry))
    out = running_max(df, key, order_cols[0], order_cols, "_candidate", "anchor", shift=shift)
    return out.drop("_candidate", key)


def split_meters(readings: DataFrame) -> DataFrame:
    """Meters that send several spellings of their item type, so that the delta jobs keep several anchors for them.

    ``counted`` is what those jobs book in total, ``consumption`` what one anchor for the meter gives.
    """
    rows = materialize(readings.select(*KEY_COLS, *ARRIVAL, "value"), "register-values")
    keys = rows.groupBy(*KEY_COLS).agg(F.count("*").alias("n"))
    split = keys.groupBy("meter_id").agg(F.count("*").alias("n_keys"), F.sum("n").alias("n_readings")).where("n_keys > 1")
    own = rows.join(split, "meter_id", "left_semi")

    def booked(key_cols: Sequence[str], name: str) -> DataFrame:
        rises = accepted(with_anchor_by(own, key_cols, ARRIVAL))
        return rises.groupBy("meter_id").agg(F.sum(F.col("value") - F.col("anchor.value")).alias(name))

    sums = split.join(booked(KEY_COLS, "counted"), "meter_id", "left").join(booked(("meter_id",), "consumption"), "meter_id", "left").fillna(0.0, ["counted", "consumption"])
    return sums.select(
        "meter_id", "n_keys", "n_readings", F.round("counted", 3).alias("counted"), F.round("consumption", 3).alias("consumption"),
        F.round(F.col("counted") - F.col("consumption"), 3).alias("excess"),
    )
