"""Cross-meter snapshots on an event-time grid.

Whenever a known meter reports again, a snapshot of every meter's stored value is emitted.
Here the grid is epoch-aligned intervals of ``interval_ms``: each interval that holds a repeat
(a reading whose key has one with a smaller ``koffset``) gets a tick at its end, and the tick
reports, for every key with a reading before the tick, either its latest reading up to then
(``keep = "last"``, largest ``koffset``) or the first that ever arrived (``keep = "first"``,
smallest ``koffset``), which no later tick replaces.

The result is long: one row per (tick, key).  Per key, each interval with readings is
summarised with a ``groupBy`` (partial aggregation), a small window over those summaries
carries the stored value forward, and each summary row is expanded over the ticks up to the
key's next interval with readings.  No cross join: the expansion emits exactly the output rows
(plus tickless intervals, removed by a join with the small tick set).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.session import materialize

KEY_COLS = ("meter_id", "item_type")
DAY_MS = 86_400_000
# Largest tick set that is broadcast to the expansion join; a larger one is shuffle-joined.
BROADCAST_TICKS_MAX = 1_000_000


def snapshot_ticks(readings: DataFrame, interval_ms: int = DAY_MS, time_col: str = "t_ms") -> DataFrame:
    """Interval indexes ``k`` whose interval holds a repeat; the tick is at ``(k+1)*interval``."""
    first = readings.groupBy(*KEY_COLS).agg(F.min("koffset").alias("_first_koffset")).alias("f")
    # Keys may lack an item type, and such keys repeat like others.
    same_key = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in KEY_COLS]
    repeats = readings.alias("r").join(first, same_key).where(F.col("koffset") > F.col("_first_koffset"))
    return repeats.select(F.floor(F.col(time_col) / F.lit(interval_ms)).cast("bigint").alias("_k")).distinct()


def snapshots(readings: DataFrame, interval_ms: int = DAY_MS, keep: str = "last", time_col: str = "t_ms") -> DataFrame:
    """One row per (tick, key): ``tick_ms``, key, ``point_id``, ``value``, ``ts_ms``, status 1."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    agg = F.max if keep == "last" else F.min
    # The readings feed the interval summaries, the tick set and its bounds: written once.
    readings = materialize(
        readings.select(*KEY_COLS, "koffset", "topic", "kpartition", "point_id", "value", "ts_ms", time_col), "snapshot-input"
    )
    rows = readings.withColumn("_k", F.floor(F.col(time_col) / F.lit(interval_ms)).cast("bigint"))
    per_interval = rows.groupBy(*KEY_COLS, "_k").agg(
        agg(F.struct("koffset", "topic", "kpartition", "point_id", "value", "ts_ms")).alias("_r")
    )
    w = Window.partitionBy(*KEY_COLS).orderBy("_k")
    until = 0 if keep == "last" else Window.unboundedFollowing
    carried = per_interval.select(
        *KEY_COLS,
        "_k",
        agg("_r").over(w.rowsBetween(Window.unboundedPreceding, until)).alias("_stored"),
        F.lead("_k").over(w).alias("_next_k"),
    )
    ticks = snapshot_ticks(readings, interval_ms, time_col)
    last_tick, n_ticks = ticks.agg(F.max("_k"), F.count("*")).first()
    if last_tick is None:
        return readings.sparkSession.createDataFrame(
            [], "tick_ms bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, status int"
        )
    expanded = carried.where(F.col("_k") <= F.lit(last_tick)).select(
        *KEY_COLS,
        "_stored",
        F.explode(
            F.sequence(F.col("_k"), F.coalesce(F.col("_next_k") - 1, F.lit(last_tick)).cast("bigint"))
        ).alias("_tick_k"),
    )
    tick_keys = ticks.withColumnRenamed("_k", "_tick_k")
    # One tick per interval with a repeat: bounded by the span over the interval, and counted.
    out = expanded.join(F.broadcast(tick_keys) if n_ticks <= BROADCAST_TICKS_MAX else tick_keys, "_tick_k")
    return out.select(
        ((F.col("_tick_k") + 1) * F.lit(interval_ms)).cast("bigint").alias("tick_ms"),
        *KEY_COLS,
        F.col("_stored.point_id").alias("point_id"),
        F.col("_stored.value").alias("value"),
        F.col("_stored.ts_ms").alias("ts_ms"),
        F.lit(1).alias("status"),
    )


#: Called with a tick and some of its entries, or with rows that it returned for parts of them.
Reducer = Callable[[int, pd.DataFrame], pd.DataFrame]


def reduce_each(rows: DataFrame, reduce: Reducer, returns: str, merge: Reducer | None = None) -> DataFrame:
    """What a user function makes of each snapshot, whose entries it gets in chunks of one Arrow batch at most.

    With ``merge``, the rows returned for chunks of one tick are put together, two chunks at a time within a
    task and then once for all tasks; without it they are all returned.  ``returns`` names their columns.
    """
    names = [field.split()[0] for field in returns.split(", ")]

    def in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tick, held = None, None
        for batch in batches:
            for own, entries in batch.groupby("tick_ms"):
                made = reduce(own, entries)[names]
                if own == tick and merge is not None:
                    held = merge(own, pd.concat([held, made], ignore_index=True))[names]
                    continue
                if held is not None:
                    yield held.assign(_tick=tick)
                tick, held = own, made
        if held is not None:
            yield held.assign(_tick=tick)

    partial = rows.sortWithinPartitions("tick_ms").mapInPandas(in_chunks, f"{returns}, _tick bigint")
    if merge is None:
        return partial.drop("_tick")
    return partial.groupBy("_tick").applyInPandas(lambda key, parts: merge(key[0], parts[names])[names], returns)
