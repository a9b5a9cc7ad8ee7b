"""Event-time windows over meter readings: tumbling, record-placed sliding and session windows,
the shared window reducer, late-record rules and per-record running updates.

Every operator takes rows with a key (meter id and item type unless stated), a time in epoch
milliseconds and the arrival position (``koffset``, ``topic``, ``kpartition``).

Skew: tumbling aggregates are ``groupBy`` with partial aggregation.  Ordered computations that
would be windows over a whole key (late-record maxima per topic partition, sessions, sliding
windows) are expressed with the blocked prefix scan of ``operators.scan`` or with time blocks
plus a halo, so one hot meter, topic partition or item type never becomes one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.scan import pack_key, running_max

KEY_COLS = ("meter_id", "item_type")
ARRIVAL = ("koffset", "topic", "kpartition")
PARTITION_KEY = "_partition_key"
REDUCER_MODES = ("mean", "sum", "count", "max", "min", "first", "last", "diff")


def tumbling_start(t_ms, size_ms: int):
    """Start of the epoch-aligned half-open window ``[k*size, (k+1)*size)`` holding ``t_ms``."""
    return (F.floor(t_ms / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def reduce_values(mode: str):
    """The shared window reducer as (value, status) aggregate columns.

    Modes: mean, sum, count (as a double), max, min, first and last (by arrival), and diff
    (last minus first, status 0 with fewer than two values).  An unknown mode is an error when
    the plan is built.
    """
    arrival = F.struct(*ARRIVAL, "value")
    one = F.lit(1)
    if mode == "mean":
        return F.avg("value"), one
    if mode == "sum":
        return F.sum("value"), one
    if mode == "count":
        return F.count(F.lit(1)).cast("double"), one
    if mode == "max":
        return F.max("value"), one
    if mode == "min":
        return F.min("value"), one
    if mode == "first":
        return F.min(arrival)["value"], one
    if mode == "last":
        return F.max(arrival)["value"], one
    if mode == "diff":
        n = F.count(F.lit(1))
        return (
            F.when(n >= 2, F.max(arrival)["value"] - F.min(arrival)["value"]).otherwise(F.lit(0.0)),
            F.when(n >= 2, one).otherwise(F.lit(0)),
        )
    raise ValueError(f"unknown reducer mode {mode!r}; expected one of {REDUCER_MODES}")


def tumbling_reduce(readings: DataFrame, mode: str, size_ms: int = 1_000_000, time_col: str = "ts_ms") -> DataFrame:
    """One row per (meter, item type, tumbling window) with the reducer's value and status."""
    value, status = reduce_values(mode)
    return (
        readings.withColumn("window_start_ms", tumbling_start(F.col(time_col), size_ms))
        .groupBy(*KEY_COLS, "window_start_ms")
        .agg(value.alias("value"), status.alias("status"))
        .select(*KEY_COLS, "window_start_ms", F.col("value").cast("double"), F.col("status").cast("int"))
    )


def with_partition_high_water(rows: DataFrame, time_col: str, out: str = "running_max_ms") -> DataFrame:
    """Add the largest ``time_col`` among earlier rows (by ``koffset``) of the row's topic partition.

    Topic partitions are few and large, so this is the blocked prefix scan, not a window.
    """
    df = rows.withColumn(PARTITION_KEY, pack_key(("topic", "kpartition")))
    return running_max(df, PARTITION_KEY, "koffset", ("koffset",), time_col, out).drop(PARTITION_KEY)


def flag_late(rows: DataFrame, time_col: str, close_ms, grace_ms: int = 0, strict: bool = False) -> DataFrame:
    """Mark ``is_late`` when a row's window had closed by its arrival.

    ``close_ms`` is the column with the time the row's window closes (its end, or the row time
    plus the window length for record-placed windows).  Late means ``close + grace`` is at or
    before (``strict``: strictly below) the largest time among earlier rows of the partition.
    """
    df = with_partition_high_water(rows, time_col)
    bound = close_ms + F.lit(grace_ms)
    late = (bound < F.col("running_max_ms")) if strict else (bound <= F.col("running_max_ms"))
    return df.withColumn("is_late", F.coalesce(late, F.lit(False)))


def late_records_audit(elec: DataFrame, size_ms: int = 8000, grace_ms: int = 0) -> DataFrame:
    """Audit every row: the end of its tumbling window on record time and whether it came late."""
    rows = elec.withColumn("t_ms", F.unix_millis("record_ts")).withColumn(
        "window_end_ms", tumbling_start(F.col("t_ms"), size_ms) + F.lit(size_ms)
    )
    out = flag_late(rows, "t_ms", F.col("window_end_ms"), grace_ms)
    return out.select("topic", "kpartition", "koffset", "meter_id", "t_ms", "window_end_ms", "running_max_ms", "is_late")


def tumbling_sum(elec: DataFrame, size_ms: int = 1_000_000, grace_ms: int = 0) -> DataFrame:
    """Sum, count and mean per meter and tumbling window on payload time, late rows dropped."""
    rows = elec.withColumn("window_start_ms", tumbling_start(F.col("ts_ms"), size_ms))
    kept = flag_late(rows, "ts_ms", F.col("window_start_ms") + F.lit(size_ms), grace_ms).where(~F.col("is_late"))
    return (
        kept.groupBy(*KEY_COLS, "window_start_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
        .select(
            *KEY_COLS,
            "window_start_ms",
            F.col("n").cast("bigint"),
            "value",
            (F.col("value") / F.col("n")).alias("mean"),
            F.lit(1).alias("status"),
        )
    )


def running_updates(elec: DataFrame, size_ms: int = 1_000_000, grace_ms: int = 0) -> DataFrame:
    """The revised window aggregate after every kept reading, as an update stream emits it.

    Running sums over (key, window) in arrival order.  A window of one meter holds at most the
    readings of ``size_ms``, so the per-window frame is bounded by time, not by the key.
    """
    rows = elec.withColumn("window_start_ms", tumbling_start(F.col("ts_ms"), size_ms))
    kept = flag_late(rows, "ts_ms", F.col("window_start_ms") + F.lit(size_ms), grace_ms).where(~F.col("is_late"))
    w = Window.partitionBy(*KEY_COLS, "window_start_ms").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    return kept.select(
        "topic",
        "kpartition",
        "koffset",
        *KEY_COLS,
        "window_start_ms",
        F.count(F.lit(1)).over(w).cast("bigint").alias("n"),
        F.sum("value").over(w).alias("value"),
    ).withColumn("mean", F.col("value") / F.col("n"))


def _halo_blocks(rows: DataFrame, time_col: str, reach_ms: int, block_ms: int) -> DataFrame:
    """Assign rows to time blocks, copying rows within ``reach_ms`` of a boundary to the neighbour.

    ``_home`` marks the block a row belongs to; the copies only feed frames of rows near the
    boundary.  Each block holds the rows of ``block_ms + 2*reach_ms`` of time.
    """
    t = F.col(time_col)
    home = F.floor(t / F.lit(block_ms)).cast("bigint")
    blocks = F.array_distinct(
        F.array(
            home,
            F.floor((t - F.lit(reach_ms)) / F.lit(block_ms)).cast("bigint"),
            F.floor((t + F.lit(reach_ms)) / F.lit(block_ms)).cast("bigint"),
        )
    )
    return rows.withColumn("_home_block", home).withColumn("_block", F.explode(blocks)).withColumn(
        "_home", F.col("_block") == F.col("_home_block")
    )


def sliding_diff(
    rows: DataFrame, size_ms: int = 4000, time_col: str = "t_ms", block_ms: int | None = None
) -> DataFrame:
    """Record-placed sliding windows: last minus first reading (by arrival) per window.

    A row at ``t`` defines ``[t-d, t]`` and, when it holds a row, ``[t+1, t+1+d]``, both ends
    inclusive; equal windows count once and windows with fewer than two rows are dropped.
    Frames are evaluated inside time blocks with a halo of ``d+1`` ms, so a busy meter is
    spread over many tasks.
    """
    d = size_ms
    block_ms = block_ms or max(1 << 21, 8 * (d + 1))
    blocked = _halo_blocks(rows.withColumn("_arr", F.struct(*ARRIVAL, "value")), time_col, d + 1, block_ms)
    part = Window.partitionBy(*KEY_COLS, "_block").orderBy(time_col)
    back = part.rangeBetween(-d, 0)
    ahead = part.rangeBetween(1, d + 1)
    framed = blocked.select(
        *KEY_COLS,
        time_col,
        "_home",
        F.count(F.lit(1)).over(back).alias("_n_back"),
        F.min("_arr").over(back).alias("_first_back"),
        F.max("_arr").over(back).alias("_last_back"),
        F.count(F.lit(1)).over(ahead).alias("_n_ahead"),
        F.min("_arr").over(ahead).alias("_first_ahead"),
        F.max("_arr").over(ahead).alias("_last_ahead"),
    ).where("_home")
    window = lambda start, side: F.struct(
        start.alias("window_start_ms"), F.col(f"_n_{side}").alias("n"), (F.col(f"_last_{side}.value") - F.col(f"_first_{side}.value")).alias("value")
    )
    both = F.array(window(F.col(time_col) - F.lit(d), "back"), window(F.col(time_col) + F.lit(1), "ahead"))
    windows = framed.select(*KEY_COLS, F.inline(both)).where("n >= 2").dropDuplicates([*KEY_COLS, "window_start_ms"])
    return windows.select(
        *KEY_COLS,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(d)).alias("window_end_ms"),
        "value",
        (F.col("window_start_ms") + F.lit(d)).alias("ts_ms"),
        F.lit(1).alias("status"),
    )


def sliding_diff_job(elec: DataFrame, size_ms: int = 4000, grace_ms: int = 0) -> DataFrame:
    """Sliding differences on record time with late rows (``t + d`` below the partition's
    high-water mark) dropped first."""
    rows = elec.withColumn("t_ms", F.unix_millis("record_ts"))
    kept = flag_late(rows, "t_ms", F.col("t_ms") + F.lit(size_ms), grace_ms, strict=True).where(~F.col("is_late"))
    return sliding_diff(kept, size_ms)


def period_sum(window_rows: DataFrame, size_ms: int = 8000) -> DataFrame:
    """Sum window results per meter in tumbling windows on their stamp, stamped with the end."""
    return (
        window_rows.withColumn("window_start_ms", tumbling_start(F.col("ts_ms"), size_ms))
        .groupBy(*KEY_COLS, "window_start_ms")
        .agg(F.sum("value").alias("value"))
        .select(
            *KEY_COLS,
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            "value",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("ts_ms"),
            F.lit(1).alias("status"),
        )
    )


def threshold_rule(rows: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Pass rows whose value is at least ``threshold`` and not NaN, unchanged."""
    return rows.where((F.col("value") >= F.lit(threshold)) & ~F.isnan("value"))


def sessions(
    rows: DataFrame,
    group_cols: Sequence[str],
    gap_ms: int,
    time_col: str = "t_ms",
    shift: int = 21,
) -> DataFrame:
    """Add ``session_start_ms`` / ``session_end_ms``: gap-separated sessions per group.

    Sorted neighbours at most ``gap_ms`` apart share a session.  Sessions depend only on the
    distinct times of a group, so the distinct times are scanned (two blocked running maxima:
    the previous time, then the latest session start), and the bounds joined back.
    """
    key = "_session_key"
    times = rows.select(*group_cols, time_col).distinct().withColumn(key, pack_key(group_cols))
    prev = running_max(times, key, time_col, (time_col,), time_col, "_prev", shift=shift)
    starts = prev.withColumn(
        "_start_here",
        F.when(F.col("_prev").isNull() | (F.col(time_col) - F.col("_prev") > F.lit(gap_ms)), F.col(time_col)),
    )
    marked = running_max(starts, key, time_col, (time_col,), "_start_here", "session_start_ms", inclusive=True, shift=shift)
    bounds = marked.groupBy(key, "session_start_ms").agg(F.max(time_col).alias("session_end_ms"))
    per_time = marked.select(key, time_col, "session_start_ms").join(bounds, [key, "session_start_ms"])
    return rows.withColumn(key, pack_key(group_cols)).join(per_time, [key, time_col]).drop(key)


def session_windows(elec: DataFrame, gap_ms: int = 3000, grace_ms: int = 0) -> DataFrame:
    """Activity sessions per meter on record time, late rows dropped; one row per session."""
    rows = elec.withColumn("t_ms", F.unix_millis("record_ts"))
    kept = flag_late(rows, "t_ms", F.col("t_ms") + F.lit(gap_ms), grace_ms, strict=True).where(~F.col("is_late"))
    return (
        sessions(kept, KEY_COLS, gap_ms)
        .groupBy(*KEY_COLS, "session_start_ms", "session_end_ms")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
