"""Windowed aggregates as streams.

The watermark trails the largest time seen by the grace period, and a window is final, and emitted
once in append mode, when the watermark passes its end.  Records for a closed window are dropped,
as the batch audit of late records reports them.  Landed copies of a record count once; their
ids are remembered only until the watermark passes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.windows import KEY_COLS
from gridtally.sources.envelopes import RECORD_ID


def _once(readings: DataFrame, time: str, grace: str) -> DataFrame:
    return readings.withWatermark(time, grace).dropDuplicatesWithinWatermark(list(RECORD_ID))


def tumbling_sum_stream(elec: DataFrame, size: str = "1000 seconds", grace: str = "0 seconds") -> DataFrame:
    """Count, sum and mean per key and tumbling window on payload time, as the batch job gives them."""
    return (
        _once(elec, "ts", grace)
        .groupBy(*KEY_COLS, F.window("ts", size))
        .agg(F.count("*").alias("n"), F.sum("value").alias("value"))
        .select(*KEY_COLS, F.unix_millis("window.start").alias("window_start_ms"), "n", "value", (F.col("value") / F.col("n")).alias("mean"), F.lit(1).alias("status"))
    )


def session_windows_stream(elec: DataFrame, gap: str = "3 seconds", grace: str = "0 seconds") -> DataFrame:
    """Activity sessions per key on record time: first and last time and the number of readings."""
    return (
        _once(elec, "record_ts", grace)
        .groupBy(*KEY_COLS, F.session_window("record_ts", gap))
        .agg(F.min("record_ts").alias("first"), F.max("record_ts").alias("last"), F.count("*").alias("n"))
        .select(*KEY_COLS, F.unix_millis("first").alias("session_start_ms"), F.unix_millis("last").alias("session_end_ms"), "n")
    )
