"""Record-placed sliding differences as a stream, and what is computed from them.

The state of a meter key holds its readings until both windows that they open have closed.  The
watermark trails the largest record time by the window's size and the grace, so a reading is late
exactly when the window that ends latest around it has closed.  A timer closes windows of meters that
have fallen silent.  A window is emitted once, when no reading can reach it any more.

Results leave in order of their window ends, micro-batch by micro-batch.  Written to a table, they can be
read as a stream again by any number of further queries.  Each of those keeps its own checkpoint and
stops, fails and restarts without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.windows import ARRIVAL, KEY_COLS

HELD = {"t_ms": "bigint", "koffset": "bigint", "topic": "string", "kpartition": "int", "value": "double"}
STATE = ", ".join(f"{name} array<{kind}>" for name, kind in HELD.items()) + ", closed_ms bigint"
WINDOW = "meter_id string, item_type string, window_start_ms bigint, window_end_ms bigint, value double, ts_ms bigint, status int"


def closed_windows(rows: pd.DataFrame, size_ms: int, after_ms: int, until_ms: int) -> list[tuple[int, float]]:
    """End and difference of each window of two readings or more that ends after ``after_ms`` and
    no later than ``until_ms``.  ``rows`` are in order of arrival."""
    by_time = rows["t_ms"].argsort(kind="stable").to_numpy()
    times, values = rows["t_ms"].to_numpy()[by_time], rows["value"].to_numpy()
    ends = np.unique(np.concatenate((times, times + 1 + size_ms)))
    ends = ends[(ends > after_ms) & (ends <= until_ms)]
    first, last = np.searchsorted(times, ends - size_ms), np.searchsorted(times, ends, "right")
    inside = [(end, by_time[a:b]) for end, a, b in zip(ends.tolist(), first, last, strict=True) if b - a > 1]
    return [(end, float(values[places.max()] - values[places.min()])) for end, places in inside]


def _advance(size_ms: int):
    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *held, closed = state.get if state.exists else (*([] for _ in HELD), -1)
        kept = pd.DataFrame(dict(zip(HELD, held, strict=True)))
        fresh = [batch[list(HELD)] for batch in batches if len(batch)]
        rows = pd.concat([kept, *fresh] if len(kept) else fresh, ignore_index=True).sort_values(list(ARRIVAL)).drop_duplicates(list(ARRIVAL)).reset_index(drop=True)
        now = state.getCurrentWatermarkMs()
        found = closed_windows(rows, size_ms, closed, now)
        rows = rows[rows["t_ms"] + 1 + size_ms > now]
        if len(rows):
            state.update((*(rows[name].tolist() for name in HELD), max(closed, now)))
            ends = pd.concat([rows["t_ms"], rows["t_ms"] + 1 + size_ms])
            state.setTimeoutTimestamp(int(ends[ends > now].min()))
        else:
            state.remove()
        if found:
            ends, values = zip(*found, strict=True)
            end = np.array(ends)
            yield pd.DataFrame({"meter_id": key[0], "item_type": key[1], "window_start_ms": end - size_ms, "window_end_ms": end, "value": values, "ts_ms": end, "status": 1})

    return advance


def sliding_diff_stream(elec: DataFrame, size_ms: int = 4000, grace_ms: int = 0) -> DataFrame:
    """Last minus first reading of each record-placed window of a stream of decoded readings, equal
    to ``operators.windows.sliding_diff_job`` where no reading is late.  Landed copies count once."""
    rows = elec.withWatermark("record_ts", f"{size_ms + grace_ms + 1} milliseconds").withColumn("t_ms", F.unix_millis("record_ts"))
    return rows.select(*KEY_COLS, *HELD, "record_ts").groupBy(*KEY_COLS).applyInPandasWithState(_advance(size_ms), WINDOW, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def period_sum_stream(windows: DataFrame, size_ms: int = 8000) -> DataFrame:
    """Sums of a streamed table of window results per meter and tumbling window, as
    ``operators.windows.period_sum`` gives them.

    The results come in order of their ends, so a period is complete once a later end is seen.
    """
    stamped = windows.withColumn("stamp", F.timestamp_millis("ts_ms")).withWatermark("stamp", "0 seconds")
    summed = stamped.groupBy(*KEY_COLS, F.window("stamp", f"{size_ms} milliseconds")).agg(F.sum("value").alias("value"))
    end = F.unix_millis("window.end")
    return summed.select(*KEY_COLS, F.unix_millis("window.start").alias("window_start_ms"), end.alias("window_end_ms"), "value", end.alias("ts_ms"), F.lit(1).alias("status"))
