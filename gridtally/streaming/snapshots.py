"""Cross-meter snapshots as a stream.

A snapshot of all meters in one state would be one task, so each meter key keeps its own reading and
reports it at the end of every interval, once the watermark has passed it; a timer does so for
meters that have fallen silent.  Each report says whether the meter reported again in that
interval.  The intervals in which any meter did are the ticks, and ``snapshots_of`` selects them when the
table of reports is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.snapshots import DAY_MS, KEY_COLS

#: A reading's place in order of arrival, and what a snapshot tells of it.
HELD = {"koffset": "bigint", "topic": "string", "kpartition": "int", "t_ms": "bigint", "point_id": "string", "value": "double", "ts_ms": "bigint"}
STATE = ", ".join(f"{name} array<{kind}>" for name, kind in HELD.items()) + ", next_ms bigint, known boolean"
REPORT = "tick_ms bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, status int, repeats boolean"


def _advance(interval_ms: int, keep: str):
    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # The stored reading comes first, then those of intervals that are still open.
        *held, tick, known = state.get if state.exists else (*([] for _ in HELD), None, False)
        stored, *waiting = list(zip(*held, strict=True)) or [None]
        fresh = {row for batch in batches for row in batch[list(HELD)].astype(object).where(batch[list(HELD)].notna(), None).itertuples(index=False, name=None)}
        waiting = sorted(fresh | set(waiting))
        if stored is None:
            tick = (min(row[3] for row in waiting) // interval_ms + 1) * interval_ms
        now, reports = state.getCurrentWatermarkMs(), []
        while tick <= now:
            closed = [row for row in waiting if row[3] < tick]
            waiting = [row for row in waiting if row[3] >= tick]
            repeats = len(closed) > (0 if known else 1)
            candidates = ([stored] if known else []) + closed
            stored, known = (max if keep == "last" else min)(candidates, key=lambda row: row[:3]), True
            reports.append((tick, *key, *stored[4:], 1, repeats))
            tick += interval_ms
        kept = [stored or waiting[0], *waiting]
        state.update((*map(list, zip(*kept, strict=True)), tick, known))
        state.setTimeoutTimestamp(tick)
        if reports:
            yield pd.DataFrame(reports, columns=[field.split()[0] for field in REPORT.split(", ")])

    return advance


def meter_reports_stream(readings: DataFrame, interval_ms: int = DAY_MS, keep: str = "last", delay: str = "1 minute") -> DataFrame:
    """Each meter's latest (or, with ``keep="first"``, first) reading at the end of every interval from
    its first one on.  Readings may come up to ``delay`` after later ones; landed copies count once."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rows = readings.withWatermark("record_ts", delay).withColumn("t_ms", F.unix_millis("record_ts"))
    return rows.select("record_ts", *KEY_COLS, *HELD).groupBy(*KEY_COLS).applyInPandasWithState(_advance(interval_ms, keep), REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def snapshots_of(reports: DataFrame) -> DataFrame:
    """The snapshots that ``operators.snapshots.snapshots`` gives, from the table of reports."""
    ticks = reports.where("repeats").select("tick_ms").distinct()
    return reports.join(ticks, "tick_ms", "left_semi").drop("repeats")
