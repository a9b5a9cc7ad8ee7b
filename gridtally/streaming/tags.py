"""Readings tagged with the tenant in force, and their sessions, from streams of readings and tags.

Tags and readings of a meter key share one state.  A reading waits there until the watermark has
passed its record time: by then every tag that could apply to it has been read, whichever stream
runs ahead.  Of the tags, only the last one that the watermark has passed and those after it stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.tenants import KEY_COLS, TAG_FIELDS
from gridtally.operators.windows import ARRIVAL

READING = {"topic": "string", "kpartition": "int", "koffset": "bigint", "point_id": "string", "value": "double", "ts_ms": "bigint"}
TAG = {"tenant_id": "string", "project_id": "string", "tag_status": "int"}
HELD = {"at_us": "bigint", "is_tag": "boolean", **READING, **TAG}
STATE = ", ".join(f"{name} array<{kind}>" for name, kind in HELD.items())
TAGGED = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, record_us bigint, tenant_id string, project_id string, tag_status int"


def _values(column: pd.Series, kind: str) -> list:
    """A column's values, None where null; pandas turns whole numbers beside nulls into floats."""
    convert = int if kind in ("int", "bigint") else lambda value: value
    return [None if missing else convert(value) for value, missing in zip(column.tolist(), column.isna(), strict=True)]


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = dict.fromkeys(zip(*state.get, strict=True)) if state.exists else {}
    for batch in batches:
        rows |= dict.fromkeys(zip(*(_values(batch[name], kind) for name, kind in HELD.items()), strict=True))
    # At the same time tags come first, in order of their offsets; a later one replaces them.
    ordered = sorted(rows, key=lambda row: (row[0], not row[1], row[4], row[3], row[2]))
    now = state.getCurrentWatermarkMs() * 1000
    tag, current, ready, waiting = None, (None,) * len(TAG), [], []
    for row in ordered:
        at, is_tag, *fields = row
        if at > now:
            waiting.append(row)
        elif is_tag:
            tag, current = row, tuple(fields[len(READING) :])
        else:
            topic, partition, offset, *reading = fields[: len(READING)]
            ready.append((topic, partition, offset, *key, *reading, at, *(current if key[1] is not None else (None,) * len(TAG))))
    kept = ([tag] if tag else []) + waiting
    if kept:
        state.update(tuple(map(list, zip(*kept, strict=True))))
    elif state.exists:
        state.remove()
    if waiting:
        # The timer fires once the watermark is beyond it, in whole milliseconds.
        state.setTimeoutTimestamp(max(now // 1000 + 1, waiting[0][0] // 1000))
    if ready:
        yield pd.DataFrame(ready, columns=[field.split()[0] for field in TAGGED.split(", ")])


def tags_in_force_stream(readings: DataFrame, tag_records: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Each streamed reading with the tag of its key in force at its record time, null where there is
    none; equal to ``operators.tenants.join_tags_as_of`` over all that both streams have read.

    Both streams may bring records up to ``delay`` after later ones; what comes later is dropped.
    A stream that has ended or fallen silent holds the readings back, so send it a record now and then.
    Landed copies count once.
    """
    columns = [F.col(name) for name in KEY_COLS]
    tag_value = lambda name, kind: F.when(~F.col("is_delete"), F.col(name)).cast(kind).alias(name)
    place = ("topic", "kpartition", "koffset")
    as_tags = tag_records.withColumn("at", F.col("tag_ts")).withWatermark("at", delay).select(
        "at", *columns, F.unix_micros("at").alias("at_us"), F.lit(True).alias("is_tag"),
        *(F.col(name).cast(kind).alias(name) if name in place and name in tag_records.columns else F.lit(None).cast(kind).alias(name) for name, kind in READING.items()),
        *(tag_value(name, kind) for name, kind in TAG.items()),
    )
    as_readings = readings.withColumn("at", F.col("record_ts")).withWatermark("at", delay).select(
        "at", *columns, F.unix_micros("at").alias("at_us"), F.lit(False).alias("is_tag"), *READING, *(F.lit(None).cast(kind).alias(name) for name, kind in TAG.items())
    )
    tagged = as_readings.union(as_tags).groupBy(*KEY_COLS).applyInPandasWithState(_advance, TAGGED, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return tagged.withColumn("record_ts", F.timestamp_micros("record_us")).drop("record_us")


def tenant_sessions_stream(tagged: DataFrame, gap: str = "5 seconds", grace: str = "30 seconds") -> DataFrame:
    """Tagged readings with the bounds of their item type's session, each session once it closes.

    ``tagged`` is the streamed table that ``tags_in_force_stream`` was written to.  ``is_latest``
    marks each point's last reading of the session.  A session is held as one list until it closes.
    """
    entry = F.struct("point_id", F.unix_millis("record_ts").alias("t_ms"), *ARRIVAL, "meter_id", "value", "ts_ms", "tenant_id", "project_id")
    sessions = tagged.withWatermark("record_ts", grace).groupBy("item_type", F.session_window("record_ts", gap)).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    follows = lambda i: F.get("entries", i + 1)
    marked = F.transform("entries", lambda e, i: F.struct(e.alias("e"), (follows(i).isNull() | ~follows(i)["point_id"].eqNullSafe(e["point_id"])).alias("is_latest")))
    bounds = (F.array_min(F.transform("entries", lambda e: e["t_ms"])), F.array_max(F.transform("entries", lambda e: e["t_ms"])))
    rows = sessions.select("item_type", bounds[0].alias("session_start_ms"), bounds[1].alias("session_end_ms"), F.inline(marked))
    return rows.select("item_type", "session_start_ms", "session_end_ms", *(f"e.{name}" for name in ("topic", "kpartition", "koffset", "meter_id", "point_id", "value", "ts_ms", "tenant_id", "project_id")), "is_latest")
