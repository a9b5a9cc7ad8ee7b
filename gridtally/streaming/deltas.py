"""Deltas of every period as a stateful stream.

The state of a meter key ``(meter_id, item_type)`` is one anchor for each chain and the last
offset taken from each topic partition.  Offsets rise within a partition, so a record at or
below the last one is a landed copy or a redelivery and is not taken again; offsets of different
partitions are never compared.  The state lives in the checkpoint of the query, which a restarted
query reads, so no delta is lost or repeated.

One group holds one key's readings of one micro-batch.  Its size is bounded by how much the
source reads at a time, not by the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.anchors import ARRIVAL, KEY_COLS, READING_NAMES, STEP, deltas_of, offer, steps_frame, with_periods

STATE = "anchor_values array<double>, anchor_ts_ms array<bigint>, anchor_periods array<bigint>, last_offsets map<string,bigint>"


def unseen(records: pd.DataFrame, last_offsets: dict[str, int]) -> pd.DataFrame:
    """The records beyond the last offset of their topic partition, once each and in order of
    arrival; ``last_offsets`` moves on to them."""
    records = records.sort_values(list(ARRIVAL)).drop_duplicates(list(ARRIVAL))
    places = records["topic"] + "/" + records["kpartition"].astype(str)
    fresh = records["koffset"] > places.map(last_offsets).fillna(-1)
    last_offsets.update({place: int(offset) for place, offset in records["koffset"][fresh].groupby(places[fresh]).max().items()})
    return records[fresh]


def _advance(chains: Sequence[str]):
    def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        anchors: list = [None] * len(chains)
        last_offsets: dict[str, int] = {}
        if state.exists:
            *held, offsets = state.get
            anchors, last_offsets = list(zip(*held, strict=True)), dict(offsets)
        readings = unseen(pd.concat(list(batches), ignore_index=True), last_offsets)
        if readings.empty:
            return
        names = ["value", "ts_ms", *(f"period_{chain}" for chain in chains)]
        rows = zip(*(readings[name].tolist() for name in names), strict=True)
        taken = [(i, *step) for i, (value, ts_ms, *periods) in enumerate(rows) for step in offer(anchors, chains, value, ts_ms, periods)]
        state.update((*map(list, zip(*anchors, strict=True)), last_offsets))
        if taken:
            yield steps_frame(readings, taken)

    return advance


def deltas_stream(readings: DataFrame, chains: Sequence[str] = ("realtime", "hourly", "daily"), boundary: str = "calendar", zone: str = "+08:00") -> DataFrame:
    """Labelled deltas of a stream of decoded readings, equal to ``operators.deltas.period_deltas``
    over all that the stream has read.

    Rows are final when emitted (append mode).  Null item types form their own key.
    """
    rows = with_periods(readings.withColumn("record_us", F.unix_micros("record_ts")), chains, boundary, zone)
    steps = (
        rows.select(*READING_NAMES, *(f"period_{chain}" for chain in chains))
        .groupBy(*KEY_COLS)
        .applyInPandasWithState(_advance(tuple(chains)), STEP, STATE, "append", GroupStateTimeout.NoTimeout)
    )
    return deltas_of(steps)


def realtime_deltas_stream(readings: DataFrame, time_type: str = "realtime") -> DataFrame:
    """Realtime deltas of a stream of decoded readings, labelled ``time_type``."""
    return deltas_stream(readings, ("realtime",)).withColumn("time_type", F.lit(time_type))
