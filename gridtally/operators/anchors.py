"""Anchors that move through a meter's readings, for deltas of any period.

A *chain* is one kind of delta: ``realtime``, ``hourly``, ``daily`` or ``weekly``.  For each key
``(meter_id, item_type)`` every chain holds its own anchor, the last reading it accepted.  The
first reading opens all chains.  A later one is accepted by a chain when its value is at least
the anchor's and, except for ``realtime``, when it falls in a later period.

The realtime anchor is the largest value so far, which a parallel scan finds.  The other chains need
a walk in order of arrival, but few readings to walk over.  Once a period holds a reading that is at
least as high as all before it, no later one of that period can be accepted: either a chain took this
reading, or its anchor already was in this period or a later one.  Nor can a reading that an earlier one
of its period equals or exceeds.  So a busy meter leaves about one reading for each hour, and those
are walked in constant memory, one key after another.

The anchors that a walk leaves can start the next one, so a table can be worked through in slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.epochs import period_bucket
from gridtally.operators.scan import pack_key, running_max
from gridtally.session import materialize

KEY_COLS = ("meter_id", "item_type")
ARRIVAL = ("koffset", "topic", "kpartition")
CHAINS = ("realtime", "hourly", "daily", "weekly")
READING = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, record_us bigint"
READING_NAMES = [field.split()[0] for field in READING.split(", ")]
STEP = f"{READING}, time_type string, anchor_value double, anchor_ts_ms bigint, opens boolean"


def with_periods(readings: DataFrame, chains: Sequence[str], boundary: str, zone: str) -> DataFrame:
    """``readings`` with the number of the period that each chain sees them in."""
    unknown = set(chains) - set(CHAINS)
    if unknown:
        raise ValueError(f"unknown chains: {sorted(unknown)}")
    number = lambda chain: F.lit(0).cast("bigint") if chain == "realtime" else period_bucket(F.col("ts_ms"), chain, boundary, zone)
    return readings.withColumns({f"period_{chain}": number(chain) for chain in chains})


def offer(anchors: list, chains: Sequence[str], value: float, ts_ms: int, periods: Iterable[int]) -> list[tuple]:
    """Offer a reading to each chain, moving ``anchors``, a list of ``(value, ts_ms, period)``.

    Returns for each chain that takes it: chain, value and time of the anchor before, and
    whether the reading opened the chain.
    """
    taken = []
    for i, (chain, period) in enumerate(zip(chains, periods, strict=True)):
        anchor = anchors[i]
        if anchor is None:
            taken.append((chain, value, ts_ms, True))
        elif value >= anchor[0] and (period > anchor[2] or chain == "realtime"):
            taken.append((chain, anchor[0], anchor[1], False))
        else:
            continue
        anchors[i] = (value, ts_ms, period)
    return taken


def steps_frame(readings: pd.DataFrame, taken: list[tuple]) -> pd.DataFrame:
    """Rows of ``STEP`` from positions in ``readings``, each with what ``offer`` returned."""
    at, *columns = zip(*taken, strict=True)
    return readings[READING_NAMES].iloc[list(at)].assign(**dict(zip(("time_type", "anchor_value", "anchor_ts_ms", "opens"), columns, strict=True)))


def _walk(chains: Sequence[str]):
    """Walk readings sorted by key and arrival.  Anchors to start from stand before them."""

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [*KEY_COLS, *ARRIVAL, "value", "ts_ms", "start", *(f"period_{chain}" for chain in chains)]
        current = last = None
        anchors: list = []
        for batch in batches:
            taken = []
            rows = zip(*(batch[name].to_numpy(dtype=object) for name in names), strict=True)
            for i, (meter, item, offset, topic, partition, value, ts_ms, start, *periods) in enumerate(rows):
                if (meter, item) != current:
                    current, last, anchors = (meter, item), None, [None] * len(chains)
                if start is not None:
                    chain = chains.index(start)
                    anchors[chain] = (value, ts_ms, periods[chain])
                elif (offset, topic, partition) != last:
                    last = (offset, topic, partition)
                    taken += [(i, *step) for step in offer(anchors, chains, value, ts_ms, periods)]
            if taken:
                yield steps_frame(batch, taken)

    return walk


def _as_first_rows(anchors: DataFrame) -> DataFrame:
    """Anchors as readings that come before all others."""
    before_all = {"topic": "", "kpartition": -1, "koffset": -1}
    fields = [field.split() for field in READING.split(", ")]
    held = (*KEY_COLS, "value", "ts_ms")
    columns = (F.col(name) if name in held else F.lit(before_all.get(name)).cast(kind).alias(name) for name, kind in fields)
    return anchors.select(*columns, F.col("time_type").alias("start"))


def anchor_steps(readings: DataFrame, chains: Sequence[str], boundary: str = "calendar", zone: str = "+08:00", anchors: DataFrame | None = None) -> DataFrame:
    """One row for each reading and chain that takes it, with the anchor before (``STEP``).

    ``anchors``, as ``anchors_after`` returns them, carry on from earlier readings.  Copies of
    a record count once.
    """
    chains = tuple(chains)
    rows = readings.withColumn("record_us", F.unix_micros("record_ts")).select(*READING_NAMES, F.lit(None).cast("string").alias("start"))
    if anchors is not None:
        rows = rows.unionByName(_as_first_rows(anchors.where(F.col("time_type").isin(*chains))))
    rows = with_periods(rows, chains, boundary, zone).withColumn("key", pack_key(KEY_COLS))
    # A carried realtime anchor is at least as high as those of the other chains.
    counts = F.col("start").isNull() | (F.lit("realtime" not in chains) | (F.col("start") == "realtime"))
    rows = rows.withColumn("candidate", F.when(counts, F.struct("value", *ARRIVAL, "ts_ms")))
    scanned = running_max(rows, "key", "koffset", ARRIVAL, "candidate", "highest", distinct_on=(*ARRIVAL, "start")).drop("candidate")
    taken = F.col("start").isNull() & (F.col("highest").isNull() | (F.col("value") >= F.col("highest.value")))
    scanned = scanned.withColumn("taken", taken)
    walked = tuple(chain for chain in chains if chain != "realtime")
    if walked == chains:
        return _walked(scanned, walked)
    scanned = materialize(scanned, "scanned-readings") if walked else scanned
    realtime = scanned.where("taken").select(
        *READING_NAMES,
        F.lit("realtime").alias("time_type"),
        F.coalesce("highest.value", "value").alias("anchor_value"),
        F.coalesce("highest.ts_ms", "ts_ms").alias("anchor_ts_ms"),
        F.col("highest").isNull().alias("opens"),
    )
    return realtime.unionByName(_walked(scanned, walked)) if walked else realtime


def _walked(scanned: DataFrame, chains: Sequence[str]) -> DataFrame:
    """Steps of chains that need a later period, from the readings that any of them may accept."""
    own = F.col("start").isNull()
    earlier = Window.partitionBy("key", *(f"period_{chain}" for chain in chains)).orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    seen = scanned.where(own | F.col("start").isin(*chains)).withColumns({"closed": F.max(own & F.col("taken")).over(earlier), "before": F.max(F.when(own, F.col("value"))).over(earlier)})
    open_yet = ~F.coalesce("closed", F.lit(False)) & (F.col("before").isNull() | (F.col("value") > F.col("before")))
    ordered = seen.where(~own | open_yet).repartition(*KEY_COLS).sortWithinPartitions(*KEY_COLS, *ARRIVAL)
    return ordered.mapInPandas(_walk(chains), STEP)


def anchors_after(steps: DataFrame, anchors: DataFrame | None = None) -> DataFrame:
    """The anchor of each key and chain once ``steps`` are taken, to carry on from later."""
    columns = (*KEY_COLS, "time_type", *ARRIVAL, "value", "ts_ms")
    rows = steps.select(*columns)
    if anchors is not None:
        rows = rows.unionByName(_as_first_rows(anchors).withColumnRenamed("start", "time_type").select(*columns))
    latest = rows.groupBy(*KEY_COLS, "time_type").agg(F.max(F.struct(*ARRIVAL, "value", "ts_ms")).alias("latest"))
    return latest.select(*KEY_COLS, "time_type", "latest.value", "latest.ts_ms")


def deltas_of(steps: DataFrame, *further: str | Column) -> DataFrame:
    """Value and time elapsed since the anchor, for each reading that did not open its chain."""
    return steps.where("not opens").select(
        "topic", "kpartition", "koffset", "time_type", "meter_id", "item_type", "point_id",
        (F.col("value") - F.col("anchor_value")).alias("delta"),
        "ts_ms",
        (F.col("ts_ms") - F.col("anchor_ts_ms")).alias("elapsed_ms"),
        F.lit(1).alias("status"),
        *further,
    )
