"""Deltas of every period: plain Python, and streams and slices against one walk over all readings."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from gridtally.operators.anchors import anchor_steps, anchors_after, deltas_of
from gridtally.operators.deltas import period_deltas
from gridtally.plans.common import readings
from gridtally.streaming.deltas import deltas_stream
from gridtally.streaming.sinks import write_parquet
from gridtally.streaming.sources import landed_stream
from gridtally.sources.envelopes import decode_readings
from tests.compare import assert_same_rows
from tests.conftest import sf_dir
from tests.test_streaming import split_landed

CHAINS = ("realtime", "hourly", "daily", "weekly")


def walked(rows, boundary):
    """Plain Python over readings: the deltas of all chains, by record and chain."""
    anchors, found = {}, {}
    day = lambda ts: (ts + 8 * 3_600_000) // 86_400_000
    for r in sorted(rows, key=lambda r: (r.koffset, r.topic, r.kpartition)):
        hour, date = r.ts_ms // 3_600_000, day(r.ts_ms)
        periods = {"realtime": None, "hourly": hour, "daily": date, "weekly": (date + 3) // 7}
        if boundary == "field":
            periods["hourly"] = hour % 24
        for chain, period in periods.items():
            anchor = anchors.get((r.meter_id, r.item_type, chain))
            if anchor and not (r.value >= anchor[0] and (period is None or period > anchor[2])):
                continue
            if anchor:
                found[r.topic, r.kpartition, r.koffset, chain] = (r.value - anchor[0], r.ts_ms - anchor[1])
            anchors[r.meter_id, r.item_type, chain] = (r.value, r.ts_ms, period)
    return found


def by_record(deltas):
    return {(r.topic, r.kpartition, r.koffset, r.time_type): (r.delta, r.elapsed_ms) for r in deltas.collect()}


@pytest.mark.parametrize("boundary", ["calendar", "field"])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_deltas_by_brute_force(spark, name, boundary):
    rows = readings(spark, sf_dir(name))
    chains = CHAINS if boundary == "calendar" else ("realtime", "hourly", "weekly")
    expected = {at: delta for at, delta in walked(rows.collect(), boundary).items() if at[3] in chains}
    assert len(expected) > 0
    assert by_record(period_deltas(rows, chains, boundary)) == expected


def test_slices_carry_anchors_on(spark, tmp_path):
    rows = readings(spark, sf_dir("sf0.001"))
    edges = rows.approxQuantile("koffset", [0.3, 0.6], 0.0)
    slices = [rows.where(F.col("koffset") < edges[0]), rows.where(F.col("koffset").between(edges[0], edges[1] - 1)), rows.where(F.col("koffset") >= edges[1])]
    anchors, found = None, {}
    for i, part in enumerate(slices):
        steps = anchor_steps(part, CHAINS, anchors=anchors)
        again = anchor_steps(part, CHAINS, anchors=anchors)
        assert by_record(deltas_of(steps)) == by_record(deltas_of(again))
        found |= by_record(deltas_of(steps))
        anchors_after(steps, anchors).write.parquet(str(tmp_path / f"anchors-{i}"))
        anchors = spark.read.parquet(str(tmp_path / f"anchors-{i}"))
    assert found == by_record(period_deltas(rows, CHAINS))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_equals_batch_across_a_restart(spark, tmp_path, name):
    folder = split_landed(sf_dir(name), str(tmp_path / "all"))
    live = tmp_path / "live" / "meter_log"
    live.mkdir(parents=True)
    out, query = str(tmp_path / "deltas"), f"deltas-{uuid.uuid4().hex}"
    files = sorted((tmp_path / "all" / "meter_log").iterdir())
    for landed in (files[:2], files[2:]):
        for file in landed:
            os.link(file, live / file.name)
        stream = landed_stream(spark, str(tmp_path / "live"), "meter_log", max_files_per_trigger=1)
        write_parquet(deltas_stream(decode_readings(stream, drop_landed_copies=False)), out, query).awaitTermination()
    expected = period_deltas(readings(spark, folder, drop_landed_copies=False), ("realtime", "hourly", "daily"))
    assert_same_rows(spark.read.parquet(out).toPandas(), expected.toPandas())
