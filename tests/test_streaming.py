"""Streaming jobs against their batch forms.

The landed meter table is split into files of consecutive offset ranges, and the stream reads
one file per micro-batch, so state has to carry anchors and counts across batches.
"""

import datetime as dt
import os
import uuid

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridtally.operators.counts import count_by_key
from gridtally.operators.deltas import realtime_deltas
from gridtally.operators.envelopes_out import publish_fanout
from gridtally.sources.envelopes import decode_readings, drop_copies
from gridtally.streaming.counts import count_by_key_stream
from gridtally.streaming.deltas import realtime_deltas_stream
from gridtally.streaming.sinks import deliver, latest_per_key, write_changelog, write_parquet
from gridtally.streaming.sources import landed_stream
from gridtally.streaming.windows import session_windows_stream, tumbling_sum_stream
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def split_landed(src_folder: str, out_folder: str, parts: int = 4) -> str:
    """Copy ``meter_log`` into ``parts`` files of consecutive koffset ranges, oldest first."""
    table = pq.read_table(os.path.join(src_folder, "meter_log.parquet"))
    offsets = sorted(table.column("koffset").to_pylist())
    edges = [offsets[len(offsets) * i // parts] for i in range(1, parts)]
    bounds = [None, *edges, None]
    target = os.path.join(out_folder, "meter_log")
    os.makedirs(target)
    koffset = table.column("koffset")
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        mask = pc.greater_equal(koffset, lo if lo is not None else offsets[0])
        if hi is not None:
            mask = pc.and_(mask, pc.less(koffset, hi))
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return out_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_realtime_stream_equals_batch(spark, tmp_path, name):
    folder = split_landed(sf_dir(name), str(tmp_path))
    stream = decode_readings(landed_stream(spark, folder, "meter_log", max_files_per_trigger=1), drop_landed_copies=False)
    out = str(tmp_path / "deltas")
    query = write_parquet(realtime_deltas_stream(stream), out, f"realtime-{uuid.uuid4().hex}")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
    batch = realtime_deltas(decode_readings(spark.read.parquet(os.path.join(folder, "meter_log")), drop_landed_copies=False))
    expected = batch.toPandas()
    assert len(expected) > 0
    assert_same_rows(spark.read.parquet(out).toPandas(), expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_count_stream_equals_batch(spark, tmp_path, name):
    folder = split_landed(sf_dir(name), str(tmp_path))
    out = str(tmp_path / "counts")
    query = write_changelog(
        count_by_key_stream(landed_stream(spark, folder, "meter_log", max_files_per_trigger=1)),
        out,
        f"counts-{uuid.uuid4().hex}",
    )
    query.awaitTermination()
    current = latest_per_key(spark.read.parquet(out), ["key_text"])
    expected = count_by_key(drop_copies(spark.read.parquet(os.path.join(folder, "meter_log")))).toPandas()
    assert_same_rows(current.toPandas(), expected)


def run_stream(spark, tmp_path, batches, build):
    """The rows that ``build`` emits over readings made up for the test, one file per batch.

    A reading is (offset, meter, item type, value, seconds after the start).
    """
    src = tmp_path / "readings"
    src.mkdir()
    schema = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, value double, ts timestamp, record_ts timestamp"
    for i, batch in enumerate(batches):
        rows = [("t", 0, k, meter, item, value, *[START + dt.timedelta(seconds=s)] * 2) for k, meter, item, value, s in batch]
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), src / f"part-{i}.parquet")
        os.utime(src / f"part-{i}.parquet", (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    out = str(tmp_path / "windows")
    write_parquet(build(stream), out, f"windows-{uuid.uuid4().hex}").awaitTermination()
    return spark.read.parquet(out).collect()


START = dt.datetime.fromtimestamp(1_770_000_000, dt.timezone.utc)  # on a 1000 s boundary


def test_tumbling_stream_emits_closed_windows(spark, tmp_path):
    first = [(1, "m1", "elec", 1.0, 0), (2, "m1", "elec", 2.0, 10), (2, "m1", "elec", 2.0, 10), (3, "m1", "elec", 4.0, 999), (4, "m1", "elec", 8.0, 1000), (5, "m2", None, 32.0, 7)]
    later = [(6, "m1", "elec", 64.0, 10_000)]
    got = run_stream(spark, tmp_path, [first, later], tumbling_sum_stream)
    start = int(START.timestamp() * 1000)
    emitted = {(r.meter_id, r.item_type, r.window_start_ms - start): (r.value, r.n, r.mean, r.status) for r in got}
    assert emitted == {("m1", "elec", 0): (7.0, 3, 7 / 3, 1), ("m1", "elec", 1_000_000): (8.0, 1, 8.0, 1), ("m2", None, 0): (32.0, 1, 32.0, 1)}


def test_session_stream_emits_closed_sessions(spark, tmp_path):
    first = [(1, "m1", "elec", 1.0, 0), (2, "m1", "elec", 1.0, 3), (2, "m1", "elec", 1.0, 3), (3, "m1", "elec", 1.0, 6.001), (4, "m2", "elec", 1.0, 5)]
    later = [(5, "m1", "elec", 1.0, 7), (6, "m1", "elec", 1.0, 100)]
    got = run_stream(spark, tmp_path, [first, later], session_windows_stream)
    start = int(START.timestamp() * 1000)
    emitted = {(r.meter_id, r.session_start_ms - start, r.session_end_ms - start, r.n) for r in got}
    assert emitted == {("m1", 0, 3000, 2), ("m1", 6001, 7000, 2), ("m2", 5000, 5000, 1)}


def test_count_changelog_survives_a_restart(spark, tmp_path):
    from gridtally.operators.counts import decode_count
    from gridtally.streaming.counts import count_changelog_stream

    folder = split_landed(sf_dir("sf0.01"), str(tmp_path / "all"), parts=4)
    live = tmp_path / "live" / "meter_log"
    live.mkdir(parents=True)
    files = sorted((tmp_path / "all" / "meter_log").iterdir())
    out, name = str(tmp_path / "changelog"), f"changelog-{uuid.uuid4().hex}"

    def run():
        stream = landed_stream(spark, str(tmp_path / "live"), "meter_log", max_files_per_trigger=1)
        write_changelog(count_changelog_stream(stream), out, name).awaitTermination()

    for f in files[:2]:
        os.link(f, live / f.name)
    run()
    for f in files[2:]:
        os.link(f, live / f.name)
    run()
    current = latest_per_key(spark.read.parquet(out), ["key_text"])
    assert current.where(F.length("value") != 8).count() == 0
    got = current.select("key_text", decode_count(F.col("value")).alias("n")).toPandas()
    expected = count_by_key(drop_copies(spark.read.parquet(os.path.join(folder, "meter_log")))).toPandas()
    assert_same_rows(got, expected)


def test_failed_delivery_comes_again_after_a_restart(spark, tmp_path):
    folder = split_landed(sf_dir("sf0.001"), str(tmp_path), parts=3)
    name, received, failures = f"egress-{uuid.uuid4().hex}", {}, []

    def receive(batch, number):
        if number == 1 and not failures:
            failures.append(number)
            raise ConnectionError("made up for the test")
        received[number] = batch.toPandas()

    def run():
        stream = decode_readings(landed_stream(spark, folder, "meter_log", max_files_per_trigger=1), drop_landed_copies=False)
        deliver(publish_fanout(realtime_deltas_stream(stream), ("a", "b")), receive, name).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    assert list(received) == [0]
    run()
    batch = realtime_deltas(decode_readings(spark.read.parquet(os.path.join(folder, "meter_log")), drop_landed_copies=False))
    assert_same_rows(pd.concat(received.values(), ignore_index=True), publish_fanout(batch, ("a", "b")).toPandas())
