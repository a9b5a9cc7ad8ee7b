"""Event-time streams against their batch forms, over readings in order of time and across a restart.

The readings are made up for the test; one far in the future closes what is still open.
"""

import datetime as dt
import os
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridtally.operators.snapshots import snapshots
from gridtally.operators.tenants import join_tags_as_of
from gridtally.operators.windows import period_sum, sessions, sliding_diff_job, threshold_rule
from gridtally.streaming.sinks import write_parquet
from gridtally.streaming.snapshots import meter_reports_stream, snapshots_of
from gridtally.streaming.tags import tags_in_force_stream, tenant_sessions_stream
from tests.compare import assert_same_rows

READINGS = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, record_ts timestamp"
TAGS = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, is_delete boolean, tenant_id string, project_id string, tag_status int, tag_ts timestamp"
START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def at(ms):
    return START + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def some_readings(spark):
    rng, rows, ms = random.Random(8), [], 0
    for offset in range(900):
        ms += rng.choice((0, 1, 40, 700, 2000, 4000, 4001, 9000))
        meter, item = rng.choice((("m1", "elec"), ("m1", "elec"), ("m2", "elec"), ("m3", None), ("m4", "gas")))
        rows.append(("t", 0, offset, meter, item, f"{meter}:{rng.randrange(2)}", rng.random() * 100, ms, at(ms)))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def land(spark, rows, schema, folder, number):
    folder.mkdir(exist_ok=True, parents=True)
    path = folder / f"part-{number:03d}.parquet"
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


def stream_of(spark, folder, schema=None):
    schema = schema or spark.read.parquet(str(folder)).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_tags_in_force_and_tenant_sessions(spark, tmp_path, some_readings):
    rng = random.Random(9)
    span = some_readings[-1][7]
    times = sorted([rng.randrange(-10_000, span) for _ in range(60)] + [some_readings[i][7] for i in range(0, 900, 60)])
    tags = []
    for offset, ms in enumerate(times):
        meter, item = rng.choice((("m1", "elec"), ("m1", "elec"), ("m2", "elec"), ("m3", None), ("m8", "gas")))
        gone = rng.random() < 0.2
        tags.append(("tags", 0, offset, meter, item, gone, None if gone else f"tn{rng.randrange(4)}", None if gone else "p", None if gone else 1, at(ms)))
    future = [("t", 0, 10**6, "m9", "elec", "m9", 0.0, 0, at(10**9))], [("tags", 0, 10**6, "m9", "elec", False, "tn", "p", 1, at(10**9))]
    readings, changes, tagged, out = (tmp_path / name for name in ("readings", "tags", "tagged", "sessions"))
    name, then = f"tagged-{uuid.uuid4().hex}", f"sessions-{uuid.uuid4().hex}"
    for number, (part, changed) in enumerate([(some_readings[:300], tags[:2]), (some_readings[300:310], tags[2:50]), (some_readings[310:], tags[50:]), future]):
        land(spark, part, READINGS, readings, number)
        land(spark, changed, TAGS, changes, number)
        if number in (1, 3):
            write_parquet(tags_in_force_stream(stream_of(spark, readings), stream_of(spark, changes), "1 millisecond"), str(tagged), name).awaitTermination()
    frame = spark.createDataFrame(some_readings, READINGS).distinct()
    expected = join_tags_as_of(frame, spark.createDataFrame(tags, TAGS)).toPandas()
    found = spark.read.parquet(str(tagged)).where("meter_id <> 'm9'")
    assert expected["tenant_id"].notna().sum() > 100
    assert_same_rows(found.toPandas(), expected)

    more = spark.createDataFrame([("t", 0, 10**6, "m9", "elec", "m9", 0.0, 0, at(2 * 10**9), None, None, None)], found.select(*expected.columns).schema)
    again = tmp_path / "again"
    found.select(*expected.columns).orderBy("record_ts").coalesce(1).write.parquet(str(again))
    more.coalesce(1).write.mode("append").parquet(str(again))
    write_parquet(tenant_sessions_stream(stream_of(spark, again), grace="30 seconds"), str(out), then).awaitTermination()
    bounds = sessions(frame.withColumn("t_ms", F.unix_millis("record_ts")), ("item_type",), 5000).select("koffset", "session_start_ms", "session_end_ms").toPandas()
    got = spark.read.parquet(str(out)).where("meter_id <> 'm9'").toPandas()
    assert_same_rows(got[["koffset", "session_start_ms", "session_end_ms"]], bounds)
    last = got.sort_values(["session_start_ms", "koffset"]).groupby(["item_type", "session_start_ms", "point_id"], dropna=False).tail(1)
    assert set(got["koffset"][got["is_latest"]]) == set(last["koffset"])


@pytest.mark.parametrize("keep", ["last", "first"])
def test_snapshots_equal_batch(spark, tmp_path, some_readings, keep):
    landed, out, name = tmp_path / "readings", tmp_path / "reports", f"reports-{uuid.uuid4().hex}"
    future = [("t", 0, 10**6, "m9", "elec", "m9", 0.0, 0, at(some_readings[-1][7] + 3_000_000))]
    for number, part in enumerate((some_readings[:250], some_readings[250:700], some_readings[700:], future)):
        land(spark, part, READINGS, landed, number)
        if number in (1, 3):
            write_parquet(meter_reports_stream(stream_of(spark, landed), 60_000, keep, "1 millisecond"), str(out), name).awaitTermination()
    rows = spark.createDataFrame(some_readings, READINGS).distinct().withColumn("t_ms", F.unix_millis("record_ts"))
    expected = snapshots(rows, 60_000, keep).toPandas()
    assert expected["tick_ms"].nunique() > 20
    assert_same_rows(snapshots_of(spark.read.parquet(str(out))).toPandas(), expected)
