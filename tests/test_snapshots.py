"""Snapshots on rows built here: keys without an item type, and readings that arrive late."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.operators.snapshots import reduce_each, snapshots

COLUMNS = "meter_id string, item_type string, koffset long, topic string, kpartition int, point_id string, value double, ts_ms long, t_ms long"


def rows(spark, *readings):
    return spark.createDataFrame([(m, i, k, "t", 0, m, v, t, t) for m, i, k, v, t in readings], COLUMNS)


def taken(frame):
    return sorted((r.tick_ms, r.meter_id, r.value) for r in frame.collect())


def test_a_repeat_of_a_key_without_item_type_gives_a_tick(spark):
    readings = rows(spark, ("m1", None, 1, 1.0, 5), ("m1", None, 2, 2.0, 6), ("m2", "elec", 3, 3.0, 7))
    assert taken(snapshots(readings, interval_ms=10)) == [(10, "m1", 2.0), (10, "m2", 3.0)]


def test_a_late_reading_does_not_replace_the_first_seen_value(spark):
    readings = rows(spark, ("m1", "elec", 2, 2.0, 5), ("m1", "elec", 3, 3.0, 6), ("m1", "elec", 1, 1.0, 15), ("m1", "elec", 4, 4.0, 16))
    assert taken(snapshots(readings, interval_ms=10, keep="first")) == [(10, "m1", 1.0), (20, "m1", 1.0)]


def test_without_a_repeat_there_is_no_snapshot(spark):
    assert snapshots(rows(spark, ("m1", "elec", 1, 1.0, 5)), interval_ms=10).count() == 0


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_a_reducer_that_sums_each_tick_gives_exact_sums(spark, batch):
    entries = snapshots(rows(spark, *(("m%d" % (i % 7), "elec", i, float(i), i) for i in range(60))), interval_ms=10)
    total = lambda tick, part: pd.DataFrame({"tick": [tick], "total": [part[part.columns[-1]].sum()]})
    expected = {r.tick_ms: r.total for r in entries.groupBy("tick_ms").agg(F.sum("value").alias("total")).collect()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = reduce_each(entries.select("tick_ms", "value").repartition(3), total, "tick bigint, total double", merge=total).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(found) == len(expected) > 3 and {r.tick: r.total for r in found} == expected


def test_without_a_merge_every_entry_passes(spark):
    entries = snapshots(rows(spark, ("m1", "elec", 1, 1.0, 5), ("m1", "elec", 2, 2.0, 6), ("m2", "gas", 3, 3.0, 7)), interval_ms=10)
    same = reduce_each(entries, lambda tick, part: part, "tick_ms bigint, meter_id string, value double")
    assert taken(same) == taken(entries)
