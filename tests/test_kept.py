"""Tables kept between runs: parts replaced in one step, merges that count once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gridtally.plans.deltas import merge_delta_slice, realtime_energy
from gridtally.sources.kept import KeptTable
from tests.conftest import sf_dir


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_parts_are_replaced_and_others_stay(spark, tmp_path):
    table = KeptTable(spark, str(tmp_path / "t"), "n int")
    assert table.read().count() == 0 and table.parts() == []
    make = lambda *pairs: spark.createDataFrame(list(pairs), "n int, part string")
    table.replace(make((1, "a"), (2, "b/1=x"), (3, "b/1=x")))
    old = table.read()
    table.replace(make((4, "b/1=x")))
    assert rows(table.read()) == [(1, "a"), (4, "b/1=x")]
    assert rows(old) == [(1, "a"), (2, "b/1=x"), (3, "b/1=x")]
    table.replace(table.read(["a"]).withColumn("n", F.col("n") + 10), parts=["b/1=x"])
    assert rows(table.read()) == [(11, "a")]


def test_a_failed_write_changes_nothing_and_a_step_counts_once(spark, tmp_path):
    table = KeptTable(spark, str(tmp_path / "t"), "n int")
    one = spark.createDataFrame([(1, "a")], "n int, part string")
    table.replace(one, step=0)
    with pytest.raises(Exception, match="made to fail"):
        table.replace(one.withColumn("n", F.raise_error(F.lit("made to fail")).cast("int")), step=1)
    assert rows(table.read()) == [(1, "a")]
    table.replace(one.withColumn("n", F.lit(7)), step=0)
    assert rows(table.read()) == [(1, "a")]
    table.replace(one.withColumn("n", F.lit(8)), step=1)
    assert rows(table.read()) == [(8, "a")]


def test_delta_slices_in_any_order_and_again_give_the_realtime_deltas(spark, tmp_path):
    folder, table = sf_dir("sf0.001"), str(tmp_path / "deltas")
    expected = rows(realtime_energy(spark, folder))
    merge_delta_slice(spark, folder, table, dt.datetime(1970, 1, 1))
    times = KeptTable(spark, table, "record_ts timestamp").read().agg(F.percentile_approx(F.unix_micros("record_ts"), [0.4, 0.8])).first()[0]
    for time in (times[1], times[0], times[1]):
        cut = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=time)
        merged = merge_delta_slice(spark, folder, table, cut)
        assert rows(merged.drop("record_ts", "part")) == expected
