"""Register histories against the rule taken reading by reading."""

import random

import pytest

from gridtally.operators.registers import register_history
from gridtally.plans.common import readings
from gridtally.plans.deltas import meter_register_history, realtime_energy
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

FIELDS = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint"


def taken_one_by_one(rows, patience=10):
    """(key, number, start, end, readings) of every register; a start or end is (value, time)."""
    keys = {}
    for r in sorted(rows, key=lambda r: (r.koffset, r.topic, r.kpartition)):
        keys.setdefault((r.meter_id, r.item_type), []).append((r.value, r.ts_ms))
    found = set()
    for key, queue in keys.items():
        number = 0
        while queue:
            number += 1
            start = anchor = queue.pop(0)
            count, aside, at = 1, [], 0
            while at < len(queue) and len(aside) < patience:
                if queue[at][0] >= anchor[0]:
                    anchor, count, aside = queue[at], count + 1, []
                else:
                    aside.append(queue[at])
                at += 1
            found.add((*key, number, *start, *anchor, anchor[0] - start[0], count))
            queue = aside + queue[at:] if len(aside) == patience else []
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_registers_of_landed_readings(spark, name):
    folder = sf_dir(name)
    found = {tuple(r) for r in meter_register_history(spark, folder).collect()}
    assert found == taken_one_by_one(readings(spark, folder).collect()) and max(r[2] for r in found) > 1


def test_registers_of_meters_that_dip_and_restart(spark):
    rng, rows = random.Random(6), []
    for meter in range(40):
        value = 0.0
        for i in range(rng.randrange(1, 120)):
            value = rng.choice((0.0, value / 2)) if rng.random() < 0.04 else value + rng.randrange(3)
            seen = value - 5 if rng.random() < 0.1 else value
            rows.append(("t", 0, 1000 * meter + i, f"m{meter}", rng.choice(("elec", None)) if meter % 9 == 0 else "elec", "p", seen, i))
    frame = spark.createDataFrame(rows + rows[:50], FIELDS)
    for patience in (1, 3, 10):
        found = [tuple(r) for r in register_history(frame, patience).collect()]
        assert set(found) == taken_one_by_one(spark.createDataFrame(rows, FIELDS).collect(), patience) and len(found) == len(set(found))
    assert register_history(frame.where("false")).count() == 0


def test_a_single_register_holds_the_realtime_deltas(spark):
    folder = sf_dir("sf0.001")
    history = meter_register_history(spark, folder).toPandas()
    single = history.groupby(["meter_id", "item_type"], dropna=False).filter(lambda g: len(g) == 1)[["meter_id", "item_type", "consumption"]]
    sums = realtime_energy(spark, folder).toPandas().groupby(["meter_id", "item_type"], dropna=False)["delta"].sum().reset_index(name="total")
    both = single.merge(sums, on=["meter_id", "item_type"], how="left").fillna({"total": 0.0})
    assert len(both) > 10
    assert_same_rows(both[["meter_id", "consumption"]], both[["meter_id", "total"]].rename(columns={"total": "consumption"}), tol=1e-6)
