"""Repaired records against the same rules taken record by record, and audits against their reference SQL."""

import json

import pytest

from gridtally.plans import deltas as P
from gridtally.plans.common import readings
from tests.conftest import sf_dir


def repaired_one_by_one(broken, good):
    last, found = {}, {}
    for r in sorted([*good, *broken], key=lambda r: r.koffset):
        if "value_json" not in r:
            last[r.topic, r.kpartition, r.point_id] = (r.meter_id, r.item_type)
            continue
        try:
            body = json.loads(r.value_json or "")
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        name = {field: field if field in body else min((n for n in body if n.lower() == field), default=None) for field in ("value", "timestamp", "id")}
        value, time = body.get(name["value"]), str(body.get(name["timestamp"]))
        try:
            value = float(value) if not isinstance(value, bool) else None
        except (TypeError, ValueError):
            value = None
        if value is None or value != value or abs(value) == float("inf"):
            continue
        try:
            key = json.loads(r.key_json or "")
        except ValueError:
            key = None
        own = isinstance(key, dict) and isinstance(key.get("id"), str)
        point = body.get(name["id"])
        meter = (key["id"], key.get("itemType")) if own else last.get((r.topic, r.kpartition, point)) if point is not None else None
        if meter is None:
            continue
        scale = {10: 1000, 13: 1, 16: 0.001}.get(len(time)) if time.isdigit() else None
        ts_ms = int(int(time) * scale) if scale else None
        repairs = [] if own else ["key"]
        repairs += [] if body.get("_t") in ("bms.raw", "bms.delta") else ["type"]
        repairs += ["name"] if name["value"] != "value" or (ts_ms is not None and name["timestamp"] != "timestamp") else []
        repairs += [] if ts_ms is not None else ["timestamp"]
        found[r.topic, r.kpartition, r.koffset] = (*meter, point, value, ts_ms, tuple(repairs))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_repairs_equal_the_rules_taken_one_by_one(spark, name):
    folder = sf_dir(name)
    expected = repaired_one_by_one(P.readings_quarantine(spark, folder).collect(), readings(spark, folder).collect())
    found = P.repaired_readings(spark, folder).collect()
    assert len(found) == len(expected) > 10
    for r in found:
        *same, ts_ms, repairs = expected[r.topic, r.kpartition, r.koffset]
        assert (r.meter_id, r.item_type, r.point_id, r.value, tuple(r.repairs)) == (*same, repairs) and repairs
        assert ts_ms is None or r.ts_ms == ts_ms
    assert {kind for r in found for kind in r.repairs} == {"key", "type", "name", "timestamp"}


def test_a_rerun_adds_no_reading_twice_and_the_rest_stays_in_quarantine(spark, tmp_path):
    folder = sf_dir("sf0.001")
    once = P.repaired_readings(spark, folder, str(tmp_path / "repaired")).count()
    assert P.repaired_readings(spark, folder, str(tmp_path / "repaired")).count() == once > 0
    assert P.still_quarantined(spark, folder).count() + once == P.readings_quarantine(spark, folder).count()
