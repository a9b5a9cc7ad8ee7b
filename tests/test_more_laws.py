"""Catalog sync by brute force, the chained energy job by its laws, the approximate reports
within their stated error, and gateway traffic against its reference SQL."""

import math

import numpy as np
import pandas as pd
import pytest

from gridtally.plans import catalog as C
from gridtally.plans import deltas as P
from gridtally.plans import meters as M
from gridtally.sources.envelopes import classify_envelopes, rejected_readings
from gridtally.sources.landed import read_table
from tests.compare import assert_same_rows

CATALOG_COLUMNS = ["route_id", "name", "route_type", "project_id", "status", "stream_id", "routing_key", "args", "created_at", "updated_at"]
SET_COLUMNS = ["name", "route_type", "project_id", "status", "stream_id", "routing_key", "args"]


def apply_by_hand(routes: pd.DataFrame, changes: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    refused = {}
    table = {r["route_id"]: dict(r) for r in routes[CATALOG_COLUMNS].to_dict("records")}
    for ch in changes.sort_values(["changed_at", "change_id"]).to_dict("records"):
        rid, op, at = ch["route_id"], ch["op"], ch["changed_at"]
        present = rid in table
        if op == "create" and present:
            refused[ch["change_id"]] = "exists"
        elif op in ("update", "delete") and not present:
            refused[ch["change_id"]] = "absent"
        values = {c: (None if pd.isna(ch[c]) else ch[c]) for c in SET_COLUMNS}
        if op in ("create", "first_or_create"):
            if not present:
                table[rid] = {"route_id": rid, **values, "created_at": at, "updated_at": at}
        elif op == "save":
            created = table[rid]["created_at"] if present else at
            table[rid] = {"route_id": rid, **values, "created_at": created, "updated_at": at}
        elif op == "update":
            if present:
                table[rid].update({c: v for c, v in values.items() if v is not None})
                table[rid]["updated_at"] = at
        elif op == "delete":
            table.pop(rid, None)
    return pd.DataFrame(list(table.values()), columns=CATALOG_COLUMNS), refused


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_catalog_sync_by_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    routes = read_table(spark, data, "msg_routes").toPandas()
    changes = read_table(spark, data, "route_changes").toPandas()
    expected, refused = apply_by_hand(routes, changes)
    assert_same_rows(C.catalog_sync(spark, data).toPandas(), expected, columns=CATALOG_COLUMNS)
    assert {r.change_id: r.reason for r in C.route_changes_refused(spark, data).collect()} == refused


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_every_meter_record_is_a_reading_or_in_quarantine(spark, request, which):
    data = request.getfixturevalue(which)
    names = ["topic", "kpartition", "koffset"]
    landed = read_table(spark, data, "meter_log").select(names).distinct()
    both = P.readings_canonical(spark, data).select(names).unionAll(P.readings_quarantine(spark, data).select(names))
    assert landed.exceptAll(both).isEmpty() and both.exceptAll(landed).isEmpty()


def test_quarantine_gives_the_first_reason(spark):
    # Keys and values made up for the test.
    key, good = '{"id":"m1"}', '{"_t":"bms.raw","value":1,"timestamp":1770000000}'
    cases = [
        (None, None, "null_key"), ('{"id":7}', None, "bad_key"), ("[1]", good, "bad_key"), (key, None, "null_value"),
        (key, "[1]", "bad_json"), (key, '{"_t":', "bad_json"), (key, '{"_t":"other"}', "unknown_type"),
        (key, good.replace("1,", '"NaN",'), "bad_value"), (key, good.replace("value", "Value"), "bad_value"),
        (key, good.replace("1770000000", "17700000"), "bad_timestamp"), (key, good, None),
    ]
    rows = [("t", 0, i, k, v, None) for i, (k, v, _) in enumerate(cases)]
    log = spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, key_json string, value_json string, broker_ts timestamp")
    found = {r.koffset: r.reason for r in rejected_readings(log).collect()}
    assert [found.get(i) for i in range(len(cases))] == [reason for *_, reason in cases]


def test_envelopes_are_rejected_for_the_first_reason(spark):
    # Values made up for the test.
    cases = [
        (None, "null_value"), ("{", "bad_json"), ("[]", "bad_json"), ('{"id":"a"}', "unknown_type"), ('{"_t":"x"}', "unknown_type"),
        *[('{"_t":"bms.raw","value":%s}' % value, reason) for value, reason in [
            ("1.5", None), ('"1.5"', None), ('"-2e3"', None), ("null", None), ('"NaN"', "bad_field"), ('"Infinity"', "bad_field"), ('" 1"', "bad_field"), ("[1]", "bad_field"),
        ]],
        ('{"_t":"bms.raw","timestamp":1.5}', "bad_field"), ('{"_t":"bms.raw","timestamp":"17"}', None), ('{"_t":"bms.raw","id":{}}', "bad_field"), ('{"_t":"bms.raw","id":7,"more":[]}', None),
    ]
    rows = [("t", 0, i, value) for i, (value, _) in enumerate(cases)]
    found = {r.koffset: (r.ok, r.reason) for r in classify_envelopes(spark.createDataFrame(rows, "topic string, kpartition int, koffset bigint, value_json string")).collect()}
    assert found == {i: (reason is None, reason) for i, (_, reason) in enumerate(cases)}


def test_energy_chain_branches_equal_their_jobs(spark, folder):
    chain = M.energy_chain(spark, folder)
    for branch, job in (("period_sum", M.period_sum), ("rule", M.rule_engine)):
        alone = job(spark, folder)
        cols = [c for c in chain.columns if c in alone.columns]
        got = chain.where(chain.branch == branch).select(*cols).toPandas()
        expected = alone.select(*cols).toPandas()
        assert len(expected) > 0
        assert_same_rows(got, expected)


def test_approx_active_meters_within_error(spark, folder):
    got = M.approx_active_meters(spark, folder).toPandas()
    r = P.readings_canonical(spark, folder).toPandas()
    r["hour_start"] = pd.to_datetime((r["ts_ms"] // 3_600_000) * 3_600_000, unit="ms")
    exact = r.groupby(["item_type", "hour_start"], dropna=False)["meter_id"].nunique().reset_index()
    got["hour_start"] = pd.to_datetime(got["hour_start"]).dt.tz_localize(None)
    merged = exact.merge(got, on=["item_type", "hour_start"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (abs(merged["active_meters"] - merged["meter_id"]) <= 0.05 * merged["meter_id"]).all()


def test_approx_delta_quantiles_within_rank_error(spark, folder):
    got = M.approx_delta_quantiles(spark, folder).toPandas()
    d = P.realtime_energy(spark, folder).toPandas()
    d["day"] = pd.to_datetime(d["ts_ms"] + 8 * 3_600_000, unit="ms").dt.date
    groups = {k: np.sort(g["delta"].to_numpy()) for k, g in d.groupby(["item_type", "day"], dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        key = (row.item_type if isinstance(row.item_type, str) else np.nan, pd.Timestamp(row.day).date())
        values = next(v for k, v in groups.items() if (k[0] == key[0] or (pd.isna(k[0]) and pd.isna(key[0]))) and k[1] == key[1])
        n = len(values)
        assert row.n_deltas == n
        for q, x in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, x, side="left") + 1
            hi = np.searchsorted(values, x, side="right")
            assert hi >= lo, f"{x} is not one of the group's deltas"
            assert lo - 0.01 * n <= target + 0.0 and target <= hi + 0.01 * n
