"""Delta jobs against their reference SQL (a recursive walk per key) on the sf0.01 tables."""

import pytest

from gridtally.plans import deltas as P
from tests.compare import assert_same_rows

CASES = [
    ("readings_canonical", P.readings_canonical, P.READINGS_CANONICAL_SQL),
    ("realtime", P.realtime_energy, P.REALTIME_DELTAS_SQL),
    ("realtime_store", P.realtime_energy_store, P.REALTIME_STORE_SQL),
    ("period", P.period_energy, P.PERIOD_DELTAS_SQL),
    ("hourly", P.hourly_energy, P.HOURLY_DELTAS_SQL),
    ("daily", P.daily_energy, P.DAILY_DELTAS_SQL),
    ("weekly", P.weekly_energy, P.WEEKLY_DELTAS_SQL),
    ("rejected", P.rejected_readings_audit, P.REJECTED_READINGS_SQL),
    ("stalled", P.stalled_meters, P.STALLED_METERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, duck, name, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duck.sql(sql).df()
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def test_store_variant_equals_realtime(spark, folder):
    a = P.realtime_energy(spark, folder).drop("time_type")
    b = P.realtime_energy_store(spark, folder)
    assert set(b.select("time_type").distinct().toPandas()["time_type"]) == {""}
    assert b.where("unix_millis(record_ts) != 0").count() == 0
    assert a.exceptAll(b.drop("time_type", "record_ts")).count() == 0
    assert b.drop("time_type", "record_ts").exceptAll(a).count() == 0


def test_period_equals_union_of_chains(spark, folder):
    period = P.period_energy(spark, folder)
    union = (
        P.realtime_energy(spark, folder)
        .unionByName(P.hourly_energy(spark, folder))
        .unionByName(P.daily_energy(spark, folder))
        .select(*period.columns)
    )
    assert period.exceptAll(union).count() == 0
    assert union.exceptAll(period).count() == 0
