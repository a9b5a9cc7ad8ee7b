"""Load curves, peak demand and unusual days against their reference SQL, and on rows made for the test."""

import datetime as dt

import numpy as np
import pytest

from gridtally.operators.load import cluster_shapes, day_ahead, load_curve, load_shapes, unusual_days
from gridtally.plans import load as P
from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir

CASES = [
    (P.meter_load_curve, P.METER_LOAD_CURVE_SQL),
    (P.tenant_peak_demand, P.TENANT_PEAK_DEMAND_SQL),
    (P.unusual_usage, P.UNUSUAL_USAGE_SQL),
]
HOUR = 3_600_000


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, name, job, sql):
    folder = sf_dir(name)
    assert_same_rows(job(spark, folder).toPandas(), duck_for(folder).sql(sql).df(), tol=1e-6)


def readings(spark, *rows):
    return spark.createDataFrame(list(rows), "meter_id string, item_type string, ts_ms bigint, value double")


def test_a_rise_is_spread_over_the_hours_between_two_readings(spark):
    rows = readings(
        spark, ("m", " Elec", HOUR // 2, 10.0), ("m", "elec", 2 * HOUR, 16.0), ("m", "water", 3 * HOUR, 5.0), ("m", None, 2 * HOUR, 17.0), ("m", "elec", 2 * HOUR, 16.0)
    )
    found = {r.hour_start.hour: (r.item_type, r.consumption, r.covered_ms) for r in load_curve(rows).collect()}
    assert found == {0: ("elec", 2.0, HOUR // 2), 1: ("elec", 4.0, HOUR), 2: ("elec", 1.0, 0)}
    assert load_curve(rows.where("false")).count() == 0


def test_a_day_far_from_the_median_is_reported(spark):
    start = dt.datetime(2024, 1, 1)
    days = [("m", "elec", start + dt.timedelta(hours=h), 50.0 if h // 24 == 5 else 1.0 + (h // 24) / 100, HOUR) for h in range(9 * 24)]
    curve = spark.createDataFrame(days, "meter_id string, item_type string, hour_start timestamp, consumption double, covered_ms bigint")
    assert [(r.day, r.kind) for r in unusual_days(curve, "+00:00").collect()] == [(dt.date(2024, 1, 6), "high")]
    assert unusual_days(curve.where("hour_start < '2024-01-07'"), "+00:00").count() == 0


def test_the_medians_of_days_do_not_compute_the_curve_again(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    hours = [("m", "elec", start + dt.timedelta(hours=h), 9.0 if h // 24 == 3 else 1.0, HOUR) for h in range(9 * 24)]
    spark.createDataFrame(hours, "meter_id string, item_type string, hour_start timestamp, consumption double, covered_ms bigint").write.parquet(str(tmp_path / "hourly"))
    found = unusual_days(spark.read.parquet(str(tmp_path / "hourly")), "+00:00")
    assert [r.day for r in found.collect()] == [dt.date(2024, 1, 4)]
    assert found.inputFiles() and not any("/hourly/" in path for path in found.inputFiles())


def test_the_forecast_covers_every_meter_and_beats_repeating_the_day_before(spark, folder):
    cut = dt.datetime(2026, 2, 15)
    found = P.load_forecast(spark, folder, cut).toPandas()
    assert found["forecast"].ge(0).all() and len(found) == 24 * found["meter_id"].nunique() == len(found[["meter_id", "hour_start"]].drop_duplicates())
    assert found["hour_start"].min() == cut and found["hour_start"].max() == dt.datetime(2026, 2, 15, 23)
    error = P.load_forecast_error(spark, folder, cut).first()
    assert error.n_hours > 100 and error.error <= 0.8 * error.error_of_repeating


def test_a_meter_that_only_jumped_is_forecast_too(spark):
    curve = load_curve(readings(spark, ("m", None, 5, 1.0), ("m", None, 5, 2.0)))
    # One unit in the same hour of the day before, and two hours at a mean load that no time gives.
    assert [r.forecast for r in day_ahead(curve, dt.datetime(1970, 1, 2)).orderBy("hour_start").collect()] == [0.5] + 23 * [0.0]


def test_meters_are_grouped_by_when_they_use_energy(spark, folder, tmp_path):
    groups = P.load_shape_groups(spark, folder, means=str(tmp_path / "means")).toPandas().set_index("meter_id")
    shapes = load_shapes(P.meter_load_curve(spark, folder)).toPandas().set_index("meter_id").loc[groups.index]
    means = spark.read.parquet(str(tmp_path / "means")).toPandas().set_index("cluster").sort_index()
    assert sorted(groups["cluster"].unique()) == list(means.index) == list(range(8))
    apart = np.linalg.norm(shapes.to_numpy()[:, None] - means[shapes.columns].to_numpy(), axis=2)
    own = apart[np.arange(len(groups)), groups["cluster"]]
    assert np.allclose(own, groups["distance"]) and (own <= apart.min(1) * (1 + 1e-6)).mean() >= 0.99


def test_few_shapes_fill_all_groups_whatever_the_meters_use(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    curve = spark.createDataFrame([(f"m{i}", at(i % 8), 10.0 ** (i % 3)) for i in range(40)] + [("none", at(1), 0.0)], "meter_id string, hour_start timestamp, consumption double")
    groups, _ = cluster_shapes(load_shapes(curve))
    rows = groups.collect()
    assert len(rows) == 40 and len({r.cluster for r in rows}) == 8 and max(r.distance for r in rows) < 1e-9
    assert cluster_shapes(load_shapes(curve.where("false")))[0].count() == 0
