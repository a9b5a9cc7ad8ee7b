"""Jobs on when energy is used: load curves, tenants' peak demand and unusual days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import load as L
from gridtally.plans.common import READINGS_SQL, readings
from gridtally.plans.meters import TAGS_SQL, tag_records
from gridtally.session import materialize


def meter_load_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly consumption per meter, spread over the hours in which it was used."""
    # The curve and the item types both read the decoded rows; decoding them twice costs more than keeping them.
    rows = readings(spark, folder).select("meter_id", "item_type", "ts_ms", "value")
    return L.load_curve(materialize(rows, "register-values"))


def tenant_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Peak hourly load per tenant, project and item type, for demand charges and connection sizing."""
    return L.peak_demand(materialize(meter_load_curve(spark, folder), "load-curve"), tag_records(spark, folder))


def unusual_usage(spark: SparkSession, folder: str, zone: str = "+08:00", factor: float = 5.0) -> DataFrame:
    """Days on which a meter used far more or less than usual, such as leaks or plant left running."""
    return L.unusual_days(meter_load_curve(spark, folder), zone, factor)


def load_forecast(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 2, 15)) -> DataFrame:
    """Hourly consumption expected of every meter on the day from ``cut`` (UTC) on, from earlier readings alone."""
    return L.day_ahead(_curve_before(spark, folder, cut), cut)


def load_forecast_error(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 2, 15)) -> DataFrame:
    """How far the forecast is from what readings from ``cut`` on show, compared with repeating the day before."""
    history = materialize(_curve_before(spark, folder, cut), "load-history")
    return L.forecast_error(L.day_ahead(history, cut), history, meter_load_curve(spark, folder))


def _curve_before(spark: SparkSession, folder: str, cut: dt.datetime) -> DataFrame:
    before = int(cut.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = readings(spark, folder).where(F.col("ts_ms") < before).select("meter_id", "item_type", "ts_ms", "value")
    return L.load_curve(materialize(rows, "register-values"))


def load_shape_groups(spark: SparkSession, folder: str, k: int = 8, means: str | None = None) -> DataFrame:
    """Meters grouped by the hours of day in which they use energy; each group's mean shape is written to ``means``."""
    groups, shapes = L.cluster_shapes(L.load_shapes(meter_load_curve(spark, folder)), k)
    if means is not None:
        shapes.write.parquet(means)
    return groups


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_CURVE = """
, pairs AS (SELECT DISTINCT meter_id, ts_ms, value FROM readings)
, before AS (
    SELECT *, max(value) OVER (PARTITION BY meter_id ORDER BY ts_ms, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM pairs
), anchors AS (
    SELECT meter_id, ts_ms, value,
           lag(ts_ms) OVER steps AS since, value - lag(value) OVER steps AS rise
    FROM before WHERE high IS NULL OR value >= high
    WINDOW steps AS (PARTITION BY meter_id ORDER BY ts_ms, value)
), hours AS (
    SELECT meter_id, since, ts_ms, rise,
           unnest(range(since // 3600000, greatest(ts_ms - 1, since) // 3600000 + 1)) * 3600000 AS start_ms
    FROM anchors WHERE since IS NOT NULL
), spellings AS (
    SELECT meter_id, lower(trim(item_type)) AS item_type, count(*) AS n FROM readings WHERE trim(item_type) <> '' GROUP BY ALL
), kinds AS (
    SELECT DISTINCT ON (meter_id) meter_id, item_type FROM spellings ORDER BY meter_id, n DESC, item_type
), curve AS (
    SELECT h.meter_id, k.item_type, make_timestamp(start_ms * 1000) AS hour_start,
           sum(CASE WHEN ts_ms = since THEN rise ELSE rise * (least(ts_ms, start_ms + 3600000) - greatest(since, start_ms)) / (ts_ms - since) END) AS consumption,
           CAST(sum(least(ts_ms, start_ms + 3600000) - greatest(since, start_ms)) AS BIGINT) AS covered_ms
    FROM hours h LEFT JOIN kinds k ON k.meter_id = h.meter_id GROUP BY ALL
)
"""
METER_LOAD_CURVE_SQL = READINGS_SQL + _CURVE + "SELECT * FROM curve"
TENANT_PEAK_DEMAND_SQL = READINGS_SQL + TAGS_SQL + _CURVE + """
, owned AS (
    SELECT c.*, CASE WHEN NOT t.is_delete THEN t.tenant_id END AS tenant_id, CASE WHEN NOT t.is_delete THEN t.project_id END AS project_id
    FROM curve c LEFT JOIN tags t ON t.meter_id = c.meter_id AND t.item_type = c.item_type AND t.tag_ts <= c.hour_start
    QUALIFY row_number() OVER (PARTITION BY c.meter_id, c.hour_start ORDER BY t.tag_ts DESC NULLS LAST, t.koffset DESC) = 1
), loads AS (
    SELECT tenant_id, project_id, item_type, hour_start, sum(consumption) AS load FROM owned GROUP BY ALL
), peaks AS (
    SELECT *, max(load) OVER (PARTITION BY tenant_id, project_id, item_type) AS peak FROM loads
), own AS (
    SELECT tenant_id, project_id, item_type, meter_id, max(consumption) AS own FROM owned GROUP BY ALL
), sums AS (
    SELECT tenant_id, project_id, item_type, count(*) AS n_meters, sum(own) AS own_peaks FROM own GROUP BY ALL
)
SELECT p.tenant_id, p.project_id, p.item_type, min(p.hour_start) AS peak_hour, p.peak, s.n_meters, s.own_peaks,
       p.peak / nullif(s.own_peaks, 0) AS coincidence
FROM peaks p JOIN sums s ON s.tenant_id IS NOT DISTINCT FROM p.tenant_id AND s.project_id IS NOT DISTINCT FROM p.project_id
     AND s.item_type IS NOT DISTINCT FROM p.item_type
WHERE p.load >= p.peak - 1e-9 * p.peak GROUP BY ALL
"""
UNUSUAL_USAGE_SQL = READINGS_SQL + _CURVE + """
, days AS (
    SELECT meter_id, item_type, CAST(hour_start + INTERVAL 8 HOUR AS DATE) AS day, sum(consumption) AS consumption
    FROM curve GROUP BY ALL HAVING sum(covered_ms) = 86400000
), usual AS (
    SELECT *, median(consumption) OVER (PARTITION BY meter_id) AS usual, count(*) OVER (PARTITION BY meter_id) AS n FROM days
), compared AS (
    SELECT *, median(abs(consumption - usual)) OVER (PARTITION BY meter_id) AS spread FROM usual WHERE n >= 7
)
SELECT meter_id, item_type, day, consumption, usual, CASE WHEN consumption > usual THEN 'high' ELSE 'low' END AS kind
FROM compared WHERE abs(consumption - usual) > 5 * spread AND abs(consumption - usual) > 0.01
"""
