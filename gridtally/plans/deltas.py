"""Delta jobs over the landed meter topics: realtime, hourly, daily and combined deltas, the
audits of the realtime rule, and incremental slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import deltas as D
from gridtally.operators.registers import register_history
from gridtally.operators.repair import REPAIRED, keep_repaired, repair_readings
from gridtally.plans.common import DAY_BUCKET_SQL, HOUR_BUCKET_SQL, READINGS_SQL, WEEK_BUCKET_SQL, anchor_walk_sql, readings
from gridtally.session import materialize
from gridtally.sources.envelopes import READING_COLUMNS, drop_copies, rejected_readings
from gridtally.sources.kept import KeptTable
from gridtally.sources.landed import read_table

KEPT_DELTAS = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, delta double, ts_ms bigint, elapsed_ms bigint, status int, time_type string, record_ts timestamp"


def readings_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """One typed reading per decodable meter record; every meter job starts from these rows."""
    return readings(spark, folder).select(*READING_COLUMNS)


def realtime_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Realtime deltas: consumption and elapsed time since each key's last accepted reading."""
    return D.realtime_deltas(readings(spark, folder, drop_landed_copies=False))


def realtime_energy_store(spark: SparkSession, folder: str) -> DataFrame:
    """The older realtime variant: an empty period label and record time zero."""
    return D.realtime_deltas(readings(spark, folder, drop_landed_copies=False), time_type="").withColumn(
        "record_ts", F.timestamp_millis(F.lit(0))
    )


def hourly_energy(spark: SparkSession, folder: str, boundary: str = "calendar") -> DataFrame:
    """Hourly deltas: accepted readings must fall in a later hour than their anchor."""
    out = D.period_deltas(readings(spark, folder, drop_landed_copies=False), ("hourly",), boundary=boundary)
    return out.select(*D.DELTA_COLUMNS)


def daily_energy(spark: SparkSession, folder: str, boundary: str = "calendar", zone: str = "+08:00") -> DataFrame:
    """Daily deltas: accepted readings must fall on a later day (in ``zone``) than their anchor."""
    out = D.period_deltas(readings(spark, folder, drop_landed_copies=False), ("daily",), boundary=boundary, zone=zone)
    return out.select(*D.DELTA_COLUMNS)


def weekly_energy(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Weekly deltas: accepted readings must fall in a later week (from Monday, in ``zone``)."""
    return D.period_deltas(readings(spark, folder, drop_landed_copies=False), ("weekly",), zone=zone).select(*D.DELTA_COLUMNS)


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Meter records that no job can use, once each, with the reason and their raw text."""
    return drop_copies(rejected_readings(read_table(spark, folder, "meter_log")))


def repaired_readings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Readings recovered from quarantined records, to be replayed into the meter jobs.

    With ``table``, they are added to the table kept there, and all that it holds is returned.
    """
    repaired = repair_readings(readings_quarantine(spark, folder), readings(spark, folder))
    return repaired if table is None else keep_repaired(materialize(repaired, "repaired"), KeptTable(spark, table, REPAIRED))


def still_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records that cannot be repaired."""
    return readings_quarantine(spark, folder).join(repaired_readings(spark, folder), ["topic", "kpartition", "koffset"], "left_anti")


def split_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Meters whose item type arrives in several spellings, and how much more is counted for that."""
    return D.split_meters(readings(spark, folder))


def period_energy(spark: SparkSession, folder: str, boundary: str = "calendar", zone: str = "+08:00") -> DataFrame:
    """Realtime, hourly and daily deltas from one pass, three independent anchors per key."""
    return D.period_deltas(
        readings(spark, folder, drop_landed_copies=False), ("realtime", "hourly", "daily"), boundary=boundary, zone=zone
    )


def meter_register_history(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per meter register, going on after a meter was replaced."""
    return register_history(readings(spark, folder, drop_landed_copies=False))


def rejected_readings_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the realtime rule rejects as lower than the anchor in force."""
    return D.rejected_readings_audit(readings(spark, folder, drop_landed_copies=False))


def stalled_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Keys left silent because their last reading is below the anchor in force."""
    return D.stalled_meters(readings(spark, folder, drop_landed_copies=False))


def delta_incremental_slice(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Realtime deltas of the readings recorded at or after ``cut``, anchored on all history.

    The cut defaults to the start of the last day of record times in the data.  Anchors come
    from every earlier reading in arrival order, so a slice never restarts a key.
    """
    return _slice(readings(spark, folder, drop_landed_copies=False), cut).drop("record_ts")


def _slice(rows: DataFrame, cut) -> DataFrame:
    if cut is None:
        cut = rows.agg(F.date_trunc("day", F.max("record_ts"))).first()[0]
    return D.accepted(D.with_anchor(rows)).where(F.col("record_ts") >= F.lit(cut)).select(
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "item_type",
        "point_id",
        (F.col("value") - F.col("anchor.value")).alias("delta"),
        "ts_ms",
        (F.col("ts_ms") - F.col("anchor.ts_ms")).alias("elapsed_ms"),
        F.lit(1).alias("status"),
        F.lit("realtime").alias("time_type"),
        "record_ts",
    )


def merge_delta_slice(spark: SparkSession, folder: str, table: str, cut: dt.datetime) -> DataFrame:
    """Put the realtime deltas recorded at or after ``cut`` (UTC) in place of those the table holds.

    The table has one part for each day of record times; only parts from the cut on are written.
    Running a slice again leaves the same rows.  Returns the whole table.
    """
    kept = KeptTable(spark, table, KEPT_DELTAS)
    since = cut.strftime("%Y-%m-%d")
    at = F.timestamp_micros(F.lit(int(cut.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    before = kept.read([since]).where(F.col("record_ts") < at)
    new = _slice(readings(spark, folder, drop_landed_copies=False), at).withColumn("part", F.date_format("record_ts", "yyyy-MM-dd"))
    kept.replace(before.unionByName(new), parts=[part for part in kept.parts() if part >= since])
    return kept.read()


# --- reference SQL (DuckDB) ------------------------------------------------------------------

_DELTA_SELECT = """
SELECT topic, kpartition, koffset, meter_id, item_type, point_id, delta, ts_ms, elapsed_ms,
       1 AS status, '{label}' AS time_type
FROM walked WHERE accepted
"""

READINGS_CANONICAL_SQL = READINGS_SQL + "SELECT * FROM readings"
REALTIME_DELTAS_SQL = READINGS_SQL + anchor_walk_sql() + _DELTA_SELECT.format(label="realtime")
HOURLY_DELTAS_SQL = READINGS_SQL + anchor_walk_sql(HOUR_BUCKET_SQL) + _DELTA_SELECT.format(label="hourly")
DAILY_DELTAS_SQL = READINGS_SQL + anchor_walk_sql(DAY_BUCKET_SQL) + _DELTA_SELECT.format(label="daily")
WEEKLY_DELTAS_SQL = READINGS_SQL + anchor_walk_sql(WEEK_BUCKET_SQL) + _DELTA_SELECT.format(label="weekly")
REJECTED_READINGS_SQL = READINGS_SQL + anchor_walk_sql() + """
SELECT topic, kpartition, koffset, meter_id, item_type, value, ts_ms,
       prev_value AS anchor_value, prev_koffset AS anchor_koffset, prev_value - value AS "drop"
FROM walked WHERE rn > 1 AND NOT accepted
"""
STALLED_METERS_SQL = READINGS_SQL + anchor_walk_sql() + """
, last_anchor AS (
    SELECT meter_id, item_type, max(rn) FILTER (WHERE rn = 1 OR accepted) AS anchor_rn, max(rn) AS last_rn
    FROM walked GROUP BY ALL
)
SELECT a.meter_id, a.item_type, an.value AS anchor_value, an.ts_ms AS anchor_ts_ms,
       l.value AS last_value, l.ts_ms AS last_ts_ms, a.last_rn - a.anchor_rn AS n_trailing, f.ts_ms AS since_ts_ms
FROM last_anchor a
JOIN walked an ON an.meter_id = a.meter_id AND an.item_type IS NOT DISTINCT FROM a.item_type AND an.rn = a.anchor_rn
JOIN walked l ON l.meter_id = a.meter_id AND l.item_type IS NOT DISTINCT FROM a.item_type AND l.rn = a.last_rn
JOIN walked f ON f.meter_id = a.meter_id AND f.item_type IS NOT DISTINCT FROM a.item_type AND f.rn = a.anchor_rn + 1
WHERE a.last_rn > a.anchor_rn
"""
REALTIME_STORE_SQL = READINGS_SQL + anchor_walk_sql() + """
SELECT topic, kpartition, koffset, meter_id, item_type, point_id, delta, ts_ms, elapsed_ms,
       1 AS status, '' AS time_type, TIMESTAMP '1970-01-01 00:00:00' AS record_ts
FROM walked WHERE accepted
"""
PERIOD_DELTAS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({sql})" for sql in (REALTIME_DELTAS_SQL, HOURLY_DELTAS_SQL, DAILY_DELTAS_SQL)
)
# With the default cut: the start of the last day of record times.
DELTA_INCREMENTAL_SLICE_SQL = READINGS_SQL + anchor_walk_sql() + """
SELECT topic, kpartition, koffset, meter_id, item_type, point_id, delta, ts_ms, elapsed_ms,
       1 AS status, 'realtime' AS time_type
FROM walked WHERE accepted AND record_ts >= (SELECT date_trunc('day', max(record_ts)) FROM readings)
"""
SPLIT_METERS_SQL = READINGS_SQL + """
, split AS (
    SELECT meter_id, count(*) AS n_keys, sum(n) AS n_readings
    FROM (SELECT meter_id, item_type, count(*) AS n FROM readings GROUP BY ALL) GROUP BY meter_id HAVING count(*) > 1
), own AS (
    SELECT r.*, item_type IS NULL AS bare FROM readings r WHERE meter_id IN (SELECT meter_id FROM split)
), high AS (
    SELECT meter_id, item_type, value,
           max(value) OVER (PARTITION BY meter_id, bare, item_type ORDER BY koffset, topic, kpartition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS of_key,
           max(value) OVER (PARTITION BY meter_id ORDER BY koffset, topic, kpartition ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS of_meter
    FROM own
), sums AS (
    SELECT meter_id, coalesce(sum(value - of_key) FILTER (WHERE value >= of_key), 0) AS counted,
           coalesce(sum(value - of_meter) FILTER (WHERE value >= of_meter), 0) AS consumption
    FROM high GROUP BY meter_id
)
SELECT meter_id, n_keys, CAST(n_readings AS BIGINT) AS n_readings, round(counted, 3) AS counted, round(consumption, 3) AS consumption,
       round(counted - consumption, 3) AS excess
FROM split JOIN sums USING (meter_id)
"""
