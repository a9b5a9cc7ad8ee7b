"""Shared inputs of the meter jobs: the decoded readings of a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.envelopes import decode_readings
from gridtally.sources.landed import read_table


def readings(spark: SparkSession, folder: str, drop_landed_copies: bool = True) -> DataFrame:
    """Typed readings decoded from ``meter_log`` under ``folder``."""
    return decode_readings(read_table(spark, folder, "meter_log"), drop_landed_copies=drop_landed_copies)


# Reference SQL (DuckDB) for the decoded readings, over a view named meter_log.  Other
# reference queries start from it as a common table expression named readings.
READINGS_SQL = r"""
WITH RECURSIVE landed AS (
    SELECT DISTINCT ON (topic, kpartition, koffset) * FROM meter_log
), parsed AS (
    SELECT topic, kpartition, koffset, broker_ts,
           CASE WHEN json_valid(key_json) THEN key_json END AS k,
           CASE WHEN json_valid(value_json) THEN value_json END AS v
    FROM landed
), fields AS (
    SELECT topic, kpartition, koffset, broker_ts, k, v,
           json_type(k) AS k_kind, json_type(k, '$.id') AS id_kind,
           json_type(v) AS v_kind, json_extract_string(v, '$._t') AS t,
           json_type(v, '$.value') AS value_kind,
           json_extract_string(v, '$.value') AS value_text,
           json_extract_string(v, '$.timestamp') AS ts_text,
           json_extract_string(v, '$.status') AS status_text
    FROM parsed
), typed AS (
    SELECT *,
           CASE WHEN value_kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(value_text AS DOUBLE)
                WHEN value_kind = 'VARCHAR' AND regexp_full_match(value_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                     THEN TRY_CAST(value_text AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(ts_text, '[0-9]+') THEN
                CASE length(ts_text) WHEN 10 THEN CAST(ts_text AS BIGINT) * 1000
                                     WHEN 13 THEN CAST(ts_text AS BIGINT)
                                     WHEN 16 THEN CAST(ts_text AS BIGINT) // 1000 END END AS ts_ms,
           CASE WHEN regexp_full_match(status_text, '[+-]?[0-9]+') THEN TRY_CAST(status_text AS INTEGER) END AS status
    FROM fields
), readings AS (
    SELECT topic, kpartition, koffset,
           json_extract_string(k, '$.id') AS meter_id,
           json_extract_string(k, '$.itemType') AS item_type,
           json_extract_string(v, '$.id') AS point_id,
           value, ts_ms, make_timestamp(ts_ms * 1000) AS ts, status, broker_ts AS record_ts
    FROM typed
    WHERE k_kind = 'OBJECT' AND id_kind = 'VARCHAR' AND v_kind = 'OBJECT'
      AND t IN ('bms.raw', 'bms.delta') AND value IS NOT NULL AND isfinite(value) AND ts_ms IS NOT NULL
)
"""

def anchor_walk_sql(bucket_sql: str | None = None) -> str:
    """Reference SQL restating the delta rule as a recursive walk over each key's rows in
    arrival order: row n+1 meets the anchor left by row n.  With ``bucket_sql`` (an
    expression over ``ts_ms``) a reading must also fall in a later bucket than its anchor."""
    bucket = bucket_sql or "0"
    later = "TRUE" if bucket_sql is None else "n.bucket > w.a_bucket"
    ok = f"(n.value >= w.a_value AND {later})"
    return f"""
, numbered AS (
    SELECT *, {bucket} AS bucket,
           row_number() OVER (PARTITION BY meter_id, item_type ORDER BY koffset, topic, kpartition) AS rn
    FROM readings
), walk AS (
    SELECT meter_id, item_type, rn, value AS a_value, ts_ms AS a_ts, koffset AS a_koffset, bucket AS a_bucket,
           FALSE AS accepted, CAST(NULL AS DOUBLE) AS delta, CAST(NULL AS BIGINT) AS elapsed_ms,
           CAST(NULL AS DOUBLE) AS prev_value, CAST(NULL AS BIGINT) AS prev_koffset
    FROM numbered WHERE rn = 1
    UNION ALL
    SELECT n.meter_id, n.item_type, n.rn,
           CASE WHEN {ok} THEN n.value ELSE w.a_value END,
           CASE WHEN {ok} THEN n.ts_ms ELSE w.a_ts END,
           CASE WHEN {ok} THEN n.koffset ELSE w.a_koffset END,
           CASE WHEN {ok} THEN n.bucket ELSE w.a_bucket END,
           {ok},
           CASE WHEN {ok} THEN n.value - w.a_value END,
           CASE WHEN {ok} THEN n.ts_ms - w.a_ts END,
           w.a_value, w.a_koffset
    FROM walk w JOIN numbered n
      ON n.meter_id = w.meter_id AND n.item_type IS NOT DISTINCT FROM w.item_type AND n.rn = w.rn + 1
), walked AS (
    SELECT n.*, w.accepted, w.delta, w.elapsed_ms, w.prev_value, w.prev_koffset
    FROM numbered n JOIN walk w
      ON n.meter_id = w.meter_id AND n.item_type IS NOT DISTINCT FROM w.item_type AND n.rn = w.rn
)
"""


HOUR_BUCKET_SQL = "floor(ts_ms / 3600000)"
DAY_BUCKET_SQL = "floor((ts_ms + 28800000) / 86400000)"
WEEK_BUCKET_SQL = "floor((floor((ts_ms + 28800000) / 86400000) + 3) / 7)"
