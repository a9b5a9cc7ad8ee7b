"""Window, tenant, snapshot, audit and reporting jobs over the landed meter topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.functions.epochs import calendar_columns as calendar_exprs
from gridtally.functions.epochs import hour_bucket, hour_of_day, hour_start, local_date, local_day_number
from gridtally.operators import audits as A
from gridtally.operators import deltas as D
from gridtally.operators import snapshots as S
from gridtally.operators import tenants as TN
from gridtally.operators import windows as W
from gridtally.operators.anchors import anchor_steps, deltas_of
from gridtally.operators.scan import pack_key, running_max
from gridtally.plans.common import HOUR_BUCKET_SQL, READINGS_SQL, anchor_walk_sql, readings
from gridtally.session import materialize
from gridtally.sources.envelopes import READING_COLUMNS, decode_tag_records, drop_copies
from gridtally.sources.landed import read_table

ELEC = "elec"


def _elec(spark: SparkSession, folder: str, item_type: str = ELEC) -> DataFrame:
    return readings(spark, folder).where(F.col("item_type") == F.lit(item_type))


# --- the shared window reducer --------------------------------------------------------------

def window_reduce(spark: SparkSession, folder: str, mode: str, size_ms: int = 1_000_000) -> DataFrame:
    """One mode of the shared window reducer per meter and tumbling window on payload time."""
    return W.tumbling_reduce(readings(spark, folder), mode, size_ms)


def agg_first(spark, folder):
    """First reading to arrive per meter and tumbling window."""
    return window_reduce(spark, folder, "first")


def agg_last(spark, folder):
    """Last reading to arrive per meter and tumbling window."""
    return window_reduce(spark, folder, "last")


def agg_mean(spark, folder):
    """Mean reading per meter and tumbling window."""
    return window_reduce(spark, folder, "mean")


def agg_count(spark, folder):
    """Readings per meter and tumbling window, as a double."""
    return window_reduce(spark, folder, "count")


def agg_max(spark, folder):
    """Largest reading per meter and tumbling window."""
    return window_reduce(spark, folder, "max")


def agg_min(spark, folder):
    """Smallest reading per meter and tumbling window."""
    return window_reduce(spark, folder, "min")


# --- windowed jobs on electricity readings --------------------------------------------------

def tumbling_sum(spark: SparkSession, folder: str, size_ms: int = 1_000_000) -> DataFrame:
    """Sum, count and mean of electricity readings per meter in tumbling windows on payload
    time, stamped with the window start, late rows dropped."""
    return W.tumbling_sum(_elec(spark, folder), size_ms)


def window_running_updates(spark: SparkSession, folder: str, size_ms: int = 1_000_000) -> DataFrame:
    """The revised tumbling aggregate after every kept reading."""
    return W.running_updates(_elec(spark, folder), size_ms)


def drop_late_records(spark: SparkSession, folder: str, size_ms: int = 8000, grace_ms: int = 0) -> DataFrame:
    """Audit of electricity readings a windowed job discards as late."""
    return W.late_records_audit(_elec(spark, folder), size_ms, grace_ms)


def sliding_diff(spark: SparkSession, folder: str, size_ms: int = 4000) -> DataFrame:
    """Last minus first reading per electricity meter in record-placed sliding windows."""
    return W.sliding_diff_job(_elec(spark, folder), size_ms)


def period_sum(spark: SparkSession, folder: str, size_ms: int = 8000, slide_ms: int = 4000) -> DataFrame:
    """Sliding-difference results summed per meter in tumbling windows, stamped with the end."""
    return W.period_sum(W.sliding_diff_job(_elec(spark, folder), slide_ms), size_ms)


def rule_engine(spark: SparkSession, folder: str, threshold: float = 0.0, slide_ms: int = 4000) -> DataFrame:
    """Sliding-difference results that meet the threshold rule, unchanged."""
    return W.threshold_rule(W.sliding_diff_job(_elec(spark, folder), slide_ms), threshold)


def energy_chain(
    spark: SparkSession, folder: str, slide_ms: int = 4000, period_ms: int = 8000, threshold: float = 0.0
) -> DataFrame:
    """The sliding-difference result, written once as an intermediate table, feeding the
    period sum and the threshold rule as two independent branches."""
    intermediate = materialize(W.sliding_diff_job(_elec(spark, folder), slide_ms), "sliding-diff")
    sums = W.period_sum(intermediate, period_ms).withColumn("branch", F.lit("period_sum"))
    rules = W.threshold_rule(intermediate, threshold).withColumn("branch", F.lit("rule"))
    cols = ["branch", "meter_id", "item_type", "window_start_ms", "window_end_ms", "value", "ts_ms", "status"]
    return sums.select(*cols).unionByName(rules.select(*cols))


def session_windows(spark: SparkSession, folder: str, gap_ms: int = 3000) -> DataFrame:
    """Activity sessions per electricity meter on record time."""
    return W.session_windows(_elec(spark, folder), gap_ms)


# --- tenants ---------------------------------------------------------------------------------

def tag_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode_tag_records(read_table(spark, folder, "tag_log"))


def source_changelog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current tenant tag per meter key; a null value deletes the key."""
    return TN.current_tags(tag_records(spark, folder))


def tag_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals of the tenant tags per meter key."""
    return TN.validity_intervals(tag_records(spark, folder))


def join_tenant_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its key's current tenant tag (null when untagged)."""
    r = readings(spark, folder).select(
        "topic", "kpartition", "koffset", "meter_id", "item_type", "point_id", "value", "ts_ms", "record_ts"
    )
    return TN.join_current_tags(r, TN.current_tags(tag_records(spark, folder))).select(
        "topic", "kpartition", "koffset", "meter_id", "item_type", "point_id", "value", "ts_ms", "record_ts",
        "tenant_id", "project_id", "tag_status",
    )


def join_tenant_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the tenant tag in force at its record time."""
    r = readings(spark, folder).select(
        "topic", "kpartition", "koffset", "meter_id", "item_type", "point_id", "value", "ts_ms", "record_ts"
    )
    return TN.join_tags_as_of(r, tag_records(spark, folder))


def tenant_daily_consumption(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Daily consumption per tenant, project and item type, credited to the tag in force when
    each delta's reading was recorded."""
    a = D.accepted(D.with_anchor(readings(spark, folder, drop_landed_copies=False)))
    deltas = a.select("meter_id", "item_type", "ts_ms", "record_ts", (F.col("value") - F.col("anchor.value")).alias("delta"))
    tagged = TN.join_tags_as_of(deltas, tag_records(spark, folder))
    return (
        tagged.withColumn("day", local_date(F.col("ts_ms"), zone))
        .groupBy("tenant_id", "project_id", "item_type", "day")
        .agg(
            F.sum("delta").alias("consumption"),
            F.count_distinct("meter_id").cast("bigint").alias("n_meters"),
            F.count(F.lit(1)).cast("bigint").alias("n_deltas"),
        )
    )


def tenant_hourly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly consumption per tenant, project and item type.

    Each hourly delta counts wholly in the hour of its reading, for the tenant whose tag was in
    force when that reading was recorded; the tenant is null where none was.
    """
    steps = anchor_steps(readings(spark, folder, drop_landed_copies=False), ("hourly",))
    deltas = deltas_of(steps, F.timestamp_micros("record_us").alias("record_ts")).select("meter_id", "item_type", "ts_ms", "record_ts", "delta")
    return (
        TN.join_tags_as_of(deltas, tag_records(spark, folder))
        .groupBy("tenant_id", "project_id", "item_type", hour_start(F.col("ts_ms")).alias("hour_start"))
        .agg(F.sum("delta").alias("consumption"), F.count_distinct("meter_id").alias("n_meters"), F.count("*").alias("n_deltas"))
    )


def unbilled_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per meter that no tenant is credited with, and why, so that tags can be added."""
    accepted = D.accepted(D.with_anchor(readings(spark, folder, drop_landed_copies=False)))
    deltas = accepted.select("meter_id", "item_type", "ts_ms", "record_ts", (F.col("value") - F.col("anchor.value")).alias("delta"))
    return (
        TN.why_untagged(deltas, tag_records(spark, folder))
        .groupBy("meter_id", "item_type", "reason")
        .agg(F.sum("delta").alias("consumption"), F.count("*").alias("n_deltas"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    )


def tenant_sessions(
    spark: SparkSession, folder: str, gap_ms: int = 5000, grace_ms: int = 30000
) -> DataFrame:
    """Readings tagged with the tenant in force, grouped into activity sessions per item
    type, with a flag on each point's latest reading in its session."""
    r = readings(spark, folder).withColumn("t_ms", F.unix_millis("record_ts"))
    kept = W.flag_late(r, "t_ms", F.col("t_ms") + F.lit(gap_ms + grace_ms), 0, strict=True).where(~F.col("is_late"))
    sess = W.sessions(kept.drop("is_late", "running_max_ms"), ("item_type",), gap_ms)
    # A packed key, so a null item type or point id matches itself in the join back.
    sess = materialize(sess.withColumn("_point_key", pack_key(("item_type", "session_start_ms", "point_id"))), "sessions")
    latest = sess.groupBy("_point_key").agg(F.max(F.struct("t_ms", "koffset", "topic", "kpartition")).alias("_latest"))
    out = TN.join_tags_as_of(sess.join(latest, "_point_key", "left"), tag_records(spark, folder))
    return out.select(
        "item_type",
        "session_start_ms",
        "session_end_ms",
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "point_id",
        "value",
        "ts_ms",
        "tenant_id",
        "project_id",
        (F.struct("t_ms", "koffset", "topic", "kpartition") == F.col("_latest")).alias("is_latest"),
    ).withColumn("is_latest", F.coalesce("is_latest", F.lit(False)))


# --- snapshots -------------------------------------------------------------------------------

def group_snapshot(spark: SparkSession, folder: str, interval_ms: int = S.DAY_MS) -> DataFrame:
    """Per tick of the event-time grid, every meter's latest reading."""
    r = readings(spark, folder).withColumn("t_ms", F.unix_millis("record_ts"))
    return S.snapshots(r, interval_ms, keep="last")


def custom_snapshot(spark: SparkSession, folder: str, interval_ms: int = S.DAY_MS, reduce: S.Reducer | None = None, returns: str = "", merge: S.Reducer | None = None) -> DataFrame:
    """Per tick, each meter's first-seen reading, passed through a user reducer.

    Readings first go through the left join to the current tags whose joiner returns the
    reading itself, so tags never change a row.  ``reduce``, ``returns`` and ``merge`` are those of
    ``snapshots.reduce_each``; an entry has tick_ms, meter_id, item_type, point_id, value, ts_ms and
    status.  The default keeps one row per entry.
    """
    r = readings(spark, folder)
    passthrough = TN.join_current_tags(r, TN.current_tags(tag_records(spark, folder))).select(*r.columns)
    snap = S.snapshots(passthrough.withColumn("t_ms", F.unix_millis("record_ts")), interval_ms, keep="first")
    if reduce is None:
        return snap.select("tick_ms", "meter_id", "item_type", "point_id", "value", "status")
    return S.reduce_each(snap, reduce, returns, merge)


# --- registries, audits and reports ---------------------------------------------------------

def meter_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One registry row per meter key seen on the topics."""
    return A.meter_inventory(readings(spark, folder))


def meter_reading_gaps(spark: SparkSession, folder: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Reporting gaps longer than the threshold, by reading time."""
    return A.reading_gaps(readings(spark, folder, drop_landed_copies=False), threshold_ms)


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landing copies and producer retries per topic partition of the meter topics."""
    return A.duplicate_delivery(read_table(spark, folder, "meter_log"))


def meter_daily_consumption(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """True daily consumption per meter, summed from realtime deltas."""
    return daily_from_deltas(D.realtime_deltas(readings(spark, folder, drop_landed_copies=False)), zone)


def daily_from_deltas(deltas: DataFrame, zone: str = "+08:00") -> DataFrame:
    return (
        deltas.withColumn("day", local_date(F.col("ts_ms"), zone))
        .groupBy("meter_id", "item_type", "day")
        .agg(
            F.sum("delta").alias("consumption"),
            F.count(F.lit(1)).cast("bigint").alias("n_deltas"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )


def top_meters_by_consumption(spark: SparkSession, folder: str, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The k meters with the highest daily consumption per item type.

    Two-stage top-k: per (day, item type, hash bucket of the meter), then over at most
    ``salt_buckets * k`` candidates, so a day with many meters is ranked in parallel.
    """
    daily = meter_daily_consumption(spark, folder)
    order = [F.col("consumption").desc(), F.col("meter_id").asc()]
    salted = daily.withColumn("_salt", F.pmod(F.xxhash64("meter_id"), F.lit(salt_buckets)))
    w1 = Window.partitionBy("day", "item_type", "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("day", "item_type").orderBy(*order)
    return (
        cand.withColumn("rank", F.row_number().over(w2))
        .where(F.col("rank") <= k)
        .select("day", "item_type", F.col("rank").cast("int"), "meter_id", "consumption")
    )


def approx_active_meters(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct meters per item type and UTC hour (HyperLogLog++)."""
    return (
        readings(spark, folder, drop_landed_copies=False)
        .groupBy("item_type", hour_start(F.col("ts_ms")).alias("hour_start"))
        .agg(F.approx_count_distinct("meter_id", rsd).cast("double").alias("active_meters"))
    )


def approx_delta_quantiles(spark: SparkSession, folder: str, zone: str = "+08:00", accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of realtime deltas per item type and day."""
    deltas = D.realtime_deltas(readings(spark, folder, drop_landed_copies=False))
    q = F.percentile_approx("delta", [0.5, 0.9, 0.99], accuracy)
    return (
        deltas.groupBy("item_type", local_date(F.col("ts_ms"), zone).alias("day"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_deltas"), q.alias("_q"))
        .select("item_type", "day", "n_deltas", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per item type and UTC hour of day from the hourly deltas."""
    hourly = D.period_deltas(readings(spark, folder, drop_landed_copies=False), ("hourly",), boundary="calendar")
    return (
        hourly.groupBy("item_type", hour_of_day(F.col("ts_ms")).alias("hour"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_deltas"),
            F.count_distinct("meter_id").cast("bigint").alias("n_meters"),
            F.sum("delta").alias("total_delta"),
        )
        .withColumn("mean_delta", F.col("total_delta") / F.col("n_deltas"))
    )


# --- epochs and calendars --------------------------------------------------------------------

def normalize_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed second, millisecond and microsecond payload epochs brought to milliseconds."""
    from gridtally.functions import jsonfields as J
    from gridtally.functions.epochs import normalize_epoch_text

    v = read_table(spark, folder, "meter_log").select("topic", "kpartition", "koffset", J.parse(F.col("value_json")).alias("_v"))
    f = v.select(
        "topic", "kpartition", "koffset",
        J.kind(F.col("_v"), "$.timestamp").alias("_k"),
        J.get(F.col("_v"), "$.timestamp", "string").alias("_s"),
    )
    ok = (J.is_integer_number(F.col("_k")) | J.is_string(F.col("_k"))) & F.col("_s").rlike(J.DIGITS_TEXT)
    return drop_copies(J.fence(f.withColumn("_ok", ok)).where("_ok").select(
        "topic", "kpartition", "koffset", F.col("_s").alias("ts_raw"), normalize_epoch_text(F.col("_s")).alias("ts_ms")
    ))


def calendar_columns(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Day of month, ISO text and Monday flag of every normalised payload time."""
    n = normalize_epochs(spark, folder)
    cols = calendar_exprs(F.col("ts_ms"), zone)
    return n.select("topic", "kpartition", "koffset", *[c.alias(name) for name, c in cols.items()])


def flag_period_boundaries(spark: SparkSession, folder: str, zone: str = "+08:00") -> DataFrame:
    """Flags readings in a later UTC hour or later day (in ``zone``) than the previous reading
    of their key.  The previous reading is the blocked running maximum of the arrival order."""
    r = readings(spark, folder, drop_landed_copies=False).withColumn("_k", pack_key(("meter_id", "item_type")))
    r = r.withColumn("_me", F.struct("koffset", "topic", "kpartition", "ts_ms"))
    prev = running_max(r, "_k", "koffset", ("koffset", "topic", "kpartition"), "_me", "_prev",
                       distinct_on=("koffset", "topic", "kpartition"))
    later_hour = hour_bucket(F.col("ts_ms")) > hour_bucket(F.col("_prev.ts_ms"))
    later_day = local_day_number(F.col("ts_ms"), zone) > local_day_number(F.col("_prev.ts_ms"), zone)
    return prev.select(
        "topic", "kpartition", "koffset", "meter_id", "item_type", "ts_ms",
        F.coalesce(later_hour, F.lit(False)).alias("is_next_hour"),
        F.coalesce(later_day, F.lit(False)).alias("is_next_day"),
    )


def distinct_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Readings delivered more than once under new offsets, kept at their first delivery."""
    same = ("meter_id", "item_type", "point_id", "value", "ts_ms")
    delivery = F.struct("koffset", "topic", "kpartition", "ts", "status", "record_ts")
    first = readings(spark, folder, drop_landed_copies=False).groupBy(*same).agg(F.min(delivery).alias("first"))
    return first.select(*same, "first.*").select(*READING_COLUMNS)


# --- reference SQL (DuckDB), starting from the readings common table expression ------------

def reduce_mode_sql(mode: str, size_ms: int = 1_000_000) -> str:
    """Reference SQL for one mode of the shared window reducer."""
    arrival = "row(koffset, topic, kpartition)"
    expr = {
        "first": f"arg_min(value, {arrival})",
        "last": f"arg_max(value, {arrival})",
        "mean": "avg(value)",
        "count": "CAST(count(*) AS DOUBLE)",
        "max": "max(value)",
        "min": "min(value)",
    }[mode]
    return READINGS_SQL + f"""
SELECT meter_id, item_type, CAST(floor(ts_ms / {size_ms}) * {size_ms} AS BIGINT) AS window_start_ms,
       {expr} AS value, 1 AS status
FROM readings GROUP BY ALL
"""


_ELEC_RECORD_TIME = """
, elec AS (
    SELECT *, epoch_us(record_ts) // 1000 AS t_ms FROM readings WHERE item_type = 'elec'
), marked AS (
    SELECT *, max(t_ms) OVER (PARTITION BY topic, kpartition ORDER BY koffset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw_t,
              max(ts_ms) OVER (PARTITION BY topic, kpartition ORDER BY koffset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw_ts
    FROM elec
)
"""

TUMBLING_SUM_SQL = READINGS_SQL + _ELEC_RECORD_TIME + """
, kept AS (
    SELECT *, CAST(floor(ts_ms / 1000000) * 1000000 AS BIGINT) AS window_start_ms FROM marked
    WHERE hw_ts IS NULL OR floor(ts_ms / 1000000) * 1000000 + 1000000 > hw_ts
)
SELECT meter_id, item_type, window_start_ms, count(*) AS n, sum(value) AS value, sum(value) / count(*) AS mean, 1 AS status
FROM kept GROUP BY ALL
"""

RUNNING_UPDATES_SQL = READINGS_SQL + _ELEC_RECORD_TIME + """
, kept AS (
    SELECT *, CAST(floor(ts_ms / 1000000) * 1000000 AS BIGINT) AS window_start_ms FROM marked
    WHERE hw_ts IS NULL OR floor(ts_ms / 1000000) * 1000000 + 1000000 > hw_ts
)
SELECT topic, kpartition, koffset, meter_id, item_type, window_start_ms,
       count(*) OVER w AS n, sum(value) OVER w AS value, sum(value) OVER w / count(*) OVER w AS mean
FROM kept
WINDOW w AS (PARTITION BY meter_id, item_type, window_start_ms ORDER BY koffset, topic, kpartition
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DROP_LATE_RECORDS_SQL = READINGS_SQL + _ELEC_RECORD_TIME + """
SELECT topic, kpartition, koffset, meter_id, t_ms,
       CAST(floor(t_ms / 8000) * 8000 + 8000 AS BIGINT) AS window_end_ms, hw_t AS running_max_ms,
       coalesce(floor(t_ms / 8000) * 8000 + 8000 <= hw_t, FALSE) AS is_late
FROM marked
"""

_SLIDING = """
, kept AS (SELECT * FROM marked WHERE hw_t IS NULL OR t_ms + 4000 >= hw_t)
, starts AS (
    SELECT DISTINCT meter_id, item_type, t_ms - 4000 AS s FROM kept
    UNION SELECT DISTINCT meter_id, item_type, t_ms + 1 AS s FROM kept
), sliding AS (
    SELECT s.meter_id, s.item_type, s.s AS window_start_ms, s.s + 4000 AS window_end_ms,
           arg_max(k.value, row(k.koffset, k.topic, k.kpartition)) - arg_min(k.value, row(k.koffset, k.topic, k.kpartition)) AS value,
           s.s + 4000 AS ts_ms, 1 AS status
    FROM starts s JOIN kept k ON k.meter_id = s.meter_id AND k.item_type = s.item_type
     AND k.t_ms BETWEEN s.s AND s.s + 4000
    GROUP BY ALL HAVING count(*) >= 2
)
"""

SLIDING_DIFF_SQL = READINGS_SQL + _ELEC_RECORD_TIME + _SLIDING + "SELECT * FROM sliding"
PERIOD_SUM_SQL = READINGS_SQL + _ELEC_RECORD_TIME + _SLIDING + """
SELECT meter_id, item_type, CAST(floor(ts_ms / 8000) * 8000 AS BIGINT) AS window_start_ms,
       CAST(floor(ts_ms / 8000) * 8000 + 8000 AS BIGINT) AS window_end_ms, sum(value) AS value,
       CAST(floor(ts_ms / 8000) * 8000 + 8000 AS BIGINT) AS ts_ms, 1 AS status
FROM sliding GROUP BY ALL
"""
RULE_ENGINE_SQL = READINGS_SQL + _ELEC_RECORD_TIME + _SLIDING + "SELECT * FROM sliding WHERE value >= 0 AND NOT isnan(value)"

SESSION_WINDOW_SQL = READINGS_SQL + _ELEC_RECORD_TIME + """
, kept AS (SELECT * FROM marked WHERE hw_t IS NULL OR t_ms + 3000 >= hw_t)
, times AS (SELECT DISTINCT meter_id, item_type, t_ms FROM kept)
, flagged AS (
    SELECT *, CASE WHEN lag(t_ms) OVER (PARTITION BY meter_id, item_type ORDER BY t_ms) IS NULL
                     OR t_ms - lag(t_ms) OVER (PARTITION BY meter_id, item_type ORDER BY t_ms) > 3000 THEN 1 ELSE 0 END AS s
    FROM times
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY meter_id, item_type ORDER BY t_ms) AS sid FROM flagged
), bounds AS (
    SELECT meter_id, item_type, sid, min(t_ms) AS session_start_ms, max(t_ms) AS session_end_ms FROM numbered GROUP BY ALL
)
SELECT b.meter_id, b.item_type, b.session_start_ms, b.session_end_ms, count(*) AS n
FROM bounds b JOIN kept k ON k.meter_id = b.meter_id AND k.item_type = b.item_type
 AND k.t_ms BETWEEN b.session_start_ms AND b.session_end_ms
GROUP BY ALL
"""

METER_INVENTORY_SQL = READINGS_SQL + """
SELECT meter_id, item_type, count(*) AS n_readings, count(DISTINCT point_id) AS n_points,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       arg_max(value, row(koffset, topic, kpartition)) AS last_value, list_sort(list(DISTINCT topic)) AS topics
FROM readings GROUP BY ALL
"""

METER_READING_GAPS_SQL = READINGS_SQL + """
, times AS (SELECT DISTINCT meter_id, item_type, ts_ms FROM readings)
, paired AS (
    SELECT meter_id, item_type, lag(ts_ms) OVER (PARTITION BY meter_id, item_type ORDER BY ts_ms) AS gap_start_ms,
           ts_ms AS gap_end_ms FROM times
)
SELECT meter_id, item_type, gap_start_ms, gap_end_ms, gap_end_ms - gap_start_ms AS gap_ms
FROM paired WHERE gap_end_ms - gap_start_ms > 3600000
"""

DUPLICATE_DELIVERY_SQL = """
WITH records AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM meter_log),
retries AS (
    SELECT topic, kpartition, sum(n - 1) AS n_retries FROM (
        SELECT topic, kpartition, key_json, value_json, count(*) AS n FROM records
        WHERE key_json IS NOT NULL AND value_json IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT m.topic, m.kpartition, count(*) AS n_rows, count(DISTINCT koffset) AS n_records,
       count(*) - count(DISTINCT koffset) AS n_copies, coalesce(any_value(r.n_retries), 0) AS n_retries,
       min(koffset) AS first_koffset, max(koffset) AS last_koffset
FROM meter_log m LEFT JOIN retries r ON r.topic = m.topic AND r.kpartition = m.kpartition
GROUP BY m.topic, m.kpartition
"""

TAGS_SQL = r"""
, tl AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM tag_log)
, tp AS (
    SELECT *, CASE WHEN json_valid(key_json) THEN key_json END AS k,
              CASE WHEN json_valid(value_json) THEN value_json END AS v FROM tl
), tags AS (
    SELECT topic, kpartition, koffset, json_extract_string(k, '$.id') AS meter_id,
           json_extract_string(k, '$.itemType') AS item_type, value_json IS NULL AS is_delete,
           json_extract_string(v, '$.bmsId') AS bms_id, json_extract_string(v, '$.tenantId') AS tenant_id,
           json_extract_string(v, '$.projectId') AS project_id,
           CASE WHEN regexp_full_match(json_extract_string(v, '$.status'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(v, '$.status') AS INTEGER) END AS tag_status,
           broker_ts AS tag_ts
    FROM tp
    WHERE json_type(k) = 'OBJECT' AND json_type(k, '$.id') = 'VARCHAR'
      AND (value_json IS NULL OR (json_type(v) = 'OBJECT' AND json_extract_string(v, '$._t') = 'bms.tag.tenant'
                                  AND json_type(v, '$.tenantId') = 'VARCHAR'))
), current_tags AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY meter_id, item_type ORDER BY koffset DESC, kpartition DESC) AS r FROM tags
    ) WHERE r = 1 AND NOT is_delete
), tag_in_force AS (
    SELECT topic, kpartition, koffset, meter_id, item_type, point_id, value, ts_ms, record_ts,
           CASE WHEN NOT rec.d THEN rec.tenant_id END AS tenant_id,
           CASE WHEN NOT rec.d THEN rec.project_id END AS project_id,
           CASE WHEN NOT rec.d THEN rec.tag_status END AS tag_status
    FROM (
        SELECT rd.topic, rd.kpartition, rd.koffset, rd.meter_id, rd.item_type, rd.point_id, rd.value, rd.ts_ms, rd.record_ts,
               arg_max({'d': t.is_delete, 'tenant_id': t.tenant_id, 'project_id': t.project_id, 'tag_status': t.tag_status},
                       row(t.tag_ts, t.koffset)) AS rec
        FROM readings rd LEFT JOIN tags t
          ON t.meter_id = rd.meter_id AND t.item_type = rd.item_type AND t.tag_ts <= rd.record_ts
        GROUP BY rd.topic, rd.kpartition, rd.koffset, rd.meter_id, rd.item_type, rd.point_id, rd.value, rd.ts_ms, rd.record_ts
    )
)
"""

SOURCE_CHANGELOG_SQL = READINGS_SQL + TAGS_SQL + """
SELECT meter_id, item_type, bms_id, tenant_id, project_id, tag_status, koffset, tag_ts FROM current_tags
"""

TAG_VALIDITY_SQL = READINGS_SQL + TAGS_SQL + """
SELECT * EXCLUDE (is_delete) FROM (
    SELECT meter_id, item_type, tenant_id, project_id, tag_status, tag_ts AS valid_from,
           lead(tag_ts) OVER (PARTITION BY meter_id, item_type ORDER BY koffset, kpartition) AS valid_to, koffset, is_delete
    FROM tags) WHERE NOT is_delete
"""

JOIN_TENANT_TAGS_SQL = READINGS_SQL + TAGS_SQL + """
SELECT r.topic, r.kpartition, r.koffset, r.meter_id, r.item_type, r.point_id, r.value, r.ts_ms, r.record_ts,
       c.tenant_id, c.project_id, c.tag_status
FROM readings r LEFT JOIN current_tags c ON c.meter_id = r.meter_id AND c.item_type = r.item_type
"""

JOIN_TENANT_ASOF_SQL = READINGS_SQL + TAGS_SQL + "SELECT * FROM tag_in_force"

METER_DAILY_SQL = READINGS_SQL + anchor_walk_sql() + """
SELECT meter_id, item_type, CAST(to_timestamp((ts_ms + 28800000) / 1000) AS DATE) AS day,
       sum(delta) AS consumption, count(*) AS n_deltas, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM walked WHERE accepted GROUP BY ALL
"""

TOP_METERS_SQL = READINGS_SQL + anchor_walk_sql() + """
, daily AS (
    SELECT meter_id, item_type, CAST(to_timestamp((ts_ms + 28800000) / 1000) AS DATE) AS day, sum(delta) AS consumption
    FROM walked WHERE accepted GROUP BY ALL
)
SELECT * FROM (
    SELECT day, item_type, CAST(row_number() OVER (PARTITION BY day, item_type ORDER BY consumption DESC, meter_id) AS INTEGER) AS rank,
           meter_id, consumption FROM daily
) WHERE rank <= 10
"""

HOURLY_LOAD_PROFILE_SQL = READINGS_SQL + anchor_walk_sql(HOUR_BUCKET_SQL) + """
SELECT item_type, CAST(floor(ts_ms / 3600000) % 24 AS INTEGER) AS hour, count(*) AS n_deltas,
       count(DISTINCT meter_id) AS n_meters, sum(delta) AS total_delta, sum(delta) / count(*) AS mean_delta
FROM walked WHERE accepted GROUP BY ALL
"""

TENANT_DAILY_SQL = READINGS_SQL + anchor_walk_sql() + TAGS_SQL + """
SELECT a.tenant_id, a.project_id, w.item_type, CAST(to_timestamp((w.ts_ms + 28800000) / 1000) AS DATE) AS day,
       sum(w.delta) AS consumption, count(DISTINCT w.meter_id) AS n_meters, count(*) AS n_deltas
FROM walked w JOIN tag_in_force a ON a.topic = w.topic AND a.kpartition = w.kpartition AND a.koffset = w.koffset
WHERE w.accepted GROUP BY ALL
"""

TENANT_HOURLY_SQL = READINGS_SQL + anchor_walk_sql(HOUR_BUCKET_SQL) + TAGS_SQL + """
SELECT a.tenant_id, a.project_id, w.item_type, make_timestamp(w.ts_ms // 3600000 * 3600000000) AS hour_start,
       sum(w.delta) AS consumption, count(DISTINCT w.meter_id) AS n_meters, count(*) AS n_deltas
FROM walked w JOIN tag_in_force a ON a.topic = w.topic AND a.kpartition = w.kpartition AND a.koffset = w.koffset
WHERE w.accepted GROUP BY ALL
"""

UNBILLED_CONSUMPTION_SQL = READINGS_SQL + anchor_walk_sql() + TAGS_SQL + """
, first_tags AS (SELECT meter_id, item_type, min(tag_ts) AS first_tag FROM tags GROUP BY ALL)
, loose AS (
    SELECT w.*, f.first_tag
    FROM walked w JOIN tag_in_force a ON a.topic = w.topic AND a.kpartition = w.kpartition AND a.koffset = w.koffset
    LEFT JOIN first_tags f ON f.meter_id = w.meter_id AND f.item_type = w.item_type
    WHERE w.accepted AND a.tenant_id IS NULL
)
SELECT meter_id, item_type,
       CASE WHEN first_tag IS NULL THEN 'untagged' WHEN first_tag > record_ts THEN 'not_yet' ELSE 'deleted' END AS reason,
       sum(delta) AS consumption, count(*) AS n_deltas, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM loose GROUP BY ALL
"""

NORMALIZE_EPOCHS_SQL = """
WITH landed AS (SELECT DISTINCT ON (topic, kpartition, koffset) * FROM meter_log),
p AS (SELECT topic, kpartition, koffset, CASE WHEN json_valid(value_json) THEN value_json END AS v FROM landed),
f AS (SELECT topic, kpartition, koffset, json_type(v, '$.timestamp') AS k, json_extract_string(v, '$.timestamp') AS s
      FROM p WHERE json_type(v) = 'OBJECT')
SELECT topic, kpartition, koffset, s AS ts_raw,
       CASE length(s) WHEN 10 THEN CAST(s AS BIGINT) * 1000 WHEN 13 THEN CAST(s AS BIGINT)
                      WHEN 16 THEN CAST(s AS BIGINT) // 1000 END AS ts_ms
FROM f WHERE k IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(s, '[0-9]+')
"""

CALENDAR_COLUMNS_SQL = "WITH n AS (" + NORMALIZE_EPOCHS_SQL + """)
SELECT topic, kpartition, koffset,
       coalesce(CAST(dayofmonth(to_timestamp((ts_ms + 28800000) / 1000)) AS INTEGER), -1) AS day_of_month,
       coalesce(strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z', '') AS iso_text,
       coalesce(isodow(to_timestamp((ts_ms + 28800000) / 1000)) = 1, FALSE) AS is_monday
FROM n
"""

FLAG_PERIOD_BOUNDARIES_SQL = READINGS_SQL + """
, prev AS (
    SELECT *, lag(ts_ms) OVER (PARTITION BY meter_id, item_type ORDER BY koffset, topic, kpartition) AS p FROM readings
)
SELECT topic, kpartition, koffset, meter_id, item_type, ts_ms,
       coalesce(floor(ts_ms / 3600000) > floor(p / 3600000), FALSE) AS is_next_hour,
       coalesce(floor((ts_ms + 28800000) / 86400000) > floor((p + 28800000) / 86400000), FALSE) AS is_next_day
FROM prev
"""

DISTINCT_KEEP_FIRST_SQL = READINGS_SQL + """
SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, item_type, point_id, value, ts_ms
                                 ORDER BY koffset, topic, kpartition) AS r FROM readings
) WHERE r = 1
"""

_SNAPSHOT = """
, snap_rows AS (SELECT *, epoch_us(record_ts) // 1000 AS t_ms FROM readings)
, firsts AS (SELECT meter_id, item_type, min(koffset) AS fk FROM snap_rows GROUP BY ALL)
, ticks AS (
    SELECT DISTINCT CAST((floor(r.t_ms / 86400000) + 1) * 86400000 AS BIGINT) AS tick_ms
    FROM snap_rows r JOIN firsts f ON f.meter_id = r.meter_id AND f.item_type IS NOT DISTINCT FROM r.item_type
    WHERE r.koffset > f.fk
)
"""

GROUP_SNAPSHOT_SQL = READINGS_SQL + _SNAPSHOT + """
SELECT t.tick_ms, r.meter_id, r.item_type,
       arg_max(r.point_id, row(r.koffset, r.topic, r.kpartition)) AS point_id,
       arg_max(r.value, row(r.koffset, r.topic, r.kpartition)) AS value,
       arg_max(r.ts_ms, row(r.koffset, r.topic, r.kpartition)) AS ts_ms, 1 AS status
FROM ticks t JOIN snap_rows r ON r.t_ms < t.tick_ms GROUP BY t.tick_ms, r.meter_id, r.item_type
"""

CUSTOM_SNAPSHOT_SQL = READINGS_SQL + _SNAPSHOT + """,
first_rows AS (
  SELECT meter_id, item_type, min(t_ms) AS seen_ms,
         arg_min(point_id, row(koffset, topic, kpartition)) AS point_id,
         arg_min(value, row(koffset, topic, kpartition)) AS value
  FROM snap_rows GROUP BY meter_id, item_type
)
SELECT t.tick_ms, r.meter_id, r.item_type, r.point_id, r.value, 1 AS status
FROM ticks t JOIN first_rows r ON r.seen_ms < t.tick_ms
"""
