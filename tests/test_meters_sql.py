"""Window, tenant, snapshot, audit and report jobs against their reference SQL (sf0.01)."""

import pytest

from gridtally.plans import meters as M
from tests.compare import assert_same_rows

CASES = [
    ("agg_first", M.agg_first, M.reduce_mode_sql("first")),
    ("agg_last", M.agg_last, M.reduce_mode_sql("last")),
    ("agg_mean", M.agg_mean, M.reduce_mode_sql("mean")),
    ("agg_count", M.agg_count, M.reduce_mode_sql("count")),
    ("agg_max", M.agg_max, M.reduce_mode_sql("max")),
    ("agg_min", M.agg_min, M.reduce_mode_sql("min")),
    ("tumbling_sum", M.tumbling_sum, M.TUMBLING_SUM_SQL),
    ("running_updates", M.window_running_updates, M.RUNNING_UPDATES_SQL),
    ("drop_late_records", M.drop_late_records, M.DROP_LATE_RECORDS_SQL),
    ("sliding_diff", M.sliding_diff, M.SLIDING_DIFF_SQL),
    ("period_sum", M.period_sum, M.PERIOD_SUM_SQL),
    ("rule_engine", M.rule_engine, M.RULE_ENGINE_SQL),
    ("session_windows", M.session_windows, M.SESSION_WINDOW_SQL),
    ("meter_inventory", M.meter_inventory, M.METER_INVENTORY_SQL),
    ("reading_gaps", M.meter_reading_gaps, M.METER_READING_GAPS_SQL),
    ("duplicate_delivery", M.duplicate_delivery_audit, M.DUPLICATE_DELIVERY_SQL),
    ("changelog_table", M.source_changelog_table, M.SOURCE_CHANGELOG_SQL),
    ("validity", M.tag_validity_intervals, M.TAG_VALIDITY_SQL),
    ("join_tags", M.join_tenant_tags, M.JOIN_TENANT_TAGS_SQL),
    ("join_asof", M.join_tenant_asof, M.JOIN_TENANT_ASOF_SQL),
    ("meter_daily", M.meter_daily_consumption, M.METER_DAILY_SQL),
    ("top_meters", M.top_meters_by_consumption, M.TOP_METERS_SQL),
    ("hourly_load_profile", M.hourly_load_profile, M.HOURLY_LOAD_PROFILE_SQL),
    ("tenant_daily", M.tenant_daily_consumption, M.TENANT_DAILY_SQL),
    ("tenant_hourly", M.tenant_hourly_consumption, M.TENANT_HOURLY_SQL),
    ("unbilled", M.unbilled_consumption, M.UNBILLED_CONSUMPTION_SQL),
    ("normalize_epochs", M.normalize_epochs, M.NORMALIZE_EPOCHS_SQL),
    ("calendar_columns", M.calendar_columns, M.CALENDAR_COLUMNS_SQL),
    ("flag_period_boundaries", M.flag_period_boundaries, M.FLAG_PERIOD_BOUNDARIES_SQL),
    ("distinct_keep_first", M.distinct_keep_first, M.DISTINCT_KEEP_FIRST_SQL),
    ("group_snapshot", M.group_snapshot, M.GROUP_SNAPSHOT_SQL),
    ("custom_snapshot", M.custom_snapshot, M.CUSTOM_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, duck, name, job, sql):
    actual = job(spark, folder).toPandas()
    expected = duck.sql(sql).df()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
