"""Typed tables and rejects from one pass over the landed records."""

import pytest
from pyspark.sql import functions as F

from gridtally.plans.common import readings
from gridtally.sources.envelopes import classify_envelopes, drop_copies, write_typed_tables
from gridtally.sources.landed import read_table
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_record_is_in_one_table(spark, tmp_path, name):
    records = read_table(spark, sf_dir(name), "meter_log").unionByName(read_table(spark, sf_dir(name), "tag_log"))
    tables = {kind: spark.read.parquet(path) for kind, path in write_typed_tables(records, str(tmp_path)).items()}
    classified = drop_copies(classify_envelopes(records))
    wanted = {r.type: r["count"] for r in classified.where("ok").groupBy("type").count().collect()}
    wanted["rejects"] = classified.where("not ok").count()
    assert {kind: table.count() for kind, table in tables.items() if not table.isEmpty()} == {kind: n for kind, n in wanted.items() if n}
    assert len(wanted) > 3
    # Readings keep their values, whatever kind the payload wrote them as.
    both = readings(spark, sf_dir(name)).join(tables["bms.raw"].select("topic", "kpartition", "koffset", F.col("value").alias("own"), "id"), ["topic", "kpartition", "koffset"])
    assert both.count() > 0 and both.where("not (value <=> own and point_id <=> id)").isEmpty()
