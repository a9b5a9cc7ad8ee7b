"""The routing catalog read in pages by key, from files in place of a database."""

import duckdb
import pytest

from gridtally.sources.landed import table_path
from gridtally.sources.paged import read_by_key
from tests.conftest import sf_dir


@pytest.mark.parametrize("stretches,page", [(1, 7), (5, 100), (300, 1000)])
def test_each_row_is_read_once(spark, stretches, page):
    path = table_path(sf_dir("sf0.001"), "msg_routes")

    def fetch(after, until, limit):
        return duckdb.sql(f"SELECT route_id, name FROM read_parquet('{path}') WHERE route_id > {after} AND route_id <= {until} ORDER BY route_id LIMIT {limit}").df()

    table = spark.read.parquet(path)
    first, last = table.selectExpr("min(route_id)", "max(route_id)").first()
    found = read_by_key(spark, fetch, "route_id", "route_id bigint, name string", first, last, stretches, page)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, table.select("route_id", "name").collect()))
    assert read_by_key(spark, fetch, "route_id", "route_id bigint, name string", last + 1, last, stretches, page).count() == 0
