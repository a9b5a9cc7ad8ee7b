"""Jobs over the routing catalog and its change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import catalog as C
from gridtally.sources.landed import read_table


def routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "msg_routes")


def catalog_filter_project(spark: SparkSession, folder: str, status: int = 1) -> DataFrame:
    """Catalog rows with the given status, omitted columns projected away."""
    return C.filter_project(routes(spark, folder), status)


def catalog_group_having(spark: SparkSession, folder: str, min_routes: int = 2) -> DataFrame:
    """Routes per project and route type, groups with at least ``min_routes``."""
    return C.group_having(routes(spark, folder), min_routes)


def catalog_order_page(spark: SparkSession, folder: str, offset: int = 0, limit: int = 50) -> DataFrame:
    """One page of the catalog, most recently updated first, with the total row count."""
    return C.order_page(routes(spark, folder), offset, limit)


def catalog_join(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows left-joined to subscriptions sharing their stream id."""
    return C.join_subscriptions(routes(spark, folder), read_table(spark, folder, "subscriptions"))


def catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after applying the change set in order."""
    catalog, _ = C.apply_changes(routes(spark, folder), read_table(spark, folder, "route_changes"))
    return catalog


def route_changes_refused(spark: SparkSession, folder: str) -> DataFrame:
    """The changes that the catalog sync refuses, with the reason, so that senders can correct them."""
    _, refused = C.apply_changes(routes(spark, folder), read_table(spark, folder, "route_changes"))
    return refused


# --- reference SQL (DuckDB), with the default parameters ---------------------------------------

CATALOG_FILTER_PROJECT_SQL = """
SELECT route_id, name, route_type, project_id, status, stream_id FROM msg_routes WHERE status = 1
"""
CATALOG_GROUP_HAVING_SQL = """
SELECT project_id, route_type, count(*) AS n_routes FROM msg_routes
GROUP BY project_id, route_type HAVING count(*) >= 2
"""
CATALOG_ORDER_PAGE_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY updated_at DESC, route_id) AS position, route_id, name, updated_at,
           count(*) OVER () AS total
    FROM msg_routes
) WHERE position BETWEEN 1 AND 50
"""
CATALOG_JOIN_SQL = """
SELECT r.route_id, r.name, r.stream_id, s.sub_id, s.channel_id, s.topic_filter
FROM msg_routes r LEFT JOIN subscriptions s ON r.stream_id = s.stream_id
"""
