"""Routing, catalog, count and slice jobs against their reference SQL (sf0.01 and odd tables)."""

import pytest

from gridtally.plans import catalog as C


def test_pages_tile_the_order(spark, folder):
    total = C.routes(spark, folder).count()
    pages = [C.catalog_order_page(spark, folder, offset=o, limit=7).toPandas() for o in range(0, 21, 7)]
    ids = [r for p in pages for r in p["route_id"]]
    full = C.catalog_order_page(spark, folder, offset=0, limit=21).toPandas()
    assert ids == list(full["route_id"])
    assert list(full["position"]) == list(range(1, 22))
    assert C.catalog_order_page(spark, folder, offset=total, limit=5).count() == 0


def test_group_counts_sum_to_routes(spark, folder):
    total = C.routes(spark, folder).count()
    assert C.catalog_group_having(spark, folder, min_routes=1).toPandas()["n_routes"].sum() == total
