"""Replay files loaded in order, exploded and turned into deltas, against plain Python."""

import pytest

from gridtally.operators.batches import file_order
from gridtally.plans import batches as B
from gridtally.sources.landed import read_table
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_are_numbered_in_file_order(spark, name):
    table = read_table(spark, sf_dir(name), "point_batches")
    wanted = [(r.batch_id, i) for r in sorted(table.collect(), key=lambda r: (r.source_file, r.line_no, r.batch_id)) for i in range(len(r.data or []))]
    found = B.timeseries_file_load(spark, sf_dir(name)).orderBy("seq").collect()
    assert [(r.batch_id, r.group_pos) for r in found] == wanted and [r.seq for r in found] == list(range(1, len(wanted) + 1))
    assert file_order(table.where("false")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_point_deltas_by_brute_force(spark, name):
    order = {(r.batch_id, r.group_pos): r.seq for r in B.timeseries_file_load(spark, sf_dir(name)).collect()}
    points = [r for r in B.point_batch_explode(spark, sf_dir(name)).collect() if r.point_id is not None]
    anchors, total = {}, 0
    for r in sorted(points, key=lambda r: (order[r.batch_id, r.group_pos], r.point_pos)):
        try:
            value = float((r.value or "").strip(" "))
        except ValueError:
            continue
        if value != value or "_" in r.value:
            continue
        total += r.point_id in anchors and value >= anchors[r.point_id]
        anchors[r.point_id] = max(value, anchors.get(r.point_id, value))
    assert B.point_batch_deltas(spark, sf_dir(name)).count() == total > 0
