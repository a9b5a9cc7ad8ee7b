"""Jobs without a SQL statement of their result, checked by brute force in Python or by the
laws their outputs obey (round trips, tilings, counts)."""

import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridtally.plans import batches as B
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["folder", "odd_folder"])
def data(request):
    return request.getfixturevalue(request.param)


def test_point_batch_explode_by_brute_force(spark, data):
    rows = pq.read_table(os.path.join(data, "point_batches.parquet")).to_pylist()
    expected = []
    for r in rows:
        for g, group in enumerate(r["data"] or []):
            for p, point in enumerate(group["data"] or []):
                expected.append((r["batch_id"], g, p, "", "elec", point["id"], point["value"], point["time"]))
    cols = ["batch_id", "group_pos", "point_pos", "meter_id", "item_type", "point_id", "value", "time"]
    assert_same_rows(B.point_batch_explode(spark, data).toPandas(), pd.DataFrame(expected, columns=cols))
