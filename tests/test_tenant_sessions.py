"""Tenant sessions by brute force: late rows per topic partition, gap-separated sessions per
item type over the kept rows, and the latest reading of each point within its session."""

import numpy as np
import pandas as pd
import pytest

from gridtally.plans import meters as M
from tests.compare import assert_same_rows

GAP_MS, GRACE_MS = 5000, 30000


@pytest.mark.parametrize("which", ["folder", "odd_folder"])
def test_tenant_sessions_by_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = M.join_tenant_asof(spark, folder).toPandas()
    rows["t"] = (pd.to_datetime(rows["record_ts"], utc=True).astype("int64") // 1_000_000).astype(np.int64)
    kept = []
    for _, g in rows.groupby(["topic", "kpartition"]):
        g = g.sort_values("koffset")
        t = g["t"].to_numpy()
        before = np.concatenate([[np.iinfo(np.int64).min], np.maximum.accumulate(t)[:-1]])
        kept.append(g[~(t + GAP_MS + GRACE_MS < before)])
    kept = pd.concat(kept, ignore_index=True)
    out = []
    for item, g in kept.groupby("item_type", dropna=False):
        times = np.unique(g["t"].to_numpy())
        starts = np.concatenate([[True], np.diff(times) > GAP_MS])
        session_of = np.cumsum(starts) - 1
        first = times[starts]
        last = np.array([times[session_of == s].max() for s in range(len(first))])
        idx = np.searchsorted(times, g["t"].to_numpy())
        g = g.assign(session_start_ms=first[session_of[idx]], session_end_ms=last[session_of[idx]])
        order = g.sort_values(["t", "koffset", "topic", "kpartition"])
        latest = order.groupby(["session_start_ms", "point_id"], dropna=False).tail(1).index
        g["is_latest"] = g.index.isin(latest)
        out.append(g)
    expected = pd.concat(out, ignore_index=True)
    cols = [
        "item_type", "session_start_ms", "session_end_ms", "topic", "kpartition", "koffset",
        "meter_id", "point_id", "value", "ts_ms", "tenant_id", "project_id", "is_latest",
    ]
    assert_same_rows(M.tenant_sessions(spark, folder).toPandas(), expected, columns=cols)
