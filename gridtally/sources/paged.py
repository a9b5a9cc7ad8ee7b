"""Reading a table that another service holds, page by page in order of its primary key.

The key's range is cut into stretches that tasks read at the same time.  Within a stretch each page starts
after the last key of the page before, so the service never skips over rows that were read already, and
a task that is run again reads its stretch anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: ``fetch(after, until, limit)``: the first ``limit`` rows, by key, of those with a key above ``after`` and up to ``until``.
Fetch = Callable[[int, int, int], pd.DataFrame]


def read_by_key(spark: SparkSession, fetch: Fetch, key: str, schema: str, first: int, last: int, stretches: int = 8, page: int = 1000) -> DataFrame:
    """All rows with keys from ``first`` to ``last``, each once for any number of ``stretches``.

    ``fetch`` runs in tasks and opens its own connection.  Keys may have gaps.
    """
    span = last - first + 1

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"].tolist():
                after, until = first - 1 + span * number // stretches, first - 1 + span * (number + 1) // stretches
                while after < until:
                    rows = fetch(after, until, page)
                    if len(rows):
                        yield rows
                    after = int(rows[key].iloc[-1]) if len(rows) == page else until

    return spark.range(0, stretches, 1, stretches).mapInPandas(read, schema)
