"""Running counts of records per raw key text, as a stateful stream.

The state of a key text is its count and the last offset counted in each topic partition.  Offsets
rise within a partition, so a record at or below the last one is a landed copy or a redelivery
and is not counted again.  No record is dropped for its record time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.operators.counts import encode_count
from gridtally.streaming.deltas import unseen

COUNT_STATE_SCHEMA = "n bigint, last_offsets map<string,bigint>"
COUNT_OUTPUT_SCHEMA = "key_text string, n bigint"


def _count(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    n, last_offsets = state.get if state.exists else (0, {})
    last_offsets = dict(last_offsets)
    records = unseen(pd.concat(list(batches), ignore_index=True), last_offsets)
    if records.empty:
        return
    n += len(records)
    state.update((n, last_offsets))
    yield pd.DataFrame({"key_text": [key[0]], "n": [n]})


def count_by_key_stream(records: DataFrame) -> DataFrame:
    """Updated ``(key_text, n)`` rows per micro-batch; null keys and values are skipped."""
    return (
        records.where(F.col("key_json").isNotNull() & F.col("value_json").isNotNull())
        .select(F.col("key_json").alias("key_text"), "koffset", "topic", "kpartition")
        .groupBy("key_text")
        .applyInPandasWithState(
            _count,
            outputStructType=COUNT_OUTPUT_SCHEMA,
            stateStructType=COUNT_STATE_SCHEMA,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def count_changelog_stream(records: DataFrame) -> DataFrame:
    """The running counts as changelog records: key text and the count as 8 big-endian bytes."""
    return count_by_key_stream(records).select("key_text", encode_count(F.col("n")).alias("value"))
