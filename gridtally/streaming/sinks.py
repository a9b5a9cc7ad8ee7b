"""Writing streams: checkpointed Parquet sinks and per-batch changelog tables.

Checkpoints live under the shared checkpoint folder (``spark.checkpoint.dir``), so a query
restarted on another executor set, or after losing executors, resumes from its last
committed micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridtally.session import scratch_path


def checkpoint_for(df: DataFrame, name: str) -> str:
    return scratch_path(df.sparkSession, os.path.join("streams", name))


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 second")


def write_parquet(
    df: DataFrame, path: str, name: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files at ``path``; exactly once through the file sink log."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_for(df, name))
    return _trigger(writer.outputMode("append").queryName(name), available_now, interval).start()


def write_changelog(
    df: DataFrame, path: str, name: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Write the rows an update-mode aggregate changes in each micro-batch as a changelog.

    Each micro-batch becomes the folder ``batch=<id>`` under ``path``, overwritten when a batch
    is replayed after a failure, so the changelog is idempotent.  The current table is the
    row of the largest batch id per key (see ``latest_per_key``).
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_for(df, name))
    return _trigger(writer.outputMode("update").queryName(name), available_now, interval).start()


def deliver(
    df: DataFrame, receive: Callable[[DataFrame, int], None], name: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Hand each micro-batch of new rows and its number to ``receive``, such as a client's publisher.

    The read position is recorded only once ``receive`` has returned.  A batch whose delivery
    failed comes again, under the same number, when the query is started again: every row
    arrives at least once, and a receiver that remembers the last number takes it only once.
    """
    writer = df.writeStream.foreachBatch(receive).option("checkpointLocation", checkpoint_for(df, name))
    return _trigger(writer.outputMode("append").queryName(name), available_now, interval).start()


def latest_per_key(changelog: DataFrame, key_cols) -> DataFrame:
    """The current table of a changelog written by ``write_changelog``."""
    cols = [c for c in changelog.columns if c not in (*key_cols, "batch")]
    latest = changelog.groupBy(*key_cols).agg(F.max(F.struct("batch", *cols)).alias("_l"))
    return latest.select(*key_cols, *[F.col(f"_l.{c}").alias(c) for c in cols])
