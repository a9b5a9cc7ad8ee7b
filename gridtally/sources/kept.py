"""Tables that jobs keep between runs, replaced part by part.

A kept table is a folder of Parquet files in parts, such as one part for each day.  ``replace`` writes
new rows beside the old ones and then names, in one small file, the files that now make up the table.
Readers see either the old table or the new one, also when a run dies half-way, and parts that a run
does not touch are not written again.  One job at a time may write a table.

Files of earlier versions stay, so a query that began before a change can finish.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "part"


class KeptTable:
    """A table at ``path`` whose rows each belong to a part, named by their column ``part``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), f"{schema}, {PART} string"
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version(self) -> dict:
        """The newest version: its number, the last step it took in, and the folder of each part's rows."""
        found = self._files.globStatus(self._hadoop.Path(f"{self.path}/versions/*.json")) or []
        newest = max((status.getPath().toString() for status in found), default=None)
        if newest is None:
            return {"number": 0, "step": None, "parts": {}}
        return json.loads(self.spark.read.text(newest, wholetext=True).first()[0])

    def parts(self) -> list[str]:
        return sorted(self._version()["parts"])

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the table as it is now, or of some of its parts."""
        held = self._version()["parts"]
        folders = [held[part] for part in (held if parts is None else parts) if part in held]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders).drop("write")

    def replace(self, rows: DataFrame, parts: Iterable[str] = (), step: int | None = None) -> None:
        """Put ``rows`` in place of the parts that they belong to and of those named in ``parts``.

        ``rows`` may read the table itself.  A ``step``, such as the number of a stream's micro-batch, is
        taken in once: when the table already has it or a later one, nothing happens.
        """
        version = self._version()
        if step is not None and version["step"] is not None and step <= version["step"]:
            return
        target = f"{self.path}/rows/write={uuid.uuid4().hex}"
        rows.write.partitionBy(PART).parquet(target)
        new = self._files.globStatus(self._hadoop.Path(f"{target}/{PART}=*")) or []
        unescape = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
        written = {unescape(status.getPath().getName().removeprefix(f"{PART}=")): status.getPath().toString() for status in new}
        kept = {part: folder for part, folder in version["parts"].items() if part not in set(parts)}
        self._show({"number": version["number"] + 1, "step": version["step"] if step is None else step, "parts": kept | written})

    def _show(self, version: dict) -> None:
        """Make a version the newest: its file is written elsewhere and renamed once complete."""
        draft = self._hadoop.Path(f"{self.path}/drafts/{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps(version).encode()))
        out.close()
        final = self._hadoop.Path(f"{self.path}/versions/{version['number']:012d}.json")
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has changed {self.path} meanwhile; run this one again")


def merge_each(table: KeptTable, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A receiver for ``streaming.sinks.deliver``: each micro-batch is merged with the table's rows, once."""

    def receive(batch: DataFrame, number: int) -> None:
        table.replace(merge(table.read(), batch), parts=table.parts(), step=number)

    return receive
