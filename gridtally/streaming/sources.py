"""Opening landed tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.landed import table_path


def landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed table ``name`` under ``folder`` as a file stream of Parquet.

    New files dropped into the table's directory are picked up by later micro-batches, in
    modification order.  The schema is taken from the files already there, since a file
    stream needs one up front.  ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
