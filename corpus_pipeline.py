"""The text pipeline: from raw documents to packed token sequences.

Each stage takes what its predecessor kept, as ``(spark, docs, folder)``, and all but the last
return the columns of ``documents``.  Mixing adds ``position``, since files are not read again in
the order in which they were written.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.language import identify_language
from gridtally.llm.lines import remove_repeated_lines
from gridtally.llm.mixing import mix_sources
from gridtally.llm.near_duplicates import group_near_duplicates
from gridtally.llm.packing import pack_documents
from gridtally.session import discard, intermediate_path, intermediates
from gridtally.sources.landed import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, and that have any; those without a letter go, null texts too."""
    found = identify_language(docs, docs, into="_language")
    return found.where((F.col("_language.lang_pred") != "und") & (F.col("_language.score") >= 0.5)).drop("_language")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones hold; those left empty go.

    Null texts and texts that were empty before stay.
    """
    cleaned = remove_repeated_lines(docs).where((F.col("n_repeated_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, null ids last.

    Rows are told apart by their id and text, so ids may be null or repeated.  Of rows that are
    equal in both, one stays, also where the text is null.
    """
    kind = dict(docs.dtypes)["doc_id"]
    own = F.concat(F.md5(F.coalesce("text", F.lit("")).cast("binary")), F.coalesce(F.concat(F.lit(":"), F.col("doc_id").cast("string")), F.lit("")))
    keyed = docs.withColumn("_key", own)
    doc_id = F.nullif(F.substring("_key", 34, 2**31 - 1), F.lit("")).cast(kind)
    first = F.min(F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "_key"))
    kept = group_near_duplicates(keyed, id="_key").groupBy("component_id").agg(first.alias("first")).select(F.col("first._key").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their ``position`` in an order that keeps sources in proportion to their target weights.

    Columns named ``position`` and ``slot`` are replaced.
    """
    return mix_sources(docs).drop("slot")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, as pieces of documents, numbered in the order of ``position``."""
    return pack_documents(docs.orderBy("position"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder.

    Each stage's result is written and read again; what it was made from is removed then.
    """
    docs = spark.read.parquet(table_path(folder, "documents"))
    with ExitStack() as before:
        for name, stage in STAGES:
            result = intermediate_path(spark, name.replace(" ", "-"))
            with intermediates(spark):
                stage(spark, docs, folder).write.parquet(result)
            before.close()
            docs = spark.read.parquet(result)
            before.callback(discard, spark, result)
        before.pop_all()
    return docs
