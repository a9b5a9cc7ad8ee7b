"""Quality rules for documents, with boilerplate found by how many documents share a line.

A line that many documents of one host repeat is furniture of that host.  Such lines are taken
out, and a document that loses most of its words with them is rejected.  Rules on a document's
own text come first: too few words, or too many words in repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridtally.llm.hashing import sequence_hashes, word_hashes
from gridtally.session import materialize
from gridtally.sources.landed import table_path

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_hashes array<long>, line_words array<int>"


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """How many words lie in sequences of ``size`` words that occur twice or more."""
    windows = sequence_hashes(word_hashes(words), size)
    if len(windows) < 2:
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple:
    """The text's own figures, and a hash and word count for each distinct normalised line."""
    text = text or ""
    words = text.encode().split()
    seen: set[str] = set()
    copies, lines = 0, {}
    for line in text.split("\n"):
        split = line.encode().lower().split()
        if split:
            copies += line in seen
            seen.add(line)
            key = b" ".join(split)
            lines[key] = lines.get(key, 0) + len(split)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        copies,
        repeated_words(words),
        word_hashes(list(lines)).view(np.int64),
        np.fromiter(lines.values(), np.int32, len(lines)),
    )


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    for batch in batches:
        rows = pd.DataFrame([measure(text) for text in batch.pop("text")], columns=names, index=batch.index)
        yield pd.concat([batch, rows], axis=1)


def _host(name: str) -> Column:
    return F.coalesce(F.xxhash64(name), F.lit(0)).alias("host")


def _measures(rows: DataFrame) -> DataFrame:
    """Figures and lines of each row of ``id``, ``host`` and ``text``."""
    kinds = dict(rows.dtypes)
    measured = rows.mapInPandas(_measured, f"id {kinds['id']}, host {kinds['host']}, {MEASURES}")
    return materialize(measured.withColumn("row", F.monotonically_increasing_id()), "quality-measures")


def _boilerplate(measured: DataFrame, host_share: float, least_documents: int) -> tuple[DataFrame, DataFrame]:
    """The distinct lines of each row, and those that are boilerplate on their host."""
    lines = measured.select("row", _host("host"), F.explode(F.arrays_zip("line_hashes", "line_words")).alias("line"))
    lines = lines.select("row", "host", F.col("line.line_hashes").alias("hash"), F.col("line.line_words").alias("words"))
    totals = measured.groupBy(_host("host")).agg(F.count("*").alias("documents"))
    shared = lines.groupBy("host", "hash").agg(F.count("*").alias("holders")).where(F.col("holders") > least_documents)
    return lines, shared.join(totals, "host").where(F.col("holders") > host_share * F.col("documents")).select("host", "hash")


@F.pandas_udf(StringType())
def _other_lines(texts: pd.Series, furniture: pd.Series) -> pd.Series:
    def other(text: str | None, hashes: np.ndarray | None) -> str | None:
        if text is None or hashes is None:
            return text
        lines = text.split("\n")
        own = word_hashes([b" ".join(line.encode().lower().split()) for line in lines]).view(np.int64)
        return "\n".join(line for line, left in zip(lines, ~np.isin(own, hashes), strict=True) if left)

    return pd.Series(map(other, texts, furniture), dtype=object)


def remove_boilerplate(docs: DataFrame, text: str = "text", host: str = "source", host_share: float = 0.1, least_documents: int = 20) -> DataFrame:
    """``docs`` without the lines that ``judge_quality`` takes for boilerplate, all columns kept.

    Texts that held nothing else become empty; null texts stay null.
    """
    measured = _measures(docs.select(F.lit(0).alias("id"), F.col(host).alias("host"), F.col(text).alias("text")))
    _, boilerplate = _boilerplate(measured, host_share, least_documents)
    # A host has at most its documents' mean number of lines divided by host_share of these.
    furniture = boilerplate.groupBy("host").agg(F.collect_list("hash").alias("furniture"))
    known = docs.select(F.struct(*docs.columns).alias("doc"), _host(host)).join(furniture, "host", "left")
    return known.select(F.col("doc").withField(text, _other_lines(f"doc.{text}", "furniture")).alias("doc")).select("doc.*")


def judge_quality(
    docs: DataFrame, id: str = "doc_id", text: str = "text", host: str = "source",
    min_words: int = 20, max_repeated_percent: int = 30, host_share: float = 0.1, least_documents: int = 20, min_left: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: its id, figures, ``base_failed``, ``boilerplate_words`` and ``kept``.

    A line is boilerplate on a host when more than ``host_share`` of the host's documents hold
    it, and more than ``least_documents`` do.  Every row counts as a document, so repeated rows
    count again.  A document is kept if it passes the base rules and at least ``min_left`` of its
    words are not boilerplate.

    Null hosts form one host.  Null and empty texts have no words, so they fail the base rules.
    Other columns of ``docs`` are not looked at.
    """
    measured = _measures(docs.select(F.col(id).alias("id"), F.col(host).alias("host"), F.col(text).alias("text")))
    lines, boilerplate = _boilerplate(measured, host_share, least_documents)
    lost = lines.join(boilerplate, ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("boilerplate_words"))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = measured.join(lost, "row", "left").withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)).cast("long"))
    depleted = F.col("n_words") - F.col("boilerplate_words") < min_left * F.col("n_words")
    return judged.select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "boilerplate_words",
    )


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(spark.read.parquet(table_path(folder, "documents")))
