"""Joining documents whose sets of word sequences overlap almost completely.

A set's prefix under a token order holds its first tokens.  Similar sets are likely to share
them under any order, unlike sets that only have a passage in common.  Candidates must share the
first token under several random orders at once, in at least one of many such groups of orders:
the filters are intersected by one join on a combined key, before any set is compared.  The
number of groups follows from the threshold so that a pair at the threshold escapes with a
probability below 1e-9.

Groups of copies are never expanded into pairs.  Equal sets count as one.  Sets with too many
tokens of their own drop out, since they cannot reach the threshold.  The rest are compared with
one centre for each key, and only sets that this leaves unconnected are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.llm.hashing import MULTIPLIER, sequence_hashes, word_hashes
from gridtally.session import materialize
from gridtally.sources.landed import table_path

ESCAPE = 1e-9


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word sequences, ASCII letters in lower case."""
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(sequence_hashes(hashes, min(words, max(1, len(hashes)))))


def orders_for(threshold: float) -> tuple[int, int]:
    """How many orders a key combines, and how many keys a set needs."""
    together = max(1, round(log(0.5) / log(threshold)))
    return together, ceil(log(ESCAPE) / log(1 - threshold**together))


def prefix_keys(tokens: np.ndarray, together: int, groups: int) -> np.ndarray:
    """One key for each group of orders, from the first token under each of them."""
    orders = np.random.default_rng(11).integers(0, 2**63, together * groups, np.uint64) * np.uint64(2) + np.uint64(1)
    first = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(tokens), 2048):
        np.minimum(first, (tokens[at : at + 2048, None] * orders).min(0), out=first)
    keys = np.arange(groups, dtype=np.uint64)
    for column in first.reshape(groups, together).T:
        keys = (keys ^ (keys >> np.uint64(31))) * MULTIPLIER + column
    return keys * MULTIPLIER


def _sketches(docs: DataFrame, words: int, together: int, groups: int) -> DataFrame:
    """Size, two fingerprints and the keys of each document's set."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                tokens = shingles(text, words)
                mixed = (tokens ^ (tokens >> np.uint64(27))) * MULTIPLIER
                keys = prefix_keys(tokens, together, groups) if len(tokens) else tokens
                rows.append((len(tokens), tokens.sum().view(np.int64), mixed.sum().view(np.int64), keys.view(np.int64)))
            yield pd.concat([batch, pd.DataFrame(rows, columns=["n", "f1", "f2", "keys"], index=batch.index)], axis=1)

    return docs.mapInPandas(sketch, f"id {dict(docs.dtypes)['id']}, n long, f1 long, f2 long, keys array<long>")


def _token_sets(docs: DataFrame, words: int) -> DataFrame:
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "tokens": [shingles(text, words).view(np.int64) for text in batch["text"]]})

    return docs.mapInPandas(tokens, f"id {dict(docs.dtypes)['id']}, tokens array<long>")


def _reachable(percent: int, one: Column, other: Column, most: Column) -> Column:
    """Whether an overlap of ``most`` tokens can reach the threshold between two set sizes."""
    return 100 * most >= percent * (one + other - most)


def _first_shared() -> Column:
    """Whether sides ``a`` and ``b`` of a join share no key before the one they are joined on."""
    before = lambda side: F.slice(f"{side}.keys", F.lit(1), F.array_position(f"{side}.keys", F.col(f"{side}.key")).cast("int") - 1)
    return ~F.exists(F.zip_with(before("a"), before("b"), lambda x, y: x == y), lambda equal: equal)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold, by counting their common tokens."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"tokens_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(_reachable(percent, F.size("tokens_a"), F.size("tokens_b"), common)).select("a", "b")


def group_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` its id, ``n_shingles`` and ``component_id``.

    Two documents link when their sets of ``words``-word sequences have at least ``percent`` of
    their union in common.  A text with fewer words is one sequence; a null text or one without
    words has none and links with nothing.  ``component_id`` is the smallest id that links
    reach, the document's own included.

    Rows with the same id count as one document for links.  Rows whose ids are all null within
    a group of equal texts get a null component.  Other columns of ``docs`` are not looked at.
    """
    together, groups = orders_for(percent / 100)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketches = materialize(_sketches(rows, words, together, groups), "set-sketches")
    distinct = sketches.where("n > 0").groupBy("f1", "f2").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"))
    distinct = materialize(distinct.where("id is not null"), "distinct-sets")

    keyed = distinct.select("id", "n", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1").select("key")
    keyed = materialize(keyed.join(shared, "key"), "shared-keys")
    sets = materialize(_token_sets(rows.join(keyed.select("id").distinct(), "id", "left_semi"), words), "candidate-sets")

    owners = sets.select("id", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
    alone = owners.where("holders = 1").groupBy("id").agg(F.count("*").alias("alone"))
    able = keyed.join(alone, "id", "left").withColumn("most", F.col("n") - F.coalesce("alone", F.lit(0)))
    able = materialize(able.where(_reachable(percent, F.col("n"), F.col("most"), F.col("most"))).select("key", "id", "n", "most"), "able-sets")

    fits = lambda: _reachable(percent, F.col("a.n"), F.col("b.n"), F.least("a.most", "b.most"))
    centre = able.groupBy("key").agg(F.min(F.struct(F.col("n") - F.col("most"), "id", "n", "most")).alias("c"), F.count("*").alias("holders"))
    centre = centre.where("holders > 1").select("key", "c.id", "c.n", "c.most")
    spokes = able.alias("a").join(centre.alias("b"), "key").where(F.col("a.id") != F.col("b.id")).where(fits())
    near = materialize(_links(spokes.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), sets, percent), "centre-links")
    joined = connected_components(near)

    parts = able.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("part", F.coalesce("component", "id")).drop("component")
    split = parts.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("key")
    parts = materialize(parts.join(split, "key").join(distinct.select("id", "keys"), "id"), "unconnected-sets")
    across = parts.alias("a").join(parts.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & fits() & _first_shared())
    rest = _links(across.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), sets, percent)
    found = connected_components(near.unionByName(rest))

    named = distinct.join(found, distinct["id"] == found["node"], "left").select("f1", "f2", F.coalesce("component", "id").alias("component_id"))
    result = sketches.drop("keys").join(named, ["f1", "f2"], "left")
    own = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), own.alias("component_id"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return group_near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=3, percent=90)
