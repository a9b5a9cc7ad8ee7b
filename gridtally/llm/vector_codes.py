"""Compressing vectors to short codes, one small codebook for each part of the vector.

Every vector is cut into equal parts, and each part is replaced by the number of its nearest
codebook entry.  Distances to all entries are sums over the dimensions of a part, so parts that
begin alike share the first terms.  The distinct parts of a batch, in lexicographic order, are the
leaves of a trie: it is walked depth first, and each node adds its own dimension to the distances
that its parent has gathered.  A leaf takes the nearest entry, and counts as often as its part
occurs when the entries move to the mean of their parts.

Tasks send back sums for each entry only, so a round moves no vectors between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.session import materialize
from gridtally.sources.landed import table_path

#: Components count as at most this far from zero, which keeps sums of squares within 64 bits.
FARTHEST = 2**26
SIBLINGS = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct ``parts`` in lexicographic order the nearest of ``entries`` and its squared distance.

    Ties go to the entry that comes first.  At most ``SIBLINGS`` nodes of one depth are open at a time.
    """
    changed = np.ones(parts.shape, bool)
    changed[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    nodes = [np.flatnonzero(column) for column in changed.T]
    chosen, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)

    # A step holds neighbours of one depth, the place of their first parent, and the parents' distances.
    steps = [(0, at, min(at + SIBLINGS, len(nodes[0])), 0, np.zeros((1, len(entries)), np.int64)) for at in range(0, len(nodes[0]), SIBLINGS)]
    while steps:
        depth, start, stop, first_parent, gathered = steps.pop()
        own = nodes[depth][start:stop]
        parent = np.searchsorted(nodes[depth - 1], own, "right") - 1 - first_parent if depth else np.zeros(len(own), np.int64)
        gathered = gathered[parent] + (parts[own, depth, None] - entries[:, depth]) ** 2
        if depth + 1 == parts.shape[1]:
            chosen[start:stop] = nearest = gathered.argmin(1)
            distance[start:stop] = gathered[np.arange(len(own)), nearest]
            continue
        below = nodes[depth + 1]
        end = nodes[depth][stop] if stop < len(nodes[depth]) else len(parts)
        first, last = np.searchsorted(below, (own[0], end))
        steps += [(depth + 1, at, min(at + SIBLINGS, last), start, gathered) for at in range(first, last, SIBLINGS)]
    return chosen, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, where each row stands among them, and how often."""
    return np.unique(parts, axis=0, return_inverse=True, return_counts=True)


def _part_vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as ``(part, row, component)``."""
    values = batch.column("values").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, parts, -1).swapaxes(0, 1)


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each part and entry how many parts are nearest to it, and their sum in each component."""
    parts, entries, width = codebooks.shape
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            if batch.num_rows:
                for own, codebook, total in zip(_part_vectors(batch, parts), codebooks, totals, strict=True):
                    leaves, _, times = _distinct(own)
                    weighted = np.column_stack((times, leaves * times[:, None]))
                    np.add.at(total, nearest_entries(leaves, codebook)[0], weighted)
        part, entry = np.nonzero(totals[:, :, 0])
        columns = [part, entry, *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["part", "entry", "n", *sums])

    partial = vectors.select("values").mapInArrow(add_up, ", ".join(f"{name} long" for name in ("part", "entry", "n", *sums)))
    return partial.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in ("n", *sums)))


def _coded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = np.empty((len(codebooks), batch.num_rows), np.uint8), np.zeros(batch.num_rows, np.int64)
            if batch.num_rows:
                for i, (own, codebook) in enumerate(zip(_part_vectors(batch, len(codebooks)), codebooks, strict=True)):
                    leaves, place, _ = _distinct(own)
                    chosen, distance = nearest_entries(leaves, codebook)
                    codes[i] = chosen[place.ravel()]
                    errors += distance[place.ravel()]
            texts = pa.array([row.tobytes().hex() for row in codes.T], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), texts, pa.array(errors)], ["id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def _whole(x: Column, scale: int) -> Column:
    """``floor(scale * x)``, within ``FARTHEST`` of zero."""
    scaled = F.lit(float(scale)) * x.cast("double")
    return F.floor(F.greatest(F.least(scaled, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))).cast("long")


def compress_vectors(
    table: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as ``(part, entry, component)``.

    The codes have the columns ``id``, ``label``, ``code`` (two hex digits for each part) and
    ``error`` (squared distance to the entries), all in whole numbers: a component counts as
    ``floor(scale * x)``.  The codebooks start from the vectors with the smallest ids, fewer than
    ``entries`` if there are no more, and improve for ``rounds`` rounds.

    Left out are vectors that are null or empty, hold a null or non-finite component, or are not
    as long as the one with the smallest id, whose length ``parts`` must divide.  Repeated rows
    are coded each.  Null labels stay null.  Without any vector both results are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit two hex digits")
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    kept = table.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(F.forall("vector", finite) & (F.size("vector") > 0))
    vectors = materialize(kept.select("id", "label", F.transform("vector", lambda x: _whole(x, scale)).alias("values")), "whole-vectors")
    by_id = (F.col("id").asc_nulls_last(), "values")
    first = vectors.orderBy(*by_id).first()
    if first is None:
        return vectors.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    length = len(first["values"])
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    vectors = vectors.where(F.size("values") == length)
    start = np.array([row["values"] for row in vectors.orderBy(*by_id).limit(entries).collect()], np.int64)
    codebooks = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        for part, entry, n, *sums in _entry_sums(vectors, codebooks).collect():
            codebooks[part, entry] = np.array(sums, np.int64) // n
    return _coded(vectors, codebooks), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every usable vector, its error, the error of its whole label, and a hash of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    codes = materialize(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    joined = codes.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return joined.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
