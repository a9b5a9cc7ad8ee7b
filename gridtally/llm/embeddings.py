"""Near-duplicate embeddings by counting collisions on random projections.

Vectors are projected on many random lines.  Sorted along a line, near vectors lie within a
window around each other; the pairs that do so on enough lines are verified by their cosine.
Window width and count are set so that a pair at the threshold passes almost surely.

To keep unlike vectors apart from the start, windows are searched only among vectors that lie on
the same side of several lines at once, for many draws of such lines.  A pair is counted at the
first draw that brings it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, ceil, comb, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.session import materialize
from gridtally.sources.landed import table_path


@dataclass(frozen=True)
class Projections:
    """Parameters of the search.

    ``sides`` lines split the space at once; raise it with the logarithm of the rows per label.
    ``escape`` bounds the share of pairs at the threshold that no draw brings together, and
    again of those that the collision count misses.
    """

    threshold: float
    sides: int = 16
    lines: int = 24
    escape: float = 0.002
    seed: int = 3

    @property
    def draws(self) -> int:
        together = (1 - acos(self.threshold) / pi) ** self.sides
        return ceil(log(self.escape) / log(1 - together))

    @property
    def window(self) -> float:
        """Two standard deviations of the gap between unit vectors at the threshold."""
        return 2 * sqrt(2 - 2 * self.threshold)

    @property
    def collisions(self) -> int:
        """The largest count that a pair at the threshold reaches but for ``escape``."""
        within, missed = 0.9545, 0.0
        for count in range(self.lines + 1):
            missed += comb(self.lines, count) * within**count * (1 - within) ** (self.lines - count)
            if missed > self.escape:
                return count
        return self.lines

    def directions(self, size: int, count: int, part: int) -> np.ndarray:
        return np.random.default_rng([self.seed, part, size]).normal(size=(size, count))

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """For every vector and draw, on which side of the draw's lines it lies."""
        above = unit @ self.directions(unit.shape[1], self.sides * self.draws, 0) > 0
        return above.reshape(len(unit), self.draws, self.sides) @ (1 << np.arange(self.sides, dtype=np.int64))


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    return stacked / np.linalg.norm(stacked / np.abs(stacked).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(stacked).max(1, keepdims=True)


def collisions(ours: np.ndarray, theirs: np.ndarray, window: float) -> np.ndarray:
    """On how many lines each of our projections has each of theirs within its window."""
    counts = np.zeros((len(ours), len(theirs)), np.int16)
    for mine, other in zip(ours.T, theirs.T, strict=True):
        order = np.argsort(other)
        low, high = np.searchsorted(other[order], [mine - window, mine + window])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        counts += (place >= low[:, None]) & (place < high[:, None])
    return counts


def _smallest_reached(linked: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links within the block reach, for the ids of its rows and columns."""
    most = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(first, np.where(linked, second, most).min(1))
        columns = np.minimum(second, np.where(linked, rows[:, None], most).min(0))
        if (rows == first).all() and (columns == second).all():
            return rows, columns
        first, second = rows, columns


def _compare(block: pd.DataFrame, search: Projections) -> pd.DataFrame:
    """Links between the rows of one cell: per vector their number and the smallest id reached."""
    found = []
    for (_, draw), cell in block.groupby(["cell", "draw"], sort=False):
        if len(cell) < 2:
            continue
        a, b = cell["first_tile"].iloc[0], cell["second_tile"].iloc[0]
        ours, theirs = (cell, cell) if a == b else (cell[cell["tile"] == a], cell[cell["tile"] == b])
        if ours.empty or theirs.empty:
            continue
        x, y = _unit(ours["vector"]), _unit(theirs["vector"])
        lines = search.directions(x.shape[1], search.lines, 1)
        rows, columns = np.nonzero(collisions(x @ lines, y @ lines, search.window) >= search.collisions)
        near = np.zeros((len(x), len(y)), bool)
        for at in range(0, len(rows), 65536):
            i, j = rows[at : at + 65536], columns[at : at + 65536]
            near[i, j] = np.einsum("ij,ij->i", x[i], y[j]) >= search.threshold
        if a == b:
            np.fill_diagonal(near, False)
        i, j = np.nonzero(near)
        if not len(i):
            continue
        sides = [np.frombuffer(b"".join(part["cells"]), "<i8").reshape(len(part), -1)[:, :draw] for part in (ours, theirs)]
        new = near.copy()
        for at in range(0, len(i), 65536):
            p, q = i[at : at + 65536], j[at : at + 65536]
            new[p, q] = ~(sides[0][p] == sides[1][q]).any(1)
        first, second = ours["node"].to_numpy(), theirs["node"].to_numpy()
        reached = _smallest_reached(near, first, second)
        found.append(pd.DataFrame({"node": first, "links": new @ theirs["copies"].to_numpy(), "reached": reached[0]}))
        if a != b:
            found.append(pd.DataFrame({"node": second, "links": new.T @ ours["copies"].to_numpy(), "reached": reached[1]}))
    none = pd.DataFrame({"node": np.array([], np.int64), "links": np.array([], np.int64), "reached": np.array([], np.int64)})
    return pd.concat([none, *found], ignore_index=True)


def link_embeddings(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.93, tile_rows: int = 1500, search: Projections | None = None,
) -> DataFrame:
    """For each row of ``vectors`` its id, ``n_links`` and ``component_id``.

    Vectors link when their labels are equal and not null, they have the same length, and their
    cosine reaches ``threshold``.  A vector that is null, zero, or holds a null or non-finite
    component links with nothing.  Equal vectors are compared once and counted as often as they
    occur; repeated rows are vectors of their own.  Ids are integers; rows without one link with
    nothing.

    A cell with more than ``tile_rows`` vectors is compared in tiles by separate tasks.
    """
    search = search or Projections(threshold)
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = rows.where("id is not null and label is not null").where(finite & F.exists("vector", lambda x: x != 0))
    same = F.struct("label", "vector")
    distinct = sound.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = pd.Series([b""] * len(batch), index=batch.index)
            for _, part in batch.groupby(batch["vector"].map(len)):
                cells[part.index] = [row.astype("<i8").tobytes() for row in search.cells(_unit(part["vector"]))]
            yield batch.assign(cells=cells, cell=[np.frombuffer(x, "<i8") for x in cells])

    kind = dict(distinct.dtypes)["label"]
    known = materialize(distinct.mapInPandas(placed, f"label {kind}, vector array<double>, node long, copies long, cells binary, cell array<long>"), "vector-cells")
    narrow = known.select("node", F.xxhash64("label", F.size("vector")).alias("kind"), F.posexplode("cell").alias("draw", "side"))
    narrow = narrow.select("node", "draw", F.xxhash64("kind", "draw", "side").alias("cell"))
    sizes = narrow.groupBy("cell").agg(F.count("*").alias("held")).where("held > 1")
    tiles = F.ceil(F.col("held") / tile_rows).cast("int")
    shared = narrow.join(sizes, "cell").withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    shared = shared.select("node", "draw", "cell", "tile", "tiles", F.least("tile", "other").alias("first_tile"), F.greatest("tile", "other").alias("second_tile"))

    blocks = max(64, known.count() // 500)
    shared = shared.withColumn("block", F.when(F.col("tiles") > 1, F.col("cell")).otherwise(F.pmod("cell", F.lit(blocks))))
    found = (
        shared.join(known.select("node", "copies", "vector", "cells"), "node")
        .groupBy("block", "first_tile", "second_tile").applyInPandas(lambda block: _compare(block, search), "node long, links long, reached long")
    )
    found = materialize(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node <> reached"), "node", "reached").withColumnRenamed("component", "group")
    by_vector = known.select("label", "vector", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
    by_vector = by_vector.select(F.struct("label", "vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("group", "node").alias("group"))
    keyed = rows.withColumn("same", F.when(F.col("id").isNotNull() & F.col("label").isNotNull(), same))
    return keyed.join(by_vector, "same", "left").select(
        F.col("id").alias(id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "id").alias("component_id")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors; the first of each group is kept."""
    found = link_embeddings(spark.read.parquet(table_path(folder, "embeddings")))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
