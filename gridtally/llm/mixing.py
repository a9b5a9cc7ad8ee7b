"""Interleaving sources by target weights with proportionate-fair scheduling.

Each source is cut into blocks.  A block's release time and deadline follow from its number and
its source's weight, and the released block with the earliest deadline goes next.  So at any
point each source is less than one block away from its target share.

Weights enter the schedule as they are.  A shorter one that repeats would need rounded weights,
and the error of those grows with the number of blocks.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.sources.landed import table_path


def fair_period(parts: dict[str, int], blocks: dict[str, int] | None = None) -> dict[str, array]:
    """The slots of each source in one period of ``sum(parts)`` slots, earliest deadline first.

    With ``blocks``, the period ends early once a source has placed all of its blocks.
    """
    period = sum(parts.values())
    slots = {source: array("q") for source in parts}
    waiting = [(0, -(-period // part), source) for source, part in parts.items()]
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        source = heapq.heappop(ready)[1]
        slots[source].append(slot)
        block, part = len(slots[source]), parts[source]
        if blocks and block == blocks[source]:
            break
        if block < part:
            heapq.heappush(waiting, (block * period // part, -(-(block + 1) * period // part), source))
    return slots


def fair_slots(blocks: dict[str, int], parts: dict[str, int]) -> dict[str, np.ndarray]:
    """The slot of every block of each source.

    When a source runs out, those left share its time by the same weights.
    """
    slots: dict[str, list[np.ndarray]] = {source: [] for source in blocks}
    left, start = {source: n for source, n in sorted(blocks.items()) if n}, 0
    while left:
        phase = {source: own for source, own in fair_period({source: parts[source] for source in left}, left).items() if own}
        for source, own in phase.items():
            slots[source].append(np.frombuffer(own, np.int64) + start)
            left[source] -= len(own)
            if not left[source]:
                del left[source]
        start += sum(map(len, phase.values()))
    return {source: np.concatenate(own) for source, own in slots.items() if own}


def weight_parts(weights: dict[str, float], total: int = 2**60) -> dict[str, int]:
    """Weights as whole parts of about ``total``, fine enough to stand for the weights themselves."""
    whole = sum(weights.values())
    return {source: max(1, round(total * (weight / whole))) for source, weight in weights.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id: str = "doc_id", source: str = "source", block_rows: int = 32, slice_rows: int = 2_000, most_blocks: int = 1_000_000) -> DataFrame:
    """``docs`` with ``position``, each row's place in the mixed order, and its ``slot``.

    Within a source rows are shuffled by a hash of their id and cut into blocks of
    ``block_rows``.  A source without a weight gets its share of rows to the power 0.7, which
    lifts small sources; a null source counts as the empty one.  No row is dropped or repeated.
    Positions leave gaps only after the last, shorter block of a source.  Repeated rows get
    places of their own.  Columns named ``position`` or ``slot`` are replaced.

    The driver schedules at most about ``most_blocks`` blocks, so blocks are longer in a table with
    more rows than they hold.  A large source is numbered in slices of about ``slice_rows``, so no task
    gets more of it than that.  Each slice learns the slots of its own blocks, and the rows
    themselves move only once, to their slice.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = {row["name"]: row["count"] for row in docs.groupBy(name.alias("name")).count().collect()}
    total = sum(sizes.values())
    block_rows = max(block_rows, -(-total // most_blocks))
    shares = {s: (weights or {}).get(s, (n / total) ** 0.7) for s, n in sizes.items()}
    slots = fair_slots({s: -(-n // block_rows) for s, n in sizes.items()}, weight_parts(shares))
    names = pa.array(np.repeat(np.array(list(slots), object), [len(own) for own in slots.values()]), pa.string())
    blocks = np.concatenate([np.arange(len(own)) for own in slots.values()] or [np.empty(0, np.int64)])
    placed = np.concatenate([*slots.values()] or [np.empty(0, np.int64)])
    plan = docs.sparkSession.createDataFrame(pa.table({"_source": names, "_block": blocks, "_slot": placed}))

    slices = max(1, total // slice_rows)
    draw = F.xxhash64(F.col(id), F.lit(5))
    keyed = docs.drop("position", "slot").withColumns({"_source": name, "_slice": F.pmod(draw, F.lit(slices)), "_draw": draw})
    counts = keyed.groupBy("_source", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    held = F.sequence(F.floor(F.col("_start") / block_rows), F.floor((F.col("_start") + F.col("_rows") - 1) / block_rows))
    by_slice = starts.withColumn("_block", F.explode(held)).join(plan, ["_source", "_block"]).groupBy("_source", "_slice", "_start")
    by_slice = by_slice.agg(F.sort_array(F.collect_list(F.struct("_block", "_slot"))).alias("_blocks"))

    within = Window.partitionBy("_source", "_slice").orderBy("_draw", id)
    mixed = keyed.withColumn("_row", F.row_number().over(within) - 1).join(by_slice, ["_source", "_slice"]).withColumn("_row", F.col("_row") + F.col("_start"))
    mixed = mixed.withColumn("slot", F.get("_blocks", (F.floor(F.col("_row") / block_rows) - F.col("_blocks")[0]["_block"]).cast("int"))["_slot"])
    mixed = mixed.withColumn("position", F.col("slot") * block_rows + F.col("_row") % block_rows)
    return mixed.drop("_source", "_blocks", "_slice", "_draw", "_row", "_start")


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read all documents so that their sources stay in proportion."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "slot", "position").orderBy("position")
