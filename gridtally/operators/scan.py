"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

The delta jobs, late-record checks and sessionisation all need, for every row, an aggregate
over *all earlier rows of its key*: the running maximum of a value, the last tag in force, the
latest time seen on a topic partition.  A plain ``Window.partitionBy(key).orderBy(...)`` sends
each key to one task, so a meter (or topic partition, or item type) that holds a third of the
data becomes one serial task.

``running_max`` computes the same result as that window, but as a parallel prefix scan over
bounded blocks of the ordering position:

* rows are split into leaf blocks ``pos >> shift``; inside a leaf block a window gives the
  maximum over earlier rows of the block (each window partition holds at most ``2**shift``
  positions);
* a ``groupBy`` (with map-side partial aggregation) summarises every leaf block, and a window
  over the summaries gives the maximum entering each leaf block from earlier blocks of the same
  upper block; a second level does the same for upper blocks;
* the entering maximum is joined back on (key, block) and combined with ``greatest``.

Maximum is associative and commutative, so the result is exact.  Any orderable column works,
including structs, which compare field by field: ``max(struct(value, koffset, ...))`` is the
row with the largest value, ties going to the latest arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.session import materialize

KEY = "_scan_key"
DEFAULT_SHIFT = 21


def pack_key(cols: Sequence[str]) -> Column:
    """One non-null struct column for a (possibly nullable) composite key.

    Struct equality treats null fields as equal, so joins on the packed key match a null item
    type to a null item type without null-safe join conditions, and the hash partitioning on
    the packed key is reused by every later stage keyed the same way.
    """
    return F.struct(*[F.col(c) for c in cols])


def running_max(
    df: DataFrame,
    key: str,
    pos: str,
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = False,
    shift: int = DEFAULT_SHIFT,
    distinct_on: Sequence[str] | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same ``key`` that precede the row.

    ``key`` is a single non-null column (see ``pack_key``); ``pos`` a bigint that the row order
    starts with, so each block is a contiguous range of the order; ``order`` the full row order
    (its first column must be ``pos``) and must be total within a key unless ``inclusive``.
    With ``inclusive`` the row itself is included.  ``value`` may be any orderable type; nulls
    are ignored, and a row with no earlier non-null value gets null.

    ``distinct_on`` names record-id columns whose exact copies are dropped inside the same
    shuffle (copies must agree on ``key`` and ``pos``).

    The input feeds two branches (rows and block summaries); with ``materialize_input`` it
    is written once to the checkpoint folder so it is not computed twice.  The summary branch
    aggregates map-side, so only the row branch shuffles every row.
    """
    if order[0] != pos:
        raise ValueError("the row order must start with the block position")
    b0, b1 = "_scan_b0", "_scan_b1"
    if materialize_input:
        df = materialize(df, "scan-input")
    source = df.withColumn(b0, F.shiftright(F.col(pos), shift))
    rows = source.repartition(key, b0)
    if distinct_on:
        copies = Window.partitionBy(key, b0, *distinct_on).orderBy(*distinct_on)
        rows = rows.withColumn("_copy_no", F.row_number().over(copies)).where(F.col("_copy_no") == 1).drop("_copy_no")

    frame_end = Window.currentRow if inclusive else -1
    leaf = Window.partitionBy(key, b0).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    rows = rows.withColumn("_scan_in_block", F.max(value).over(leaf))

    # Level 1: leaf blocks, summarised within their upper block.
    s0 = source.groupBy(key, b0).agg(F.max(value).alias("_m0")).withColumn(b1, F.shiftright(F.col(b0), shift))
    w1 = Window.partitionBy(key, b1).orderBy(b0).rowsBetween(Window.unboundedPreceding, -1)
    s0 = s0.withColumn("_e0", F.max("_m0").over(w1))

    # Level 2: upper blocks, summarised over the whole key (at most 2**(64 - 2*shift) of them).
    s1 = s0.groupBy(key, b1).agg(F.max("_m0").alias("_m1"))
    w2 = Window.partitionBy(key).orderBy(b1).rowsBetween(Window.unboundedPreceding, -1)
    s1 = s1.withColumn("_e1", F.max("_m1").over(w2)).select(key, b1, "_e1")

    entering = (
        s0.join(s1, [key, b1], "left")
        .select(key, b0, F.greatest(F.col("_e0"), F.col("_e1")).alias("_scan_enter"))
    )
    return (
        rows.join(entering, [key, b0], "left")
        .withColumn(out, F.greatest(F.col("_scan_in_block"), F.col("_scan_enter")))
        .drop("_scan_in_block", "_scan_enter", b0)
    )

