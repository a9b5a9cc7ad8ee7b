"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(steps: Column, block: int = 512) -> Column:
    """Running sums of an array of integers.

    Arrays are immutable, so appending one by one copies what is there.  Sums are therefore
    built within blocks and the blocks joined, which keeps arrays of many thousands cheap.
    """
    empty = F.array().cast("array<int>")

    def within(part: Column) -> Column:
        return F.aggregate(part, empty, lambda done, x: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x)))

    def joined(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / block).cast("int"))
        parts = F.transform(starts, lambda i: within(F.slice(array, i * block + 1, F.lit(block))))
        return F.aggregate(
            parts, empty, lambda done, part: F.concat(done, F.transform(part, lambda x: x + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))))
        )

    return bind(steps, lambda array: F.when(F.size(array) == 0, empty).otherwise(joined(array)))
