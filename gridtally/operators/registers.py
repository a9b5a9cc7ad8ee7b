"""Consumption per register of a meter, across replacements.

The delta jobs fall silent when a meter is replaced, because the new register starts below the
anchor.  Here a low reading is set aside instead, and once ``PATIENCE`` of them have come without one that
reaches the anchor, the first of them opens the next register.

A reading at least as high as all before it is accepted whatever the register.  The parallel scan of
``operators.scan`` finds those, and each stretch of them counts as one step, so a busy meter
leaves few steps to take in order: its dips, and what follows a replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.anchors import ARRIVAL, KEY_COLS
from gridtally.operators.deltas import SCAN_KEY, with_anchor
from gridtally.operators.scan import running_max

PATIENCE = 10
REGISTER = "meter_id string, item_type string, register_no int, start_value double, start_ts_ms bigint, end_value double, end_ts_ms bigint, consumption double, n_readings bigint"


class Registers:
    """The registers of one meter key, step by step."""

    def __init__(self, patience: int):
        self.patience, self.aside, self.closed = patience, [], []
        self.start = self.end = None
        self.count = 0

    def rise(self, first: tuple, last: tuple, count: int) -> None:
        """``count`` readings from ``first`` to ``last``, each (value, time), of which all are accepted."""
        self.start, self.end, self.count, self.aside = self.start or first, last, self.count + count, []

    def read(self, reading: tuple) -> None:
        if self.end is None or reading[0] >= self.end[0]:
            return self.rise(reading, reading, 1)
        self.aside.append(reading)
        if len(self.aside) == self.patience:
            self.close()
            again, self.aside = self.aside, []
            for one in again:
                self.read(one)

    def close(self) -> None:
        self.closed.append((len(self.closed) + 1, *self.start, *self.end, self.end[0] - self.start[0], self.count))
        self.start, self.end, self.count = None, None, 0


def _walk(patience: int):
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in REGISTER.split(", ")]
        key, registers = None, None
        for batch in batches:
            rows = []
            for *own, first_value, first_ts, last_value, last_ts, count, rises in zip(*(batch[name].to_numpy(dtype=object) for name in batch.columns), strict=True):
                if own != key:
                    if registers:
                        registers.close()
                        rows += [(*key, *register) for register in registers.closed]
                    key, registers = own, Registers(patience)
                if rises:
                    registers.rise((first_value, first_ts), (last_value, last_ts), count)
                else:
                    registers.read((first_value, first_ts))
            yield pd.DataFrame(rows, columns=columns)
        if registers:
            registers.close()
            yield pd.DataFrame([(*key, *register) for register in registers.closed], columns=columns)

    return walk


def register_history(readings: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """One row per meter key and register: where it started and ended, its consumption and readings.

    Readings still set aside at the end count nowhere.  Landed copies may be present and count once.
    """
    anchored = with_anchor(readings)
    low = F.col("anchor").isNotNull() & (F.col("value") < F.col("anchor.value"))
    marked = anchored.select(SCAN_KEY, *ARRIVAL, "value", "ts_ms", F.when(low, F.struct(*ARRIVAL)).alias("low_at"))
    since = running_max(marked, SCAN_KEY, "koffset", ARRIVAL, "low_at", "last_low")
    reading = F.struct(*ARRIVAL, "value", "ts_ms")
    rises = since.where("low_at is null").groupBy(SCAN_KEY, "last_low").agg(F.min(reading).alias("first"), F.max(reading).alias("last"), F.count("*").alias("n"))
    steps = rises.select(SCAN_KEY, "first", "last", "n", F.lit(True).alias("rises")).unionByName(
        since.where("low_at is not null").select(SCAN_KEY, reading.alias("first"), reading.alias("last"), F.lit(1).cast("bigint").alias("n"), F.lit(False).alias("rises"))
    )
    keys = [F.col(f"{SCAN_KEY}.{name}").alias(name) for name in KEY_COLS]
    ordered = steps.select(*keys, "first", "last", "n", "rises").repartition(*KEY_COLS).sortWithinPartitions(*KEY_COLS, "first")
    sides = [F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("first", "last") for name in ("value", "ts_ms")]
    return ordered.select(*KEY_COLS, *sides, "n", "rises").mapInPandas(_walk(patience), REGISTER)
