"""Running counts of records per raw key text, and the 8-byte count changelog codec."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.sources.envelopes import RECORD_ID, drop_copies

COUNT_BYTES = 8


def count_by_key(records: DataFrame) -> DataFrame:
    """Records per distinct ``key_json`` text (exact bytes), landed copies once, skipping null keys
    and values.  Values are only tested for null, so they stay out of the shuffle."""
    keyed = records.where(F.col("key_json").isNotNull() & F.col("value_json").isNotNull()).select(*RECORD_ID, "key_json")
    return (
        drop_copies(keyed)
        .groupBy(F.col("key_json").alias("key_text"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def encode_count(n, width: int = COUNT_BYTES):
    """A count as ``width`` big-endian two's-complement bytes."""
    return F.unhex(F.substring(F.lpad(F.hex(n), 16, "0"), 17 - 2 * width, 2 * width))


def decode_count(value):
    """Eight big-endian bytes as a signed 64-bit integer; null for any other length."""
    return F.when(F.length(value) == COUNT_BYTES, F.conv(F.hex(value), 16, -10).cast("bigint"))


def count_changelog_table(changelog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read a count changelog ``(key_text, value binary, seq)`` back into (rows, rejects).

    Per key the record written last (largest ``seq``) wins; a null value is skipped; a value
    that is not 8 bytes is rejected, with its length.
    """
    winners = (
        changelog.where(F.col("value").isNotNull())
        .groupBy("key_text")
        .agg(F.max(F.struct("seq", "value")).alias("_w"))
        .select("key_text", F.col("_w.value").alias("value"))
    )
    rows = winners.where(F.length("value") == COUNT_BYTES).select("key_text", decode_count(F.col("value")).alias("n"))
    rejects = winners.where(F.length("value") != COUNT_BYTES).select(
        "key_text", F.length("value").alias("length"), F.lit("wrong_length").alias("reason")
    )
    return rows, rejects
