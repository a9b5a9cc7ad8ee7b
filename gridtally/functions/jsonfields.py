"""Exact JSON type checks on text columns, through Spark's VARIANT type.

Landed records are loosely typed: a number may arrive quoted, a status as ``"1"`` or ``1``,
a value as ``"NaN"``.  Parsing the text once into a VARIANT keeps the JSON kind of every
field, so a decoder can tell a number from a numeric string, an integer from a fraction and a
missing field from an explicit null, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_KINDS = ("FLOAT", "DOUBLE")

# A decimal written as text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Digits only, as used for epochs and counters written as text.
DIGITS_TEXT = r"^[0-9]+$"
# An integer written as text, with an optional sign.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse(text: Column | str) -> Column:
    """Parse JSON text to a VARIANT; null for null or malformed text."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def kind(v: Column, path: str | None = None) -> Column:
    """The JSON kind of ``v`` (or of ``v`` at ``path``) as Spark names it.

    Examples: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``BIGINT``, ``DECIMAL(5,2)``,
    ``DOUBLE``, ``BOOLEAN``, ``VOID`` for JSON null; SQL null when the field is missing.
    """
    target = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def get(v: Column, path: str, sql_type: str) -> Column:
    return F.try_variant_get(v, path, sql_type)


def is_object(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def is_array(k: Column) -> Column:
    return F.coalesce(k.startswith("ARRAY"), F.lit(False))


def is_string(k: Column) -> Column:
    return F.coalesce(k == "STRING", F.lit(False))


def is_number(k: Column) -> Column:
    return F.coalesce(k.isin(*INTEGER_KINDS, *FLOAT_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def is_integer_number(k: Column) -> Column:
    """A JSON number written without a fraction (large integers come back as DECIMAL(p,0))."""
    return F.coalesce(k.isin(*INTEGER_KINDS) | k.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit(False))


def is_absent(k: Column) -> Column:
    """Missing field or explicit JSON null."""
    return k.isNull() | (k == "VOID")


def integer_or_null(v: Column, path: str, sql_type: str = "int") -> Column:
    """An integer from a JSON integer or a digit string; null for anything else."""
    k = kind(v, path)
    text = get(v, path, "string")
    return F.when(is_integer_number(k), get(v, path, sql_type)).when(
        is_string(k) & text.rlike(DIGITS_TEXT), text.try_cast(sql_type)
    )


def finite_double(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def fence(df):
    """Pass rows through a one-row generator, so a later filter is not pushed back into the
    projections that compute its columns.

    Catalyst pushes filters below projections by inlining the projected expressions; for a
    filter on decoded JSON fields that means decoding every record twice (once to filter, once
    to project).  A generator is a boundary the filter cannot cross, and costs one array per
    row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
