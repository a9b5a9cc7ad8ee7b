"""Recovering readings from meter records that do not decode.

A record is worth repairing when its value can be read and its meter is known: from its own key, or from the
reading of the same point that landed before it in its partition.  Field names count whatever their case,
the type tag is ignored, and a missing time is taken from the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import jsonfields as J
from gridtally.functions.epochs import normalize_epoch_text
from gridtally.operators.scan import pack_key, running_max
from gridtally.session import materialize
from gridtally.sources.envelopes import READING_COLUMNS, READING_TYPES
from gridtally.sources.kept import KeptTable

REPAIRED = "topic string, kpartition int, koffset bigint, meter_id string, item_type string, point_id string, value double, ts_ms bigint, ts timestamp, status int, record_ts timestamp, repairs array<string>"
POINT = ("topic", "kpartition", "point_id")


def _name_of(names: Column, field: str) -> Column:
    """The object's own name for ``field``: the exact one, else the first in text order that differs only in case."""
    alike = F.array_sort(F.filter(names, lambda name: F.lower(name) == field.lower()))
    return F.when(F.array_contains(names, field), F.lit(field)).otherwise(F.get(alike, F.lit(0)))


def repair_readings(quarantined: DataFrame, readings: DataFrame) -> DataFrame:
    """One reading per record that can be repaired, with what was mended in ``repairs``.

    ``repairs`` holds, in this order: ``key`` (the meter comes from an earlier reading), ``type`` (another type
    tag), ``name`` (the value or time stood under a name in another case) and ``timestamp`` (the record's own time).
    """
    parsed = quarantined.select(*POINT[:2], "koffset", "record_ts", J.parse(F.col("key_json")).alias("_k"), J.parse(F.col("value_json")).alias("_v"))
    objects = J.fence(parsed.where(J.is_object(J.kind(F.col("_v")))))
    members = J.get(F.col("_v"), "$", "map<string,variant>")
    named = objects.withColumn("_m", members).withColumns({field: _name_of(F.map_keys("_m"), field) for field in ("value", "timestamp", "id", "status")})

    def member(field: str, kind: str) -> Column:
        return F.try_variant_get(F.element_at("_m", F.col(field)), "$", kind)

    value_kind = J.kind(F.element_at("_m", F.col("value")))
    value = F.when(J.is_number(value_kind), member("value", "double")).when(
        J.is_string(value_kind) & member("value", "string").rlike(J.DECIMAL_TEXT), member("value", "string").try_cast("double")
    )
    time = F.when(member("timestamp", "string").rlike(J.DIGITS_TEXT), normalize_epoch_text(member("timestamp", "string")))
    own_key = J.is_string(J.kind(F.col("_k"), "$.id"))
    broken = J.fence(named.select(
        *POINT[:2], "koffset", "record_ts",
        member("id", "string").alias("point_id"),
        value.alias("new_value"),
        time.alias("own_ts_ms"),
        F.when(member("status", "string").rlike(J.INTEGER_TEXT), member("status", "string").try_cast("int")).alias("status"),
        F.when(F.coalesce(own_key, F.lit(False)), J.get(F.col("_k"), "$", "struct<id string, itemType string>")).alias("own_key"),
        (~F.coalesce(J.get(F.col("_v"), "$._t", "string").isin(*READING_TYPES), F.lit(False))).alias("other_type"),
        ((F.col("value") != "value") | (time.isNotNull() & (F.col("timestamp") != "timestamp"))).alias("other_name"),
    )).where(J.finite_double(F.col("new_value")))
    broken = materialize(broken.withColumn("point", pack_key(POINT)), "broken-records")
    keyed = broken.where("own_key is not null").withColumn("meter", F.struct(F.col("own_key.id").alias("meter_id"), F.col("own_key.itemType").alias("item_type")))
    # Records without a key stand in one order with the readings of their point, and see the last one before them.
    keyless = broken.where("own_key is null and point_id is not null")
    known = readings.withColumn("point", pack_key(POINT)).join(keyless.select("point").distinct(), "point", "left_semi")
    both = keyless.unionByName(known.select("point", "koffset", F.struct("koffset", "meter_id", "item_type").alias("known")), allowMissingColumns=True)
    found = running_max(both, "point", "koffset", ("koffset",), "known", "before").where("known is null and before is not null")
    found = found.withColumn("meter", F.struct("before.meter_id", "before.item_type")).select(keyed.columns)
    repairs = F.array_compact(F.array(
        F.when(F.col("own_key").isNull(), "key"), F.when(F.col("other_type"), "type"), F.when(F.col("other_name"), "name"), F.when(F.col("own_ts_ms").isNull(), "timestamp")
    ))
    mended = keyed.unionByName(found).withColumn("ts_ms", F.coalesce("own_ts_ms", F.unix_millis("record_ts")))
    return mended.withColumns({"meter_id": F.col("meter.meter_id"), "item_type": F.col("meter.item_type"), "value": F.col("new_value"), "ts": F.timestamp_millis("ts_ms"), "repairs": repairs}).select(
        *READING_COLUMNS, "repairs"
    )


def keep_repaired(repaired: DataFrame, table: KeptTable) -> DataFrame:
    """Add repaired readings to a table of their own, one part for each day of record times.

    A record that the table holds already is written in place of itself, so a rerun adds no reading twice.
    """
    days = repaired.withColumn("part", F.date_format("record_ts", "yyyy-MM-dd"))
    changed = [row.part for row in days.select("part").distinct().collect()]
    record = ["topic", "kpartition", "koffset"]
    table.replace(table.read(changed).join(days, record, "left_anti").unionByName(days))
    return table.read()
