"""Decoding the JSON envelopes of landed topic records.

Records carry a JSON key and a JSON value tagged by ``_t``.  Decoding is done with fixed
schemas, field by field, with every JSON kind checked exactly (see ``functions.jsonfields``),
so a malformed record is classified with a reason instead of failing the job.

Value schemas by type tag (field names are case-sensitive):

    bms.raw         id string, value double, status string, timestamp bigint
    bms.delta       id string, value double, timeType string, timestamp bigint,
                    timestampDelta bigint, status int
    bms.realtime    id, block, buildingName, equipmentName, functionType, prefername,
                    status string; value bigint, timestamp bigint
    bms.tag.tenant  bmsId, tenantId, itemType, projectId string; status int
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions import jsonfields as J
from gridtally.functions.epochs import normalize_epoch_text
from gridtally.session import materialize

RECORD_ID = ("topic", "kpartition", "koffset")

# Field kinds of each value type, as the type tag names them.
VALUE_SCHEMAS: dict[str, dict[str, str]] = {
    "bms.raw": {"id": "string", "value": "double", "status": "string", "timestamp": "bigint"},
    "bms.delta": {
        "id": "string",
        "value": "double",
        "timeType": "string",
        "timestamp": "bigint",
        "timestampDelta": "bigint",
        "status": "int",
    },
    "bms.realtime": {
        "id": "string",
        "block": "string",
        "buildingName": "string",
        "equipmentName": "string",
        "functionType": "string",
        "prefername": "string",
        "status": "string",
        "value": "bigint",
        "timestamp": "bigint",
    },
    "bms.tag.tenant": {
        "bmsId": "string",
        "tenantId": "string",
        "itemType": "string",
        "projectId": "string",
        "status": "int",
    },
}

READING_TYPES = ("bms.raw", "bms.delta")

READING_COLUMNS = (
    "topic",
    "kpartition",
    "koffset",
    "meter_id",
    "item_type",
    "point_id",
    "value",
    "ts_ms",
    "ts",
    "status",
    "record_ts",
)


def drop_copies(df: DataFrame, cols=RECORD_ID) -> DataFrame:
    """Remove exact landed copies: rows equal on the record id are one record."""
    return df.dropDuplicates(list(cols))


def type_tag(v: Column) -> Column:
    """The value's ``_t`` when the value is a JSON object with a string ``_t``."""
    return F.when(J.is_object(J.kind(v)) & J.is_string(J.kind(v, "$._t")), J.get(v, "$._t", "string"))


def _field_ok(v: Column, field: str, sql_type: str) -> Column:
    """True when ``field`` holds a value of the right kind, or is missing or null."""
    path = f"$.{field}"
    k = J.kind(v, path)
    text = J.get(v, path, "string")
    if sql_type == "string":
        ok = ~(J.is_object(k) | J.is_array(k))
    elif sql_type == "double":
        ok = J.is_number(k) | (J.is_string(k) & text.rlike(J.NUMBER_TEXT))
    else:
        integral_number = J.is_integer_number(k) | (
            J.is_number(k) & (J.get(v, path, "double") == F.floor(J.get(v, path, "double")))
        )
        ok = integral_number | (J.is_string(k) & text.rlike(J.INTEGER_TEXT))
    return J.is_absent(k) | ok


def value_fields_ok(v: Column, tag: Column) -> Column:
    """True when every schema field of the tagged type holds the right kind."""
    branches = None
    for name, fields in VALUE_SCHEMAS.items():
        cond = reduce(lambda a, b: a & b, [_field_ok(v, f, t) for f, t in fields.items()])
        branches = (F.when(tag == name, cond) if branches is None else branches.when(tag == name, cond))
    return branches.otherwise(F.lit(False))


def classify_envelopes(records: DataFrame) -> DataFrame:
    """Classify each landed record as decoded or rejected, with the first reason that applies.

    Reasons, in order: ``null_value``, ``bad_json`` (not a JSON object), ``unknown_type``
    (``_t`` missing or not a known type) and ``bad_field`` (a schema field of the wrong kind).
    """
    v = J.parse(F.col("value_json"))
    tag = type_tag(v)
    known = tag.isin(*VALUE_SCHEMAS.keys())
    reason = (
        F.when(F.col("value_json").isNull(), F.lit("null_value"))
        .when(~J.is_object(J.kind(v)), F.lit("bad_json"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_type"))
        .when(~value_fields_ok(v, tag), F.lit("bad_field"))
    )
    return records.select(*RECORD_ID, tag.alias("type"), reason.alias("reason")).select(
        *RECORD_ID, "type", F.col("reason").isNull().alias("ok"), "reason"
    )


def write_typed_tables(records: DataFrame, folder: str) -> dict[str, str]:
    """Write one table per record type, and one of rejects, from a single decoding pass.

    Returns the path of each type's table, and of ``rejects``.  A typed table has the record's id, key
    text and time, and the fields of its type; missing fields are null.  Landed copies count once.
    """
    v = F.col("_v")

    def typed(field: str, kind: str) -> Column:
        text = J.get(v, f"$.{field}", "string")
        # Whole numbers may be written with a fraction of zero.
        return (text if kind == "string" else text.try_cast("double" if kind == "double" else "decimal(38,6)").try_cast(kind)).alias(field)

    classified = classify_envelopes(records).withColumnRenamed("type", "_type")
    parsed = drop_copies(records).withColumn("_v", J.parse(F.col("value_json"))).join(drop_copies(classified), list(RECORD_ID))
    structs = {name: F.when(F.col("ok") & (F.col("_type") == name), F.struct(*(typed(*field) for field in fields.items()))).alias(name) for name, fields in VALUE_SCHEMAS.items()}
    decoded = materialize(parsed.select(*RECORD_ID, "key_json", "value_json", "broker_ts", "_type", "reason", *structs.values()), "typed-records")
    paths = {name: f"{folder}/{name}" for name in (*VALUE_SCHEMAS, "rejects")}
    for name in VALUE_SCHEMAS:
        fields = [F.col(f"`{name}`.{field}") for field in VALUE_SCHEMAS[name]]
        decoded.where(F.col(f"`{name}`").isNotNull()).select(*RECORD_ID, "key_json", "broker_ts", *fields).write.parquet(paths[name])
    decoded.where("reason is not null").select(*RECORD_ID, "key_json", "value_json", "broker_ts", F.col("_type").alias("type"), "reason").write.parquet(paths["rejects"])
    return paths


def decode_readings_with_reason(meter_log: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Decode meter topic records into typed readings, keeping a reject reason per record.

    Columns named in ``further`` are passed on.

    A record decodes when its key is a JSON object with a string ``id`` and its value is a
    ``bms.raw`` or ``bms.delta`` object whose ``value`` is a number (or a string holding a
    finite decimal) and whose ``timestamp`` (number or digit string) has 10, 13 or 16 digits.

    The work is split into projections (parse once, then read fields, then decide) so that
    each JSON text is parsed once per record; Catalyst keeps the stages apart because their
    outputs are referenced more than once.
    """
    parsed = meter_log.select(
        "topic",
        "kpartition",
        "koffset",
        "broker_ts",
        F.col("key_json").isNull().alias("_key_null"),
        F.col("value_json").isNull().alias("_value_null"),
        J.parse(F.col("key_json")).alias("_k"),
        J.parse(F.col("value_json")).alias("_v"),
        *further,
    )
    k, v = F.col("_k"), F.col("_v")
    fields = parsed.select(
        *further,
        "topic",
        "kpartition",
        "koffset",
        "broker_ts",
        "_key_null",
        "_value_null",
        (k.isNull() & ~F.col("_key_null")).alias("_key_bad_json"),
        J.kind(v).alias("_whole_kind"),
        J.kind(k, "$.id").alias("_id_kind"),
        J.get(k, "$", "struct<id string, itemType string>").alias("_key"),
        J.get(v, "$", "struct<_t string, id string, value string, timestamp string, status string>").alias("_val"),
        J.kind(v, "$.value").alias("_value_kind"),
        J.get(v, "$.value", "double").alias("_value_number"),
    )
    c = F.col
    value = F.when(J.is_number(c("_value_kind")), c("_value_number")).when(
        J.is_string(c("_value_kind")) & c("_val.value").rlike(J.DECIMAL_TEXT), c("_val.value").try_cast("double")
    )
    ts_digits = F.when(c("_val.timestamp").rlike(J.DIGITS_TEXT), c("_val.timestamp"))
    status = F.when(c("_val.status").rlike(J.INTEGER_TEXT), c("_val.status").try_cast("int"))
    typed = fields.select(
        "*",
        c("_key.id").alias("meter_id"),
        c("_key.itemType").alias("item_type"),
        c("_val.id").alias("point_id"),
        value.alias("value"),
        normalize_epoch_text(ts_digits).alias("ts_ms"),
        status.alias("status"),
        c("_val._t").alias("_type"),
    )
    reason = (
        F.when(c("_key_null"), F.lit("null_key"))
        .when(c("_key_bad_json") | ~J.is_string(c("_id_kind")), F.lit("bad_key"))
        .when(c("_value_null"), F.lit("null_value"))
        .when(~J.is_object(c("_whole_kind")), F.lit("bad_json"))
        .when(~F.coalesce(c("_type").isin(*READING_TYPES), F.lit(False)), F.lit("unknown_type"))
        .when(c("value").isNull() | ~J.finite_double(c("value")), F.lit("bad_value"))
        .when(c("ts_ms").isNull(), F.lit("bad_timestamp"))
    )
    return typed.select(
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "item_type",
        "point_id",
        "value",
        "ts_ms",
        "status",
        F.col("broker_ts").alias("record_ts"),
        reason.alias("reason"),
        *further,
    )


def decode_readings(meter_log: DataFrame, drop_landed_copies: bool = True) -> DataFrame:
    """Typed readings, one per decodable record (see ``decode_readings_with_reason``).

    With ``drop_landed_copies=False`` exact copies stay in; operators that partition by meter
    anyway remove them inside their own shuffle, which saves a pass over the data.
    """
    decoded = J.fence(decode_readings_with_reason(meter_log)).where(F.col("reason").isNull())
    out = decoded.select(
        "topic",
        "kpartition",
        "koffset",
        "meter_id",
        "item_type",
        "point_id",
        "value",
        "ts_ms",
        F.timestamp_millis("ts_ms").alias("ts"),
        "status",
        "record_ts",
    )
    return drop_copies(out) if drop_landed_copies else out


def rejected_readings(meter_log: DataFrame) -> DataFrame:
    """The quarantine: records that do not decode, with their reason and raw text, for repair.

    Copies stay in.  Works on tables and streams.
    """
    decoded = J.fence(decode_readings_with_reason(meter_log, ("key_json", "value_json")))
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_ID, "reason", "key_json", "value_json", "record_ts")


def decode_tag_records(tag_log: DataFrame) -> DataFrame:
    """Decode the tenant-tag changelog; one row per non-skipped record, copies once.

    ``is_delete`` marks a null value.  Records whose key lacks a string ``id``, or whose value
    is not a ``bms.tag.tenant`` object with a string ``tenantId``, are skipped.
    """
    parsed = tag_log.select(
        "topic",
        "kpartition",
        "koffset",
        "broker_ts",
        F.col("value_json").isNull().alias("is_delete"),
        J.parse(F.col("key_json")).alias("_k"),
        J.parse(F.col("value_json")).alias("_v"),
    )
    k, v = F.col("_k"), F.col("_v")
    fields = parsed.select(
        "topic",
        "kpartition",
        "koffset",
        "broker_ts",
        "is_delete",
        J.kind(k, "$.id").alias("_id_kind"),
        J.get(k, "$", "struct<id string, itemType string>").alias("_key"),
        J.kind(v, "$.tenantId").alias("_tenant_kind"),
        J.get(v, "$", "struct<_t string, bmsId string, tenantId string, projectId string, status string>").alias("_tag"),
    )
    c = F.col
    key_ok = J.is_string(c("_id_kind"))
    tag_ok = F.coalesce(c("_tag._t") == "bms.tag.tenant", F.lit(False)) & J.is_string(c("_tenant_kind"))
    decoded = fields.select(
        "topic",
        "kpartition",
        "koffset",
        c("_key.id").alias("meter_id"),
        c("_key.itemType").alias("item_type"),
        "is_delete",
        F.when(~c("is_delete"), c("_tag.bmsId")).alias("bms_id"),
        F.when(~c("is_delete"), c("_tag.tenantId")).alias("tenant_id"),
        F.when(~c("is_delete"), c("_tag.projectId")).alias("project_id"),
        F.when(~c("is_delete") & c("_tag.status").rlike(J.INTEGER_TEXT), c("_tag.status").try_cast("int")).alias("tag_status"),
        c("broker_ts").alias("tag_ts"),
        (key_ok & (c("is_delete") | tag_ok)).alias("_keep"),
    )
    out = J.fence(decoded).where("_keep").drop("_keep")
    return drop_copies(out)
