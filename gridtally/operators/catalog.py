"""The routing catalog: a configuration table read, filtered, joined, paged, grouped and
synchronised with change sets, as relational Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.scan import pack_key, running_max

CATALOG_COLUMNS = (
    "route_id",
    "name",
    "route_type",
    "project_id",
    "status",
    "stream_id",
    "routing_key",
    "args",
    "created_at",
    "updated_at",
)
#: Ops that decide whether a route is there; ``update`` leaves that as it is.
PRESENCE_OPS = ("create", "save", "delete", "first_or_create")
CHANGE_FIELDS = ("name", "route_type", "project_id", "status", "stream_id", "routing_key", "args")


def filter_project(routes: DataFrame, status: int = 1, columns=("route_id", "name", "route_type", "project_id", "status", "stream_id")) -> DataFrame:
    """Routes with the given status, keeping only the selected columns."""
    return routes.where(F.col("status") == F.lit(status)).select(*columns)


def group_having(routes: DataFrame, min_routes: int = 2) -> DataFrame:
    """Routes per (project, route type), keeping groups with at least ``min_routes``."""
    return (
        routes.groupBy("project_id", "route_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_routes"))
        .where(F.col("n_routes") >= F.lit(min_routes))
    )


def order_page(routes: DataFrame, offset: int = 0, limit: int = 50) -> DataFrame:
    """Positions ``offset+1 .. offset+limit`` of the catalog ordered by ``updated_at``
    descending, then ``route_id``, with the total row count.

    The page is a distributed top-(offset+limit); only those rows are numbered.
    """
    order = [F.col("updated_at").desc(), F.col("route_id").asc()]
    total = routes.select(F.count(F.lit(1))).scalar()
    page = routes.select("route_id", "name", "updated_at").orderBy(*order).limit(offset + limit)
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("position") > F.lit(offset)).select(
        "position", "route_id", "name", "updated_at", total.cast("bigint").alias("total")
    )


def join_subscriptions(routes: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Left join of routes to every subscription with the same stream id."""
    subs = subscriptions.select("stream_id", "sub_id", "channel_id", "topic_filter")
    return routes.select("route_id", "name", "stream_id").join(subs, "stream_id", "left").select(
        "route_id", "name", "stream_id", "sub_id", "channel_id", "topic_filter"
    )


def apply_changes(routes: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a change set in (changed_at, change_id) order; returns (catalog, refused changes).

    Ops: ``create`` inserts when absent, else is refused (``exists``); ``save`` inserts or replaces the
    whole row; ``update`` sets the non-null columns of an existing route; ``delete`` removes;
    ``first_or_create`` inserts when absent.  Inserts set ``created_at``; applied creates, saves
    and updates set ``updated_at``.  Updates and deletes of absent routes are refused (``absent``),
    and so is any other op (``unknown_op``).  A refused change alters nothing.

    The fold is restated relationally.  Only the ops other than ``update`` change presence, so
    presence before each of them comes from a running maximum over them (the blocked scan, so a
    route with many changes stays parallel).  The final row is then the last *defining* event
    (an insert, a save, or the original row) with the non-null columns of later updates, and
    each of those is a ``groupBy`` aggregate per route.
    """
    ev = changes.select(
        "route_id",
        "op",
        "change_id",
        "changed_at",
        F.unix_micros("changed_at").alias("_t"),
        *CHANGE_FIELDS,
    )
    existing = routes.select("route_id", F.lit(True).alias("_initial"))
    marked = ev.withColumn("_rk", pack_key(("route_id",))).withColumn(
        "_mark", F.when(F.col("op").isin(*PRESENCE_OPS), F.struct("_t", "change_id", (F.col("op") != "delete").alias("present")))
    )
    # Positions are microseconds, so a block of 2**40 spans about 13 days.
    scanned = running_max(marked, "_rk", "_t", ("_t", "change_id"), "_mark", "_prev", shift=40).drop("_rk")
    scanned = scanned.join(existing, "route_id", "left").withColumn(
        "_present_before", F.coalesce(F.col("_prev.present"), F.col("_initial"), F.lit(False))
    )
    scanned = scanned.withColumn(
        "_inserts", F.col("op").isin("create", "first_or_create", "save") & ~F.col("_present_before")
    ).withColumn("_defines", F.col("_inserts") | (F.col("op") == "save"))

    reason = (
        F.when((F.col("op") == "create") & F.col("_present_before"), "exists")
        .when(F.col("op").isin("update", "delete") & ~F.col("_present_before"), "absent")
        .when(~F.col("op").isin("update", *PRESENCE_OPS), "unknown_op")
    )
    refused = scanned.select("change_id", "route_id", "op", "changed_at", reason.alias("reason")).where("reason is not null")
    scanned = scanned.where(F.col("op").isin(*PRESENCE_OPS))

    order = F.struct("_t", "change_id")
    per_route = scanned.groupBy("route_id").agg(
        F.max(F.struct(order.alias("o"), (F.col("op") != "delete").alias("present"))).alias("_last"),
        F.max(F.when(F.col("_defines"), F.struct(order.alias("o"), "changed_at", *CHANGE_FIELDS))).alias("_base"),
        F.max(F.when(F.col("_inserts"), F.struct(order.alias("o"), "changed_at"))).alias("_insert"),
    )
    state = routes.select("route_id", F.struct(*[F.col(c) for c in CATALOG_COLUMNS if c != "route_id"]).alias("_orig")).join(
        per_route, "route_id", "full"
    )
    present = F.coalesce(F.col("_last.present"), F.col("_orig").isNotNull())
    state = state.where(present)

    updates = ev.where(F.col("op") == "update").join(state.select("route_id", F.col("_base.o").alias("_base_o")), "route_id")
    applied = updates.where(F.col("_base_o").isNull() | (F.struct("_t", "change_id") > F.col("_base_o")))
    upd = applied.groupBy("route_id").agg(
        F.max(F.struct("_t", "change_id", "changed_at")).alias("_last_update"),
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.struct("_t", "change_id").alias("o"), F.col(c).alias("v")))).alias(f"_u_{c}")
            for c in CHANGE_FIELDS
        ],
    )
    merged = state.join(upd, "route_id", "left")
    base_field = lambda c: F.when(F.col("_base").isNotNull(), F.col(f"_base.{c}")).otherwise(F.col(f"_orig.{c}"))
    cols = [F.coalesce(F.col(f"_u_{c}.v"), base_field(c)).alias(c) for c in CHANGE_FIELDS]
    created = F.coalesce(F.col("_insert.changed_at"), F.col("_orig.created_at"))
    base_time = F.when(F.col("_base").isNotNull(), F.col("_base.changed_at")).otherwise(F.col("_orig.updated_at"))
    updated = F.coalesce(F.col("_last_update.changed_at"), base_time)
    catalog = merged.select(
        "route_id", *cols, created.alias("created_at"), updated.alias("updated_at")
    ).select(*CATALOG_COLUMNS)
    return catalog, refused
