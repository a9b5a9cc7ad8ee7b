"""Load curves: how much each meter used in each hour, and what follows from it.

The delta jobs book all consumption since the last reading at the time of the next one.  Here it is
spread evenly over the time between the two, so hours compare with each other whatever the reporting
rhythm.  A meter is one register however its item type is spelt, and readings count by the time at which
they were taken, so late and repeated deliveries change nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.functions.epochs import MS_PER_DAY, MS_PER_HOUR, hour_bucket, local_date
from gridtally.operators.deltas import accepted, with_anchor_by
from gridtally.operators.scan import pack_key
from gridtally.operators.tenants import join_tags_as_of
from gridtally.session import materialize

GROUP = ("tenant_id", "project_id", "item_type")
# Loads that differ by less than this share of the peak are equally high.
SAME_LOAD = 1e-9
SHARES = tuple(f"share_{hour}" for hour in range(24))


def usual_item_types(readings: DataFrame) -> DataFrame:
    """Each meter's most frequent item type, in lower case and without spaces around it; ties go to the smallest text."""
    spelt = F.lower(F.trim("item_type"))
    counts = readings.select("meter_id", F.when(spelt != "", spelt).alias("item_type")).groupBy("meter_id", "item_type").agg((-F.count("*")).alias("rarity"))
    best = F.min(F.when(F.col("item_type").isNotNull(), F.struct("rarity", "item_type")))
    return counts.groupBy("meter_id").agg(best.alias("best")).select("meter_id", "best.item_type")


def load_curve(readings: DataFrame) -> DataFrame:
    """One row per meter and UTC hour: the consumption that falls in it, and the time between readings that it holds.

    Register values in order of their time form the curve; a value below the highest so far is ignored.
    Two values at one time rise at that instant.
    """
    values = readings.select("meter_id", "ts_ms", F.col("value").alias("level")).distinct().withColumn("value", F.col("level"))
    rises = accepted(with_anchor_by(values, ("meter_id",), ("ts_ms", "level"), shift=28)).select(
        "meter_id", F.col("anchor.ts_ms").alias("since"), "ts_ms", (F.col("value") - F.col("anchor.value")).alias("rise")
    )
    # The last moment that counts is the one before the reading, unless no time has passed.
    last_hour = hour_bucket(F.greatest(F.col("ts_ms") - 1, F.col("since")))
    hours = rises.withColumn("hour", F.explode(F.sequence(hour_bucket(F.col("since")), last_hour)))
    start = F.col("hour") * MS_PER_HOUR
    within = F.least("ts_ms", start + MS_PER_HOUR) - F.greatest("since", start)
    parts = hours.select(
        "meter_id", "hour", within.alias("within"),
        F.when(F.col("ts_ms") == F.col("since"), F.col("rise")).otherwise(F.col("rise") * within / F.nullif(F.col("ts_ms") - F.col("since"), F.lit(0))).alias("part"),
    )
    curve = parts.groupBy("meter_id", "hour").agg(F.sum("part").alias("consumption"), F.sum("within").alias("covered_ms"))
    return curve.join(usual_item_types(readings), "meter_id", "left").select(
        "meter_id", "item_type", F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("hour_start"), "consumption", "covered_ms"
    )


def peak_demand(curve: DataFrame, tag_records: DataFrame) -> DataFrame:
    """The highest hourly load of each tenant, project and item type, and how far its meters peak together.

    ``coincidence`` is the group's peak divided by the sum of its meters' own peaks: 1 when all peak in
    one hour, null when nothing was used.  Hours without a tag in force count for a null tenant.
    """
    loads = join_tags_as_of(curve, tag_records, "hour_start").withColumn("group", pack_key(GROUP))
    hourly = loads.groupBy("group", "hour_start").agg(F.sum("consumption").alias("load"))
    peaks = hourly.groupBy("group").agg(F.max("load").alias("peak"))
    first = hourly.join(peaks, "group").where(F.col("load") >= F.col("peak") * (1 - SAME_LOAD)).groupBy("group", "peak").agg(F.min("hour_start").alias("peak_hour"))
    own = loads.groupBy("group", "meter_id").agg(F.max("consumption").alias("own")).groupBy("group").agg(F.count("*").alias("n_meters"), F.sum("own").alias("own_peaks"))
    together = F.least(F.col("peak") / F.nullif(F.col("own_peaks"), F.lit(0.0)), F.when(F.col("own_peaks") != 0, 1.0))
    return first.join(own, "group").select("group.*", "peak_hour", "peak", "n_meters", "own_peaks", together.alias("coincidence"))


def unusual_days(curve: DataFrame, zone: str = "+08:00", factor: float = 5.0, least: float = 0.01, min_days: int = 7) -> DataFrame:
    """Days on which a meter used far more or less than it usually does.

    Usual is the median of the days that readings cover completely; a day is unusual when it differs by more
    than ``factor`` times the median difference, and by more than ``least``.
    """
    day: Column = local_date(F.unix_millis("hour_start"), zone)
    days = curve.groupBy("meter_id", "item_type", day.alias("day")).agg(F.sum("consumption").alias("consumption"), F.sum("covered_ms").alias("covered"))
    # Both medians read the days; without a table each of them would compute the whole curve again within one task.
    days = materialize(days.where(F.col("covered") == MS_PER_DAY).drop("covered"), "complete-days")
    usual = days.groupBy("meter_id").agg(F.median("consumption").alias("usual"), F.count("*").alias("n_days")).where(F.col("n_days") >= min_days)
    compared = days.join(usual.drop("n_days"), "meter_id").withColumn("off", F.abs(F.col("consumption") - F.col("usual")))
    spread = compared.groupBy("meter_id").agg(F.median("off").alias("spread"))
    return compared.join(spread, "meter_id").where((F.col("off") > factor * F.col("spread")) & (F.col("off") > least)).select(
        "meter_id", "item_type", "day", "consumption", "usual", F.when(F.col("consumption") > F.col("usual"), "high").otherwise("low").alias("kind")
    )


def day_ahead(history: DataFrame, cut: dt.datetime, recent_days: int = 10, prior_hours: float = 2.0) -> DataFrame:
    """Expected consumption of every meter in each of the 24 hours from ``cut`` (UTC) on.

    An hour is expected to be like the same hour of the last ``recent_days`` days.  The meter's mean load
    counts as ``prior_hours`` further hours, which steadies meters with few readings.  A meter that
    sent nothing lately is expected to go on at the mean load of its whole history.
    """
    start = int(cut.replace(tzinfo=dt.timezone.utc).timestamp())
    at = F.unix_seconds("hour_start")
    recent = at >= start - recent_days * 86_400
    hour = F.pmod(F.floor((at - start) / 3600), F.lit(24)).cast("int")
    sums = history.groupBy("meter_id", hour.alias("hour")).agg(
        F.sum("consumption").alias("used"), F.sum("covered_ms").alias("ms"),
        F.coalesce(F.sum(F.when(recent, F.col("consumption"))), F.lit(0.0)).alias("used_lately"), F.coalesce(F.sum(F.when(recent, F.col("covered_ms"))), F.lit(0)).alias("ms_lately"),
    )
    load = lambda used, ms: F.sum(used) * MS_PER_HOUR / F.nullif(F.sum(ms), F.lit(0))
    meters = sums.groupBy("meter_id").agg(
        F.coalesce(load("used_lately", "ms_lately"), load("used", "ms"), F.lit(0.0)).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("used_lately", "ms_lately")))).alias("hours"),
    )
    each = meters.select("meter_id", "mean", "hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn("same", F.try_element_at("hours", F.col("hour")))
    seen = F.coalesce(F.col("same.ms_lately") / MS_PER_HOUR, F.lit(0.0))
    expected = (F.coalesce("same.used_lately", F.lit(0.0)) + prior_hours * F.col("mean")) / (seen + prior_hours)
    return each.select("meter_id", F.timestamp_seconds(start + F.col("hour") * 3600).alias("hour_start"), expected.alias("forecast"))


def forecast_error(forecast: DataFrame, history: DataFrame, curve: DataFrame) -> DataFrame:
    """One row: the sum of absolute errors against ``curve``, and that of repeating the day before."""
    before = history.select("meter_id", (F.col("hour_start") + F.expr("interval 24 hours")).alias("hour_start"), F.col("consumption").alias("repeated"))
    both = forecast.join(curve.select("meter_id", "hour_start", "consumption"), ["meter_id", "hour_start"]).join(before, ["meter_id", "hour_start"], "left")
    off = lambda guess: F.sum(F.abs(F.col("consumption") - guess))
    return both.agg(F.count("*").alias("n_hours"), off(F.col("forecast")).alias("error"), off(F.coalesce("repeated", F.lit(0.0))).alias("error_of_repeating"))


def load_shapes(curve: DataFrame) -> DataFrame:
    """The share of each meter's consumption that falls in each hour of day, as ``share_0`` to ``share_23``."""
    hour = F.pmod(F.floor(F.unix_seconds("hour_start") / 3600), F.lit(24))
    used = curve.groupBy("meter_id").agg(F.sum("consumption").alias("total"), *(F.coalesce(F.sum(F.when(hour == h, F.col("consumption"))), F.lit(0.0)).alias(f"used_{h}") for h in range(24)))
    return used.where("total > 0").select("meter_id", *((F.col(f"used_{h}") / F.col("total")).alias(SHARES[h]) for h in range(24)))


def cluster_shapes(shapes: DataFrame, k: int = 8, starts: int = 3) -> tuple[DataFrame, DataFrame]:
    """Meters grouped by shape with k-means, and the mean shape of each group.

    Of several ``starts``, the one counts that fills most groups and then has the least sum of squared distances.
    """
    points = materialize(VectorAssembler(inputCols=list(SHARES), outputCol="shape").transform(shapes), "load-shapes")
    if points.isEmpty():
        empty = shapes.select("meter_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
        return empty, shapes.select(F.lit(0).alias("cluster"), *SHARES)
    models = [KMeans(k=k, seed=seed, initSteps=6, maxIter=100, tol=1e-7, featuresCol="shape", predictionCol="cluster").fit(points) for seed in range(starts)]
    filled = lambda model: sum(size > 0 for size in model.summary.clusterSizes)
    best = max(models, key=lambda model: (filled(model), -model.summary.trainingCost))
    grouped = materialize(best.transform(points).drop("shape"), "shape-groups")
    means = grouped.groupBy("cluster").agg(*(F.avg(share).alias(share) for share in SHARES))
    # The means are at most k rows.
    near = grouped.join(F.broadcast(means.select("cluster", *(F.col(share).alias(f"mean_{share}") for share in SHARES))), "cluster")
    squares = reduce(add, (F.pow(F.col(share) - F.col(f"mean_{share}"), 2) for share in SHARES))
    return near.select("meter_id", "cluster", F.sqrt(squares).alias("distance")), means
