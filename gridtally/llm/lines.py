"""Removing runs of lines that earlier documents already hold.

Winnowing picks fingerprints among the hashes of neighbouring lines: the smallest of every
window, so that two texts which share a long enough run share a fingerprint.  A fingerprint that
stands in several places is looked up together with the lines around it, as every whole run that
holds it: the text where such a run first stands shares all of it.  There the match is extended
in both directions, and the run is deleted from the later text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.columns import bind
from gridtally.session import materialize
from gridtally.sources.landed import table_path


def _lines(text: Column) -> Column:
    """Lines with a word: their number in the text, hash and number of words."""
    hashed = lambda line, i: F.struct(i.alias("at"), F.xxhash64(F.trim(line)).alias("hash"), F.regexp_count(line, F.lit(r"\S++")).alias("words"))
    return F.filter(F.transform(F.split(text, "\n"), hashed), lambda line: line["words"] > 0)


def _fingerprints(lines: Column, run: int, long_run: int) -> Column:
    """Fingerprints, window minima over pairs of lines, long pairs and long lines, with the runs to look up for each."""
    window = run - 1
    itself = lambda hash, at: F.array(F.struct(hash.alias("hash"), at.alias("at")))

    def around(at: Column) -> Column:
        """The runs of ``run`` lines that hold the pair at ``at``."""
        starts = F.filter(F.sequence(at - (run - 2), at), lambda start: (start >= 0) & (start + run <= F.size(lines)))
        hashed = lambda start: F.xxhash64(*(F.get(lines, start + i)["hash"] for i in range(run)))
        return F.transform(starts, lambda start: F.struct(hashed(start).alias("hash"), start.alias("at")))

    def chosen(pairs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(pairs) - window + 1, F.lit(1)))
        minima = F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(pairs, i, F.lit(window)))))
        long_pairs = F.filter(pairs, lambda pair: pair["words"] >= long_run)
        return F.concat(
            F.transform(minima, lambda pair: F.struct(pair["hash"].alias("hash"), around(pair["at"]).alias("runs"))),
            F.transform(long_pairs, lambda pair: F.struct(pair["hash"].alias("hash"), itself(pair["hash"], pair["at"]).alias("runs"))),
        )

    def pair(line: Column, i: Column) -> Column:
        after = F.get(lines, i + 1)
        return F.struct(F.xxhash64(line["hash"], after["hash"]).alias("hash"), i.alias("at"), (line["words"] + after["words"]).alias("words"))

    pairs = F.transform(F.slice(lines, F.lit(1), F.greatest(F.size(lines) - 1, F.lit(0))), pair)
    numbered = F.transform(lines, lambda line, i: F.struct(line["hash"].alias("hash"), i.alias("at"), line["words"].alias("words")))
    long_lines = F.filter(numbered, lambda line: line["words"] >= long_run)
    alone = F.transform(long_lines, lambda line: F.struct(line["hash"].alias("hash"), itself(line["hash"], line["at"]).alias("runs")))
    return F.concat(F.when(F.size(lines) > 1, bind(pairs, chosen)).otherwise(F.array()), alone)


def repeated_lines(docs: DataFrame, id: str, text: str, run: int, long_run: int) -> DataFrame:
    """For each text with repeated runs, by ``key``: the numbers of the lines to delete."""
    keyed = docs.select(_key(id, text).alias("key"), _lines(F.col(text)).alias("lines")).where(F.size("lines") > 0)
    texts = materialize(keyed, "line-hashes").dropDuplicates(["key"])
    prints = texts.select("key", F.explode(_fingerprints(F.col("lines"), run, long_run)).alias("print")).select("key", "print.hash", "print.runs")
    shared = prints.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("hash")
    runs = prints.join(shared, "hash").select("key", F.explode("runs").alias("run")).select("key", "run.hash", "run.at")
    runs = materialize(runs, "shared-runs")
    first = runs.groupBy("hash").agg(F.min(F.struct("key", "at")).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    matches = (
        runs.join(first.drop("n"), "hash").where(F.struct("key", "at") != F.col("first"))
        .select("key", F.col("first.key").alias("earlier"), (F.col("at") - F.col("first.at")).alias("shift")).distinct()
    )
    both = matches.join(texts, "key").join(texts.select(F.col("key").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")

    def same(i: Column) -> Column:
        return F.coalesce(F.get("lines", i)["hash"] == F.get("earlier_lines", i - F.col("shift"))["hash"], F.lit(False))

    def in_run(i: Column) -> Column:
        return F.exists(F.sequence(F.lit(1 - run), F.lit(0)), lambda back: F.forall(F.sequence(F.lit(0), F.lit(run - 1)), lambda step: same(i + back + step)))

    def in_long_run(line: Column, i: Column) -> Column:
        beside = lambda at: F.when(same(at), line["words"] + F.get("lines", at)["words"] >= long_run).otherwise(F.lit(False))
        return (line["words"] >= long_run) | beside(i - 1) | beside(i + 1)

    chosen = F.filter(F.transform("lines", lambda line, i: F.when(same(i) & (in_long_run(line, i) | in_run(i)), line["at"])), lambda at: at.isNotNull())
    return both.select("key", F.explode(chosen).alias("at")).groupBy("key").agg(F.collect_set("at").alias("repeated"))


def _key(id: str, text: str) -> Column:
    return F.struct(F.col(id).alias("id"), F.xxhash64(F.col(id), F.col(text)).alias("hash"))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", run: int = 3, long_run: int = 50) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, and with ``n_repeated_lines``.

    Deleted are runs of ``run`` lines or more, and shorter runs of ``long_run`` words or more,
    that stand earlier: in a document whose id sorts before, or further up in the same text.
    The first copy always stays.  Lines are compared without the space around them; lines
    without a word neither match nor break a run.

    A null text stays null.  A text may end up empty.  Rows with the same id and text count as
    one document and are treated alike.  A column named ``n_repeated_lines`` is replaced.
    """
    repeated = repeated_lines(docs, id, text, run, long_run)
    kept = lambda: F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line, i: ~F.array_contains("_repeated", i)), "\n")
    joined = docs.withColumn("_key", _key(id, text)).join(repeated.toDF("_key", "_repeated"), "_key", "left")
    return joined.withColumns({
        text: F.when(F.col("_repeated").isNull(), F.col(text)).otherwise(kept()),
        "n_repeated_lines": F.coalesce(F.size("_repeated"), F.lit(0)),
    }).select(*docs.drop("n_repeated_lines").columns, "n_repeated_lines")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that earlier documents hold."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs)
