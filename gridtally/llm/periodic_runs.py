"""Finding stretches of text that repeat themselves, such as a sentence pasted a hundred times.

A run is a stretch of words in which every word equals the one a period before it.  Periods are
sought by octave, and each octave cuts a document into tiles as long as its shortest period.  A run
of three periods covers at least one tile whole, so only tiles whose words stand again within the
octave's reach are looked at; window hashes tell which.

Those tiles are rows of their own, with the words around them, so one very long document is spread
over many tasks.  At the start of a tile, Z-functions give for all periods at once how far the
words on both sides agree with those a period on.  Tiles only see their surroundings: what they
find are fragments, which are brought together by document and period and joined where they touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.hashing import MULTIPLIER, SHIFT, sequence_hashes, word_hashes
from gridtally.session import materialize

#: A tile row covers at least this many words, or this many tiles.
ROW_WORDS, ROW_TILES = 4096, 16
TASK_TILES = 4096
TILES = "array<struct<shortest int, size int, first int, starts array<int>, words binary>>"


def z_function(words: list) -> list[int]:
    """For each place how many words from there on equal those at the beginning."""
    n = len(words)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def tiles_of(words: list[bytes], min_words: int) -> Iterator[tuple[int, int, int, list[int], bytes]]:
    """Tiles that stand again within reach, several to a row: the octave's shortest period, the
    size of a tile, the number of the first word given, where the tiles start among those given,
    and the words as 32-bit numbers."""
    size = 1 << ((min_words + 2) // 3).bit_length() - 1
    shortest, longest = 1, size
    windows = sequence_hashes(word_hashes(words), size)
    numbers = None
    while len(windows) > shortest and len(np.unique(windows)) < len(windows):
        reach = np.lib.stride_tricks.sliding_window_view(np.append(windows, np.zeros(longest, np.uint64)), longest)[: len(windows) : size, shortest:]
        starts = np.flatnonzero((reach == windows[::size, None]).any(1)) * size
        if len(starts) and numbers is None:
            known: dict[bytes, int] = {}
            numbers = np.array([known.setdefault(word, len(known)) for word in words], "<i4")
        rows = starts // max(ROW_WORDS, ROW_TILES * size)
        for own in np.split(starts, np.flatnonzero(np.diff(rows)) + 1) if len(starts) else []:
            first = max(0, int(own[0]) - size)
            yield shortest, size, first, (own - first).tolist(), numbers[first : own[-1] + 2 * (size + longest)].tobytes()
        if shortest > 1:
            windows = ((windows[:-size] ^ (windows[:-size] >> SHIFT)) * MULTIPLIER) ^ windows[size:]
            size *= 2
        shortest, longest = size, 2 * size


def fragments_of(shortest: int, size: int, words: list[int], starts: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stretches ``(period, start, stop)`` of words that equal those a period on, around the tiles
    at ``starts``.  Periods that only repeat a shorter one are left out."""
    longest = 2 * size if shortest > 1 else size
    found: dict[int, list[int]] = {}
    for start in starts:
        after = z_function(words[start : start + 2 * size + longest])
        periods = [q for q in range(shortest, min(longest, len(after))) if after[q] >= size]
        if not periods:
            continue
        repeats_until = np.maximum.accumulate(np.arange(1, len(after)) + np.array(after[1:]))
        roots = np.searchsorted(repeats_until, periods) + 1
        periods = [q for q, root in zip(periods, roots.tolist(), strict=True) if root >= q or q % root]
        if not periods:
            continue
        before = words[max(0, start - size) : start][::-1]
        stop = min(start + longest, len(words))
        back = z_function([*before, -1, *words[max(0, start - size) : stop][::-1]])
        for q in periods:
            begin, end = start - back[len(before) + 1 + stop - start - q], start + min(after[q], 2 * size)
            held = found.setdefault(q, [begin, end])
            if begin > held[1]:
                yield q, *held
                found[q] = [begin, end]
            held[1] = max(held[1], end)
    for q, held in found.items():
        yield q, *held


def without_repeats(words: list[bytes], runs: list) -> bytes:
    """The words joined by spaces, without what follows the first period of any run."""
    steps = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        steps[run["start"] + run["period"]] += 1
        steps[run["start"] + run["length"]] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(steps.cumsum()[:-1] == 0))


def _tiled(docs: DataFrame, min_words: int) -> DataFrame:
    """Each document with its tiles; its words only where it has any, else their hash."""
    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = (text or "").encode().split()
                tiles = list(tiles_of(words, min_words)) if len(words) >= min_words else []
                joined = b" ".join(words)
                rows.append((row, joined.decode() if tiles else None, None if tiles else sha256(joined).hexdigest(), tiles))
                row += 1
            yield pd.concat([batch, pd.DataFrame(rows, columns=["row", "words", "sha256", "tiles"], index=batch.index)], axis=1)

    return docs.mapInPandas(tile, f"id {dict(docs.dtypes)['id']}, row long, words string, sha256 string, tiles {TILES}")


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row, shortest, size, first, starts, words in batch.itertuples(index=False):
            found = fragments_of(shortest, size, np.frombuffer(words, "<i4").tolist(), list(starts))
            rows += [(row, q, first + start, first + stop) for q, start, stop in found]
        yield pd.DataFrame(rows, columns=["row", "period", "start", "stop"])


def _stitched(fragments: DataFrame) -> DataFrame:
    """Fragments of one document and period joined where they overlap or touch."""
    earlier = Window.partitionBy("row", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row", "period").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = fragments.withColumn("apart", F.coalesce(F.col("start") > F.max("stop").over(earlier), F.lit(True)).cast("int"))
    return apart.withColumn("piece", F.sum("apart").over(so_far)).groupBy("row", "period", "piece").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = 24, repeats: int = 3) -> DataFrame:
    """For each row of ``docs`` its id, ``runs``, ``collapsed`` and ``sha256``.

    ``runs`` are the stretches of at least ``min_words`` words and ``repeats`` (three or more)
    times their smallest period that cannot be extended, by ``start``, ``period`` and ``length``
    in words.  Words are what stands between ASCII white space.  ``collapsed`` is the text with
    only the first period of each run, its words joined by one space; it is null where there is no
    run.  ``sha256`` is the hash of those words, with or without runs.

    A null text has no words, like an empty one.  Repeated rows come back each, and null ids stay
    null.  Other columns of ``docs`` are not looked at.
    """
    if repeats < 3 or min_words < 4:
        raise ValueError("runs need at least three repeats and four words")
    tiled = materialize(_tiled(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), min_words), "run-tiles")
    tiles = tiled.where("words is not null").select("row", F.inline("tiles"))
    # Tiles are small but take long, so their number decides how many tasks share them.
    tasks = tiles.count() // TASK_TILES + 1
    fragments = tiles.repartition(tasks, "row", "size", "first").mapInPandas(_solve, "row long, period int, start int, stop int")
    run = F.struct("start", "period", (F.col("stop") - F.col("start") + F.col("period")).alias("length"))
    runs = _stitched(fragments).select("row", run.alias("run")).where((F.col("run.length") >= min_words) & (F.col("run.length") >= repeats * F.col("run.period")))
    by_document = runs.groupBy("row").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    kind = by_document.schema["runs"].dataType.simpleString()

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for words, runs in zip(batch["words"], batch["runs"], strict=True):
                left = words.encode() if runs is None else without_repeats(words.encode().split(), runs)
                rows.append(([] if runs is None else runs, None if runs is None else left.decode(), sha256(left).hexdigest()))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["runs", "collapsed", "sha256"], index=batch.index)], axis=1)

    looked_at = tiled.where("words is not null").select("row", "id", "words").join(by_document, "row", "left").select("id", "words", "runs")
    collapsed = looked_at.mapInPandas(collapse, f"id {dict(tiled.dtypes)['id']}, runs {kind}, collapsed string, sha256 string")
    plain = tiled.where("words is null").select("id", F.array().cast(kind).alias("runs"), F.lit(None).cast("string").alias("collapsed"), "sha256")
    return plain.unionByName(collapsed).withColumnRenamed("id", id)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document how many runs it has, the one that repeats most often, and hashes of all
    runs and of the collapsed text."""
    found = collapse_runs(docs)
    # The most repeats first, then the earliest start, then the shortest period.
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), "")
    top = found.withColumn("top", F.array_min(order))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{name}").cast("long").alias(name) for name in ("start", "length", "period")),
        F.expr("(1000L * top.length) div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.col("sha256").alias("collapsed_sha256"),
    )
