"""Runs in texts against a search that tries every period at every place."""

import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.periodic_runs import collapse_runs, run_report, z_function


def all_runs(words, min_words=24, repeats=3):
    """Every run as ``(start, period, length)``, from the shortest period to the longest."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i - start + q >= max(min_words, repeats * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, q, stop - start) for (start, stop), q in found.items())


def collapsed(words, runs):
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(4)
    word = lambda kinds: f"w{rng.randrange(kinds)}"
    yield from (None, "", " \n ", "one", "same " * 23, "same " * 24, "\x85same\xa0 " * 30, "a b " * 12 + "a", "same " * 30_000)
    for kinds in (1, 2, 3, 50, 10**6):
        for _ in range(12):
            parts = []
            for _ in range(rng.randrange(1, 5)):
                root = [word(kinds) for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 64, 100, 257)))]
                repeated = root * rng.randrange(1, 7)
                parts += repeated[: len(repeated) - rng.randrange(len(root))] + [word(kinds) for _ in range(rng.randrange(40))]
            yield " ".join(parts)
    long = [word(10**6) for _ in range(5000)]
    yield " ".join(long * 4 + long[:77])


def test_runs_equal_a_search_of_every_period(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([*rows, rows[20], (None, None)], "doc_id long, text string").selectExpr("*", "1 row", "'x' words", "array(1) runs")
    found = collapse_runs(docs.repartition(3)).collect()
    assert len(found) == len(rows) + 2
    given = dict(rows) | {None: None}
    for r in found:
        words = [word.decode() for word in (given[r.doc_id] or "").encode().split()]
        # A single word over and over has one run; trying all its periods would take long.
        runs = all_runs(words) if len(words) < 29_000 else [(0, 1, len(words))]
        assert [tuple(run) for run in r.runs] == runs, r.doc_id
        assert r.collapsed == (collapsed(words, runs) if runs else None)
        assert r.sha256 == sha256(collapsed(words, runs).encode()).hexdigest()


def test_report_names_the_run_that_repeats_most(spark):
    text = "a b c " * 10 + "x " + "d e " * 15 + "f g " * 15
    row = run_report(spark.createDataFrame([(7, text), (8, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (7, 3, 31, 30, 2, 15_000) and row[1][:6] == (8, 0, None, None, None, None)
    assert row[0].runs_sha256 == sha256(b"0,30,3\n31,30,2\n61,30,2\n").hexdigest()
    assert row[0].collapsed_sha256 == sha256(b"a b c x d e f g").hexdigest() and row[1].runs_sha256 == sha256(b"").hexdigest()
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_z_function(words):
    common = lambda i: next((k for k in range(len(words) - i) if words[k] != words[i + k]), len(words) - i)
    assert z_function(words)[1:] == [common(i) for i in range(1, len(words))]
