"""Vector codes against the same rules in plain Python, one vector after another."""

import random
from hashlib import sha256
from math import floor, isfinite

import pytest

from gridtally.llm.vector_codes import compress_vectors, embedding_codes


def coded_one_by_one(rows, parts=16, entries=64, rounds=2):
    """Codes and errors by id, and the codebooks by part, from ``(id, vector, label)``."""
    kept = sorted((i, [floor(256 * x) for x in v]) for i, v, _ in rows if v and all(x is not None and isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for own in cut.values():
                members.setdefault(nearest(own[p], books[p])[1], []).append(own[p])
            for at, those in members.items():
                books[p][at] = tuple(sum(column) // len(those) for column in zip(*those))
    found = {i: [nearest(part, book) for part, book in zip(own, books)] for i, own in cut.items()}
    return {i: ("".join(f"{at:02x}" for _, at in own), sum(d for d, _ in own)) for i, own in found.items()}, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    some = [[rng.choice((-0.3, -0.01, 0.0, 0.02, 0.4)) + rng.choice((0, 0, 0.1)) for _ in range(64)] for _ in range(150)]
    vectors = [(i, v, i % 4 or None) for i, v in enumerate(some + some[:20], start=7)]
    odd = [(1, None, 1), (2, [], 1), (3, [None] * 64, 2), (4, [float("nan")] * 64, 2), (5, [0.1] * 63 + [float("inf")], 1)]
    return odd + vectors


def test_codes_equal_a_plain_computation(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'mine' code", "1 values")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    wanted, books = coded_one_by_one(rows)
    label = {i: own for i, _, own in rows}
    found = embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == wanted and len(found) == len(wanted)
    for r in found:
        assert r.label_error == sum(error for i, (_, error) in wanted.items() if label[i] == label[r.vec_id])
    everything = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found} == {sha256(everything.encode()).hexdigest()}


def test_few_vectors_repeated_rows_and_none(spark):
    table = spark.createDataFrame([(1, [0.5, -0.5], None), (1, [0.5, -0.5], None), (None, [1e300, 0.0], 3)], "vec_id long, embedding array<double>, label int")
    codes, codebooks = compress_vectors(table, parts=2, entries=2)
    # Both entries start equal, the first moves towards the far vector, and the others stay with the second.
    assert sorted((r.id or 0, r.code, r.error) for r in codes.collect()) == [(0, "0000", 0), (1, "0101", 0), (1, "0101", 0)]
    codes, codebooks = compress_vectors(table.where("false"))
    assert codes.count() == 0 and codebooks.size == 0
    with pytest.raises(ValueError):
        compress_vectors(table, parts=3)
