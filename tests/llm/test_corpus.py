"""Operators that relate documents or vectors to each other, against brute force on small rows."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.llm.embeddings import link_embeddings
from gridtally.llm.lines import remove_repeated_lines
from gridtally.llm.mixing import fair_period, fair_slots, mix_sources, weight_parts
from gridtally.llm.near_duplicates import group_near_duplicates


def groups(nodes, links):
    label = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 200), (300, 301), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = groups({n for link in links for n in link} - {200}, [link for link in links if link[0] != link[1]])
    assert found == wanted
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [f"w{n}" for n in rng.integers(0, 5000, 150)]
    texts = [None, "", "one", "ONE", "one two"]
    for edits in [0, 0, 1, 1, 1, 2, 2, 3, 4, 6, 9] * 3:
        words = list(base)
        for place in rng.integers(0, len(words), edits):
            words[place] = f"new{rng.integers(0, 10**9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"key": F.lit(1), "n": F.lit("x")})
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, words=3, percent=90).collect()}
    wanted = groups(range(len(texts)), links)
    assert found == {i: (len(sets[i]), wanted[i]) for i in range(len(texts))}


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 32))
    vectors = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=32) * 0.1], i % 2) for i in range(90)]
    vectors += [(90, vectors[0][1], 0), (91, None, 0), (92, [0.0] * 32, 0), (93, [float("nan")] * 32, 0), (94, vectors[0][1], None), (95, [None] * 32, 0)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table, tile_rows=7).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors[:91]}
    links = [(a, b) for a, b in combinations(unit, 2) if vectors[a][2] == vectors[b][2] and unit[a] @ unit[b] >= 0.93]
    wanted = groups(range(96), links)
    assert found == {i: (sum(i in link for link in links), wanted[i]) for i in range(96)}


def test_repeated_runs_go_and_first_copies_stay(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    texts = {9: "a\nb\nc\nd", 10: "x\na\n \nb\nc\ny", 11: "a\nb\nz", 12: long_line, 13: f"q\n{long_line}\nr", 14: None, 15: "", 16: "u\nv\nw\nu\nv\nw"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("key", F.lit("mine"))
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert {i: r.text for i, r in found.items()} == {**texts, 10: "x\n \ny", 13: "q\nr", 16: "u\nv\nw"}
    assert all(r.key == "mine" for r in found.values()) and found[10].n_repeated_lines == 3
    half = [" ".join(f"{side}{i}" for i in range(30)) for side in "pq"]
    pairs = [(1, "\n".join(half)), (2, "\n".join(["r", *half, "s"])), (3, f"t\n{half[1]}\nu"), (4, "\n".join(["v", *half])), (5, "a\nb"), (6, "a\nb\nc")]
    left = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(pairs, "doc_id long, text string")).collect()}
    assert left == {**dict(pairs), 2: "r\ns", 4: "v"}
    twice = remove_repeated_lines(spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc")], "doc_id long, text string"))
    assert sorted(r.text for r in twice.collect()) == ["", "", "a\nb\nc"]


def test_runs_go_though_a_part_of_them_stands_earlier_elsewhere(spark):
    texts = []
    for i in range(20):
        a, b, c = (f"{name}{i}" for name in "abc")
        texts += [f"{a}\n{b}\nq{i}", f"r{i}\n{b}\n{c}", f"{a}\n{b}\n{c}", f"{a}\n{b}\n{c}\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left == {i: "end" if i % 4 == 3 else text for i, text in enumerate(texts)}


def test_sources_stay_within_a_block_of_their_share(spark):
    parts = {"a": 5, "b": 3, "c": 1, "d": 1}
    order = sorted((slot, source) for source, slots in fair_period(parts).items() for slot in slots)
    for i in range(1, len(order) + 1):
        for source, part in parts.items():
            assert abs(sum(s == source for _, s in order[:i]) - i * part / 10) < 1
    rows = [(i, "big" if i % 3 else f"s{i % 9}") for i in range(900)] + [(None, None), (5, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("old"))
    mixed = mix_sources(docs, {"big": 0.5}, block_rows=4, slice_rows=50).toPandas()
    assert len(mixed) == len(rows) and mixed["position"].is_unique
    assert (mixed.groupby("slot")["source"].nunique(dropna=False) == 1).all()
    assert mix_sources(docs.where("false")).count() == 0


def test_shares_hold_over_long_runs_and_beside_many_small_sources():
    many = {"hot": 0.046, **{f"s{i}": 0.954 / 3000 for i in range(3000)}}
    few = {"hot": 1 / 3, **{f"s{i}": 2 / 57 for i in range(19)}}
    for weights, slots in ((few, 60_000), (many, 20_000)):
        blocks = {source: int(slots * weight) + 2 for source, weight in weights.items()}
        placed = fair_period(weight_parts(weights), blocks)
        length = sum(map(len, placed.values()))
        assert length > slots / 2
        for source in ("hot", "s0", "s7"):
            assert all(abs(i - slot * weights[source]) < 1 + weights[source] for i, slot in enumerate(placed[source]))
    everything = fair_slots({"a": 5, "b": 70, "c": 0}, weight_parts({"a": 0.5, "b": 0.2, "c": 0.3}))
    assert sorted(slot for own in everything.values() for slot in own) == list(range(75))
