"""Stages of the text pipeline on small rows built here."""

from corpus_pipeline import mixed_by_source, one_of_each_group, packed


def test_packing_follows_the_mixed_order(spark):
    rows = [(i, "word " * (20 if i % 2 else 20 + i), f"s{i % 3}") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_by_source(spark, docs, "")
    place = {r.doc_id: r.position for r in mixed.collect()}
    pieces = packed(spark, mixed.repartition(5), "").toPandas()
    middle = pieces.assign(place=pieces["doc_id"].map(place)).groupby("sequence_id")["place"].median().sort_index().reset_index(drop=True)
    assert len(place) == len(rows) and pieces["doc_id"].nunique() == len(rows)
    # The sequences still open at the end hold documents from all over.
    closed = middle[:-40]
    assert closed.rank().corr(closed.index.to_series()) > 0.9


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(3, text("a")), (2, text("a")), (2, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (5, text("d")), (5, text("e"))]
    kept = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(text("a"), 2), (text("b"), None), (text("c"), None), (text("d"), 5), (text("e"), 5)]
