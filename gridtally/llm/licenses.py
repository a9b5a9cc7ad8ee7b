"""Finding licence statements in text.

Fixed phrases are found word for word.  Beyond them, every line of a text is joined to licence
templates by the share of a template's words that it holds.  Statements are often wrapped, so a
line is taken with as many of the words after it as a template that starts there can reach.
Words are ordered by how often the whole corpus uses them, rarest first, so a run that can reach
the threshold must hold one of the few words at a template's head; length and position filters
thin out what is left before the overlap is counted.  Everything runs as column expressions.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.columns import bind
from gridtally.sources.landed import table_path

#: Words are runs of digits, ASCII letters and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: A statement may take this many times the room of its template.
SPREAD = 2

#: Wordings by which works state their licence, with the label that each stands for.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this work has been dedicated to the public domain"),
)


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}++"))


def words_of(text: Column) -> Column:
    return F.split(F.lower(text), f"{BETWEEN}+")


def word_frequencies(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """How often the corpus uses each word of ``vocabulary``: one row for each of them at most."""
    words = docs.select(F.explode(words_of(F.col(text))).alias("word")).where(F.col("word").isin(vocabulary))
    return {row["word"]: row["count"] for row in words.groupBy("word").count().collect()}


def _phrase_places(text: Column, n_words: Column, phrase: str, label: str) -> Column:
    """A phrase's label, number of places, and first and last start, counted in words."""
    words = phrase.split()
    pattern = rf"(?i)(?<!{WORD}){f'{BETWEEN}++'.join(words)}(?!{WORD})"
    places = lambda gaps: F.struct(
        F.lit(label).alias("label"),
        (F.size(gaps) - 1).cast("long").alias("n"),
        count_words(F.get(gaps, F.lit(0))).cast("long").alias("first"),
        (n_words - count_words(F.get(gaps, F.size(gaps) - 1)) - len(words)).cast("long").alias("last"),
    )
    none = F.struct(F.lit(label).alias("label"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    return F.when(text.rlike(pattern), bind(F.split(text, pattern, -1), places)).otherwise(none)


def _template_matches(text: Column, frequencies: dict[str, int], templates, containment: float) -> Column:
    """Array of label and containment for every line and template that meet the threshold."""
    vocabulary = sorted({word for _, wording in templates for word in wording.split()}, key=lambda word: (frequencies.get(word, 0), word))
    rank = {word: i for i, word in enumerate(vocabulary)}
    sets = [(label, sorted({rank[word] for word in wording.split()})) for label, wording in templates]
    needs = [ceil(containment * len(ranks)) for _, ranks in sets]
    heads = [ranks[: len(ranks) - need + 1] for (_, ranks), need in zip(sets, needs, strict=True)]
    reaches = [len(wording.split()) - 1 for _, wording in templates]
    ints = lambda values: F.array(*map(F.lit, values))
    table = F.array(*(
        F.struct(F.lit(label).alias("label"), ints(ranks).alias("ranks"), ints(head).alias("head"), F.lit(need).alias("need"), F.lit(reach).alias("reach"))
        for (label, ranks), need, head, reach in zip(sets, needs, heads, reaches, strict=True)
    ))
    ranks_by_word = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    has_head = rf"(?i)(?<!{WORD})(?:{'|'.join(sorted({vocabulary[i] for head in heads for i in head}))})(?!{WORD})"
    none = F.array().cast("array<struct<label:string,score:double>>")

    def ranked(words: Column) -> Column:
        """The rank of each word, -1 for those that no template has."""
        return F.transform(F.array_remove(words, ""), lambda word: F.coalesce(F.try_element_at(ranks_by_word, word), F.lit(-1)))

    def against(line: Column, after: Column) -> Column:
        """The templates that the line meets with the words ``after`` it, from one of its own words on."""
        def score(template: Column) -> Column:
            rest = F.slice(after, F.lit(1), template["reach"])
            # Words scattered over a long line are no statement: they must stand within twice the template's length.
            within = lambda words, i: F.size(F.array_intersect(F.slice(words, i, SPREAD * (template["reach"] + 1)), template["ranks"]))
            starts = F.filter(F.sequence(F.lit(1), F.size(line)), lambda i: F.array_contains(template["ranks"], F.get(line, i - 1)))
            closest = bind(F.array_max(bind(F.concat(line, rest), lambda words: F.transform(starts, lambda i: within(words, i)))), lambda n: F.when(n >= template["need"], n))

            def overlap(ranks: Column) -> Column:
                first = F.array_min(F.array_intersect(ranks, template["head"]))
                long_enough = F.size(ranks) >= template["need"]
                reachable = F.size(F.filter(ranks, lambda r: r >= first)) >= template["need"]
                common = F.when(F.size(F.array_intersect(ranks, template["ranks"])) >= template["need"], closest)
                return F.when(long_enough & first.isNotNull() & reachable, common)

            return bind(F.array_union(line, rest), overlap) / F.size(template["ranks"])

        scored = F.transform(table, lambda t: F.struct(t["label"].alias("label"), score(t).alias("score")))
        return F.filter(scored, lambda match: match["score"].isNotNull())

    def following(lines: Column, i: Column) -> Column:
        """The first words after line ``i``, as many as the longest template can reach."""
        most = max(reaches)
        start = lambda line: F.slice(F.array_remove(F.split(F.lower(line["text"]), f"{BETWEEN}+", most + 2), ""), F.lit(1), F.lit(most))
        more = lambda words, line: F.when(F.size(words) >= most, words).otherwise(F.concat(words, start(line)))
        return F.aggregate(F.slice(lines, i + 2, F.lit(most)), F.array().cast("array<string>"), more)

    def of_lines(lines: Column) -> Column:
        near_head = lambda i: F.exists(F.slice(lines, i + 1, F.lit(max(reaches) + 1)), lambda line: line["headed"])
        matches = lambda line, i: bind(ranked(words_of(line["text"])), lambda own: bind(ranked(following(lines, i)), lambda after: against(own, after)))
        return F.flatten(F.transform(lines, lambda line, i: F.when(near_head(i), matches(line, i)).otherwise(none)))

    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    lines = F.transform(worded, lambda line: F.struct(line.alias("text"), line.rlike(has_head).alias("headed")))
    return F.when(text.rlike(has_head), bind(lines, of_lines)).otherwise(none)


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "licenses", templates=TEMPLATES, containment: float = 0.9) -> DataFrame:
    """``docs`` with the struct column ``into``, replaced if it is there.

    It holds ``n_words``; ``phrases``, for each fixed phrase its label, number of places and
    first and last start; and ``matches``, label and containment for each line that, with the
    words after it that the template can reach, holds at least ``containment`` of a template's
    words within ``SPREAD`` times its length.  Lines without a word are passed over.  Null and empty texts have no words and no
    matches.  Rows are independent, and an empty table gives an empty one.
    """
    vocabulary = sorted({word for _, wording in templates for word in wording.split()})
    frequencies = word_frequencies(docs, text, vocabulary)
    whole = F.coalesce(F.col(text), F.lit(""))
    phrases = lambda n: F.array(*(_phrase_places(whole, n, phrase, label) for phrase, label in PHRASES.items()))
    matches = _template_matches(whole, frequencies, templates, containment)
    found = bind(count_words(whole), lambda n: F.struct(n.cast("long").alias("n_words"), phrases(n).alias("phrases"), matches.alias("matches")))
    return docs.withColumn(into, found)


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licence statements of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = scan_licenses(docs)
    phrases = F.filter("licenses.phrases", lambda p: p["n"] > 0)
    labels = lambda array: F.transform(array, lambda x: x["label"])
    join = lambda array: F.array_join(F.array_sort(F.array_distinct(array)), ",")
    best = F.coalesce(F.array_max(F.transform("licenses.matches", lambda m: m["score"])), F.lit(0.0))
    return found.select(
        "doc_id", "licenses.n_words", phrases.alias("phrases"), F.col("licenses.matches").alias("matches"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(best).alias("score"),
    ).select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        join(labels(F.col("phrases"))).alias("base_labels"),
        join(F.concat(labels(F.col("phrases")), labels(F.col("matches")))).alias("labels"),
        "score",
    )
