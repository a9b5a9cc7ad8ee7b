"""Operators on single documents, against plain Python on rows built here.

All names, numbers and addresses in the texts are made up for the tests.
"""

import os
import re

import numpy as np
import pytest

from gridtally.llm.language import identify_language
from gridtally.llm.licenses import scan_licenses
from gridtally.llm.packing import DocumentTokenizer, pack_documents
from gridtally.llm.pages import main_text
from gridtally.llm.personal_data import find_personal_data
from gridtally.llm.quality import judge_quality, measure, remove_boilerplate

TEXTS = [
    None, "", "   ", "x" * 50_000, "1" * 20_000 + ".", "a@b.c.d_x@y.z", "mail jo@mail.example.org, or 1.2.3.4.5.6.7.8 and 999.1.1.1",
    "\U0001f600 card 4111 1111 1111 1111 phone +1 (555) 010-9999.", "a@b " * 300 + "q@w.e " * 700, "IBAN GB82 WEST 1234 5698 7654 32", "id 123-45-6789", "ssn 123-45-6789",
]


def frame(spark, texts, **more):
    rows = [(i, text, *(values[i] for values in more.values())) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {name} string" for name in more))


def test_personal_data_equals_plain_matching(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]{1,60}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = {r.doc_id: r.spans for r in find_personal_data(frame(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        for kind, pattern in plain.items():
            wanted = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text or "")]
            if kind == "ip":
                wanted = [w for w in wanted if all(int(part) <= 255 for part in w[2].split("."))]
            assert [(s.start, s.end, s.text) for s in found[i] if s.kind == kind] == wanted
    kinds = lambda i: [s.kind for s in found[i]]
    assert "card" in kinds(7) and kinds(9) == ["iban"] and kinds(10) == [] and kinds(11) == ["ssn"]


def test_local_phones_and_tokens_need_words_around_them(spark):
    # Made up for the test.
    key = "0123456789abcdef" * 2 + "01234567"
    texts = [f'token = "{key}"', f"commit {key}", "Call (743) 555-3824 today", "(743) 555-3824", "tel +1 (743) 555-3824", f"secret {key}g"]
    found = [[(s.kind, s.text) for s in r.spans] for r in find_personal_data(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[("token", key)], [], [("local_phone", "(743) 555-3824")], [], [("phone", "+1 (743) 555-3824")], []]


def test_licences_by_phrase_and_by_template(spark):
    texts = [None, "", "ccc by cc  BY-x", "Intro.\nReleased under the MIT License.\nAll rights reserved", "the license released under version 2"]
    found = [r.licenses for r in scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    assert [f.n_words for f in found] == [0, 0, 5, 9, 6]
    assert [(p.n, p.first, p.last) for p in found[2].phrases if p.n] == [(1, 2, 2)]
    assert [m.label for m in found[3].matches] == ["mit"] and not found[4].matches
    assert [(p.label, p.first) for p in found[3].phrases if p.n] == [("reserved", 6)]


def test_licences_wrapped_over_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\n{0}of this software and associated documentation files"
    bsd = "Redistribution and use in source and binary forms,\nwith or without modification, are permitted provided\nthat the following conditions\nare met:"
    texts = [mit.format(""), "/*\n * " + mit.format(" * "), f"Intro\n\n{bsd}\nmore", "Released under\nthe MIT\n\nLicense", "\n".join(mit.format("").split()), "Released under\n" + "x " * 9 + "\nthe MIT License"]
    found = [[(m.label, m.score) for m in r.licenses.matches] for r in scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == found[1] == [("mit", 1.0)] and found[2] == [("bsd", 1.0)] and found[3] == [("mit", 1.0)]
    assert ("mit", 1.0) in found[4] and not found[5]


def test_licence_words_scattered_over_a_long_line_are_no_statement(spark):
    words = "released under the mit license permission is hereby granted free of charge".split()
    scattered = " ".join(f"{word} " + "other " * 12 for word in words)
    texts = [scattered, scattered + "released under the MIT license " + scattered, "released here under the same mit license"]
    found = [{m.label for m in r.licenses.matches} for r in scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found == [set(), {"mit"}, {"mit"}]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>t</title><script>"<p>no</p>"</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>One<br>two <b>three</b><p>Four &lt;5</article>
    <aside>More</aside><div id="comments"><p>First!</p></div><form>Join</form><footer>&copy;</footer>"""
    assert main_text(page) == "A & B\nOne two three\nFour <5"
    plain = "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><h2>Title</h2><p>It was the best of times and it was the worst of times for all of us.</p><p>Short.</p>"
    assert main_text(plain).split("\n") == ["Title", "It was the best of times and it was the worst of times for all of us.", "Short."]
    assert main_text(None) == main_text("") == main_text("<p><!-- open") == ""


def test_names_around_an_article_do_not_discard_it():
    page = "<body class='single has-sidebar'><div id='page' class='no-comments'><article><p>Text</p></article><div class='sidebar'>More</div></div></body>"
    assert main_text(page) == "Text"
    assert main_text("<body class='has-sidebar'><p>Text</p></body>") == "Text"


def test_articles_are_told_from_other_parts_by_their_names():
    for own in ("post has-comments", "post social"):
        assert main_text(f'<article class="{own}"><p>Text</p></article>') == "Text"
    article = "<article><p>Text</p></article>"
    for other in ('<div id="comments">{}</div>', '<section class="related">{}</section>', '<div class="sidebar">{}</div>'):
        assert main_text(article + other.format("<article><p>Other</p></article>")) == "Text"
    assert main_text(article + '<article class="comment"><p>First!</p></article>') == "Text"
    assert main_text(f'<div class="layout sidebar-left">{article}</div>') == "Text"


def test_markup_never_ends_up_in_the_text():
    assert main_text('<article><svg class="i"/><p>Text</p></article>') == "Text"
    assert main_text("""<article><p data-x=it's>One <a title="1 < 2" href='a>b'>two</a> 3 < 4 = 4</p><p class="a"b'>Five</p></article>""") == "One two 3 < 4 = 4\nFive"


def test_links_within_an_article_go_by_density_and_their_heading_by_its_neighbour():
    long = "This is the first paragraph of an article that has more than twelve words in it."
    links = "<h3>More</h3><ul><li><a href=1>One story</a><li><a href=2>Another story</a></ul>"
    assert main_text(f"<article><h1>Title</h1><p>{long}</p><p>Short.</p>{links}</article>") == f"Title\n{long}\nShort."
    assert main_text(f"<article><p>{long}</p><p><a href=1>The source</a></p></article>") == f"{long}\nThe source"


def test_main_text_in_a_language_without_known_stop_words():
    menu = "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul>"
    for text in ("Сегодня утром в нашем городе открылась новая библиотека, где собраны книги со всего мира.", "今天早上我们的城市新开了一家图书馆,里面收藏了来自世界各地的许多书籍。"):
        assert main_text(f"{menu}<p>{text}</p>") == text


def test_language_is_learned_from_labels(spark):
    english, german = "the house of the people and that is what they want", "das haus der leute und das ist was sie wollen für ähnliche"
    texts = [english, german] * 40 + [None, "", "123 ??? \u00b2", english + " now", german + " jetzt"]
    docs = frame(spark, texts, lang=["en", "de"] * 40 + [None] * 5)
    found = [r.language for r in identify_language(docs, docs).orderBy("doc_id").collect()]
    assert [f.lang_pred for f in found[80:]] == ["und"] * 3 + ["en", "de"] and all(0 <= f.score <= 1 for f in found)
    unlabelled = identify_language(docs, docs.where("lang is null")).select("language.lang_pred").distinct().collect()
    assert [r.lang_pred for r in unlabelled] == ["und"]


def test_tokens_equal_the_tokenizer_file():
    tokenizer = DocumentTokenizer(os.environ["TOKENIZER_DIR"])
    for text in ["", " a", "a  b", "It's  a\n\ntest.\n Next don't", "über día 12345 ###!!", "x<|endoftext|>y", "a b  c", "tab\t end ", "\U0001f600 ok"]:
        assert tokenizer.ids(text).tolist() == tokenizer.full.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("partitions", [1, 5])
def test_packing_is_gapless_and_whole(spark, partitions):
    rng = np.random.default_rng(1)
    texts = [None, ""] + ["word " * int(n) for n in rng.integers(1, 3000, 60)]
    pieces = pack_documents(frame(spark, texts).repartition(partitions)).toPandas()
    for _, doc in pieces.sort_values("start").groupby("doc_id"):
        assert (doc["start"] == doc["length"].cumsum() - doc["length"]).all() and doc["length"].sum() == doc["doc_tokens"].iloc[0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024
    assert pieces["doc_id"].nunique() == len(texts)
    assert (pieces.groupby("sequence_id")["length"].sum() < 1024).sum() <= partitions


def test_quality_measures_and_shared_lines(spark):
    assert measure("a b\n\na b\nc#")[:4] == (5, 6, 1, 1)
    assert measure(" ".join("abcdefgh" * 2))[4] == 16 and measure(None)[0] == 0
    own = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(60)]
    texts = [f"{line}\nShared  Line of this host" for line in own[:40]] + ["shared line of this host " * 1 + "\n" + "few words"] + [None]
    judged = {r.doc_id: r for r in judge_quality(frame(spark, texts, source=["h"] * len(texts))).collect()}
    assert all(judged[i].kept and judged[i].boilerplate_words == 5 for i in range(40))
    assert judged[40].base_failed and judged[41].base_failed and not judged[41].kept


def test_lines_shared_by_a_host_are_taken_out_of_its_texts(spark):
    texts = [f"Own line {i}\n Subscribe  NOW\n\nend {i}" for i in range(30)] + ["subscribe now", None, "", "subscribe now"]
    docs = frame(spark, texts, source=["a"] * 33 + [None], host=["x"] * 34)
    found = {r.doc_id: r for r in remove_boilerplate(docs).collect()}
    assert [found[i].text for i in range(30)] == [f"Own line {i}\n\nend {i}" for i in range(30)]
    assert [found[i].text for i in range(30, 34)] == ["", None, "", "subscribe now"]
    assert remove_boilerplate(docs).columns == docs.columns and found[3].host == "x"
    assert remove_boilerplate(docs.where("false")).count() == 0
