"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags.  Parts that are marked as menus, footers, comments
and the like go; if an article is marked, so does what stands outside it.  Of what is left, the first
pass decides blocks by how long they are, how many function words they hold and how much of them is
links.  Short blocks that stay open take, in the second pass, the label of the nearest decided ones.
Within an article only neighbouring blocks of links are told from the text that way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.sources.landed import table_path

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or that the their they this to was were which will with you
    als am auf aus bei das dem den der des die ein eine einer es für hat ich im ist mit nicht sein sich sie sind und von war wie zu zum zur
    au aux avec ce ces dans de du elle en est et il je la le les leur mais ne nous on ou par pas pour qui que sa se ses son sont sur un une
    al como con del el ella era esta fue ha las lo los más me mi muy no para pero por ser si sin sobre su sus una y
    """.split()
)

#: Characters of scripts that put no space between words; two count as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")

OPAQUE = re.compile(
    r"<svg\b[^<>]*/>|<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|object|svg|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I
)
#: Quotes delimit a value only right after its equals sign.
TAG = re.compile(r"""<(/?)([a-z][a-z0-9:-]*)((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?|[^=>])*+)>|<[!?/][^>]*>""", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out; they never hold a part of the page together.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav aside footer form menu dialog button".split())
#: Words in class, id or role that name a part beside the article; ``has-`` and ``no-`` only say what else there is.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscri\w+|nav\w*|menu|breadcrumbs?"
    r"|sidebar|complementary|footer|contentinfo|header|masthead|comments?|disqus|replies|respond|share|sharing|social|related|widget|login|search)(?:$|[\s_-])",
    re.I,
)
#: Of these words, the ones that also tell an article element from the page's own.
OTHER_ARTICLE = re.compile(r"(?:^|\s)(?:ads?|advert\w*|sponsored|promo|related|comments?|reply|replies)(?:$|\s)", re.I)


@dataclass
class Block:
    """A run of text between block-level tags; ``place`` is 1 in an article, -1 beside it."""

    place: int
    heading: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    label: int = 0


def _around_articles(html: str) -> set[int]:
    """Where the elements start that contain an article or main element."""
    opened: list[tuple[str, int]] = []
    found: set[int] = set()
    for tag in TAG.finditer(html):
        name = (tag[2] or "").lower()
        if not name or name in INLINE or name in VOID or name in LOOSE:
            continue
        if not tag[1]:
            if name in ARTICLE:
                found.update(start for _, start in opened)
            opened.append((name, tag.start()))
        elif any(name == other for other, _ in opened):
            while opened.pop()[0] != name:
                pass
    return found


def _place(name: str, attributes: str, outer: int, around: bool = False) -> int:
    """The place of what an element holds; the names of one ``around`` an article say nothing about it."""
    if outer < 0 or name in ASIDE:
        return -1
    names = OTHER_ARTICLE if name in ARTICLE else ASIDE_NAMES
    if attributes and not around and name not in ("html", "body") and any(names.search("".join(found)) for found in NAMES.findall(attributes)):
        return -1
    if name in ARTICLE:
        return 1
    return -1 if name == "header" and not outer else outer


def blocks_of(html: str, trust_names: bool = True) -> list[Block]:
    """The page's blocks.  Without ``trust_names``, an element around an article is not judged by its names."""
    html = OPAQUE.sub(" ", html)
    around = set() if trust_names else _around_articles(html)
    blocks = [Block(0, False)]
    parts: list[tuple[str, int]] = []
    links, at = 0, 0

    def add(text: str) -> None:
        if text:
            blocks[-1].parts.append(text)
            if links and not text.isspace():
                blocks[-1].linked += len(text)

    for tag in TAG.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            links = 0 if tag[1] else 1
        if not name or name in INLINE:
            if name == "br":
                add(" ")
            continue
        place = parts[-1][1] if parts else 0
        if name not in VOID and name not in LOOSE:
            if not tag[1]:
                place = _place(name, tag[3], place, tag.start() in around)
                parts.append((name, place))
            elif any(name == opened for opened, _ in parts):
                while parts.pop()[0] != name:
                    pass
                place = parts[-1][1] if parts else 0
        elif not tag[1] and tag[3] and _place(name, tag[3], place) < 0:
            place = -1
        links = 0
        blocks.append(Block(place, name[0] == "h" and name[1:].isdigit() and not tag[1]))
    add(html[at:])
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [block for block in blocks if block.text]


def _stop_words(words: list[str]) -> int:
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words)


def _known_language(blocks: list[Block]) -> bool:
    """Whether the page as a whole holds as many stop words as text in one of their languages."""
    words = [word for block in blocks for word in block.text.lower().split()]
    return _stop_words(words) >= 0.1 * len(words)


def _first_pass(block: Block, has_article: bool, known_language: bool, beside_links: bool) -> int:
    """1 for main text, -1 for the rest, 0 if the block is too short to tell."""
    if block.place < 0 or (has_article and not block.place):
        return -1
    words = block.text.lower().split()
    linked = block.linked / len(block.text)
    if linked > 0.5:
        return -1 if beside_links or not has_article else 0
    if len(words) + len(UNSPACED.findall(block.text)) // 2 < 12 or block.heading:
        return 0
    if has_article or not known_language:
        return 1 if has_article or linked <= 0.3 else 0
    known = _stop_words(words) / len(words)
    return 1 if known >= 0.1 and linked <= 0.3 else -1 if known < 0.05 else 0


def _second_pass(blocks: list[Block]) -> None:
    """Give open blocks the label of the nearest decided one; a heading goes with what follows."""
    labels = [block.label for block in blocks]
    before, after = [(0, 0)] * len(blocks), [(0, 0)] * len(blocks)
    for found, order in ((before, range(len(blocks))), (after, reversed(range(len(blocks))))):
        last = (0, 0)
        for i in order:
            last = (labels[i], i) if labels[i] else last
            found[i] = last
    for i, block in enumerate(blocks):
        if not block.label:
            (left, a), (right, b) = before[i], after[i]
            forward = right and (not left or block.heading or b - i < i - a)
            block.label = (right if forward else left) or 1


def main_text(html: str | None) -> str:
    """The page's main text, one line for each block."""
    found = _main_blocks(blocks_of(html or ""))
    # Names such as ``sidebar-left`` may also stand on the element that holds the whole page.
    return "\n".join(found or _main_blocks(blocks_of(html or "", trust_names=False)))


def _main_blocks(blocks: list[Block]) -> list[str]:
    has_article = any(block.place > 0 for block in blocks)
    known_language = not has_article and _known_language(blocks)
    links = [block.place >= 0 and block.linked > 0.5 * len(block.text) for block in blocks]
    for block, before, after in zip(blocks, [False, *links], [*links[1:], False]):
        block.label = _first_pass(block, has_article, known_language, before or after)
    if has_article:
        # What stands outside the article says nothing about the short blocks within.
        blocks = [block for block in blocks if block.place > 0]
    _second_pass(blocks)
    return [block.text for block in blocks if block.label > 0]


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the string column ``into``, replaced if it is there.

    Null, empty and textless pages give an empty string.  Rows are independent of each other.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.withColumn(into, extract(F.coalesce(F.col(html), F.lit(""))))


def pages_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
