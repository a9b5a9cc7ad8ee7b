"""Finding personal data in text.

Regular expressions propose spans, validators confirm them (Luhn for payment cards, mod 97 for
bank accounts, value ranges for addresses), and words near a span raise its score.  Everything
is a column expression, so a scan needs no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.columns import bind, running_sums
from gridtally.sources.landed import table_path

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of ``number``, 19 at most, satisfy the Luhn checksum."""
    def doubled(digit: Column) -> Column:
        return digit * 2 - F.when(digit > 4, 9).otherwise(0)

    def total(padded: Column) -> Column:
        at = lambda i: F.substring(padded, i, 1).cast("int")
        return sum((doubled(at(i)) + at(i + 1) for i in range(1, 20, 2)), F.lit(0))

    return bind(F.lpad(_digits(number), 20, "0"), total) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number satisfies its mod-97 checksum."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        return F.when(char.between("0", "9"), rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _card(text: Column) -> Column:
    return F.length(_digits(text)).between(13, 19) & passes_luhn(text)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans and ``valid`` confirms them.  ``context`` lists words that raise
    the score when they stand within 40 characters.  A word that all texts of the kind hold,
    ``needs``, spares other texts the search.

    Runs are matched possessively and only from their start, which gives the leftmost matches
    of the plain pattern but takes linear time on long runs without a match.
    """

    name: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] | None = None
    needs: str | None = None


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.7, "ip|host|server|address", lambda t: t.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|mastercard|credit|payment", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax", lambda t: F.length(_digits(t)).between(9, 15), "+"),
)

#: Kinds that count only from a score of 0.5: a bank account by its checksum alone, and those that
#: have none, such as identity numbers and access tokens, by the words around them.
FURTHER_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.8, "iban|account|bank", passes_mod97),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, "ssn|social security|taxpayer"),
    Kind("local_phone", r"(?<![0-9+])(?<!\+[0-9]{1,3}\x20)\([0-9]{3}\)\x20?[0-9]{3}[-.\x20][0-9]{4}(?![0-9])", 0.4, "phone|tel|call|mobile|fax|contact|dial|reach", needs="("),
    Kind("token", r"(?<![A-Za-z0-9])[0-9a-f]{32,128}+(?![A-Za-z0-9])", 0.3, "token|secret|passw|pwd|credential|auth|api.?key|access.?key|private.?key"),
)


def find_kind(text: Column, kind: Kind, context_bonus: float = 0.3, near: int = 40) -> Column:
    """Spans of one kind in ``text``, left to right, with offsets in code points.

    The pieces between the matches give both the offsets, as running sums of lengths, and the
    words around each match.
    """
    def spans(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))

        def span(match: Column, i: Column, ends: Column) -> Column:
            around = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(near)), F.left(F.get(gaps, i + 1), F.lit(near)))
            bonus = F.when(around.rlike(rf"(?i)\b(?:{kind.context})"), context_bonus).otherwise(0.0)
            end = F.get(ends, i)
            return F.struct(
                F.lit(kind.name).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"),
                match.alias("text"), F.least(F.lit(1.0), F.lit(kind.score) + bonus).alias("score"),
            )

        placed = bind(running_sums(steps), lambda ends: F.transform(found, lambda match, i: span(match, i, ends)))
        return F.filter(placed, lambda s: kind.valid(s["text"])) if kind.valid else placed

    none = F.array().cast(SPAN_TYPE)
    searched = bind(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(bind(F.split(text, kind.pattern, -1), lambda gaps: spans(found, gaps)).cast(SPAN_TYPE)),
    )
    return F.when(F.contains(text, F.lit(kind.needs)), searched).otherwise(none) if kind.needs else searched


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", min_score: float = 0.5) -> DataFrame:
    """``docs`` with the array column ``into``: kind, start, end, text and score of each span.

    Base kinds count once their validator passes; further kinds also need ``min_score``.  Spans
    stand by kind, then by start.  A null or empty text has no spans.  Rows are independent:
    repeated rows give repeated results, an empty table gives an empty one, and a column already
    named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = [find_kind(whole, kind) for kind in BASE_KINDS]
    further = [F.filter(find_kind(whole, kind), lambda s: s["score"] >= min_score) for kind in FURTHER_KINDS]
    return docs.withColumn(into, F.concat(*base, *further))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many spans of each base kind it holds and where all its spans lie."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    names = [kind.name for kind in BASE_KINDS]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("spans", lambda s: s["kind"].isin(*names))
    return found.select("doc_id", *map(count, names), F.sha2(_digest(base), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))
