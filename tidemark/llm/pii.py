"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

Everything is a column expression; no Python runs on the executors. Spans are counted in code
points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name

_LOCAL = "[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match counts if its score reaches ``least``: ``score``, and 0.3 more with a context word in
    the ``CONTEXT`` characters before it. ``needs`` is a character without which no text matches, or empty.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    least: float = 0.5


# The patterns of card and IBAN match whole runs of digits (and letters) of a valid length only, so
# a longer run gives no match inside it. An address may begin where the one before it ended. No
# pattern starts again inside a run of digits or of an address, so its time grows with the text only.
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, "ip|address|host|server"),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])",
        "",
        0.7,
        "card|visa|credit|karte|carte|tarjeta",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "", 0.8, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.3, "ssn|social|security"),
)
BASE = ("email", "ip", "card", "phone")
CONTEXT = 40
# No match of any kind is shorter, so this many matches before a place fill its context.
NEAR = CONTEXT // 4
# Items or characters handled together, which keeps long texts with many matches fast.
BLOCK = 256
PIECE = 4096
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, i: acc
        + F.when((F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
            F.substring(F.lit("0246813579"), F.substring(digits, i, F.lit(1)).cast("int") + 1, F.lit(1)).cast("int")
        ),
    )
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number has the remainder 1 that its check digits give it."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, F.lit(1), F.lit(4)))

    def step(acc: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (acc * 10 + code - 48) % 97).otherwise((acc * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _valid(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind.name == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind.name == "card":
        return luhn(digits)
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(values: Column) -> Column:
    """The sum of each integer of an array and all before it.

    A sum needs a copy of those before it, so sums are made in blocks that are then shifted.
    """

    def sums(block: Column) -> Column:
        start = F.array().cast("array<int>")
        return F.aggregate(block, start, lambda acc, v: F.concat(acc, F.array(v + F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)))))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(firsts, lambda i: sums(F.slice(values, i, F.lit(BLOCK))))

    def shifted(made: Column) -> Column:
        ends = sums(F.transform(made, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0))))
        return _let(ends, lambda end: F.flatten(F.transform(made, lambda block, k: _let(
            F.when(k == 0, 0).otherwise(F.get(end, k - 1)), lambda before: F.transform(block, lambda v: v + before)
        ))))

    return _let(blocks, shifted)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed spans of one kind: matches lie between the parts that splitting at them leaves."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("part"), matches.alias("match"))

    def whole(pair: Column) -> Column:
        return F.concat(pair["part"], F.coalesce(pair["match"], F.lit("")))

    def span(pair: Column, i: Column, ends: Column, tails: Column) -> Column:
        before = F.array_join(F.slice(tails, F.greatest(i - NEAR, F.lit(0)) + 1, F.least(i, F.lit(NEAR))), "")
        near = F.lower(F.right(F.concat(before, pair["part"]), F.lit(CONTEXT)))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
        end = F.get(ends, i)
        made = F.struct(
            (end - F.length(pair["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
        return F.when(pair["match"].isNotNull() & _valid(kind, pair["match"]) & (score >= kind.least), made)

    def spans(pairs: Column) -> Column:
        ends = _running_sums(F.transform(pairs, lambda p: F.length(whole(p))))
        tails = F.transform(pairs, lambda p: F.right(whole(p), F.lit(CONTEXT)))
        made = _let(F.struct(ends.alias("ends"), tails.alias("tails")), lambda known: F.transform(
            pairs, lambda p, i: span(p, i, known["ends"], known["tails"])
        ))
        return F.filter(made, lambda s: s.isNotNull())

    return F.when(text.contains(kind.needs) & text.rlike(kind.pattern), _let(pairs, spans)).otherwise(F.array().cast(SPAN))


def with_spans(docs: DataFrame, name: str = "pii") -> tuple[DataFrame, str]:
    """The documents with a column of all confirmed spans by start and kind, and that column's name.

    A null or empty text has none. Spans of different kinds may overlap. All rows and columns stay.
    """
    name = free_name(docs, name)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.concat(*[_spans(text, kind, rank) for rank, kind in enumerate(KINDS)])
    return docs.withColumn(name, F.sort_array(found)), name


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one.

    ``spans`` ascend by start. The text is masked in pieces of ``PIECE`` characters: what ended before
    a piece doesn't matter to it, and a span that reaches into it covers its beginning.
    """

    def piece(part: Column, k: Column) -> Column:
        first = k * PIECE
        reached = F.array_max(F.transform(F.filter(spans, lambda s: s["start"] < first), lambda s: s["end"]))

        def step(acc: Column, s: Column) -> Column:
            gap = F.substring(part, acc["at"] - first + 1, s["start"] - acc["at"])
            label = F.concat(acc["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(s["start"] >= acc["at"], label).otherwise(acc["out"]).alias("out"),
            )

        start = F.struct(F.greatest(first, F.coalesce(reached, first)).alias("at"), F.lit("").alias("out"))
        here = F.filter(spans, lambda s: (s["start"] >= first) & (s["start"] < first + PIECE))
        return F.aggregate(
            here, start, step, lambda acc: F.concat(acc["out"], F.substring(part, acc["at"] - first + 1, F.lit(PIECE)))
        )

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(F.transform(pieces, piece), "")).otherwise(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked in ``text``; a column n_chars, if any, follows the new text."""
    found, name = with_spans(docs)
    out = found.withColumn("text", masked(F.col("text"), F.col(name)))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = F.size(F.col(name)) > 0
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of personal data in each of ``documents``."""
    docs, name = with_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(F.col(name), lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(F.col(name), lambda s: s["rank"] < len(BASE))
    scores = F.transform(F.col(name), lambda s: s["score"]).alias("scores")
    return docs.select(
        "doc_id",
        *map(count, BASE),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col(name)).alias("spans"),
        scores,
    )
