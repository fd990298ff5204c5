"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Words are runs without ASCII white space. A rule bounds one measure from below, above or both;
a document is kept if it meets all rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Frequent short words of English, French, German and Spanish; running text has some of them.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he at are this or from "
    "le la les de des du et un une que qui dans pour par sur est pas "
    "der die das und den von zu mit sich dem ein eine auf ist nicht "
    "el los las del y en que se por con para una su al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """Bounds, both inclusive, of a measure; a document without words has every ratio 0."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (Rule("n_words", least=50), Rule("repeat_ratio", most=0.5))
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_ratio", least=0.02),
    Rule("dup_line_ratio", most=0.5),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _windows(words: Column) -> Column:
    """Hash and place of each run of three words, equal runs side by side."""
    last = F.size(words) - 3

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))

    every = F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))
    return F.when(last > 0, every).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more."""

    def repeated(w: Column, k: Column) -> Column:
        before, after = F.get(windows, k - 1)["h"], F.get(windows, k + 1)["h"]
        return F.coalesce(before == w["h"], F.lit(False)) | F.coalesce(after == w["h"], F.lit(False))

    def add(acc: Column, i: Column) -> Column:
        return F.struct((acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n"), (i + 3).alias("end"))

    starts = F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["i"]))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda acc: acc["n"])


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def with_measures(docs: DataFrame, name: str = "quality") -> tuple[DataFrame, str]:
    """The documents with a struct column of counts and ratios of each whole text, and that column's name.

    A null text is empty: all its measures are 0. All rows and columns stay.
    """
    name = free_name(docs, name)
    parts, windows_name, lines_name = (free_name(docs, f"{name}_{part}") for part in ("parts", "windows", "lines"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.withColumn(parts, _words(text)).withColumn(windows_name, _windows(F.col(parts)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    out = out.withColumn(lines_name, lines)
    words, lines = F.col(parts), F.col(lines_name)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(F.col(windows_name)),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
    }
    out = out.withColumn(name, F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]))
    m = F.col(name)
    ratios = {
        "mean_word_chars": _ratio(m["word_chars"], m["n_words"]),
        "symbol_ratio": _ratio(m["n_symbols"], m["word_chars"]),
        "stop_ratio": _ratio(m["n_stop_words"], m["n_words"]),
        "dup_line_ratio": _ratio(m["n_dup_lines"], m["n_lines"]),
        "repeat_ratio": _ratio(m["n_repeat_words"], m["n_words"]),
    }
    full = F.struct(*[m[k].alias(k) for k in counts], *[c.alias(k) for k, c in ratios.items()])
    return out.withColumn(name, full).drop(parts, windows_name, lines_name), name


def passes(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether the measures meet all rules."""
    good = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            good = good & (measures[rule.measure] >= rule.least)
        if rule.most is not None:
            good = good & (measures[rule.measure] <= rule.most)
    return good


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each of ``documents`` and whether the rules keep it."""
    docs, name = with_measures(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    m = F.col(name)
    counts = [m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    base = passes(m, BASE_RULES)
    ratios = [m[r.measure].alias(r.measure) for r in RULES]
    return docs.select("doc_id", *counts, (~base).alias("base_failed"), (base & passes(m, RULES)).alias("kept"), *ratios)
