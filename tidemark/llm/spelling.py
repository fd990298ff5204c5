"""Spelling variants: words one letter apart, each led to the common form it stands for.

The letters of a word, with their repeats, are a binary vector. One edit changes at most two of its
bits, so words one edit apart lie within a Hamming distance of two. The bits are dealt into
``PARTS`` parts, and every choice of all but two parts is an exact signature: vectors that near share
at least one. Signatures are joined by equality, distances and then the words themselves verified.
Words with equal letters share a vector, which enters the join once.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, short_batches, staged

LEAST_CHARS = 6
LEAST_COUNT = 5
#: A word is a variant of a near word that occurs at least this many times as often.
RATIO = 5
PARTS = 6
BITS = 128
#: Words with the same letters are compared in nodes of about this size.
NODE_WORDS = 64
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000


def _latin(byte: int) -> int:
    """A letter from a to z or from U+00C0 to U+00FF, lower-case if A to Z; anything else is a space."""
    if 65 <= byte <= 90:
        return byte + 32
    return byte if 97 <= byte <= 122 or byte >= 0xC0 else 32


_LETTERS = bytes(_latin(byte) for byte in range(256))


def word_counts(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n for each run of Latin letters that is long and frequent enough, over all whole texts.

    Only A to Z are lower-cased. Null and empty texts have no words. Each task adds up its words
    before the shuffle, so a very common one is a few rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update(w for w in words if len(w) >= least_chars)
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    texts = short_batches(docs.select(F.col("text").cast("string").alias("text")))
    counted = texts.mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _halves(bits: int) -> tuple[int, int]:
    return _signed(bits & (1 << 64) - 1), _signed(bits >> 64)


def letter_vector(word: str) -> int:
    """Letters as bits: the first, second, ... of a kind each have their own. A shared bit cancels out."""
    bits = 0
    for letter, n in Counter(word).items():
        for k in range(n):
            bits ^= 1 << zlib.crc32(f"{letter}{k}".encode()) % BITS
    return bits


def _nodes(words: DataFrame) -> DataFrame:
    """One row for each vector and up to about ``NODE_WORDS`` of its words."""

    def vectors(batch: pa.RecordBatch) -> dict:
        halves = [_halves(letter_vector(w)) for w in batch.column("word").to_pylist()]
        low, high = zip(*halves)
        return {"word": batch.column("word"), "n": batch.column("n"), "low": list(low), "high": list(high)}

    known = staged(map_batches(words.select("word", "n"), vectors, "word string, n long, low long, high long"), "vectors")
    sizes = known.groupBy("low", "high").agg(F.ceil(F.count("*") / NODE_WORDS).alias("nodes"))
    dealt = known.join(sizes, ["low", "high"]).withColumn("node", F.pmod(F.xxhash64("word"), F.col("nodes")))
    return dealt.groupBy("low", "high", "node").agg(F.collect_list(F.struct("word", "n")).alias("words")).drop("node")


def _signatures(nodes: DataFrame) -> DataFrame:
    """Each node once for every choice of two parts to leave out, with the bits that remain."""
    made = []
    for k, left_out in enumerate(itertools.combinations(range(PARTS), 2)):
        low, high = _halves(sum(1 << bit for bit in range(BITS) if bit % PARTS not in left_out))
        made.append(F.struct(
            F.lit(k).alias("choice"), F.col("low").bitwiseAND(F.lit(low)).alias("sig_low"),
            F.col("high").bitwiseAND(F.lit(high)).alias("sig_high"),
        ))
    return nodes.select("low", "high", "words", F.explode(F.array(*made)).alias("s")).select("low", "high", "words", "s.*")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: word, n, other, other_n.

    An edit inserts, deletes or replaces one code point. ``words`` has distinct words and their n.
    """
    left = _signatures(staged(_nodes(words), "letters"))
    right = left.select(
        "choice", "sig_low", "sig_high", F.col("low").alias("low2"), F.col("high").alias("high2"), F.col("words").alias("words2")
    )
    apart = F.bit_count(F.col("low").bitwiseXOR(F.col("low2"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high2")))
    shared = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("choice", "sig_low", "sig_high")]
    near = left.alias("l").join(right.alias("r"), [*shared, apart <= 2]).select("words", "words2")

    def partners(x: Column) -> Column:
        found = F.filter("words2", lambda y: (y["word"] > x["word"]) & (F.levenshtein(x["word"], y["word"], 1) == 1))
        return F.transform(found, lambda y: F.struct(x["word"].alias("a"), x["n"].alias("a_n"), y["word"].alias("b"), y["n"].alias("b_n")))

    pairs = near.select(F.inline(F.flatten(F.transform("words", partners)))).distinct()
    columns = ("word", "n", "other", "other_n")
    both = [F.struct(*[F.col(c).alias(k) for c, k in zip(side, columns)]) for side in (("a", "a_n", "b", "b_n"), ("b", "b_n", "a", "a_n"))]
    return pairs.select(F.inline(F.array(*both)))


def spelling_forms(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with its form and root.

    The form is the most frequent near word (of equals, the first in code-point order) if it occurs
    at least ``ratio`` times as often, else null. The root is where following forms ends. Returns
    word, n, n_near, form, form_n and root. Without words there are no rows.
    """
    words = staged(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    formed = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n"),
        ),
        "forms",
    )
    roots = formed.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # n grows by the ratio with every step, which bounds the steps; each round doubles those taken.
    most = formed.agg(F.max("form_n")).first()[0] or 1
    steps = 1 + int(math.log(most, ratio))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of whole texts with their spelling forms: word, form, root, n, n_near, form_n."""
    return spelling_forms(word_counts(docs)).select("word", "form", "root", "n", "n_near", "form_n")
