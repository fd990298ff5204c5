"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random

from tidemark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_forms(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    out = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return out


def words(seed: int, n: int) -> dict[str, int]:
    """Words of few letters, so that many lie one edit apart, and many are anagrams."""
    draw = random.Random(seed)
    return {"".join(draw.choice("abcé") for _ in range(draw.randint(6, 8))): draw.choice([5, 6, 25, 30, 130, 700, 3500]) for _ in range(n)}


def compare(spark, counts: dict[str, int]) -> None:
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(df).collect()}
    assert got == plain_forms(counts)


def test_forms_equal_all_pairs(spark):
    compare(spark, words(1, 600))


def test_chains_ties_and_long_words(spark):
    chain = {"aaaaaa": 5, "aaaaab": 25, "aaaabb": 125, "aaabbb": 625, "aabbbb": 3125, "abbbbb": 15625}
    ties = {"kitten": 10, "mitten": 50, "sitten": 50}
    compare(spark, chain | ties | {"x" * 70_000: 5, "x" * 70_001: 40})


def test_anagrams_beyond_one_node(spark, monkeypatch):
    monkeypatch.setattr(spelling, "NODE_WORDS", 3)
    compare(spark, words(2, 300))


def test_words_of_whole_texts(spark):
    texts = ["Straße, STRASSE strasse; naïve-naïve", None, "", "12 _ ab", "ÉCOLES écoles Écoles", "x" * 9 + "Ж" + "Strasse", "foobar " * 50_000]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n long, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, least_count=1).collect()}
    assert got == {"straße": 1, "strasse": 3, "Écoles": 2, "écoles": 1, "x" * 9: 1, "foobar": 50_000}


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs).collect() == []
