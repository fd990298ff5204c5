"""Language model: accuracy on texts kept from training, and odd rows. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language

SYLLABLES = {"aa": ["ing", "th", "ou", "wh", "ed"], "bb": ["sch", "ung", "ä", "pf", "ein"], "cc": ["ción", "ñ", "que", "ll", "os"]}


def texts(n: int, seed: int) -> list[tuple]:
    draw, out = random.Random(seed), []
    for k in range(n):
        lang = draw.choice(sorted(SYLLABLES))
        made = " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(draw.randint(5, 200)))
        out.append((k, made, lang, "kept"))
    return out


def test_accuracy_on_held_out_texts(spark):
    docs = spark.createDataFrame(texts(300, 1), "doc_id long, text string, lang string, language string")
    model = language.fitted(docs.filter("doc_id % 3 != 0"))
    assert model.languages == sorted(SYLLABLES)
    out, name = language.with_language(docs.filter("doc_id % 3 = 0"), model)
    rows = out.select("lang", "language", F.col(name).alias("found")).collect()
    assert len(rows) == 100 and {r.language for r in rows} == {"kept"}
    assert sum(r.lang == r.found.lang for r in rows) >= 98


def test_odd_rows(spark):
    model = language.fitted(spark.createDataFrame(texts(100, 2), "doc_id long, text string, lang string, x string"))
    odd = [(1, None), (2, ""), (3, "12 % \n"), (4, "Ж"), (5, "schung einpf " * 30_000), (5, "schung einpf " * 30_000)]
    out, name = language.with_language(spark.createDataFrame(odd, "doc_id long, text string"), model)
    got = [(r.doc_id, r[name].lang, r[name].score) for r in out.orderBy("doc_id").collect()]
    assert [(k, lang) for k, lang, _ in got[:3]] == [(1, "und"), (2, "und"), (3, "und")] and [s for *_, s in got[:3]] == [0, 0, 0]
    assert got[3][1] in SYLLABLES and got[4][1] == "bb" and got[4] == got[5]
    assert all(0 <= s <= 1 for *_, s in got)


def test_a_text_is_judged_by_all_its_windows(spark):
    model = language.fitted(spark.createDataFrame(texts(200, 3), "doc_id long, text string, lang string, x string"))
    parts = [(b"thinging ouwhed " * 400)[: 8 * language.WINDOW], (b"quellos quellos " * 400)[: 24 * language.WINDOW]]
    whole, first, second = model.probabilities([b"".join(parts), *parts])
    assert np.allclose(whole, (8 * first + 24 * second) / 32, atol=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert language.fitted(docs) is None
    out, name = language.with_language(docs, None)
    assert [r[name].lang for r in out.collect()] == ["und", "und"]
    assert language.fitted(docs.limit(0)) is None
