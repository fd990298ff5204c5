"""Manifests against a plain calculation of the same trees, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle
from tidemark.llm.common import shared_folder

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, grp string, hash string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(h, [k]) for k, h in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for at, (_, below) in enumerate(run):
                for k in below:
                    paths[k].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1 :])))
            above.append((digest("".join(h for h, _ in run)), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows: list[tuple]) -> tuple[str, dict]:
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf(r) for r in sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in order]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    expected = {}
    for source, (subroot, paths), top in zip(order, trees, tops):
        for row, path in zip(sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), paths):
            expected[source, row[0], leaf(row)] = (subroot, path + top)
    return root, expected


def rows() -> list[tuple]:
    """Sources of 1, 2, 3, 4, 10 and 28 rows, one without a name, two whose names sort by bytes; nulls and a long text."""
    made = []
    for source, n in ((None, 2), ("", 1), ("é", 3), ("z", 4), ("b", 10), ("a", 28)):
        for k in range(n):
            made.append((100 * n + k, source, None if k % 5 == 1 else "en", k, None if k == 3 else f"line {k}\nof é {source}", "x", "y"))
    return [*made, (7, "b", "", None, "", "x", "y"), (8, "b", "en", 1, "long\n" * 40_000, "x", "y")]


def test_manifest_equals_a_plain_tree(spark):
    made, path = rows(), shared_folder(spark, "manifest")
    docs = spark.createDataFrame(made, SCHEMA).repartition(5)
    root, expected = plain_manifest(made)
    assert merkle.write_manifest(docs, path) == root
    got = merkle.checked_copy(docs, path).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(got) == len(made)
    for r in got:
        subroot, siblings = expected[r.source, r.doc_id, r.leaf]
        assert (r.subroot, r.root, [tuple(s) for s in r.path]) == (subroot, root, siblings)
        assert r.verified and r.folded_root == root


def test_changed_and_missing_rows_are_found(spark):
    made, path = rows(), shared_folder(spark, "manifest")
    docs = spark.createDataFrame(made, SCHEMA)
    merkle.write_manifest(docs, path)
    copy = docs.filter("doc_id != 2800").withColumn("text", F.when(F.col("doc_id") == 2801, "other").otherwise(F.col("text")))
    bad = {r.doc_id: r.folded_root for r in merkle.checked_copy(copy, path).filter(~F.col("verified")).collect()}
    assert set(bad) == {2800, 2801} and bad[2800] is None and bad[2801] is not None


def test_repeated_and_missing_ids(spark):
    made = [(1, "a", "en", 1, "same", "", "")] * 7 + [(None, "a", "en", 1, "no id", "", "")]
    path, docs = shared_folder(spark, "manifest"), spark.createDataFrame(made, SCHEMA)
    assert merkle.write_manifest(docs, path) == plain_manifest(made)[0]
    got = merkle.checked_copy(docs, path).collect()
    assert len(got) == 8 and all(r.verified for r in got)


@pytest.mark.parametrize("n", [0, 1])
def test_empty_and_single_row(spark, n):
    made, path = [(1, None, None, None, None, "", "")][:n], shared_folder(spark, "manifest")
    docs = spark.createDataFrame(made, SCHEMA)
    assert merkle.write_manifest(docs, path) == (leaf(made[0]) if n else None)
    got = merkle.checked_copy(docs, path).collect()
    assert [(r.leaf, r.root, r.path, r.verified) for r in got] == [(leaf(r), leaf(r), [], True) for r in made]
