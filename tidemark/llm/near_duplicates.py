"""Groups of near-duplicate documents by a chosen-path set similarity join.

A document is its set of five-word shingles; two are linked when the sets' overlap is at least
``threshold`` of their union. Equal sets are one class from the start, so copies cost nothing.
Each class carries 64 minwise tokens: the least value of its shingles under 64 hash functions.

A tree sends every class down a path: at each node it branches by the next of its minwise tokens.
Two sets take the same branch with a probability equal to their similarity. Nodes of at most
``SMALL_NODE`` classes branch no further. Sixteen independent trees with paths of at most four
tokens keep a pair at the threshold together in one node at least with a probability of 99.8 %
(1 - (1 - 0.75^4)^16), and of 99.9998 % where two tokens are enough.

Comparing the classes of a node is exhaustive where it can matter, which is between classes not
yet known to be connected:

1. Each class is compared with one hub of each of its nodes, and the most similar hub is
   confirmed. That connects large groups of near copies with one link per class.
2. In nodes that still hold several components, every class outside the node's largest
   component is compared with every class of another component. Members are packed in blocks
   of about ``BLOCK``, pairs of blocks are compared as matrices in separate tasks, and only
   links come out: one for each class and component it reaches.

Pairs are compared by their minwise tokens first, with four standard deviations to spare, and
every link is then confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, map_batches, rows_one_by_one, staged, utf8
from tidemark.llm.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TREES, DEPTH = 16, 4
TOKENS = TREES * DEPTH
SMALL_NODE = 16
BLOCK = 128

_RANDOM = np.random.default_rng(20)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS + 1, np.uint64) | np.uint64(1)
_FUNCTIONS = _RANDOM.integers(1, 2**63, TOKENS, np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as 64-bit hashes.

    Words are runs without ASCII white space, A to Z in lower case. Fewer than five words make one
    shingle; a text without words has none.
    """
    out = []
    for text in texts:
        words = text.lower().split()
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(len(h), SHINGLE_WORDS)
        mixed = np.full(len(h) - size + 1 if size else 0, _PLACES[-1] * np.uint64(size), np.uint64)
        for k in range(size):
            mixed += h[k : k + len(mixed)] * _PLACES[k]
        mixed ^= mixed >> np.uint64(32)
        out.append(np.unique(mixed * _PLACES[-1]))
    return out


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the least upper half of its products with each odd multiplier."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return np.zeros((0, TOKENS), np.uint32)
    values = np.concatenate(filled)
    starts = np.cumsum([0, *map(len, filled[:-1])])
    columns = [np.minimum.reduceat(((values * f) >> np.uint64(32)).astype(np.uint32), starts) for f in _FUNCTIONS]
    return np.stack(columns, axis=1)


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, its minwise tokens and their low four bits as four longs."""

    def run(batch: pa.RecordBatch) -> dict:
        texts, out = utf8(batch.column("text")), {"n_shingles": [], "set_hash": [], "tokens": [], "bits": []}
        for lo in range(0, len(texts), 256):
            sets = shingle_sets(texts[lo : lo + 256])
            tokens = iter(_minwise(sets))
            for s in sets:
                t = next(tokens) if len(s) else None
                out["n_shingles"].append(len(s))
                out["set_hash"].append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                out["tokens"].append(None if t is None else t.view(np.int32))
                low = None if t is None else (t[0::2] & 15 | (t[1::2] & 15) << 4).astype(np.uint8).view(np.int64)
                out["bits"].append(low)
        return {"doc_id": batch.column("doc_id")} | out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(
        rows, run, "doc_id long, n_shingles long, set_hash binary, tokens array<int>, bits array<long>"
    )


def _similarity(a: Column, b: Column) -> Column:
    """Estimated similarity of two sets from the low bits of their tokens; a sixteenth agrees by chance."""
    differ = F.lit(0)
    for k in range(TOKENS // 16):
        x = a[k].bitwiseXOR(b[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(x)
    return 1 - differ / (TOKENS * 15 / 16)


def without_equal_nodes(nodes: DataFrame) -> DataFrame:
    """The rows (node, id) of one node for each set of members.

    Similar classes meet in most trees, often with nobody else there, and need comparing once.
    """
    marks = nodes.groupBy("node").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
    )
    return nodes.join(marks.groupBy("n", "x", "y").agg(F.min("node").alias("node")).select("node"), "node", "left_semi")


def tree_nodes(classes: DataFrame) -> DataFrame:
    """(node, id): the nodes with two classes or more at which the paths of all trees end.

    Of nodes with the same classes, one is returned.
    """
    tail = [F.array(*[F.col("tokens")[t * DEPTH + k] for k in range(DEPTH)]) for t in range(TREES)]
    trees = F.posexplode(F.array(*tail)).alias("tree", "path")
    level = classes.select("id", trees).select(
        "id", "path", F.xxhash64("tree", F.col("path")[0]).alias("node")
    )
    found = []
    for depth in range(1, DEPTH + 1):
        level = staged(level, "level") if depth > 1 else level
        sizes = level.groupBy("node").count()
        sized = level.join(sizes.filter("count > 1"), "node")
        if depth == DEPTH:
            found.append(sized.select("node", "id"))
            break
        found.append(sized.filter(F.col("count") <= SMALL_NODE).select("node", "id"))
        level = sized.filter(F.col("count") > SMALL_NODE).select(
            "id", "path", F.xxhash64("node", F.col("path")[depth]).alias("node")
        )
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    return staged(without_equal_nodes(staged(nodes, "all-nodes")), "nodes")


def full_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, shingles): the whole shingle sets of the documents with these ids."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))

    def make(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(utf8(batch.column("text")))
        return {"id": batch.column("id"), "shingles": [s.tobytes() for s in sets]}

    wanted = texts.join(ids.distinct(), "id", "left_semi")
    largest = F.max_by("shingles", F.struct(F.length("shingles"), "shingles")).alias("shingles")
    return staged(map_batches(wanted, make, "id long, shingles binary").groupBy("id").agg(largest), "sets")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"a": [], "b": []}
        for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "x", "y"))):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            if both >= threshold * (len(x) + len(y) - both):
                out["a"].append(a)
                out["b"].append(b)
        return out

    left, right = sets.toDF("a", "x"), sets.toDF("b", "y")
    return staged(map_batches(pairs.join(left, "a").join(right, "b"), compare, "a long, b long"), "links")


def _still_mixed(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, id, component, main) of the nodes that hold several components; main is the largest."""
    placed = nodes.join(groups, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
    counts = placed.groupBy("node", "component").count()
    order = F.struct("count", -F.col("component"))
    largest = counts.groupBy("node").agg(F.max_by("component", order).alias("main"), F.count("*").alias("n"))
    return staged(placed.join(largest.filter("n > 1").drop("n"), "node"), "mixed")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Rows of two packed blocks of a node's members (id, component, main, data).

    The first block holds members outside the node's largest component, the second any members.
    """
    sizes = members.groupBy("node").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, "node").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))

    def packed(rows: DataFrame, name: str) -> DataFrame:
        member = F.struct("id", "component", "data")
        return rows.groupBy("node", "block").agg(F.collect_list(member).alias(name)).drop("block")

    return packed(dealt.filter("component != main"), "u").join(packed(dealt, "v"), "node")


def _columns(members: list[dict]) -> tuple[np.ndarray, np.ndarray, list]:
    return (
        np.array([m["id"] for m in members]),
        np.array([m["component"] for m in members]),
        [m["data"] for m in members],
    )


def _with_close_members(members: DataFrame, least_similar: float) -> DataFrame:
    """(node, id) of the members whose tokens are close to those of another component; data holds the low bits."""

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"node": [], "id": []}
        for row in rows_one_by_one(batch):
            (u, cu, x), (v, cv, y) = _columns(row["u"]), _columns(row["v"])
            x, y = (np.array(z, np.int64).view(np.uint8) for z in (x, y))
            low = sum((x[:, None, k] & 15 == y[None, :, k] & 15).astype(np.int16) for k in range(x.shape[1]))
            high = sum((x[:, None, k] >> 4 == y[None, :, k] >> 4).astype(np.int16) for k in range(x.shape[1]))
            near = ((low + high) * 16 / 15 / TOKENS - 1 / 15 >= least_similar) & (cu[:, None] != cv)
            ids = {*u[near.any(axis=1)].tolist(), *v[near.any(axis=0)].tolist()}
            out["node"].extend([row["node"]] * len(ids))
            out["id"].extend(ids)
        return out

    return map_batches(_block_pairs(members), run, "node long, id long").distinct()


def _links_across(members: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between components, confirmed on the members' full sets in ``data``."""

    def run(batch: pa.RecordBatch) -> dict:
        links = set()
        for row in rows_one_by_one(batch):
            (u, cu, x), (v, cv, y) = _columns(row["u"]), _columns(row["v"])
            x, y = ([np.frombuffer(s, np.uint64) for s in z] for z in (x, y))
            shared = np.intersect1d(np.concatenate(x), np.concatenate(y))
            both = np.zeros((len(u), len(v)), np.float32)
            for lo in range(0, len(shared), 4096):
                part = shared[lo : lo + 4096]
                has = [np.array([np.isin(part, s, assume_unique=True) for s in z], np.float32) for z in (x, y)]
                both += has[0] @ has[1].T
            union = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y]) - both
            for i, j in zip(*np.nonzero((both >= threshold * union) & (cu[:, None] != cv))):
                links.add((int(u[i]), int(cv[j]), int(v[j])))
        one = {(a, component): b for a, component, b in sorted(links)}
        return {"a": [a for a, _ in one], "b": list(one.values())}

    return staged(map_batches(_block_pairs(members), run, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group), kept (whether that is the document), n_sets.

    ``docs`` needs doc_id and text. Documents without words are alone. Rows without a doc_id can't be
    linked: each gives a row that is kept, with no component. Rows that share a doc_id give one row,
    that of the text with the most shingles; ``n_sets`` is 2 if their shingles differ, else 1.
    """
    every = staged(sketches(docs), "sketches")
    made = every.filter("doc_id is not null")
    one = F.max_by(F.struct("n_shingles", "set_hash"), F.struct("n_shingles", "set_hash"))
    digest = F.coalesce("set_hash", F.lit(b""))
    owners = made.groupBy("doc_id").agg(one.alias("s"), F.when(F.min(digest) == F.max(digest), 1).otherwise(2).alias("n_sets"))
    owners = owners.select("doc_id", "s.n_shingles", "s.set_hash", "n_sets")
    classes = made.filter("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"), F.first("bits").alias("bits")
    )
    classes = staged(classes, "classes")
    nodes = tree_nodes(classes)
    bits = classes.select("id", "bits")
    least_similar = threshold - 4 * (threshold * (1 - threshold) / TOKENS) ** 0.5 - 0.02

    def close(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose tokens agree often enough, with their estimated similarity."""
        first, second = bits.toDF("a", "x"), bits.toDF("b", "y")
        near = _similarity(F.col("x"), F.col("y"))
        return pairs.join(first, "a").join(second, "b").select("a", "b", near.alias("near")).filter(
            F.col("near") >= least_similar
        )

    hubs = nodes.groupBy("node").agg(F.min("id").alias("a"))
    stars = staged(close(nodes.join(hubs, "node").select("a", F.col("id").alias("b")).filter("a < b").distinct()), "stars")
    sets = full_sets(stars.select(F.explode(F.array("a", "b")).alias("id")), docs)
    best = stars.groupBy("b").agg(F.max_by("a", F.struct("near", -F.col("a"))).alias("a")).select("a", "b")
    links = confirmed(best, sets, threshold)

    nodes = _still_mixed(nodes, staged(connected_components(links), "groups"))
    sketched = nodes.join(bits.withColumnRenamed("bits", "data"), "id")
    close_members = staged(_with_close_members(sketched, least_similar), "close-members")
    near = staged(nodes.join(without_equal_nodes(close_members), ["node", "id"]), "near")
    missing = staged(near.select("id").distinct().join(sets, "id", "left_anti"), "missing")
    sets = sets.unionByName(full_sets(missing, docs))
    links = links.unionByName(_links_across(near.join(sets.withColumnRenamed("shingles", "data"), "id"), threshold))
    groups = connected_components(links)
    labels = classes.select("set_hash", "id").join(groups, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    grouped = owners.join(labels, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"), "n_sets"
    )
    unnamed = every.filter("doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), F.lit(1).alias("n_sets")
    )
    return grouped.unionByName(unnamed)


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns as they were.

    No text is lost for its id: rows without a doc_id all stay, and of rows that share one, every
    different text stays.
    """
    gone = near_duplicate_groups(docs, threshold).filter("not kept and n_sets = 1").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    digest = free_name(docs, "digest")
    named = left.filter("doc_id is not null").withColumn(digest, F.md5(F.col("text").cast("binary")))
    return named.dropDuplicates(["doc_id", digest]).select(docs.columns).unionByName(left.filter("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near duplicates among ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
