"""Find passages of benchmark items in documents: a prefix-filtered containment join.

Every run of ten words of an item (a shorter item: all its words) is a window, and a document
contains it only if it contains all its shingles. So one shingle per window is enough to find
every candidate, and the rarest in the corpus finds the fewest. The documents are never
shuffled: windows go out in blocks of bounded size, and the documents pass each block in turn.

1. Count the windows' shingles in all documents.
2. Index each window by its rarest shingle; a window with a shingle that never occurs is done.
3. Look up the documents' shingles, place the window where the hit says it must lie, check that
   it fits there, and compare all its words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, map_batches, short_batches, staged, utf8, with_batch_column

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Windows sent to the tasks at once, about 20 MB; more windows take more blocks.
BLOCK_WINDOWS = 100_000
#: Candidate places compared at once, which bounds a task's memory.
CANDIDATES = 200_000

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A to Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows (words joined by spaces) of each benchmark item; items without an id have none."""

    def run(batch: pa.RecordBatch) -> dict:
        pairs = set()
        for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch.column("text"))):
            w = words(text)
            pairs.update((item, b" ".join(w[i : i + size])) for i in range(max(1, len(w) - size + 1)) if w)
        return {"item_id": [p[0] for p in pairs], "window": [p[1] for p in pairs]}

    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows.filter("item_id is not null"), run, "item_id string, window binary").distinct()


@dataclass
class Windows:
    """One block of windows as arrays of word numbers; 0 pads short windows and stands for unknown words."""

    vocabulary: dict[bytes, int]
    numbers: np.ndarray  # window x word
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, rows: list[tuple[str, bytes]]) -> Windows:
        items = defaultdict(list)
        for item, window in rows:
            items[window].append(item)
        vocabulary: dict[bytes, int] = {}
        split = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in window.split()] for window in items]
        lengths = np.array([len(s) for s in split], np.int64)
        numbers = np.zeros((len(split), int(lengths.max(initial=1))), np.int64)
        for row, s in zip(numbers, split):
            row[: len(s)] = s
        return cls(vocabulary, numbers, lengths, list(items.values()))

    def shingles(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """A key for each run of ``size`` known words in the last axis, 0 where a word is unknown."""
        n = numbers.shape[-1] - size + 1
        if n <= 0:
            return np.zeros((*numbers.shape[:-1], 0), np.int64)
        key, known = np.zeros((*numbers.shape[:-1], n), np.int64), True
        for k in range(size):
            part = numbers[..., k : k + n]
            key = key * (len(self.vocabulary) + 1) + part
            known = known & (part > 0)
        return np.where(known, key, 0)

    @property
    def sizes(self) -> list[int]:
        """The shingle sizes in use: short windows are shingles of their own length."""
        return sorted(set(np.minimum(self.lengths, SHINGLE_WORDS).tolist()))

    def own(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows with shingles of this size, and their keys (0 beyond a window's end)."""
        which = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
        return which, self.shingles(self.numbers[which], size)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' words as numbers, an unknown word after each text, and where each text begins."""
        split = [words(t) for t in texts]
        starts = np.cumsum([0, *(len(s) + 1 for s in split)])
        numbers = np.zeros(starts[-1], np.int64)
        get = self.vocabulary.get
        for s, at in zip(split, starts):
            numbers[at : at + len(s)] = [get(w, 0) for w in s]
        return numbers, starts


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``keys`` that hold a key of the sorted ``wanted``, and its index there."""
    at = np.flatnonzero(keys)
    found = np.minimum(np.searchsorted(wanted, keys[at]), len(wanted) - 1)
    hit = wanted[found] == keys[at]
    return at[hit], found[hit]


def shingle_counts(docs: DataFrame, windows: Windows) -> dict[int, int]:
    """How often each shingle of the windows occurs in all documents; at most one row each comes back."""
    keys = np.unique(np.concatenate([windows.own(size)[1].ravel() for size in windows.sizes]))
    keys = keys[keys > 0]
    sent = docs.sparkSession.sparkContext.broadcast((windows, keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, wanted = sent.value
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            numbers, _ = index.read(utf8(batch.column("text")))
            for size in index.sizes:
                counts += np.bincount(_look_up(index.shingles(numbers, size), wanted)[1], minlength=len(wanted))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen]), pa.array(counts[seen])], ["key", "n"])

    rows = short_batches(docs.select("text")).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return {r.key: r.n for r in rows.collect()}


def prefix_index(windows: Windows, counts: dict[int, int]) -> dict[int, tuple[np.ndarray, ...]]:
    """By shingle size: sorted prefix keys, where the entries of each begin, their windows and offsets."""
    index = {}
    for size in windows.sizes:
        which, keys = windows.own(size)
        never = np.iinfo(np.int64).max
        rarity = np.array([[counts.get(k, 0) if k else never for k in row] for row in keys.tolist()], np.int64)
        rarest = rarity.argmin(axis=1)
        row = np.arange(len(which))
        use = np.flatnonzero(rarity[row, rarest] > 0)
        prefix = keys[use, rarest[use]]
        order = np.argsort(prefix, kind="stable")
        unique, first = np.unique(prefix[order], return_index=True)
        if len(use):
            index[size] = (unique, np.append(first, len(order)), which[use][order], rarest[use][order])
    return index


def _occurrences(windows: Windows, index: dict, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and the places where they occur, in slices of bounded size."""
    width = np.arange(windows.numbers.shape[1])
    for size, (keys, first, entries, offsets) in index.items():
        at, found = _look_up(windows.shingles(numbers, size), keys)
        ends = np.cumsum(first[found + 1] - first[found])
        for lo in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES):
            k = np.arange(lo, min(lo + CANDIDATES, int(ends[-1])))
            hit = np.searchsorted(ends, k, side="right")
            entry = first[found[hit] + 1] - (ends[hit] - k)
            window, start = entries[entry], at[hit] - offsets[entry]
            fits = (start >= 0) & (start + windows.lengths[window] <= len(numbers))
            window, start = window[fits], start[fits]
            inside = width < windows.lengths[window][:, None]
            there = numbers[np.minimum(start[:, None] + width, len(numbers) - 1)]
            same = ((there == windows.numbers[window]) | ~inside).all(axis=1)
            yield window[same], start[same]


def _found(windows: Windows, index: dict, texts: list[bytes], before: list[dict] | None) -> list[dict]:
    """Spans of hit words and items of each text, joined with those of earlier blocks."""
    numbers, starts = windows.read(texts)
    edges, pairs = np.zeros(len(numbers) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    for window, start in _occurrences(windows, index, numbers):
        np.add.at(edges, start, 1)
        np.add.at(edges, start + windows.lengths[window], -1)
        pairs.append(np.unique(np.stack([np.searchsorted(starts, start, side="right") - 1, window], 1), axis=0))
    items = defaultdict(set)
    for text, window in np.concatenate(pairs).tolist():
        items[text].update(windows.items[window])
    out = []
    for i, (lo, hi) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        old = before[i] if before else {"spans": [], "items": []}
        spans, names = old["spans"], items.get(i, set()) | set(old["items"])
        if i in items:
            hit = np.cumsum(edges[lo:hi]) > 0
            for s in spans:
                hit[s["start"] : s["end"]] = True
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
            spans = [{"start": a, "end": b} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]
        out.append({"n_words": hi - lo - 1, "spans": spans, "items": sorted(names)})
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, name: str = "passages") -> tuple[DataFrame, str]:
    """The documents with a struct column of what they hold of the benchmark, and that column's name.

    The struct has n_words, spans (hit words, as merged ranges of word numbers) and items (ids of
    the items with an occurring window). All rows and columns of ``docs`` are kept; the column gets
    underscores before its name if ``docs`` has one like it. A null or empty text has no words; an
    empty benchmark finds nothing.
    """
    pairs = staged(item_windows(benchmark), "windows")
    blocks = max(1, -(-pairs.count() // BLOCK_WINDOWS))
    name, texts = free_name(docs, name), docs.select(F.col("text").cast("string").alias("text"))
    steps = [free_name(docs, f"{name}{block}") for block in range(blocks)]
    out = docs
    for block in range(blocks):
        mine = pairs.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        windows = Windows.of([(r.item_id, bytes(r.window)) for r in mine.collect()])
        index = prefix_index(windows, shingle_counts(texts, windows)) if windows.items else {}
        sent = docs.sparkSession.sparkContext.broadcast((windows, index))

        def run(batch: pa.RecordBatch, sent=sent, block=block) -> list[dict]:
            before = batch.column(steps[block - 1]).to_pylist() if block else None
            return _found(*sent.value, utf8(batch.column("text").cast(pa.string())), before)

        out = with_batch_column(out, steps[block], run, FOUND)
        out = out.drop(steps[block - 1]) if block else out
    return out.withColumnRenamed(steps[-1], name), name


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they were."""
    marked, name = find_passages(docs, benchmark)
    return marked.filter(F.size(F.col(name)["spans"]) == 0).select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of ``benchmark`` found in each of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked, name = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = F.col(name)
    hits = F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        hits.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found["items"]), ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
