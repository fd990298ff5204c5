"""Toxicity by compression distance: what text of either class makes of a window of the document.

Two zstandard dictionaries are trained on labelled texts, one on toxic and one on ordinary
windows. A window is a word (a longer one in parts), written several times over: a dictionary that
knows the word then covers it with a single match, and the length shrinks by the word's own
length. Windows are compressed with both dictionaries, and the pair of lengths, for a window of
that size, is looked up in a table calibrated on the labelled texts. It says two things: the share
of texts with such a window that are toxic, and whether such windows lean toxic, as they make up
far more of toxic texts than of others. A text scores as its most toxic window, so one insult in a
long text counts, or by how many of its windows lean toxic, whichever is more: some insults are
forms of a stem that ordinary texts hold now and then, and only their number tells.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, per_worker, utf8, with_batch_column

#: Labelled texts of each class used for training, those with the lowest hashes of their id.
TRAINING_ROWS = 3000
#: Of a labelled text, so many bytes at most are used for training; scoring reads whole texts.
TRAINING_BYTES = 20_000
CUT = 0.7
DICTIONARY_BYTES = 8192
#: Length of the pieces a dictionary is made of: a few written windows, so that few are cut.
SEGMENT_BYTES = 128
REPEATS = 4
WINDOW_BYTES = 24
#: Lengths of the word beginnings that can tell toxic words.
STEM_BYTES = range(4, 13)
#: A stem leans toxic if its part of toxic texts is so many times that of others; a kind of window, if
#: it is half as many times, as each holds only some of a stem's forms.
LEANING = 20
#: Windows added to a text's own when parts are taken, so that a few words don't weigh like a page.
SPARE_WINDOWS = 50

_WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def windows(text: bytes) -> Counter[bytes]:
    """The windows of a text and how often each occurs: its words in lower case, in parts of 24 bytes."""
    out = Counter(text.lower().translate(_WORDS).split())
    for word in [w for w in out if len(w) > WINDOW_BYTES]:
        n = out.pop(word)
        for i in range(0, len(word), WINDOW_BYTES):
            out[word[i : i + WINDOW_BYTES]] += n
    return out


def _written(window: bytes) -> bytes:
    return (b" " + window) * REPEATS + b" "


def _dictionary(found: Counter[bytes]) -> bytes:
    """A dictionary trained on windows, each as often as it was found, up to 40 times."""
    samples = [_written(w) for w, n in sorted(found.items()) for _ in range(min(n, 40))]
    random.Random(1).shuffle(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(dict.fromkeys(samples))[-DICTIONARY_BYTES:].rjust(8)


def _stems(window: bytes) -> set[bytes]:
    return {window[:n] for n in STEM_BYTES if n <= len(window)} or {window}


def _parts(texts: list[Counter], kinds: Callable[[bytes], Iterable]) -> Counter:
    """Of each kind of window, its mean part of a text's windows."""
    single: Counter = Counter()
    for text in texts:
        whole = (text.total() + SPARE_WINDOWS) * len(texts)
        for w, n in text.items():
            single[w] += n / whole
    parts: Counter = Counter()
    for w, part in single.items():
        for kind in kinds(w):
            parts[kind] += part
    return parts


def _leaning(toxic: Counter, ordinary: Counter, n_ordinary: int, least: float) -> set:
    """The kinds whose part of toxic texts is far above that of ordinary ones, had those held a little more."""
    return {k for k, part in toxic.items() if part > least * (ordinary[k] + 0.01 / n_ordinary)}


def _samples(toxic: list[Counter], ordinary: list[Counter]) -> tuple[Counter[bytes], Counter[bytes]]:
    """The windows for either dictionary, parted by stems that several toxic texts hold and that lean toxic.

    What counts is a stem's part of the words, so that one is found in whichever language it occurs.
    """
    leaning = _leaning(_parts(toxic, _stems), _parts(ordinary, _stems), len(ordinary), LEANING)
    found = {w: _stems(w) & leaning for w in set().union(*toxic)}
    held = Counter(s for text in toxic for s in set().union(*(found[w] for w in text)))
    stems = {s for s, n in held.items() if n >= max(4, 0.02 * len(toxic))}
    telling = {w for w in set().union(*toxic, *ordinary) if not stems.isdisjoint(_stems(w))}
    return Counter(w for t in toxic for w in t if w in telling), Counter(w for t in ordinary for w in t if w not in telling)


@dataclass
class Model:
    """The two dictionaries, and what they tell of (window size, length by either dictionary).

    ``shares`` holds the toxic share, ``leaning`` the cells that lean toxic. Where there are any, they
    make up the part ``rates[0]`` of ordinary texts and ``rates[1]`` of toxic ones; ``odds`` are those of any text.
    """

    toxic: bytes
    ordinary: bytes
    shares: dict[tuple[int, int, int], float] = field(default_factory=dict)
    leaning: set[tuple[int, int, int]] = field(default_factory=set)
    rates: tuple[float, float] = (0.0, 0.0)
    odds: float = 0.0

    def by_number(self, leaning: int, n: int) -> float:
        """How likely a text is toxic if so many of its n windows lean toxic."""
        if not leaning or not self.odds:
            return 0.0
        low, high = self.rates
        return 1 / (1 + exp(min(700.0, n * (high - low) - leaning * log(high / low) - log(self.odds))))

    def packers(self) -> list[zstandard.ZstdCompressor]:
        options = zstandard.ZstdCompressionParameters.from_level(
            9, source_size=64, dict_size=DICTIONARY_BYTES, min_match=5, write_content_size=0, write_dict_id=0
        )
        kind = zstandard.DICT_TYPE_RAWCONTENT
        return [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d, dict_type=kind), compression_params=options)
            for d in (self.toxic, self.ordinary)
        ]


class Scorer:
    """Scores texts; the first ``limit`` windows are measured once."""

    def __init__(self, model: Model, limit: int = 200_000):
        self._model, self._limit, self._cache = model, limit, {}
        self._packers = model.packers()

    def cell(self, window: bytes) -> tuple[int, int, int]:
        text = _written(window)
        return (len(window), *(len(p.compress(text)) for p in self._packers))

    def score(self, text: bytes) -> float:
        found, cache, model = windows(text), self._cache, self._model
        missing = [w for w in found if w not in cache]
        for w in missing:
            cell = self.cell(w)
            cache[w] = (model.shares.get(cell, 0.0), cell in model.leaning)
        known = [(*cache[w], n) for w, n in found.items()]
        score = max((share for share, _, _ in known), default=0.0)
        score = max(score, model.by_number(sum(n for _, leans, n in known if leans), found.total()))
        if len(cache) > self._limit:
            for w in missing:
                del cache[w]
        return score


def fit(rows: list[tuple[str, int]], toxic_share: float = 0.1) -> Model:
    """Train on (text, toxic 0 or 1), where ``toxic_share`` of all labels are toxic.

    Repeated texts count once. Without texts of both classes nothing is toxic.
    """
    texts = {t.encode()[:TRAINING_BYTES]: y for t, y in sorted(rows)}
    toxic, ordinary = ([windows(t) for t, y in texts.items() if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return Model(b" " * 8, b" " * 8)
    model = Model(*map(_dictionary, _samples(toxic, ordinary)))
    scorer = Scorer(model)
    cells = {w: scorer.cell(w) for w in set().union(*toxic, *ordinary)}
    parts, others = (_parts(group, lambda w: (cells[w],)) for group in (toxic, ordinary))
    held, held_by_others = (Counter(c for t in group for c in {cells[w] for w in t}) for group in (toxic, ordinary))
    for cell, n in held.items():
        # One more ordinary text than was seen, so that a window size met a few times proves nothing. Those
        # seen weigh tenfold: a window that ordinary texts hold now and then tells by its number only.
        odds = toxic_share * n / len(toxic) / ((1 - toxic_share) * (10 * held_by_others[cell] + 1) / len(ordinary))
        model.shares[cell] = odds / (1 + odds)
    model.leaning = _leaning(parts, others, len(ordinary), LEANING / 2)
    if model.leaning and toxic_share < 1:
        # Only texts with such windows are asked: those in other languages never hold them.
        rates = []
        for group in (ordinary, toxic):
            number = [(sum(n for w, n in t.items() if cells[w] in model.leaning), t.total()) for t in group]
            rates.append(sum(k for k, _ in number) / max(1, sum(n for k, n in number if k)))
        low, high = rates
        if high > low:
            model.rates, model.odds = (max(low, high / 1000), high), toxic_share / (1 - toxic_share)
    return model


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """The model fitted on at most ``TRAINING_ROWS`` texts of each class, of the labels that aren't held out."""
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    picked = [
        known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS) for k in (0, 1)
    ]
    text = F.substring(F.col("text").cast("string"), 1, TRAINING_BYTES).alias("text")
    rows = docs.select("doc_id", text).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    found = rows.filter("text is not null").select("text", F.col("toxic").cast("int").alias("toxic")).collect()
    return fit([(r.text, r.toxic) for r in found], share)


def with_scores(docs: DataFrame, model: Model, name: str = "toxicity") -> tuple[DataFrame, str]:
    """The documents with a struct column holding ``score`` (0 to 1), and that column's name.

    A text without words scores 0, also a null one. All rows and columns stay.
    """
    name, sent = free_name(docs, name), docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list[dict]:
        scorer = per_worker(("toxicity", hash(sent.value.toxic)), lambda: Scorer(sent.value))
        return [{"score": scorer.score(t)} for t in utf8(batch.column("text").cast(pa.string()))]

    return with_batch_column(docs, name, run, "score double"), name


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score below ``CUT``, with their columns as they were."""
    scored, name = with_scores(docs, model)
    return scored.filter(F.col(name)["score"] < CUT).select(docs.columns)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``, learnt from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored, name = with_scores(docs, fitted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    score = F.col(name)["score"]
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= CUT).cast("int").alias("predicted")
    )
