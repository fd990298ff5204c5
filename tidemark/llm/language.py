"""Language of a text, told by a small convolutional network over its bytes.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths slide over a window, each
keeps its strongest response, and a softmax over these gives the window's languages. A text
takes the mean of all its windows. The network is trained in numpy on windows of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, utf8, with_batch_column

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
#: About this many labelled texts of each language, and windows of these whole texts, are drawn for training.
TRAINING_TEXTS = 1000
TRAINING_WINDOWS = 2500
EPOCHS = 8
BATCH = 64
RATE = 0.01
SEED = 13
UNKNOWN = "und"
#: Windows evaluated at a time, so that the responses stay in the processor's cache.
CHUNK = 64


def _symbol(byte: int) -> int:
    """Letters without case from 1, bytes beyond ASCII after them; all other bytes are 0."""
    if 65 <= byte <= 90 or 97 <= byte <= 122:
        return (byte | 32) - 96
    return byte - 101 if byte >= 128 else 0


_SYMBOLS = bytes(_symbol(byte) for byte in range(256))
N_SYMBOLS = 155


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all windows of the texts, one row each, and how many windows each text has (at least one)."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    padded = b"".join(t.translate(_SYMBOLS).ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), counts


@dataclass
class LanguageModel:
    """Filters by width and place in the filter (symbols x filters), their biases, and the softmax layer."""

    languages: list[str]
    filters: list[list[np.ndarray]]
    biases: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and where it lies."""
        best, places = [], []
        for tables, bias in zip(self.filters, self.biases):
            n = WINDOW - len(tables) + 1
            response = tables[0][windows[:, :n]]
            for k, table in enumerate(tables[1:], 1):
                response += table[windows[:, k : n + k]]
            at = response.argmax(axis=1)
            best.append(np.take_along_axis(response, at[:, None, :], 1)[:, 0] + bias)
            places.append(at)
        return np.maximum(np.hstack(best), 0), np.hstack(places)

    def strongest(self, windows: np.ndarray) -> np.ndarray:
        """The strongest responses alone, as prediction needs them."""
        best = []
        for tables, bias in zip(self.filters, self.biases):
            n = WINDOW - len(tables) + 1
            response = tables[0][windows[:, :n]]
            for k, table in enumerate(tables[1:], 1):
                response += table[windows[:, k : n + k]]
            best.append(response.max(axis=1) + bias)
        return np.maximum(np.hstack(best), 0)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Languages of whole texts: the mean over all windows of each."""
        windows, counts = windows_of(texts)
        parts = [self.strongest(windows[k : k + CHUNK]) for k in range(0, len(windows), CHUNK)]
        shares = _softmax(np.vstack(parts) @ self.weights + self.offsets)
        return np.add.reduceat(shares, np.concatenate([[0], counts.cumsum()[:-1]])) / counts[:, None]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def trained(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit the network by gradient descent with adaptive steps; same windows, same network."""
    rng = np.random.default_rng(SEED)
    filters = [[rng.normal(0, 0.1, (N_SYMBOLS, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
    biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    model = LanguageModel(languages, filters, biases, weights, np.zeros(len(languages), np.float32))
    values = [*[t for tables in filters for t in tables], *biases, weights, model.offsets]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    # Rare languages count as much as common ones.
    share = np.bincount(labels, minlength=len(languages)) / len(labels)
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            picked = order[start : start + BATCH]
            x, y = windows[picked], labels[picked]
            best, places = model.pooled(x)
            error = _softmax(best @ weights + model.offsets)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / (share[y] * len(languages) * len(y)))[:, None].astype(np.float32)
            back = (error @ weights.T) * (best > 0)
            slopes, bias_slopes = [], []
            for k, tables in enumerate(filters):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                for place in range(len(tables)):
                    slope = np.zeros((N_SYMBOLS, FILTERS), np.float32)
                    seen = np.take_along_axis(x, places[:, part] + place, 1)
                    np.add.at(slope, (seen, np.arange(FILTERS)), back[:, part])
                    slopes.append(slope)
                bias_slopes.append(back[:, part].sum(axis=0))
            step += 1
            for value, (first, second), slope in zip(values, moments, [*slopes, *bias_slopes, best.T @ error, error.sum(axis=0)]):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def fitted(docs: DataFrame) -> LanguageModel | None:
    """Train on the text and lang of ``docs``; rows without either are left out. Without any there is no model.

    Texts, then windows of the drawn texts, are drawn at random within each language. Both numbers
    are bounded on average, whatever the table holds; every part of a text can be drawn.
    """
    known = docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").cast("binary").alias("text")
    )
    count = F.ceil(F.octet_length("text") / WINDOW)
    sizes = {r.lang: (r.texts, r.windows) for r in known.groupBy("lang").agg(F.count("*").alias("texts"), F.sum(count).alias("windows")).collect()}
    if not sizes:
        return None
    of_texts = {lang: min(1.0, TRAINING_TEXTS / texts) for lang, (texts, _) in sizes.items()}
    of_windows = {lang: min(1.0, TRAINING_WINDOWS / (windows * of_texts[lang])) for lang, (_, windows) in sizes.items()}
    starts = F.sequence(F.lit(1), F.octet_length("text"), F.lit(WINDOW))
    cut = F.explode(F.transform(starts, lambda at: F.substring("text", at, F.lit(WINDOW)))).alias("window")
    drawn = known.sampleBy("lang", of_texts, SEED).select("lang", cut).sampleBy("lang", of_windows, SEED + 1).collect()
    if not drawn:
        return None
    drawn.sort()
    languages = sorted({r.lang for r in drawn})
    labels = np.array([languages.index(r.lang) for r in drawn])
    return trained(windows_of([bytes(r.window) for r in drawn])[0], labels, languages)


def with_language(docs: DataFrame, model: LanguageModel | None, name: str = "language") -> tuple[DataFrame, str]:
    """The documents with a struct column (lang, score) for each whole text, and that column's name.

    The score is the network's share for the language. A text that is null or has no letter is
    ``und`` with score 0, as is every text without a model. All rows and columns stay.
    """
    name = free_name(docs, name)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumn(name, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))), name
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batch: pa.RecordBatch) -> list[dict]:
        shares = shared.value.probabilities(utf8(batch.column("text")))
        return [
            {"lang": shared.value.languages[k], "score": float(min(1.0, row[k]))} for k, row in zip(shares.argmax(axis=1).tolist(), shares)
        ]

    out = with_batch_column(docs, name, judged, "lang string, score double")
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return out.withColumn(name, F.when(has_letter, F.col(name)).otherwise(unknown)), name


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each of ``documents``, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fitted(docs.filter(~held_out))
    out, name = with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return out.select("doc_id", "held_out", F.col(f"{name}.lang").alias("lang_pred"), F.col(f"{name}.score").alias("score"))
