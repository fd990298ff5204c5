"""Token ids of a corpus in binary blocks that give access to single short documents.

A token file is a Parquet table of blocks. A block holds the documents of one stretch of the
corpus, in ascending order of their ids: ``frames`` joins one zstandard frame per document,
``offsets`` says where each frame starts, and ``counts`` how many ids it holds. All frames share
one dictionary, trained on serialised id arrays, without which a short document would hardly
compress; ``dictionary_hash`` names it, and the folder ``dictionary`` beside the blocks holds it.
A reader thus decompresses one document without touching its neighbours.
"""

from __future__ import annotations

import array
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import map_batches, per_worker, rows_one_by_one, shared_folder, short_batches
from tidemark.llm.wordtable import WordTable

BLOCK_SCHEMA = (
    "shard int, block int, first_token long, dictionary_hash string, doc_ids array<long>, "
    "offsets array<long>, counts array<long>, frames binary"
)
END_ID = 2
#: Documents the dictionary is trained on, and ids taken from each: 8 MB at most.
DICTIONARY_SAMPLES, SAMPLE_IDS = 1000, 2000
DICTIONARY_BYTES = 32_768
BLOCK_BYTES = 4_000_000


def _encoder(model: bytes) -> WordTable:
    """Encoder of a byte-level BPE tokenizer file, given as its JSON text."""
    parts = json.loads(model)
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("the tokenizer is not a plain byte-level BPE")
    bpe = Tokenizer.from_buffer(model).model

    def encode_many(words: list[str]) -> list[bytes]:
        return [array.array("I", [t.id for t in bpe.tokenize(w)]).tobytes() for w in words]

    return WordTable(encode_many)


def _ids(batch: pa.RecordBatch, model: bytes, end_id: int) -> list[bytes]:
    encoder = per_worker(("token_files", hash(model)), lambda: _encoder(model))
    end = array.array("I", [end_id]).tobytes()
    return [x + end for x in encoder.encode([t or "" for t in batch.column("text").to_pylist()])]


def train_dictionary(docs: DataFrame, model, end_id: int = END_ID) -> bytes:
    """A zstandard dictionary fitted on the first ids of about ``DICTIONARY_SAMPLES`` documents.

    The documents are those with the lowest hashes of their id. The dictionary decides the size
    of the files, never what they hold. With too few documents to train on it is their plain ids.
    """
    share = min(1.0, DICTIONARY_SAMPLES / max(1, docs.count()))
    picked = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    heads = map_batches(
        picked.select("doc_id", "text"),
        lambda b: {"ids": [x[: 4 * SAMPLE_IDS] for x in _ids(b, model.value, end_id)]},
        "ids binary",
    )
    samples = [bytes(r.ids) for r in heads.limit(2 * DICTIONARY_SAMPLES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the ids, in ascending order of doc_id, as token blocks.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text holds the end
    id alone. Rows without a doc_id come first; rows that share one are ordered by text.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, model, end_id)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first, pending = TaskContext.get().partitionId(), 0, 0, []
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))

        def close() -> pa.RecordBatch:
            ids, frames, counts = zip(*pending)
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = [shard, block, first, digest, list(ids), offsets, list(counts), b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        types = [pa.int32(), pa.int32(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, pa.binary()]
        names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch, model.value, end_id)):
                pending.append((doc_id, packer.compress(ids), len(ids) // 4))
                size += len(pending[-1][1])
                if size >= BLOCK_BYTES:
                    yield close()
                    block, first, pending, size = block + 1, first + sum(p[2] for p in pending), [], 0
        if pending:
            yield close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    short_batches(ordered).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``doc_ids`` limits the result to some documents; only their frames are then decompressed.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    stored = spark.read.schema("hash string, content binary").parquet(f"{path}/dictionary").first()
    digest, dictionary = stored.hash, bytes(stored.content)
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*[F.lit(x).cast("long") for x in wanted])))

    def documents(batch: pa.RecordBatch) -> dict:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        out: dict[str, list] = {"shard": [], "doc_id": [], "in_shard": [], "n_tokens": [], "ids": []}
        for row in rows_one_by_one(batch):
            if row["dictionary_hash"] != digest:
                raise ValueError("the block was written with another dictionary")
            at = row["first_token"]
            for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["counts"])):
                if wanted is None or doc_id in wanted:
                    frame = row["frames"][row["offsets"][k] : row["offsets"][k + 1]]
                    for name, v in zip(out, (row["shard"], doc_id, at, n, reader.decompress(frame))):
                        out[name].append(v)
                at += n
        return out

    # One row per written part, so the running total over them is small whatever the corpus holds.
    totals = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("shard").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("total")
    )
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    docs = map_batches(blocks, documents, "shard int, doc_id long, in_shard long, n_tokens long, ids binary")
    return docs.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("in_shard")).alias("start"), "n_tokens", "ids"
    )


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` and read them back: place, length and checksum of each document."""
    path = shared_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
