"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The model is serialised straight from the vocabulary: each token is a piece spelled in the byte
alphabet and scored by its negative rank, so the merge with the lowest rank wins, as in the
vocabulary's own merge order. Nothing is normalised. Piece ids equal ranks; the unknown piece,
which the model format asks for, comes after them and never occurs, as every byte is a piece.
"""

from __future__ import annotations

import array
import base64
import os

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tidemark.llm.common import map_batches, per_worker
from tidemark.llm.pretokens import PieceEncoder, spelled


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), in order of rank."""
    tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, data.splitlines()) if token}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("the ranks have gaps")
    return [tokens[i] for i in range(len(tokens))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    model = model_pb2.ModelProto()
    kinds = model_pb2.ModelProto.SentencePiece
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=spelled(token), score=-rank, type=kinds.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    plain = model.normalizer_spec
    plain.name, plain.add_dummy_prefix, plain.remove_extra_whitespaces, plain.escape_whitespaces = "identity", *[False] * 3
    return model.SerializeToString()


def _encoder(ranks: bytes) -> PieceEncoder:
    tokens = read_ranks(ranks)
    whole = {spelled(t): array.array("I", [i]).tobytes() for i, t in enumerate(tokens)}
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))

    def encode_many(words: list[str]) -> list[bytes]:
        # A pre-token that is itself a token stays whole, also where no chain of merges leads to it.
        rest = [w for w in words if w not in whole]
        merged = dict(zip(rest, processor.encode(rest, num_threads=1)))
        return [whole.get(w) or array.array("I", merged[w]).tobytes() for w in words]

    return PieceEncoder(encode_many, limit=200_000)


def _decoded(ids: bytes | None, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, array.array("I", ids or b"")))


def encode(docs: DataFrame, ranks_file: str, check: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every whole text.

    With ``check`` the ids are decoded again in the same task, into column ``decoded``. A null or empty text has no ids. Repeated rows and rows without a doc_id give a row each.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batch: pa.RecordBatch) -> dict:
        encoder, tokens = per_worker(("bpe", hash(ranks.value)), lambda: (_encoder(ranks.value), read_ranks(ranks.value)))
        ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
        columns = {"doc_id": batch.column("doc_id"), "n_tokens": [len(x) // 4 for x in ids], "ids": ids}
        return columns | ({"decoded": [_decoded(x, tokens) for x in ids]} if check else {})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, run, "doc_id long, n_tokens long, ids binary" + ", decoded binary" * check)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The encoded rows with the bytes their ids stand for, in column ``decoded``."""
    with open(ranks_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batch: pa.RecordBatch) -> dict:
        tokens = per_worker(("bpe tokens", hash(ranks.value)), lambda: read_ranks(ranks.value))
        ids = batch.column("ids").to_pylist()
        columns = {name: batch.column(name) for name in ("doc_id", "n_tokens", "ids")}
        return columns | {"decoded": [_decoded(x, tokens) for x in ids]}

    return map_batches(
        encoded.select("doc_id", "n_tokens", "ids"), run, "doc_id long, n_tokens long, ids binary, decoded binary"
    )


def ranks_path() -> str:
    """The multilingual rank file in the tokenizer folder of the environment."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def digests(docs: DataFrame, ranks_file: str, with_ids: bool = False) -> DataFrame:
    """Length and digests of the ids of every text and of what they decode to; with the ids too if asked."""
    return encode(docs, ranks_file, check=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *["ids"] * with_ids,
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``; returns the digests of both."""
    return digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_path())
