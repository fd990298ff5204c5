"""Encoding through the word table against the tokenizers library, on texts made up for the test."""

from __future__ import annotations

import array
import os
import random
from pathlib import Path

import tokenizers

from tidemark.llm import wordtable
from tidemark.llm.token_files import _encoder

PARTS = ["a", "b", "é", " ", "  ", "\n", " \n", "'s", "1", ",", "Ж", "語", "\t", "'ll", "x" * 300, "word", "word, ", " word. "]


def test_ids_equal_the_library(monkeypatch):
    path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    library, draw = tokenizers.Tokenizer.from_file(str(path)), random.Random(3)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 40))) for _ in range(2000)]
    texts += ["", " ", "  ", "x" * 5000 + " a", "a" * 300 + " b " + "a" * 300, "word and more words " * 20_000]
    want = [array.array("I", library.encode(x, add_special_tokens=False).ids).tobytes() for x in texts]
    encoder = _encoder(path.read_bytes())
    assert encoder.encode(texts) == want == encoder.encode(texts)
    # Small groups and a full table.
    monkeypatch.setattr(wordtable, "GROUP_CHARS", 500)
    small = _encoder(path.read_bytes())
    small._limit = 100
    assert small.encode(texts) == want
