"""Packing: every id exactly once, full windows, balanced steps."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aspectra.llm.packing import pack_sequences
from aspectra.llm.tokens import byte_encoder, read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def made_up_texts(n: int, seed: int = 3) -> list[str]:
    """Random text made up for the test: words, odd spaces, symbols and special strings."""
    rng = random.Random(seed)
    parts = ["the", "can't", "Ünï", "日本語", "  ", "\n\n", " \t", "12345", "$$$", "<|endoftext|>",
             " ", " x", "é", "\x1c", "'s", "a" * 50, "🙂", "\r\n "]
    return [" ".join(rng.choices(parts, k=rng.choice([0, 1, 5, 60]))) for _ in range(n)]


def test_ids_equal_the_library(library):
    encode = byte_encoder(read_tokenizer(PATH))
    for text in made_up_texts(400):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_id_lies_in_one_piece(spark, library):
    texts = [*made_up_texts(300), None, "", "word " * 9000, "word " * 9000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int").repartition(3)
    rows = pack_sequences(docs, read_tokenizer(PATH)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    padded = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= r.window
        padded += at < r.window
    assert padded <= 3  # one for each task at most


def test_no_rows_and_null_ids(spark):
    definition = read_tokenizer(PATH)
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string"), definition).count() == 0
    rows = pack_sequences(spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string"),
                          definition).collect()
    assert sum(r.length for r in rows) == 4
