"""Token ids of texts, from tokenizer files given by path.

A tokenizer file is read on the driver and sent to the tasks as text, so
workers need no copy of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: How byte-level BPE tokenizers of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text."""
    return Path(path).read_text(encoding="utf-8")


@cache
def byte_encoder(definition: str):
    """A function from a text to its ids as a uint32 array, for a byte-level BPE tokenizer.

    The ids are those of the tokenizers library without added begin and end
    tokens; special strings in a text count as special tokens.  The merges run
    in tiktoken, which is about six times as fast.
    """
    import tiktoken

    spec = json.loads(definition)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError("a byte-level BPE tokenizer is needed")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Files write each byte as a printable character: itself, or the next free one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items()
             if word not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str | None) -> np.ndarray:
        return encoding.encode_to_numpy(text or "", allowed_special="all")

    return encode


def in_small_batches(batches: Iterator[pd.DataFrame], column: str, size: int = 8_000_000) -> Iterator[pd.DataFrame]:
    """The rows again, in batches of about ``size`` characters, so that results stay small."""
    for batch in batches:
        part = batch[column].str.len().fillna(0).cumsum() // size
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def with_own_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under fixed names."""
    return docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
