"""Token counts of documents, with a cache of counts by content.

The cache is a Parquet folder of content digests, tokenizer digests and
counts.  Documents look up their digest in it; only distinct contents that are
missing are encoded, and their counts are appended.  Counting a corpus again
after it has grown encodes only what is new, and another version of the
tokenizer never sees counts of this one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.operators.key_filter import probably_listed
from aspectra.session import cut_lineage, discard

CACHE = "tokenizer string, digest binary, n_tokens long"
#: A worker remembers the counts of this many words before it starts afresh,
#: and only of words of up to so many characters: about 40 MB.
REMEMBERED_WORDS, REMEMBERED_CHARS = 250_000, 40


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, *, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``digest``.

    ``tokenizer`` is the text of a tokenizer file for the tokenizers library,
    ``cache`` the cache's folder, which is made if it is missing.  Counts are
    those of the whole text without added begin and end tokens.  Null texts
    count as empty.  Rows without an id or with a repeated one are counted
    like all others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    if spaces_dont_count(tokenizer):
        content = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    else:
        content = text
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    keyed = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")))
    distinct = keyed.select("digest").distinct()

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        # Two runs at once may both have appended a count; they are equal.
        return (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    # Digests are looked up first, so that only texts that are missing move.
    missing = cut_lineage(distinct.join(known(), "digest", "left_anti"))
    texts = probably_listed(docs.select(digest.alias("digest"), content.alias("content")),
                            F.col("digest"), missing, "digest")
    texts = texts.dropDuplicates(["digest"]).join(missing, "digest", "left_semi")
    _encode(texts, tokenizer).select(F.lit(version).alias("tokenizer"), "digest", "n_tokens") \
        .write.mode("append").parquet(cache)
    # Both sides are stored, so that the rows of a text with many copies can be split.
    counts = cut_lineage(known().join(distinct, "digest", "left_semi"))
    discard(missing)
    return keyed.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
        F.lower(F.hex("digest")).alias("digest"))


def spaces_dont_count(tokenizer: str) -> bool:
    """Whether the tokenizer itself makes one space of every run of white space, and drops it."""
    spec = json.loads(tokenizer)
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    squeezes = any(s.get("pattern") == {"Regex": r"\s+"} and s.get("content") == " " for s in steps)
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    drops = any(s.get("behavior") == "Removed" and s.get("invert") for s in splits)
    return squeezes and drops


def _encode(texts: DataFrame, tokenizer: str) -> DataFrame:
    by_word = spaces_dont_count(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer)

        def count(texts: list[str]) -> list[int]:
            return [len(library.encode(text, add_special_tokens=False).ids) for text in texts]

        counts: dict[str, int] = {}

        def count_words(text: str) -> int:
            # No token spans a space, so a text has the tokens of its words.
            total = 0
            for word in text.split(" "):
                n = counts.get(word)
                if n is None:
                    n = count([word])[0]
                    if len(counts) >= REMEMBERED_WORDS:
                        counts.clear()
                    if len(word) <= REMEMBERED_CHARS:
                        counts[word] = n
                total += n
            return total

        for batch in batches:
            texts = batch["content"]
            yield pd.DataFrame({"digest": batch["digest"],
                                "n_tokens": [count_words(t) for t in texts] if by_word else count(texts)})

    return texts.mapInPandas(run, "digest binary, n_tokens long")
