"""The languages of texts, also of texts that change their language.

A word scores by its letter trigrams, whose frequencies in each language are
learnt from labelled documents.  The script of a word leaves only the languages
that are written in it.  The Viterbi path through all words of a text, with a
penalty for each change of language, cuts the text into spans; single foreign
words and names don't start a span.  The language with most letters is that of
the text.

Learning takes a bounded sample of labelled documents; everything else covers
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm.rows import map_rows

#: First code points of scripts and of what follows them, in order.
SCRIPTS = (("latin", 0x0), ("greek", 0x370), ("cyrillic", 0x400), ("armenian", 0x530), ("hebrew", 0x590),
           ("arabic", 0x600), ("other", 0x700), ("arabic", 0x750), ("other", 0x780), ("arabic", 0x8A0),
           ("devanagari", 0x900), ("bengali", 0x980), ("gurmukhi", 0xA00), ("gujarati", 0xA80), ("other", 0xB00),
           ("tamil", 0xB80), ("telugu", 0xC00), ("kannada", 0xC80), ("malayalam", 0xD00), ("sinhala", 0xD80),
           ("thai", 0xE00), ("lao", 0xE80), ("tibetan", 0xF00), ("burmese", 0x1000), ("georgian", 0x10A0),
           ("hangul", 0x1100), ("ethiopic", 0x1200), ("other", 0x13A0), ("khmer", 0x1780), ("mongolian", 0x1800),
           ("other", 0x18B0), ("latin", 0x1E00), ("greek", 0x1F00), ("other", 0x2000), ("kana", 0x3040),
           ("other", 0x3100), ("hangul", 0x3130), ("other", 0x3190), ("kana", 0x31F0), ("other", 0x3200),
           ("han", 0x3400), ("other", 0xA000), ("hangul", 0xAC00), ("other", 0xD7B0), ("han", 0xF900),
           ("latin", 0xFB00), ("hebrew", 0xFB1D), ("arabic", 0xFB50), ("other", 0xFE00), ("arabic", 0xFE70),
           ("latin", 0xFF00), ("kana", 0xFF66), ("hangul", 0xFFA0), ("other", 0x10000), ("han", 0x20000))
SCRIPT_NAMES = sorted({name for name, _ in SCRIPTS})

BUCKETS = 2**16
#: A language is a candidate for a script that holds at least this share of its letters.
USED_SCRIPT = 0.01
#: What a language loses on a word whose script it doesn't use.
WRONG_SCRIPT = -30.0
#: A change of language must gain as much in log-likelihood.
SWITCHING = 12.0
#: Labelled documents of each language that learning reads on average, and their longest text.
SAMPLE, SAMPLE_CHARS = 2000, 20_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point: 0 if it is no letter, else 1 plus the number of its script."""
    scripts = np.zeros(0x110000, np.uint8)
    ends = [first for _, first in SCRIPTS[1:]] + [0x110000]
    for (name, first), end in zip(SCRIPTS, ends):
        scripts[first:end] = 1 + SCRIPT_NAMES.index(name)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    marks = [*range(0x300, 0x370), *range(0x900, 0x1100)]  # combining marks and vowel signs belong to words
    letter[marks] |= np.fromiter((not chr(c).isascii() and not chr(c).isdigit() for c in marks), bool, len(marks))
    return scripts * letter


@dataclass
class Words:
    """The words of a text: where each starts and ends, its script, and the trigrams of its letters."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray  # the place of each word's first trigram


def read_words(text: str) -> Words:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    script = _letters()[codes]
    inside = np.concatenate([[False], script > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Small letters, so far as they have the length of the large ones.
    lower = text.lower()
    if len(lower) == len(text):
        codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.concatenate([[0], np.where(inside[1:-1], codes, 0), [0]]).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1] * np.uint32(0x85EBCA77)
             ^ padded[2:] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(16)
    lengths = ends - starts
    return Words(starts, ends, script[starts] - 1, mixed[inside[1:-1]], np.cumsum(lengths) - lengths)


@dataclass
class LanguageModel:
    """Languages with the weight of each trigram, and what they lose on words of each script."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def path(self, words: Words) -> np.ndarray:
        """The language of each word on the best path through the text."""
        scores = np.add.reduceat(self.weights[words.trigrams], words.first, axis=0) + self.scripts[words.scripts]
        main = int(scores.sum(axis=0).argmax())
        gains = np.cumsum(scores - scores[:, [main]], axis=0)
        # If no run of words gains a penalty by another language, no path beats the one without changes.
        lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0.0)
        if (gains - lowest).max() <= SWITCHING:
            return np.full(len(scores), main)
        return viterbi(scores)


def viterbi(scores: np.ndarray, switching: float = SWITCHING) -> np.ndarray:
    """The best row of states for ``scores`` (steps by states), where each change costs ``switching``."""
    best = scores[0].tolist()
    came = []
    for row in scores[1:].tolist():
        top = max(range(len(best)), key=best.__getitem__)
        change = best[top] - switching
        came.append([top if change > b else i for i, b in enumerate(best)])
        best = [max(b, change) + s for b, s in zip(best, row)]
    state = max(range(len(best)), key=best.__getitem__)
    path = [state]
    for row in reversed(came):
        path.append(state := row[state])
    return np.array(path[::-1])


def train_languages(docs: DataFrame, *, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``sample`` documents of each language, taken by a hash of id and text.

    Null texts and languages are skipped, as are texts beyond ``SAMPLE_CHARS``.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                       F.xxhash64(F.lit("language"), id_col, text_col).alias("draw"))
    rows = rows.where(F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), np.float32))
    share = F.element_at(F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, sample / n))), F.col("lang"))
    chosen = rows.where(F.pmod("draw", F.lit(1_000_000)) < share * 1_000_000).select("lang", "text")
    names = sorted(counts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigrams = {lang: np.zeros(BUCKETS, np.int64) for lang in names}
        scripts = {lang: np.zeros(len(SCRIPT_NAMES), np.int64) for lang in names}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = read_words(text)
                trigrams[lang] += np.bincount(words.trigrams, minlength=BUCKETS)
                scripts[lang] += np.bincount(words.scripts, words.ends - words.starts, len(SCRIPT_NAMES)).astype(int)
        yield pd.DataFrame({"lang": names, "trigrams": [trigrams[lang].tolist() for lang in names],
                            "scripts": [scripts[lang].tolist() for lang in names]})

    # The sample is bounded, so one task can count it.
    found = chosen.repartition(1).mapInPandas(count, "lang string, trigrams array<long>, scripts array<long>")
    found = {r["lang"]: r for r in found.collect()}
    trigrams = np.array([found[lang]["trigrams"] for lang in names], float).T + 0.5
    scripts = np.array([found[lang]["scripts"] for lang in names], float).T
    used = scripts >= USED_SCRIPT * np.maximum(scripts.sum(axis=0), 1)
    # A script that no language uses rules out none.
    lost = np.where(used | ~used.any(axis=1, keepdims=True), 0.0, WRONG_SCRIPT)
    weights = np.log(trigrams / trigrams.sum(axis=0))
    return LanguageModel(names, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32), lost)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang``, ``score`` and ``spans``.

    ``spans`` lists each run of one language with its first character and the
    one behind its last word.  ``lang`` has most letters, ``score`` says which
    share.  Null texts and those without letters are ``und`` with a score of 0
    and no spans, as is everything if the model knows no language.  Rows can
    repeat; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB for each language

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = read_words(text or "")
                if not len(words.starts) or not model.languages:
                    rows.append((UNKNOWN, 0.0, []))
                    continue
                path = model.path(words)
                letters = np.bincount(path, words.ends - words.starts, len(model.languages))
                turns = np.flatnonzero(np.diff(path)) + 1
                firsts, lasts = [0, *turns.tolist()], [*(turns - 1).tolist(), len(path) - 1]
                spans = [{"lang": model.languages[path[a]], "start": int(words.starts[a]), "end": int(words.ends[b])}
                         for a, b in zip(firsts, lasts)]
                main = int(letters.argmax())
                rows.append((model.languages[main], float(letters[main] / letters.sum()), spans))
            yield pd.concat([batch[["id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["lang", "score", "spans"])], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, run, "lang string, score double, spans array<struct<lang: string, start: int, end: int>>"
                    ).withColumnRenamed("id", id_col)
