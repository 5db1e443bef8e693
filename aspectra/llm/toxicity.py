"""Toxicity scores from subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so misspelt and
inflected forms share most of their vectors with the words seen in training.
A passage is the mean of its words, and a linear softmax over it says how
likely a toxic document contains it; vectors and softmax are trained together.
A document scores by its most toxic passage, so length doesn't dilute a few
toxic words.  The score is calibrated on labelled documents that the training
didn't see.

Training takes a bounded sample of labelled documents.  Scoring needs one pass
over each whole text and no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
PASSAGE = 3
BUCKETS = 2**18
DIMENSIONS = 8
#: Means of many vectors are short; this brings passages back to a size the softmax can part.
SCALE = 10
DECAY = 0.1
#: Labelled documents of each class that training reads at most, and their longest text.
SAMPLE, SAMPLE_CHARS = 3000, 20_000
REMEMBERED_WORDS = 500_000


def subwords(word: str) -> list[int]:
    """Buckets of the character 3- to 6-grams of the word and of the word itself."""
    raw = f"<{word}>"
    grams = {raw[i:i + n] for n in (3, 4, 5, 6) for i in range(len(raw) - n + 1)} | {raw}
    return [zlib.crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in sorted(grams)]


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket in the softmax, its bias, and the calibration."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def scorer(self):
        """A function from a text to its toxicity, which remembers words."""
        known: dict[str, float] = {}

        def weigh(word: str) -> float:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            value = known[word] = float(self.weights[subwords(word)].mean())
            return value

        def score(text: str | None) -> float:
            words = WORD.findall((text or "").lower())
            values = [known[w] if w in known else weigh(w) for w in words]
            return float(1 / (1 + np.exp(-np.clip(self.slope * self.peak(values) + self.shift, -30, 30))))

        return score

    def peak(self, values: list[float]) -> float:
        """Log-odds of the most toxic passage; of no words at all for an empty text."""
        if not values:
            return self.bias
        sums = np.concatenate([[0.0], np.cumsum(values)])
        n = min(PASSAGE, len(values))
        return float((sums[n:] - sums[:-n]).max()) / PASSAGE + self.bias


def train_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled documents of each class, taken by a hash of their ids.

    Labels or texts that are null are skipped.  Without labels of both classes
    the model gives every text the share of toxic labels.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    by_hash = F.xxhash64(F.lit("toxicity"), id_col)
    chosen = [marked.where(F.col(label_col) == y).orderBy(by_hash, id_col).limit(sample)
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) for y in (0, 1)]
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.length("text") <= SAMPLE_CHARS)
        .join(F.broadcast(chosen[0].union(chosen[1])), "id")  # at most 2 * sample short rows
        .repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "text")
    )

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, marks = [], []
        for batch in batches:
            texts += batch["text"].tolist()
            marks += batch["label"].tolist()
        model = fit(texts, np.array(marks, float))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": model.bias,
                            "slope": model.slope, "shift": model.shift})

    # The sample is bounded, so one task can train on it; the driver gets the weights only.
    found = rows.mapInPandas(train, "weights binary, bias double, slope double, shift double").first()
    if found is None:
        return fit([], np.empty(0))
    return ToxicityModel(np.frombuffer(found["weights"], np.float32), found["bias"], found["slope"], found["shift"])


def fit(texts: list[str], labels: np.ndarray, *, rounds: int = 12, epochs: int = 10, rate: float = 0.05,
        seed: int = 7) -> ToxicityModel:
    """Train on texts with labels 0 and 1; a quarter of each class only calibrates.

    At first all passages of a toxic text count as toxic.  After each round
    only those do that the model finds toxic itself, and the text's most toxic
    one, so harmless passages stop misleading it.
    """
    model = ToxicityModel(np.zeros(BUCKETS, np.float32))
    if len(set(labels.tolist())) < 2:
        model.shift = 30.0 * (2 * labels.mean() - 1) if len(labels) else -30.0
        return model
    number: dict[str, int] = {}
    docs = [np.array([number.setdefault(w, len(number)) for w in WORD.findall((t or "").lower())], np.int64)
            for t in texts]
    grams = [np.array(subwords(w), np.int32) for w in number]
    rng = np.random.default_rng(seed)
    held = np.zeros(len(docs), bool)
    for label in (0, 1):
        held[rng.permutation(np.flatnonzero(labels == label))[::4]] = True
    train = [k for k in range(len(docs)) if not held[k] and len(docs[k])]
    if not train:
        model.shift = float(np.log((labels.mean() + 1e-9) / (1 - labels.mean() + 1e-9)))
        return model

    # An n-gram that only one or two texts have says nothing about others.
    spread = np.zeros(BUCKETS, np.int32)
    for k in train:
        spread[np.unique(np.concatenate([grams[w] for w in np.unique(docs[k])]))] += 1
    useful = np.flatnonzero(spread > 2)
    place = np.full(BUCKETS, -1)
    place[useful] = np.arange(len(useful))
    sizes = np.array([len(g) for g in grams])
    word_of, gram = np.repeat(np.arange(len(grams)), sizes), place[np.concatenate(grams)]
    word_of, gram = word_of[gram >= 0], gram[gram >= 0]

    lengths = np.array([len(docs[k]) for k in train])
    n_passages = -(-lengths // PASSAGE)
    doc = np.repeat(train, n_passages)
    toxic = labels[doc] == 1
    words = np.concatenate([docs[k] for k in train])
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = np.repeat(np.cumsum(n_passages) - n_passages, lengths) + within // PASSAGE

    shapes = ((len(useful), DIMENSIONS), (DIMENSIONS, 2), (2,))
    weights = [rng.normal(0, 0.1, shapes[0]), rng.normal(0, 0.5, shapes[1]), np.zeros(2)]
    moments = [(np.zeros(shape), np.zeros(shape)) for shape in shapes]
    sign = np.array([-1.0, 1.0])
    counts = np.ones(len(doc), bool)
    step = 0
    for _ in range(rounds):
        balance = np.where(toxic, 1 / max(1, (counts & toxic).sum()), 1 / max(1, (counts & ~toxic).sum())) * counts
        for _ in range(epochs):
            vectors, softmax, bias = weights
            direction = softmax @ sign
            by_word = np.bincount(word_of, (vectors @ direction)[gram], len(grams)) / sizes
            logit = SCALE * np.bincount(owner, by_word[words], len(doc)) / PASSAGE + bias @ sign
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * balance
            share = SCALE * np.bincount(words, error[owner], len(grams)) / PASSAGE / sizes
            by_gram = np.bincount(gram, share[word_of], len(useful))
            slopes = (np.outer(by_gram, direction), np.outer(by_gram @ vectors, sign), error.sum() * sign)
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6) + DECAY * w)
        best = np.full(len(docs), -np.inf)
        np.maximum.at(best, doc, logit)
        counts = ~toxic | (logit > 0) & (logit > best[doc] - 3) | (logit == best[doc])
    model.weights[useful] = SCALE * weights[0] @ (weights[1] @ sign)
    model.bias = float(weights[2] @ sign)

    by_word = np.bincount(word_of, model.weights[useful][gram], len(grams)) / sizes
    peaks = np.array([model.peak(by_word[docs[k]].tolist()) for k in np.flatnonzero(held)])
    model.slope, model.shift = calibrate(peaks, labels[held])
    return model


def calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, by Newton steps with a weak prior."""
    spread = values.std() or 1.0
    x = np.column_stack([(values - values.mean()) / spread, np.ones(len(values))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2),
                               x.T @ (labels - p) - 0.05 * w)
        w += step
    return float(w[0] / spread), float(w[1] - w[0] * values.mean() / spread)


def toxicity(text: Column, docs: DataFrame, model: ToxicityModel) -> Column:
    """The score of a text column of ``docs``, from 0 to 1; null texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = sent.value.scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=float)

    return score(text)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` and ``predicted`` (1 from a score of 0.5 on)."""
    scored = docs.select(F.col(id_col), toxicity(F.col(text_col), docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
