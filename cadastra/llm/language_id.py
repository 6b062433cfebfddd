"""Language identification by logistic regression on character n-grams.

A text is lower-cased and its n-grams of one to three characters are hashed into ``BUCKETS``
features, weighted by term frequency and inverse document frequency and scaled to unit
length. The document frequencies come from every training document. The classifier is a
sparse multinomial logistic regression trained by follow-the-regularised-leader with an
elastic-net penalty, which leaves rare features at exactly zero. Its bounded training sample
takes up to ``per_language`` documents of each language, chosen by a hash of their text. A
fifth of the sample is kept aside to fit one temperature, so that scores are probabilities.

Edge cases: a text that is NULL or has no letter gets ``und`` with score 0, and so does every
text when no labelled row exists; rows with a NULL label teach nothing; repeated rows are
scored each; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import limit_batches

BUCKETS = 1 << 15
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_CHUNK = 1 << 18


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features present in a text and how often, over the whole text in bounded steps."""
    total = np.zeros(BUCKETS, np.int64)
    text = text.lower()
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(text[at:at + _CHUNK + 2].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        gram, size = np.zeros(len(codes), np.uint64), min(_CHUNK, len(text) - at)
        for n in range(3):  # an n-gram belongs to the step it starts in
            gram = gram[:len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(1)
            mixed = gram[:size] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 15)
            total += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    present = np.flatnonzero(total)
    return present, total[present]


@dataclass
class LanguageModel:
    """``weights`` is BUCKETS x languages; ``idf`` per feature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        present, times = ngram_counts(text)
        values = (1 + np.log(times)) * self.idf[present]
        norm = np.sqrt(values @ values)
        return present, values / norm if norm else values

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        present, values = self.features(text)
        chances = _softmax(values @ self.weights[present] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, epochs: int = 3,
               alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, seed: int = 7) -> np.ndarray:
    """Follow-the-regularised-leader, one coordinate step size per weight.

    ``z`` gathers the gradients and ``n`` their squares. A weight is read off them when a row
    needs it, and is zero while its ``z`` stays within the lasso penalty ``l1``.
    """
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0.0, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(ns)) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, values = rows[row]
            w = weights(z[at], n[at])
            error = _softmax(values @ w)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            squared = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / alpha * w
            n[at] = squared
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest, by golden-section search on its logarithm."""
    # an error that a larger sample might show keeps the scores below certainty
    doubt = 1 / (len(labels) + 2)
    aim = np.full(scores.shape, doubt / max(1, scores.shape[1] - 1))
    aim[np.arange(len(labels)), labels] = 1 - doubt

    def loss(log_t: float) -> float:
        return -(aim * np.log(np.maximum(_softmax(scores / np.exp(log_t)), 1e-12))).sum(axis=1).mean()

    low, high, ratio = np.log(0.02), np.log(20.0), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def fit(training: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Learn from labelled rows: document frequencies from all, weights from the bounded sample."""
    limit_batches(training.sparkSession)
    labelled = (training.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang"))
                .where(F.col("text").isNotNull() & F.col("lang").isNotNull()))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held[ngram_counts(text.as_py())[0]] += 1
                docs += 1
        if docs:
            used = np.flatnonzero(held)
            yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(held[used], docs))], names=["feature", "n"])

    counted = (labelled.select("text").mapInArrow(frequencies, "feature bigint, n bigint")
               .groupBy("feature").agg(F.sum("n").alias("n")).toPandas())  # BUCKETS + 1 rows at most
    held = np.zeros(BUCKETS + 1)
    held[counted["feature"].to_numpy(np.int64)] = counted["n"]
    idf = 1 + np.log((1 + held[-1]) / (1 + held[:-1]))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [ngram_counts(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array([r[0].astype(np.int16) for r in rows], pa.list_(pa.int16())),
                                   pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))],
                                  names=["lang", "rank", "features", "times"])

    # only hashes are ranked; the texts of the sample are fetched afterwards
    key = F.xxhash64("text")
    ranked = (labelled.select("lang", key.alias("key")).distinct()
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
              .where(F.col("rank") <= per_language))
    # at most per_language rows for each language, as the model has a column for each
    chosen = (labelled.withColumn("key", key).join(F.broadcast(ranked), ["lang", "key"])
              .groupBy("lang", "rank").agg(F.first("text").alias("text")).select("lang", "text", "rank"))
    sample = (chosen.mapInArrow(sampled, "lang string, rank int, features array<smallint>, times array<int>")
              .toPandas().sort_values(["rank", "lang"], ignore_index=True))
    languages = sorted(sample["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    if not languages:
        return model
    rows = []
    for at, times in zip(sample["features"], sample["times"]):
        values = (1 + np.log(times)) * idf[at]
        rows.append((at, values / max(np.sqrt(values @ values), 1e-12)))
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    aside = sample["rank"].to_numpy() % 5 == 0
    taught = np.flatnonzero(~aside)
    model.weights = train_ftrl([rows[i] for i in taught], labels[taught], len(languages))
    if aside.any():
        scores = np.array([rows[i][1] @ model.weights[rows[i][0]] for i in np.flatnonzero(aside)])
        model.temperature = fit_temperature(scores, labels[aside])
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its calibrated probability ``score``, replacing columns of those names."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages numbers

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    scored = docs.select(F.struct("*").alias("row"), run(F.col(text_col)).alias("found"))
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return scored.select(*others, "found.lang_pred", "found.score")
