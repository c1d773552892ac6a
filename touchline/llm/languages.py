"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams (one to three characters) in
hashed buckets. Document frequencies are counted over all learning texts. The
weights are learned with the follow-the-regularized-leader method and an
elastic-net penalty, which leaves most of them at zero, from a bounded sample
per language; shards of the sample are learned in parallel and averaged. A
temperature, fitted on a part of the sample that was kept apart, makes the
scores honest probabilities.

Defined results: a text that is null or has no letter gets ``und`` with score 0,
and so does every text if there is nothing to learn from. Ties go to the
language that sorts first. Repeated rows get equal results; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 2000
SHARD_ROWS = 2000
BLOCK = 1 << 20
# Step size, its offset, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
EPOCHS = 3
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of the hashed n-grams of a text, lower-cased and with every
    character that is no letter read as a space; None without letters."""
    counts = np.zeros(BUCKETS, np.int64)
    found = False
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[start : start + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        is_letter = letters()[codes]
        found = found or bool(is_letter.any())
        codes = np.where(is_letter, codes, np.uint32(32))
        # A block is extended by spaces, so that it has n-grams of every length.
        codes = np.concatenate((codes, np.full(2, 32, np.uint32)))
        gram = codes * np.uint32(0x9E3779B1)
        for size in range(3):
            if size:
                gram = (gram[:-1] ^ codes[size:]) * np.uint32(0x85EBCA6B)
            counts += np.bincount(gram >> np.uint32(17), minlength=BUCKETS)
    return counts if found else None


def features(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Buckets and TF-IDF weights of a text, of unit length."""
    counts = ngram_counts(text)
    if counts is None:
        return None
    buckets = np.flatnonzero(counts)
    values = np.log1p(counts[buckets]) * rarity[buckets]
    return buckets, values / (np.sqrt(values @ values) or 1.0)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> np.ndarray:
    """Weights of the follow-the-regularized-leader method, per coordinate."""
    pull, spread = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(pull, spread):
        kept = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
        return -kept / ((BETA + np.sqrt(spread)) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            buckets, values, label = rows[i]
            now = weights(pull[buckets], spread[buckets])
            error = softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            more = spread[buckets] + slope**2
            pull[buckets] += slope - (np.sqrt(more) - np.sqrt(spread[buckets])) / ALPHA * now
            spread[buckets] = more
    return weights(pull, spread)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            if text and (counts := ngram_counts(text)) is not None:
                total += counts > 0
    buckets = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(total[buckets])], ["bucket", "docs"])


def _learned(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, languages: list[str]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            if (row := features(text or "", rarity)) is not None:
                rows.append((*row, languages.index(lang)))
    if rows:
        weights = learn_weights(rows, len(languages)).astype("<f4")
        yield pa.RecordBatch.from_arrays([pa.array([len(rows)]), pa.array([weights.tobytes()], pa.binary())], ["rows", "weights"])


def _scores(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, languages: list[str], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits, labels = [], []
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            if (row := features(text or "", rarity)) is not None:
                logits.append(row[1] @ weights[row[0]])
                labels.append(languages.index(lang))
        yield pa.RecordBatch.from_arrays([pa.array([x.tolist() for x in logits], pa.list_(pa.float64())), pa.array(labels, pa.int32())], ["scores", "label"])


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the known labels most likely."""
    choices = np.geomspace(0.01, 10, 121)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


class LanguageModel:
    """A learned model; ``predict`` gives a text's language and its probability."""

    def __init__(self, languages: list[str], rarity: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.rarity, self.weights, self.temperature = languages, rarity, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        row = features(text, self.rarity) if text and self.languages else None
        if row is None:
            return UNDETERMINED, 0.0
        chances = softmax(row[1] @ self.weights[row[0]] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def learn_languages(texts: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages in ``texts(key, text, lang)``.

    About ``sample_per_language`` texts of each language, picked by a hash of
    ``key``, fit the classifier; document frequencies use all texts.
    """
    texts = texts.where("lang is not null")
    sizes = {row.lang: row["count"] for row in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = texts.select("text").mapInArrow(_document_counts, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect()
    seen = np.zeros(BUCKETS)
    for row in counts:
        seen[row.bucket] = row.docs
    rarity = np.log((1 + sum(sizes.values())) / (1 + seen)) + 1

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))]) if sizes else F.create_map()
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003
    if not sizes:
        return LanguageModel([], rarity, np.zeros((BUCKETS, 0)), 1.0)
    sample = texts.where(draw < share[F.col("lang")]).select("text", "lang", F.pmod(F.xxhash64("key", F.lit("part")), F.lit(5)).alias("part")).checkpoint()
    shards = -(-sum(min(n, sample_per_language) for n in sizes.values()) // SHARD_ROWS)
    learned = (
        sample.where("part > 0")
        .repartition(shards)
        .mapInArrow(lambda batches: _learned(batches, rarity, languages), "rows long, weights binary")
        .collect()
    )
    if not learned:
        return LanguageModel([], rarity, np.zeros((BUCKETS, 0)), 1.0)
    weights = sum(row.rows * np.frombuffer(row.weights, "<f4").reshape(BUCKETS, -1) for row in learned) / sum(row.rows for row in learned)
    apart = sample.where("part = 0").mapInArrow(lambda batches: _scores(batches, rarity, languages, weights), "scores array<double>, label int").collect()
    temperature = best_temperature(np.array([r.scores for r in apart]), np.array([r.label for r in apart])) if apart else 1.0
    return LanguageModel(languages, rarity, weights, temperature)


def _predictions(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.predict(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``. The model learns
    from the rows that meet the condition ``learn_from`` and name a language."""
    known = docs.where(learn_from).select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    model = learn_languages(known)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _predictions(batches, model), "doc_id long, lang_pred string, score double")
