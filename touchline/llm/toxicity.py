"""Toxicity of texts by a subsequence string kernel and a support vector machine.

The kernel of two words counts the subsequences of four letters that they share,
also with gaps, where each gap costs weight. The start of a word counts as a
letter. So an insult is recognised with other endings, with characters put in
between, and spelled letter by letter. Kernel values are taken against a set of
landmark words (the Nyström method), which turns the kernel machine into a
linear one, and its decision into one weight per subsequence.

Labels belong to whole texts, but an insult is a word. The words that occur in
far more of the toxic texts than chance explains are the examples, words of
clean texts the counterexamples. A logistic curve turns the four highest scores
of different words of a text, and its number of words, into a probability.

Defined results: null and empty texts score like a text without any insult. Rows are
scored independently, so repeated rows score alike; other columns are ignored. If
the labels have one class only, every text scores 0 or 1 accordingly; without
labels every text scores 0.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_PER_CLASS = 4000
LANDMARKS = 600
EXAMPLES = 4000
COUNTEREXAMPLES = 20_000
# An example is this many standard deviations, and this many times, more frequent
# in toxic texts than in clean ones.
LEAST_EXCESS, LEAST_RATIO = 3.0, 3.0
# Offsets of the later letters of a subsequence, and the cost of each letter of length.
STEPS = ((1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4))
DECAY = 0.6
CODE_BITS = 20
# Longer texts and words are read in pieces of this length, which overlap, so that no
# insult is cut in all of them.
BLOCK, BLOCK_OVERLAP = 1 << 19, 400
LONGEST_WORD = 40
TOP_WORDS = 4
PENALTY = 10.0


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """Letters as numbers from 2 to 63, a-z apart from each other; 0 for
    characters that are no letter. The number 1 marks the start of a word."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = code - 95 if 97 <= code <= 122 else 28 + code % 36
    return table


@lru_cache(maxsize=1)
def word_norms() -> np.ndarray:
    """Norm of a word of each length in the kernel's feature space."""
    lengths = np.arange(LONGEST_WORD + 2)
    return np.sqrt(sum(DECAY ** (2 * steps[-1]) * np.maximum(lengths - steps[-1], 0) for steps in STEPS) + 1e-9)


def read_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers of a text, each word led by a 1, and where words start.

    White space ends a word, but not between characters that stand alone, so that
    "b a d" is one word. Other characters are skipped. Words of over 40 letters are
    read as pieces of 40, each of which starts in the middle of the one before."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = symbols()[codes]
    space = np.concatenate(([True, True], (codes <= 32) | (codes == 160), [True, True]))
    alone = space[:-2] & ~space[1:-1] & space[2:]
    ends = space[2:-2] & ~(alone[:-2] & alone[2:])
    word = np.cumsum(ends)[letter > 0]
    letter = letter[letter > 0]
    starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1]))) if len(word) else np.empty(0, np.int64)
    bounds = np.append(starts, len(letter))
    if len(starts) and np.diff(bounds).max() > LONGEST_WORD:
        half, lengths = LONGEST_WORD // 2, np.diff(bounds)
        pieces = np.where(lengths <= LONGEST_WORD, 1, -(-(lengths - half) // half))
        number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(starts, pieces) + number * half
        size = np.minimum(begin + LONGEST_WORD, np.repeat(bounds[1:], pieces)) - begin
        starts = np.cumsum(size) - size
        letter = letter[np.repeat(begin - starts, size) + np.arange(size.sum())]
    return np.insert(letter, starts, 1), starts + np.arange(len(starts))


def subsequences(letter: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: hashed codes of the subsequences that start at each
    letter, whether they lie within one word, and their weight."""
    word = np.zeros(len(letter), np.int32)
    word[starts] = 1
    word = np.cumsum(word, dtype=np.int32)
    letter = letter.astype(np.uint32)
    for steps in STEPS:
        size = max(0, len(letter) - steps[-1])
        code = letter[:size]
        for step in steps:
            code = (code << np.uint32(6)) | letter[step : step + size]
        whole = word[:size] == word[steps[-1] : steps[-1] + size]
        yield (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - CODE_BITS), whole, DECAY ** steps[-1]


def word_scores(text: str, weights: np.ndarray) -> np.ndarray:
    """Score of every word of a text."""
    letter, starts = read_words(text)
    if not len(starts):
        return np.empty(0, np.float32)
    total = np.zeros(len(letter), np.float32)
    for codes, whole, weight in subsequences(letter, starts):
        total[: len(codes)] += weights[codes] * whole * np.float32(weight)
    return np.add.reduceat(total, starts) / word_norms()[np.diff(np.append(starts, len(letter)))]


def text_features(text: str | None, weights: np.ndarray) -> np.ndarray:
    """Input of the logistic curve: the highest scores of different words, their
    squares, the logarithm of the number of words, and products with it."""
    best, count, text = np.zeros(TOP_WORDS), 0, text or ""
    for block in range(0, max(1, len(text) - BLOCK_OVERLAP), BLOCK - BLOCK_OVERLAP):
        scores = word_scores(text[block : block + BLOCK], weights)
        count += len(scores)
        # Equal scores are nearly always the same word again.
        best = np.unique(np.concatenate((best, np.round(scores[scores > 0], 4))))[-TOP_WORDS:]
        best = np.concatenate((np.zeros(TOP_WORDS - len(best)), best))
    length = np.log1p(count)
    return np.concatenate(([1.0, length], best, best**2, best[-2:] * length))


class Kernel:
    """Nyström map of words onto landmark words."""

    def __init__(self, landmarks: list[str]):
        self.place = np.zeros(1 << CODE_BITS, np.int32)
        codes = [self._features(word) for word in landmarks]
        self.known = np.unique(np.concatenate([c for c, _ in codes]))
        self.place[self.known] = np.arange(1, len(self.known) + 1)
        self.rows = self._matrix(codes)
        values, vectors = np.linalg.eigh(self.rows @ self.rows.T)
        kept = values > 1e-6 * values.max()
        self.root = vectors[:, kept] / np.sqrt(values[kept])
        self.onto = self.rows.T @ self.root

    @staticmethod
    def _features(word: str) -> tuple[np.ndarray, np.ndarray]:
        """Codes and weights of a word's subsequences, scaled by its norm."""
        letter, starts = read_words(word)
        found = [(codes[whole], np.full(whole.sum(), weight)) for codes, whole, weight in subsequences(letter, starts)]
        return np.concatenate([c for c, _ in found]), np.concatenate([w for _, w in found]) / word_norms()[min(LONGEST_WORD + 1, len(letter))]

    def _matrix(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        rows = np.zeros((len(features), len(self.known) + 1))
        for row, (codes, values) in zip(rows, features):
            np.add.at(row, self.place[codes], values)
        rows[:, 0] = 0
        return rows

    def map(self, words: list[str], at_once: int = 1000) -> np.ndarray:
        parts = [words[i : i + at_once] for i in range(0, len(words), at_once)]
        return np.concatenate([self._matrix([self._features(w) for w in part]) @ self.onto for part in parts])

    def weights(self, direction: np.ndarray) -> np.ndarray:
        """The linear decision as one weight per subsequence."""
        weights = np.zeros(1 << CODE_BITS, np.float32)
        weights[self.known] = (self.onto @ direction)[1:]
        return weights


def support_vectors(rows: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Direction of a linear support vector machine with squared hinge loss and
    a fixed offset of -0.5, by Newton steps over the rows inside the margin."""
    direction, inside = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(50):
        active, cost = rows[inside], costs[inside] * PENALTY
        target = signs[inside] + 0.5
        direction = np.linalg.solve(np.eye(rows.shape[1]) + active.T @ (active * cost[:, None]), active.T @ (cost * target))
        now = signs * (rows @ direction - 0.5) < 1
        if np.array_equal(now, inside):
            break
        inside = now
    return direction


class ToxicityModel:
    """Subsequence weights and the curve over ``text_features``; without weights
    every text scores alike."""

    def __init__(self, weights: np.ndarray | None, curve: np.ndarray):
        self.weights, self.curve = weights, curve

    def score(self, text: str | None) -> float:
        features = 1.0 if self.weights is None else text_features(text, self.weights)
        return float(1 / (1 + np.exp(-np.clip(np.sum(self.curve * features), -500, 500))))


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton steps."""
    curve = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -500, 500)))
        slope = rows.T @ (chance - labels) + 0.01 * curve
        bend = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(len(curve))
        step = np.linalg.solve(bend, slope)
        curve -= step
        if np.abs(step).max() < 1e-6:
            break
    return curve


def _marked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with the smallest checksum of their runs of four words."""
    for batch in batches:
        runs = []
        for text in batch.column("text").to_pylist():
            words = (text or "").split()
            runs.append(min(zlib.crc32(" ".join(words[i : i + 4]).encode()) for i in range(max(1, len(words) - 3))))
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), pa.array(runs, pa.int64())], ["text", "toxic", "run"])


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted({"".join(filter(str.isalpha, word)) for word in (text or "").lower().split()} - {""}) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], ["toxic", "words"])


def _features_of(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [text_features(text, weights).tolist() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(features, pa.list_(pa.float64()))], ["toxic", "features"])


def learn_toxicity(texts: DataFrame) -> ToxicityModel:
    """A model of the labelled ``texts(text, toxic)``, which should be a sample
    of bounded size."""
    # Copies of one text would pass off all its words as insults. Near copies nearly
    # always share the smallest hash of their runs of four words; one of them counts.
    sample = texts.select("text", "toxic").mapInArrow(_marked_runs, "text string, toxic boolean, run long").dropDuplicates(["toxic", "run"])
    sample = sample.select("text", "toxic").checkpoint()
    sizes = {bool(row.toxic): row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(None, np.array([50.0 if True in sizes else -50.0]))

    words = sample.mapInArrow(_word_lists, "toxic boolean, words array<string>")
    counts = (
        words.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic_texts"), F.count_if(~F.col("toxic")).alias("clean_texts"))
    )
    expected = (F.col("toxic_texts") + F.col("clean_texts")) * sizes[True] / sum(sizes.values())
    ratio = (F.col("toxic_texts") + 0.5) / sizes[True] / ((F.col("clean_texts") + 0.5) / sizes[False])
    counts = counts.withColumns({"excess": (F.col("toxic_texts") - expected) / F.sqrt(expected + 1), "ratio": ratio}).checkpoint()
    marks = (F.col("excess") >= LEAST_EXCESS) & (F.col("ratio") >= LEAST_RATIO) & (F.length("word") >= 3)
    insults = [row.word for row in counts.where(marks).orderBy(F.desc("excess"), "word").limit(EXAMPLES).select("word").collect()]
    plain = counts.where((F.col("clean_texts") > 0) & (F.col("ratio") < LEAST_RATIO))
    others = [row.word for row in plain.orderBy(F.xxhash64("word"), "word").limit(COUNTEREXAMPLES).select("word").collect()]
    if not insults or not others:
        return ToxicityModel(None, np.array([np.log(sizes[True] / sizes[False])]))

    kernel = Kernel(insults[: LANDMARKS // 2] + others[: LANDMARKS // 2])
    signs = np.array([1.0] * len(insults) + [-1.0] * len(others))
    # Both classes of words weigh the same.
    costs = np.where(signs > 0, len(others) / len(insults), 1.0)
    weights = kernel.weights(support_vectors(kernel.map(insults + others), signs, costs))
    rows = sample.mapInArrow(lambda batches: _features_of(batches, weights), "toxic boolean, features array<double>").collect()
    return ToxicityModel(weights, _logistic(np.array([row.features for row in rows]), np.array([float(row.toxic) for row in rows])))


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str, text_col: str, per_class: int) -> DataFrame:
    """``key, text, toxic`` of about ``per_class`` labelled texts of each class.

    ``learn_from`` is a condition on ``labels(key, toxic)``. The sample's size is
    bounded, so its keys are sent to the documents, not the other way round."""
    labels = labels.where("toxic is not null and key is not null").where(learn_from)
    labels = labels.groupBy("key").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("toxic"), per_class / max(1, sizes.get(True, 1))).otherwise(per_class / max(1, sizes.get(False, 1)))
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(labels.where(draw < share)), "key")


def _toxicity(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; a higher score is more toxic."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(lambda batches: _toxicity(batches, model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score 0.5 or more, all columns kept."""

    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) < 0.5 for text in texts], dtype=bool)

    return docs.where(F.pandas_udf(clean, "boolean")(F.col(text_col)))
