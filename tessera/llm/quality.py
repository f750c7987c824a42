"""Quality rules: simple text statistics first, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-gram
frequencies.  It is fitted on a bounded sample of labelled documents, its
scores are turned into probabilities on labelled rows it has not seen (Platt
scaling), and every document is then judged in Arrow batches against a fixed
probability.

Defined results for odd input: a null or blank text has no words, fails the
base rules and is not kept; labels that are null or whose document is missing
are not used; with labels of one class only, every document that passes the
base rules gets that class; repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
SYMBOLS = b"#*$%&|<>"
NOT_A_WORD_CHARACTER = WHITESPACE + bytes(range(0x80, 0xC0))  # the latter continue a code point

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

#: Hash buckets of each of the three feature blocks: words, word pairs, character 4-grams.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
BLOCKS = 3

_rng = np.random.default_rng(20240607)
_WINDOW_FACTORS = _rng.integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_GRAM_FACTOR = np.uint32(0x9E3779B1)

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityModel:
    """Weights per hash bucket, and the line that maps a raw score to log-odds."""

    weights: np.ndarray  # float32, BLOCKS * BUCKETS
    bias: float
    slope: float
    offset: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30)))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW`` words occurring twice or more."""
    n = len(hashes) - WINDOW + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i, factor in enumerate(_WINDOW_FACTORS):
        windows += hashes[i:i + n] * factor
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(starts, append=starts[-1] + WINDOW), WINDOW).sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def feature_buckets(data: bytes, hashes: np.ndarray) -> list[np.ndarray]:
    """Bucket of every word, word pair and character 4-gram of a text."""
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = (hashes[:-1] * _PAIR_FACTOR + hashes[1:]) * _PAIR_FACTOR
    chars = np.frombuffer(data, np.uint8)
    if len(chars) < 4:
        grams = np.empty(0, np.uint32)
    else:
        # four views shifted by a byte each hold every aligned and unaligned 4-gram
        grams = np.concatenate([chars[i:i + (len(chars) - i) // 4 * 4].view("<u4")
                                for i in range(4)]) * _GRAM_FACTOR
    return [hashes >> shift, (pairs >> shift) + BUCKETS,
            (grams >> np.uint32(32 - BUCKET_BITS)) + np.uint32(2 * BUCKETS)]


def raw_score(model: QualityModel, data: bytes, hashes: np.ndarray) -> float:
    """Weights averaged over each block's n-grams, so text length does not matter."""
    return model.bias + sum(float(model.weights[block].mean())
                            for block in feature_buckets(data, hashes) if len(block))


def frequencies(data: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sparse features of a text: buckets and their share within their block."""
    buckets, shares = [], []
    for block in feature_buckets(data, hashes):
        if len(block):
            found, counts = np.unique(block, return_counts=True)
            buckets.append(found.astype(np.int32))
            shares.append((counts / len(block)).astype(np.float32))
    if not buckets:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    return np.concatenate(buckets), np.concatenate(shares)


def fit_weights(rows: np.ndarray, buckets: np.ndarray, shares: np.ndarray, labels: np.ndarray,
                steps: int = 60, rate: float = 2.0, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression by full-batch AdaGrad; ``rows`` gives each feature's row."""
    weights = np.zeros(BLOCKS * BUCKETS)
    gathered = np.full(BLOCKS * BUCKETS, 1e-8)
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(prior / (1 - prior)))
    for _ in range(steps):
        score = bias + np.bincount(rows, weights[buckets] * shares, len(labels))
        error = (1.0 / (1.0 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        gradient = np.bincount(buckets, error[rows] * shares, len(weights)) + decay * weights
        gathered += gradient**2
        weights -= rate * gradient / np.sqrt(gathered)
        bias -= float(error.sum())
    return weights.astype(np.float32), bias


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Platt scaling by Newton steps on smoothed labels."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([scores, np.ones_like(scores)], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ line, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.linalg.solve(curvature, x.T @ (p - goal) + 1e-3 * (line - [1.0, 0.0]))
    return float(line[0]), float(line[1])


def _features_of(text: str):
    """Arrow step: the sparse n-gram shares of each labelled text."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [frequencies(data, word_hashes(data.split()))
                     for data in (value.as_py() or b"" for value in batch[text].cast(pa.binary()))]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([s for _, s in found], pa.list_(pa.float32()))],
                ["label", "buckets", "shares"])
    return step


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 2048, *,
                      doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality") -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Three quarters of the sample fit the weights, the rest the calibration.
    The driver receives only the sparse features of the sample.
    """
    picked = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .dropna().groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    sample = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
              .join(F.broadcast(picked), "id")  # at most sample_rows small rows
              .select("label", "text")
              .mapInArrow(_features_of("text"),
                          "label int, buckets array<int>, shares array<float>").toArrow())
    goal = (sample["label"].to_numpy() > 0).astype(np.float64)
    if not len(goal) or goal.min() == goal.max():
        certain = 10.0 if not len(goal) or goal[0] else -10.0
        return QualityModel(np.zeros(BLOCKS * BUCKETS, np.float32), certain, 1.0, 0.0)
    sizes = sample["buckets"].combine_chunks().value_lengths().to_numpy()
    buckets = sample["buckets"].combine_chunks().flatten().to_numpy()
    shares = sample["shares"].combine_chunks().flatten().to_numpy()
    held_out = np.zeros(len(goal), bool)
    for value in (0.0, 1.0):  # every fourth row of each class
        held_out[np.flatnonzero(goal == value)[3::4]] = True
    if len(set(goal[held_out])) < 2:
        held_out[:] = True
        fitted = np.ones(len(goal), bool)
    else:
        fitted = ~held_out
    rows = np.repeat(np.arange(len(goal), dtype=np.int32), sizes)
    place = (np.cumsum(fitted) - 1).astype(np.int32)
    used = fitted[rows]
    weights, bias = fit_weights(place[rows[used]], buckets[used], shares[used], goal[fitted])
    score = bias + np.bincount(rows, weights[buckets] * shares, len(goal))
    slope, offset = fit_calibration(score[held_out], goal[held_out])
    return QualityModel(weights, bias, slope, offset)


def judge(model: QualityModel, data: bytes) -> tuple:
    """The statistics of one text, whether it fails the base rules, and its raw score."""
    words = data.split()
    hashes = word_hashes(words)
    repeated = repeated_words(hashes)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    return (len(words), len(data.translate(None, NOT_A_WORD_CHARACTER)),
            len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data), repeated,
            failed, raw_score(model, data, hashes))


def _judged(model: QualityModel, column: pa.Array) -> list[np.ndarray]:
    """Per statistic, base verdict, probability: one array over the texts of a batch."""
    rows = [judge(model, value.as_py() or b"") for value in column.cast(pa.binary())]
    *statistics, failed, score = map(np.array, zip(*rows)) if rows else [np.empty(0)] * 7
    return [*statistics, failed.astype(bool), model.probability(score)]


def quality_verdicts(docs: DataFrame, model: QualityModel, threshold: float = 0.5, *,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the base statistics, ``base_failed``, ``probability`` and ``kept``."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *statistics, failed, probability = _judged(model, batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in statistics),
                 pa.array(failed, pa.bool_()), pa.array(probability, pa.float64()),
                 pa.array(~failed & (probability >= threshold), pa.bool_())],
                ["doc_id", *STATISTICS, "base_failed", "probability", "kept"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc_id"], *(T.StructField(x, T.LongType()) for x in STATISTICS),
                           T.StructField("base_failed", T.BooleanType()),
                           T.StructField("probability", T.DoubleType()),
                           T.StructField("kept", T.BooleanType())])
    return rows.mapInArrow(step, schema)


def keep_good_documents(docs: DataFrame, model: QualityModel, threshold: float = 0.5, *,
                        text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that pass; nothing is shuffled."""
    place = docs.columns.index(text)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, failed, probability = _judged(model, batch.column(place))
            yield batch.filter(pa.array(~failed & (probability >= threshold), pa.bool_()))

    return docs.mapInArrow(step, docs.schema)
