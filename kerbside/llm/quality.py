"""Document quality scoring using regularised quadratic discriminant analysis on text statistics.

Good and poor documents are each modelled as a Gaussian with its own covariance. This suits the
task because good text clusters tightly, while low-quality text varies in many directions.
Covariance shrinkage follows Friedman, "Regularized Discriminant Analysis", 1989.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest

from kerbside.llm.arrays import sigmoid, iter_text_blocks
from kerbside.llm.corpus import spread
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import materialize

# Counts and lengths are log-transformed and ratios use the arcsine square root transform, which
# brings both closer to a normal distribution.
_SIZE_STATISTICS = ("words", "word_bytes", "line_words")
_RATIO_STATISTICS = (
    "capitals",
    "digits",
    "white_space",
    "stops",
    "symbols",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
)
STATISTICS = (*_SIZE_STATISTICS, *_RATIO_STATISTICS)

_PUNCTUATION = ".,;:?"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_BYTE_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            _PUNCTUATION,
            _SYMBOLS,
        )
    ],
    np.float64,
)
_LINE_BREAK_PATTERN = re.compile(rb"[\r\n]")
# An odd multiplier loses no bits of either word's hash and makes the bigram hash order-sensitive.
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """The mean, covariance Cholesky factor and log prior of one class."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = (points - self.mean).T.copy()
        for axis, row in enumerate(self.factor):
            whitened[axis] = (whitened[axis] - row[:axis] @ whitened[:axis]) / row[axis]
        mahalanobis = (whitened**2).sum(axis=0)
        return self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional distributions of the statistics for poor and good documents."""

    poor: Gaussian
    good: Gaussian

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of statistics."""
        return sigmoid(
            self.good.log_density(statistics) - self.poor.log_density(statistics)
        )


def document_statistics(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each input row's id and its transformed ``STATISTICS`` in a ``statistics`` column.

    The result is materialized and used for both fitting and scoring, so each text is read once,
    in full. Null text is treated as empty, and all its statistics are zero.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        raw = np.array(
            [_compute_raw_statistics(text.as_py() or b"") for text in texts], np.float64
        )
        sizes, ratios = np.split(
            raw.reshape(len(texts), len(STATISTICS)), [len(_SIZE_STATISTICS)], axis=1
        )
        values = np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), values.ravel()
        )

    statistics = compute_statistics(col(text_column).cast("binary")).alias("statistics")
    return materialize(spread(docs, id_column).select(id_column, statistics))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> QualityModel:
    """Fit on all documents labelled 1 (good) or 0 (poor), collecting only per-class moments.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk by
    ``shrinkage`` towards a spherical target in units of the pooled standard deviations. Other
    labels and null ids are ignored, conflicting labels resolve to poor, and duplicate documents
    each count. If either class has no examples, every document scores the smoothed good prior.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    doc_labels = labels.select(id_column, col(label_column).cast("int")).toDF(
        "id", "label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    features = statistics.select(id_column, "statistics").toDF("id", "statistics")
    moments = _class_moments(lookup(features, materialize(doc_labels), "id"))

    counts = moments[:, 0, 0]
    num_features = len(STATISTICS)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(num_features), np.eye(num_features), p)
                for p in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    class_covs = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    variances = pooled_cov.diagonal() + _MIN_VARIANCE
    gaussians = []
    for mean, cov, log_prior in zip(means, class_covs, log_priors):
        blended = (
            (1 - pooling) * cov
            + pooling * pooled_cov
            + _MIN_VARIANCE * np.eye(num_features)
        )
        shrinkage_target = np.diag(variances) * (blended.diagonal() / variances).mean()
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended + shrinkage * shrinkage_target
        )
        gaussians.append(Gaussian(mean, factor, log_prior))
    return QualityModel(*gaussians)


def score_quality(
    statistics: DataFrame, model: QualityModel, *, id_column: str = "doc_id"
) -> DataFrame:
    """Return the id and a ``score`` from 0 (poor) to 1 (good) per ``document_statistics`` row.

    Duplicate rows get identical results, and empty input returns an empty result.
    """

    @arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_matrix(features)))

    return statistics.select(id_column, score_batch("statistics").alias("score"))


class _DuplicateCounter:
    """Counts duplicate items in one text. Items are added block by block as 64-bit hashes."""

    def __init__(self):
        self.count = 0
        self._blocks: list[np.ndarray] = []

    def add(self, hashes: np.ndarray) -> None:
        self.count += len(hashes)
        self._blocks.append(_unique_hashes(hashes))

    def repeats(self) -> int:
        """Return the number of items that duplicate an earlier item, across all blocks."""
        blocks = self._blocks
        return self.count - len(
            _unique_hashes(np.concatenate(blocks)) if blocks[1:] else blocks[0]
        )


def _compute_raw_statistics(text: bytes) -> np.ndarray:
    """Compute the untransformed statistics. The result is independent of block boundaries."""
    words = _DuplicateCounter()
    bigrams = _DuplicateCounter()
    lines = _DuplicateCounter()
    byte_class_counts, word_bytes, unfinished_lines = (
        np.zeros(len(_BYTE_CLASS_MASKS)),
        0,
        0,
    )
    hash_window = _hash_items([])
    for block in iter_text_blocks(text):
        byte_class_counts += _BYTE_CLASS_MASKS @ np.bincount(
            np.frombuffer(block, np.uint8), minlength=256
        )
        items = block.split()
        word_bytes += sum(map(len, items))
        words.add(hashes := _hash_items(items))
        hash_window = np.concatenate([hash_window[-1:], hashes])
        bigrams.add(hash_window[:-1] * _BIGRAM_HASH_MULTIPLIER + hash_window[1:])
    for block in iter_text_blocks(text, _LINE_BREAK_PATTERN):
        items = [line for line in map(bytes.strip, block.splitlines()) if line]
        unfinished_lines += sum(line[-1] not in b".?!\"'" for line in items)
        lines.add(_hash_items(items))
    fractions = [
        (words.count, 1),
        (word_bytes, words.count),
        (words.count, lines.count),
        *((count, len(text)) for count in byte_class_counts),
        *((counter.repeats(), counter.count) for counter in (words, bigrams, lines)),
        (unfinished_lines, lines.count),
    ]
    numerators, denominators = np.array(fractions).T
    return numerators / np.maximum(denominators, 1)


def _hash_items(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of the feature vectors per class, with a 1 prepended to each."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    partial_sums = labelled.mapInArrow(_partial_moments, "cell bigint, value double")
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return moments


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1)
        features_by_class = (
            features[batch["label"].to_numpy() == label] for label in (0, 1)
        )
        values = np.stack([matrix.T @ matrix for matrix in features_by_class]).ravel()
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
