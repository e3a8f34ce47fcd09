"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on text labelled good and one on text labelled bad. The bytes saved by the
good dictionary over the bad one, per byte of text, are converted to a probability by Platt scaling.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, xxhash64

from claimlens.llm.texts import apply_text_udf, to_utf8
from claimlens.scratch import materialize, scratch_scope

BAD, GOOD = 0, 1
THRESHOLD = 0.3
LEVEL = 3
DICTIONARY_BYTES = 110 * 1024

# Compress in blocks; otherwise a long text's own history would soon outweigh the dictionary.
BLOCK_BYTES = 2048

# Calibration is cross-validated: each example is measured with dictionaries trained without it.
FOLDS = 4

# Short texts are noisy, so savings are smoothed with a prior of this many bytes of average text.
PRIOR_BYTES = 64

Compressors = Sequence[zstandard.ZstdCompressor]


@dataclass(frozen=True)
class CompressionClassifier:
    """The bad and good dictionaries, and a logistic model of the compression saving."""

    dictionaries: tuple[bytes, bytes]
    mean_saving: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 3000,
        max_bytes: int = 8 * 1024 * 1024,
        doc_id: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> "CompressionClassifier":
        """Train on the documents labelled 1 (good) or 0 (bad) in ``labels``.

        Each class is sampled by hash, up to ``max_examples`` whole texts and ``max_bytes`` in
        total. Null ids, other labels, conflicting labels and empty texts are ignored, and
        identical texts are deduplicated. If either class has no examples, the model predicts the
        smoothed fraction of good labels.
        """
        with scratch_scope(docs.sparkSession):
            texts = docs.select(
                col(doc_id).alias("doc_id"), to_utf8(text).alias("text")
            )
            doc_labels = labels.select(doc_id, col(label).try_cast("int")).toDF(
                "doc_id", "label"
            )
            doc_labels = materialize(_get_consistent_labels(doc_labels, texts))
            label_counts = dict(doc_labels.groupBy("label").count().collect())
            examples = _sample_examples(texts, doc_labels, max_examples, max_bytes)
        class_counts = [label_counts.get(class_id, 0) for class_id in (BAD, GOOD)]
        if not all(examples):
            return cls(
                (b"", b""),
                0.0,
                0.0,
                math.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1)),
            )
        return cls(_build_dictionaries(*examples), *_calibrate(examples, class_counts))

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability that the whole text is good, and 0 or 1 as ``predicted``.

        Requires no shuffle. A null or blank text scores 0, and identical texts get the same score.
        """
        scored = docs.withColumn("score", self._probability(text))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, without adding columns."""
        return docs.filter(self._probability(text) >= threshold)

    def _probability(self, text: str) -> Column:
        score_fn = partial(_probability, self.mean_saving, self.slope, self.intercept)
        return apply_text_udf(
            score_fn,
            "double",
            text,
            setup=partial(_build_compressors, self.dictionaries),
        )


def _probability(
    mean_saving: float,
    slope: float,
    intercept: float,
    compressors: Compressors,
    text: bytes,
) -> float:
    if not text.strip():
        return 0.0
    saving = _normalise_savings(_bytes_saved(compressors, text), len(text), mean_saving)
    return float(_sigmoid(slope * saving + intercept))


def _get_consistent_labels(labels: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        labels.filter(col("label").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("doc_id").distinct(), "doc_id")
        .drop("highest")
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> list[list[bytes]]:
    """Collect a hash-based sample of each class's texts, as ``[bad, good]``."""
    bad, good = (
        labels.filter(col("label") == class_id)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for class_id in (BAD, GOOD)
    )
    window = Window.partitionBy("label").orderBy(xxhash64("text"), "text")
    sample = (
        texts.join(broadcast(bad.union(good)), "doc_id")
        .filter(length("text").between(1, max_bytes))
        .select("label", "text")
        .distinct()
        .withColumn("rows", count("*").over(window))
        .withColumn("bytes", F.sum(length("text")).over(window))
        .filter(f"rows <= {max_examples} AND bytes <= {max_bytes}")
    )
    sorted_rows = sorted(sample.collect(), key=lambda row: row.rows)
    return [
        [bytes(row.text) for row in sorted_rows if row.label == class_id]
        for class_id in (BAD, GOOD)
    ]


def _split_blocks(text: bytes) -> list[bytes]:
    n_blocks = math.ceil(len(text) / BLOCK_BYTES)
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _build_dictionaries(
    bad: Sequence[bytes], good: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Train the bad and good dictionaries on deduplicated lines.

    Lines in both classes are left out of the bad one, so shared boilerplate is not penalised.
    """
    good_lines = dict.fromkeys(b"\n".join(good).split(b"\n"))
    bad_lines = dict.fromkeys(b"\n".join(bad).split(b"\n"))
    bad_only_lines = (line for line in bad_lines if line not in good_lines)
    return _train_dictionary(b"\n".join(bad_only_lines)), _train_dictionary(
        b"\n".join(good_lines)
    )


def _train_dictionary(lines: bytes) -> bytes:
    if len(lines) < 8 * BLOCK_BYTES:
        return lines  # Too little data to train on; zstandard accepts raw text as a dictionary.
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, _split_blocks(lines), k=200, d=8, level=LEVEL
    )
    return dictionary.as_bytes()


def _build_compressors(dictionaries: Sequence[bytes]) -> Compressors:
    return [
        zstandard.ZstdCompressor(
            LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]


def _bytes_saved(compressors: Compressors, text: bytes) -> int:
    bad, good = compressors
    return sum(
        len(bad.compress(block)) - len(good.compress(block))
        for block in _split_blocks(text)
    )


def _normalise_savings(
    bytes_saved: np.ndarray | int, size: np.ndarray | int, prior_mean: float
) -> np.ndarray | float:
    return (bytes_saved + PRIOR_BYTES * prior_mean) / (size + PRIOR_BYTES)


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return (1 + np.tanh(x / 2)) / 2


def _calibrate(
    examples: Sequence[Sequence[bytes]], class_counts: Sequence[int]
) -> tuple[float, float, float]:
    """Fit the mean saving, slope and intercept, weighting classes to match ``class_counts``."""
    measurements = []
    for fold in range(FOLDS):
        train_examples = (
            [t for t in texts if zlib.crc32(t) % FOLDS != fold] for texts in examples
        )
        compressors = _build_compressors(_build_dictionaries(*train_examples))
        measurements += [
            (class_id, _bytes_saved(compressors, text), len(text))
            for class_id in (BAD, GOOD)
            for text in examples[class_id]
            if zlib.crc32(text) % FOLDS == fold
        ]
    labels, bytes_saved, sizes = np.array(measurements).T
    sample_counts = np.bincount(labels)
    weights = (
        np.array(class_counts) / sum(class_counts) * len(labels) / sample_counts
    )[labels]
    mean_saving = float(np.average(bytes_saved / sizes, weights=weights))
    # Platt's smoothed targets avoid 0 and 1, so that separable classes still give a finite slope.
    targets = np.array(
        [1 / (sample_counts[BAD] + 2), 1 - 1 / (sample_counts[GOOD] + 2)]
    )[labels]
    return mean_saving, *_fit_logistic(
        _normalise_savings(bytes_saved, sizes, mean_saving), targets, weights
    )


def _fit_logistic(
    x: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit the slope and intercept by Newton's method, halving any step that increases the loss."""
    features = np.column_stack([x, np.ones(len(x))])

    def log_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    while True:
        p = _sigmoid(features @ coefs)
        hessian = features.T * (weights * p * (1 - p)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - p)))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        if log_loss(coefs) - log_loss(coefs + step) < 1e-9:
            return coefs.tolist()
        coefs = coefs + step
