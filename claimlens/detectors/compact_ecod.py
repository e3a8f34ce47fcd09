"""Approximate ECOD using a few thousand knots per feature instead of a count for every value.

Standard quantile sketches have a fixed absolute rank error, which distorts the log probability of
a tail with few rows. These knots are dense at both extremes and sparser towards the median, so
every tail count has a small relative error. Sketches with this property are mergeable.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from claimlens.detectors.ecod import SYMMETRY_TOLERANCE
from claimlens.detectors.training import (
    Point,
    Settings,
    TrainingSet,
    to_matrix,
    apply_point_udf,
)

# Maximum relative error that each of the three merge levels can add to a tail count.
TAIL_ERROR = 0.005

BATCHES_PER_BLOCK = 32
BRANCHES = 512
KNOTS_SCHEMA = "feature long, value double, rows long"


@dataclass(frozen=True)
class CompactEcod:
    """ECOD sketch with knots sorted by ``feature`` and ``value`` and weighted by ``rows``."""

    feature: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    symmetric: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "CompactEcod":
        """Sketch blocks of rows in one scan, then merge the sketches by tree aggregation."""
        points = training.rows.select(*training.point).toDF(*training.axes)
        knots = points.mapInArrow(_summarise_blocks, KNOTS_SCHEMA)
        with_branch = knots.withColumn("branch", spark_partition_id() % BRANCHES)
        knots = with_branch.groupBy("feature", "branch").applyInArrow(
            _merge, KNOTS_SCHEMA
        )
        merged = knots.groupBy("feature").applyInArrow(_merge, KNOTS_SCHEMA).toArrow()
        columns = merged.sort_by(
            [("feature", "ascending"), ("value", "ascending")]
        ).columns
        symmetric = abs(training.moments.skewness) < SYMMETRY_TOLERANCE
        return cls(*(column.to_numpy() for column in columns), symmetric)

    def score(self, rows: DataFrame, point: Point, output: str) -> DataFrame:
        """Add the ECOD score, which is the sum of the per-feature terms."""
        knots = [
            (
                self.value[self.feature == i],
                np.append(0, self.rows[self.feature == i].cumsum()),
            )
            for i in range(len(self.symmetric))
        ]
        return rows.withColumn(
            output, apply_point_udf(partial(_score, knots, self.symmetric), point)
        )


def compress_knots(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep a knot each time the smaller tail count grows by a factor of ``1 + TAIL_ERROR``.

    The row counts of dropped values are merged into the next knot towards the median.
    """
    values, inverse = np.unique(values, return_inverse=True)
    rows = np.bincount(inverse, rows)
    left_counts = rows.cumsum()
    right_counts = rows[::-1].cumsum()[::-1]
    bucket = np.floor(
        np.log(np.minimum(left_counts, right_counts)) / math.log1p(TAIL_ERROR)
    )
    index = np.arange(len(values))
    median = np.searchsorted(left_counts, left_counts[-1] / 2)
    outer_bucket = np.where(
        index < median, np.append(-1, bucket[:-1]), np.append(bucket[1:], -1)
    )
    knot_idx = np.flatnonzero((bucket != outer_bucket) | (index == median))
    target_knot = np.where(
        index < median,
        np.searchsorted(knot_idx, index),
        np.searchsorted(knot_idx, index, "right") - 1,
    )
    return values[knot_idx], np.bincount(target_knot, rows).astype(np.int64)


def _build_knot_table(feature: int, values: np.ndarray, rows: np.ndarray) -> pa.Table:
    values, rows = compress_knots(values, rows)
    return pa.table(
        {"feature": np.full(len(values), feature), "value": values, "rows": rows}
    )


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while block := [
        to_matrix(batch.columns) for batch in islice(batches, BATCHES_PER_BLOCK)
    ]:
        for feature, values in enumerate(np.concatenate(block).T):
            yield from _build_knot_table(
                feature, values, np.ones(len(values))
            ).to_batches()


def _merge(knots: pa.Table) -> pa.Table:
    feature = knots["feature"][0].as_py()
    return _build_knot_table(
        feature, knots["value"].to_numpy(), knots["rows"].to_numpy()
    )


def _score(
    knots: list[tuple[np.ndarray, np.ndarray]],
    symmetric: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(points))
    for (values, cumulative_counts), is_symmetric, column in zip(
        knots, symmetric, points.T
    ):
        if len(values) > 1:
            n_rows = cumulative_counts[-1]
            left_counts = cumulative_counts[np.searchsorted(values, column, "right")]
            right_counts = (
                n_rows - cumulative_counts[np.searchsorted(values, column, "left")]
            )
            low, high = (
                np.log(n_rows / np.maximum(n, 1)) for n in (left_counts, right_counts)
            )
            scores += low + high if is_symmetric else np.maximum(low, high)
    return scores
