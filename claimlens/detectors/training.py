"""Training data for the detectors: feature vectors, sampling and distributed sums.

Fitting depends only on the distinct vectors and their counts. Ids, labels, row order and
partitioning do not affect a model, and task retries are deterministic.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from claimlens import schema as S
from claimlens.functions.numbers import (
    TIE_DECIMALS,
    clipped_log1p,
    fast_round,
    round_for_comparison,
)
from claimlens.operators.quantiles import FLAG_PERCENTILE
from claimlens.operators.scaling import (
    LOG_TRANSFORMED_FEATURES,
    Moments,
    compute_feature_moments,
)
from claimlens.scratch import materialize

# Sampling hashes values rounded to this many decimals, far coarser than floating-point noise.
HASH_DECIMALS = 6

# Rows per NumPy chunk, small enough for intermediate arrays to stay in the CPU cache.
CHUNK_ROWS = 1024

# Up to this many points, the partial sums are few enough to add on the driver without a shuffle.
DIRECT_SUM_POINTS = 1_000_000

# Upper bound on the number of frequent point hashes, regardless of the number of claims.
FREQUENT_HASHES = 2**20

# A claim's feature vector: one numeric column per feature.
Point = Sequence[Column]


@dataclass(frozen=True)
class Settings:
    """Feature configuration and hyperparameters for the detectors.

    With ``exact_tails=False``, ECOD uses a compact summary of the distribution. All four models
    are then of bounded size, and scoring needs no shuffle.
    """

    features: Sequence[str] = S.FEATURES
    logged: Sequence[str] = LOG_TRANSFORMED_FEATURES
    flag_percentile: float = FLAG_PERCENTILE
    seed: int = 42
    trees: int = 200
    clusters: int = 8
    restarts: int = 10
    nu: float = 0.5
    exact_tails: bool = True

    def point(self) -> Point:
        """Return the features, log-transformed if skewed and rounded to remove float noise."""
        return [
            (
                fast_round(clipped_log1p(col(name)))
                if name in self.logged
                else round_for_comparison(col(name))
            )
            for name in self.features
        ]

    def complete_point(self) -> Point:
        """Return the ``point`` columns, all set to null for incomplete claims."""
        return [when(self.is_complete(), value) for value in self.point()]

    def axes(self) -> list[str]:
        """Return the feature column names used in a points DataFrame."""
        return [f"_x{i}" for i in range(len(self.features))]

    def is_complete(self) -> Column:
        """Check whether the claim has a finite value for every feature."""
        return expr(
            " AND ".join(f"abs(`{name}`) < double('inf')" for name in self.features)
        )


def build_claim_points(claims_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each complete claim's point, with a ``weight`` of 1 and its id as ``first_row``."""
    first_row = col(S.ROW_ID) if S.ROW_ID in claims_df.columns else lit(0)
    feature_cols = (
        value.alias(name) for value, name in zip(settings.point(), settings.axes())
    )
    complete_df = claims_df.filter(settings.is_complete())
    return complete_df.select(
        *feature_cols, expr("1L AS weight"), first_row.alias("first_row")
    )


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def _iter_chunk_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + CHUNK_ROWS) for start in range(0, size, CHUNK_ROWS))


def apply_point_udf(
    batch_fn: Callable[[np.ndarray], np.ndarray], point: Point
) -> Column:
    """Apply ``batch_fn`` to batches of points through an Arrow UDF.

    Return a double column that is null where any feature is missing or non-finite.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        batch = to_matrix(columns)
        is_complete = np.isfinite(batch).all(axis=1)
        points = batch[is_complete]
        values = np.zeros(len(batch))
        if len(points):
            values[is_complete] = np.concatenate(
                [batch_fn(points[chunk]) for chunk in _iter_chunk_slices(len(points))]
            )
        return pa.array(values, mask=~is_complete)

    return arrow_udf(apply, "double")(*point)


def standardise_points(points: np.ndarray, scaling: np.ndarray) -> np.ndarray:
    """Standardise points with a ``TrainingSet.scaling``."""
    mean, inv_std = scaling
    return (points - mean) * inv_std


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


class TrainingSet:
    """A materialized feature ``table``, with its complete claims exposed as ``rows``.

    ``points`` is a lazy projection of the table. ``moments`` and the frequent point hashes are
    computed once, on first use, and shared by detectors that are fitted concurrently.
    """

    def __init__(self, features: DataFrame, settings: Settings):
        S.require_columns(features, settings.features, "the feature table")
        self.spark = features.sparkSession
        self.table = materialize(features)
        self.rows = self.table.filter(settings.is_complete())
        self.point = settings.point()
        self.axes = settings.axes()
        self.points = build_claim_points(self.table, settings)
        self._moments: Moments | None = None
        self._frequent: DataFrame | None = None
        self._moments_lock = threading.Lock()
        self._frequent_lock = threading.Lock()

    @property
    def moments(self) -> Moments:
        """The row count and the moments of each feature."""
        with self._moments_lock:
            if self._moments is None:
                self._moments = compute_feature_moments(self.rows, array(*self.point))
            return self._moments

    @property
    def scaling(self) -> np.ndarray:
        """Each feature's mean and inverse standard deviation.

        The moments are rounded so that the result does not depend on summation order.
        """
        mean = self.moments.mean.round(TIE_DECIMALS)
        std = self.moments.deviation.round(TIE_DECIMALS)
        return np.stack([mean, np.divide(1, std, np.zeros_like(mean), where=std > 0)])

    def thinned(self, size: float, seed: int) -> DataFrame:
        """Sample about ``size`` rows uniformly, as distinct weighted points hashed in ``name``.

        Weights are scaled proportionally, so a heavily duplicated point is always included.
        """
        sampled_weight = floor(
            col("weight") * min(size / self.moments.size, 1.0)
            + _hash_to_uniform("name")
        )
        return self._drawn(sampled_weight > 0, seed).withColumn(
            "weight", sampled_weight
        )

    def coreset(self, size: int, seed: int) -> DataFrame:
        """Sample up to about ``size`` distinct points, reweighted to represent all rows.

        Inclusion probability is based half on row count and half on squared distance from the mean
        (Bachem, Lucic and Krause, 2018), so even tiny groups of distant outliers are sampled.
        """
        mean, inv_std = self.scaling.tolist()
        squared_zscores = (
            ((col(x) - m) * f) ** 2 for x, m, f in zip(self.axes, mean, inv_std)
        )
        mean_squared_zscore = sum(squared_zscores) / max(np.count_nonzero(inv_std), 1)
        importance = col("weight") * (1 + mean_squared_zscore) / (2 * self.moments.size)
        probability = least(size * importance, lit(1.0))
        sampled_df = self._drawn(_hash_to_uniform("name") < probability, seed)
        return sampled_df.withColumn("weight", col("weight") / probability)

    def fit_on_coreset(
        self,
        fit_fn: Callable[
            [np.ndarray, np.ndarray, np.random.Generator], Sequence[np.ndarray]
        ],
        n_runs: int,
        size: int,
        seed: int,
    ) -> list[list[np.ndarray]]:
        """Call ``fit_fn`` on the weighted ``coreset`` once per run and return each run's arrays."""
        feature_names = self.axes

        def fit_run(sample: pa.Table, rng: np.random.Generator) -> Sequence[np.ndarray]:
            sample = sample.sort_by("name")
            return fit_fn(
                to_matrix(sample.select(feature_names).columns),
                sample["weight"].to_numpy(),
                rng,
            )

        sample_id_expr = f"explode(sequence(0, {n_runs - 1})) AS sample"
        return self._fit_each(
            self.coreset(size, seed).selectExpr("*", sample_id_expr),
            fit_run,
            n_runs,
            seed,
        )

    def _drawn(self, predicate: Column, seed: int) -> DataFrame:
        """Return the distinct points matching a predicate on ``name`` (hash) and ``weight`` (count).

        Increasing the weight must never make the predicate false. This allows an infrequent point
        to be filtered out before aggregation if it fails even at its maximum possible weight.
        """
        frequency_threshold = max(self.moments.size // FREQUENT_HASHES, 2)
        point_hash = F.hash(*self.axes)
        with self._frequent_lock:
            if self._frequent is None:
                counts_df = self.points.groupBy(point_hash.alias("_frequent")).count()
                self._frequent = materialize(
                    counts_df.filter(col("count") > frequency_threshold).drop("count")
                )
        quantised_cols = (
            expr(f"rint({col_name} * 1e{HASH_DECIMALS}) + 0d") for col_name in self.axes
        )
        sampling_hash = xxhash64(lit(seed), *quantised_cols)
        return (
            self.points.withColumns(
                {"name": sampling_hash, "weight": lit(frequency_threshold)}
            )
            .join(broadcast(self._frequent), point_hash == col("_frequent"), "left")
            .filter(predicate | isnotnull("_frequent"))
            .groupBy(*self.axes)
            .agg(count("*").alias("weight"))
            .withColumn("name", sampling_hash)
            .filter(predicate)
        )

    def fit_on_samples(
        self,
        fit_fn: Callable[[np.ndarray, np.random.Generator], Sequence[np.ndarray]],
        n_samples: int,
        size: int,
        seed: int,
    ) -> list[list[np.ndarray]]:
        """Run ``fit_fn`` on the executors for each sample of ``size`` rows and return its arrays.

        Rows are sampled without replacement and passed in random order.
        """
        feature_names = self.axes

        def fit_sample(
            sample: pa.Table, rng: np.random.Generator
        ) -> Sequence[np.ndarray]:
            return fit_fn(
                to_matrix(sample.sort_by("draw")[:size].select(feature_names).columns),
                rng,
            )

        return self._fit_each(
            self._candidates(n_samples, size, seed), fit_sample, n_samples, seed
        )

    def _fit_each(
        self, rows: DataFrame, fit_fn: Callable, n_samples: int, seed: int
    ) -> list[list[np.ndarray]]:
        def fit_sample(sample: pa.Table) -> pa.Table:
            sample_id = sample["sample"][0].as_py()
            params = fit_fn(sample, np.random.default_rng([seed, sample_id]))
            arrays = [
                {"cells": param.ravel(), "shape": param.shape} for param in params
            ]
            return pa.table({"sample": [sample_id], "arrays": [arrays]})

        schema = "sample long, arrays array<struct<cells: array<double>, shape: array<long>>>"
        results_df = (
            rows.repartition(
                min(n_samples, self.spark.sparkContext.defaultParallelism), "sample"
            )
            .groupBy("sample")
            .applyInArrow(fit_sample, schema)
        )
        return [
            [
                param["cells"].values.to_numpy().reshape(param["shape"].as_py())
                for param in arrays
            ]
            for arrays in results_df.toArrow().sort_by("sample")["arrays"]
        ]

    def _candidates(self, n_samples: int, size: int, seed: int) -> DataFrame:
        """Draw uniform candidates per sample, oversampling ``size`` by eight standard deviations.

        The table is first downsampled to a bounded pool; only the pool is hashed once per sample.
        """
        padded_size = size + 8 * math.sqrt(size) + 32
        pool_df = self.thinned(n_samples * padded_size, seed)
        return (
            pool_df.selectExpr("*", "explode(sequence(1, weight)) AS copy")
            .selectExpr("*", f"explode(sequence(0, {n_samples - 1})) AS sample")
            .select(
                "sample",
                *self.axes,
                _hash_to_uniform("name", "copy", "sample").alias("draw"),
            )
            .filter(col("draw") < max(1 / n_samples, padded_size / self.moments.size))
        )

    def total(self, term: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the flattened sum of ``term(points, weights)`` over all rows, in one scan."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                points, weights = (
                    to_matrix(batch.columns[:-1]),
                    batch["weight"].to_numpy(),
                )
                total += sum(
                    term(points[chunk], weights[chunk])
                    for chunk in _iter_chunk_slices(len(points))
                )
            if np.ndim(total):
                yield pa.record_batch(
                    {"cell": np.arange(total.size), "sum": total.ravel()}
                )

        weighted_df = self.points.selectExpr(*self.axes, "weight")
        sums_df = weighted_df.mapInArrow(sum_partition, "cell long, sum double")
        if self.moments.size > DIRECT_SUM_POINTS:
            sums_df = sums_df.groupBy("cell").agg(F.sum("sum").alias("sum"))
        sums_table = sums_df.toArrow()
        return np.bincount(sums_table["cell"].to_numpy(), sums_table["sum"].to_numpy())


def _hash_to_uniform(*columns: str) -> Column:
    """Hash the column values to a deterministic uniform number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
