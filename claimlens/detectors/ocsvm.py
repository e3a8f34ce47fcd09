"""One-class support vector machine (Schölkopf et al., 2001) with an RBF kernel.

At ``nu`` = 0.5 half of all claims are support vectors, so the exact model is as large as the table
and scoring takes quadratic time. Two techniques make it linear:

* The kernel is approximated with a few hundred landmark claims (Williams and Seeger, 2000), giving
  each claim a low-dimensional embedding. Any claim can be a landmark: candidates are sampled by
  distance from the mean, and landmarks are sampled from the candidates by kernel residual.
* The model is then the minimum-norm weighted mean of a ``nu`` fraction of the embeddings. Wolfe's
  method (1976) finds it by repeatedly averaging the fraction that the current model ranks lowest,
  which takes one full scan. With a warm start from a coreset solution, a few scans suffice.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from claimlens.detectors.training import (
    ConvergenceError,
    Point,
    Settings,
    TrainingSet,
    apply_point_udf,
    standardise_points,
)

SAMPLE_ROWS = 12_288
LANDMARKS = 256
MAX_STEPS = 1000

# Fitting stops when the duality gap is below this fraction of the objective.
TOLERANCE = 2e-4
SAMPLE_TOLERANCE = 1e-6

# To avoid a sort, each scan buckets the claims into strata that narrow towards the expected
# margin. These are the edge offsets on either side, relative to the objective.
STRATA_OFFSETS = np.geomspace(1e-6, 0.3, 16)


@dataclass(frozen=True)
class OneClassSvm:
    """A weighted sum of kernels at ``landmarks``, which is high among ordinary claims."""

    scaling: np.ndarray
    landmarks: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "OneClassSvm":
        """Fit the decision boundary on the standardised features of all rows."""
        scaling, nu = training.scaling, settings.nu
        fit_fn = partial(_fit_coreset, scaling, nu)
        (warm_start,) = training.fit_on_coreset(fit_fn, 1, SAMPLE_ROWS, settings.seed)
        landmarks, embedding, coreset_model, margin_kernel = warm_start

        def compute_lower_tail_mean(model: np.ndarray) -> np.ndarray:
            nonlocal margin_kernel
            coefficients = (embedding * model).sum(axis=1)
            offsets = np.append(-STRATA_OFFSETS[::-1], STRATA_OFFSETS) * (model @ model)
            edges = margin_kernel @ coefficients + offsets
            compute_totals = partial(
                _compute_stratum_totals, scaling, landmarks, coefficients, edges
            )
            totals = training.total(compute_totals).reshape(len(edges) + 1, -1)
            weights, cutoff_idx = _lower_tail_weights(totals[:, -1], nu)
            margin_kernel = totals[cutoff_idx, :-1] / totals[cutoff_idx, -1]
            return np.einsum("s,sl,lf->f", weights, totals[:, :-1], embedding)

        model = _find_min_norm_point(
            compute_lower_tail_mean, compute_lower_tail_mean(coreset_model), TOLERANCE
        )
        return cls(
            scaling,
            landmarks,
            (embedding * model).sum(axis=1) * nu * training.moments.size,
        )

    def score(self, df: DataFrame, point: Point, output_col: str) -> DataFrame:
        """Add the negated kernel sum as a score, which increases outside the decision boundary."""
        score_fn = partial(_score, self.scaling, self.landmarks, self.coefficients)
        return df.withColumn(output_col, apply_point_udf(score_fn, point))


def _rbf_kernel(
    points: np.ndarray, other_points: np.ndarray, inner_product: Callable = np.inner
) -> np.ndarray:
    """Compute the pairwise kernel matrix ``exp(-|x - y|^2 / n_features)``."""
    n_features = points.shape[1]
    exponent = inner_product(points, other_points * (2 / n_features))
    exponent -= (other_points**2).sum(axis=1) / n_features
    exponent -= (points**2).sum(axis=1, keepdims=True) / n_features
    return np.exp(exponent, out=exponent)


def _score(
    scaling: np.ndarray,
    landmarks: np.ndarray,
    coefficients: np.ndarray,
    points: np.ndarray,
) -> np.ndarray:
    # BLAS rounding can depend on a row's batch position; identical claims must score the same.
    inner_product = partial(np.einsum, "ik,jk->ij")
    kernel = _rbf_kernel(
        standardise_points(points, scaling), np.asfortranarray(landmarks), inner_product
    )
    return -(kernel * coefficients).sum(axis=1)


def _fit_coreset(
    scaling: np.ndarray,
    nu: float,
    coreset: np.ndarray,
    weights: np.ndarray,
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Fit the coreset; return the landmarks, embedding, model and kernel values at the margin."""
    points = standardise_points(coreset, scaling)
    landmarks, embedding = _choose_landmarks(points, np.sqrt(weights), random)
    kernel = _rbf_kernel(points, landmarks)

    def select_lower_tail(model: np.ndarray) -> tuple[np.ndarray, int]:
        order = np.argsort(kernel @ (embedding @ model), kind="stable")
        row_weights, cutoff_idx = _lower_tail_weights(weights[order], nu)
        return np.bincount(order, row_weights) * weights, order[cutoff_idx]

    def compute_lower_tail_mean(model: np.ndarray) -> np.ndarray:
        return select_lower_tail(model)[0] @ kernel @ embedding

    model = _find_min_norm_point(
        compute_lower_tail_mean,
        weights / weights.sum() @ kernel @ embedding,
        SAMPLE_TOLERANCE,
    )
    return [landmarks, embedding, model, kernel[select_lower_tail(model)[1]]]


def _choose_landmarks(
    points: np.ndarray, sampling_weights: np.ndarray, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks and the matrix that maps landmark kernel values to feature vectors.

    Randomly pivoted Cholesky (Chen et al., 2022) favours points with a large kernel residual,
    so sparse regions are also covered. The matrix is built incrementally because
    ``np.linalg.inv`` can deadlock in a forked process.
    """
    factor = np.zeros((LANDMARKS, len(points)))
    embedding = np.eye(LANDMARKS)
    residuals = np.ones(len(points))
    pivots = []
    while (k := len(pivots)) < LANDMARKS and residuals.any():
        pivot = random.choice(
            len(points), p=sampling_weights * residuals / (sampling_weights @ residuals)
        )
        projection = factor[:k, pivot]
        norm = math.sqrt(residuals[pivot])
        factor[k] = (
            _rbf_kernel(points[[pivot]], points)[0] - projection @ factor[:k]
        ) / norm
        embedding[:, k] = (embedding[:, k] - embedding[:, :k] @ projection) / norm
        residuals -= factor[k] ** 2
        residuals[residuals < 1e-7] = 0
        pivots.append(pivot)
    return points[pivots], embedding[:k, :k]


def _compute_stratum_totals(
    scaling: np.ndarray,
    landmarks: np.ndarray,
    coefficients: np.ndarray,
    edges: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the weighted kernel sums, then the total weight, for each decision-value stratum."""
    kernel = _rbf_kernel(standardise_points(points, scaling), landmarks)
    stratum = np.searchsorted(edges, kernel @ coefficients)
    membership = (stratum == np.arange(len(edges) + 1)[:, None]) * weights.astype(float)
    return np.column_stack([membership @ kernel, membership.sum(axis=1)])


def _lower_tail_weights(
    group_sizes: np.ndarray, fraction: float
) -> tuple[np.ndarray, int]:
    """Compute the weights for averaging the lowest ``fraction`` of rows across sorted groups.

    Return each group's per-row weight and the index of the last contributing group.
    """
    tail_size = fraction * group_sizes.sum()
    tail_counts = np.clip(
        tail_size - (np.cumsum(group_sizes) - group_sizes), 0, group_sizes
    )
    return (
        tail_counts / np.maximum(group_sizes, 1) / tail_size,
        np.flatnonzero(tail_counts)[-1],
    )


def _find_min_norm_point(
    linear_oracle: Callable[[np.ndarray], np.ndarray],
    initial_point: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Find the minimum-norm point of a convex set using Wolfe's method.

    ``linear_oracle`` returns the vertex that minimises the inner product with a given vector.
    """
    vertices = initial_point[None]
    weights = np.ones(1)
    model = initial_point
    for _ in range(MAX_STEPS):
        vertex = linear_oracle(model)
        is_converged = model @ (model - vertex) <= tolerance * (model @ model)
        vertices, weights = _update_convex_weights(
            np.vstack([vertices, vertex]), np.append(weights, 0.0)
        )
        model = weights @ vertices
        if is_converged:
            return model
    raise ConvergenceError(f"the one-class SVM has not converged in {MAX_STEPS} steps")


def _update_convex_weights(
    vertices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the minimum-norm affine combination, dropping vertices that reach weight 0."""
    while True:
        solution = np.linalg.lstsq(
            (vertices[1:] - vertices[0]).T, -vertices[0], rcond=None
        )[0]
        affine_weights = np.append(1 - solution.sum(), solution)
        negative_idx = np.flatnonzero(affine_weights < 0)
        if len(negative_idx) == 0:
            return vertices, affine_weights
        step_sizes = weights[negative_idx] / (
            weights[negative_idx] - affine_weights[negative_idx]
        )
        is_active = np.arange(len(weights)) != negative_idx[step_sizes.argmin()]
        vertices = vertices[is_active]
        weights = (weights + step_sizes.min() * (affine_weights - weights))[is_active]
