"""Brute-force, single-machine reference implementations of the detectors, per their papers."""

import math

import numpy as np
import pandas as pd

from claimlens import schema as S
from claimlens.operators.scaling import LOG_TRANSFORMED_FEATURES


def log_feature_matrix(
    features: pd.DataFrame, extra_columns: tuple[str, ...] = ()
) -> np.ndarray:
    """Build the model input from complete feature rows, also log-transforming ``extra_columns``."""
    matrix = features[[*S.FEATURES, *extra_columns]].astype(float)
    for column in (*LOG_TRANSFORMED_FEATURES, *extra_columns):
        matrix[column] = np.log1p(np.maximum(matrix[column], 0))
    return matrix.to_numpy().round(9)


def standardize(points: np.ndarray) -> np.ndarray:
    """Scale each column to zero mean and unit variance. Constant columns become all zeros."""
    has_variance = np.ptp(points, axis=0) > 0
    return (points - points.mean(axis=0)) / np.where(
        has_variance, points.std(axis=0), np.inf
    )


def forest_scores(points: np.ndarray, num_trees: int = 200) -> np.ndarray:
    """Compute raw isolation forest scores by splitting all points along with each tree's sample."""
    rng = np.random.default_rng(7)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(k: int) -> float:
        return (
            k - 1 if k <= 2 else 2 * (math.log(k - 1) + 0.5772156649) - 2 * (k - 1) / k
        )

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        varying_columns = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or len(varying_columns) == 0:
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        column = rng.choice(varying_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            child_sample = sample[compare(sample[:, column], threshold)]
            split_node(
                child_sample,
                indices[compare(points[indices, column], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        split_node(rng.permutation(points)[:sample_size], np.arange(len(points)), 0)
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def kmeans_cost(points: np.ndarray, num_clusters: int = 8, num_runs: int = 10) -> float:
    """Return the lowest sum of squared distances over runs of k-means++ and Lloyd's algorithm."""
    rng = np.random.default_rng(7)

    def compute_squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def compute_run_cost() -> float:
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            min_squared_distances = compute_squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(
                    points, p=min_squared_distances / min_squared_distances.sum()
                )
            )
        for _ in range(60):
            assignments = compute_squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        return compute_squared_distances(centroids).min(axis=1).sum()

    return min(compute_run_cost() for _ in range(num_runs))


def ecod_scores(train_points: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute ECOD tail scores by comparing every point with every training row."""
    scores = np.zeros(len(points))
    for train_values, query_values in zip(train_points.T, points.T):
        if np.ptp(train_values):
            left_tail, right_tail = (
                -np.log(
                    np.maximum(
                        compare(train_values, query_values[:, None]).sum(axis=1), 1
                    )
                    / len(train_values)
                )
                for compare in (np.less_equal, np.greater_equal)
            )
            skewness = (
                ((train_values - train_values.mean()) / train_values.std()) ** 3
            ).mean()
            scores += (
                left_tail + right_tail
                if abs(skewness) < 1e-12
                else np.maximum(left_tail, right_tail)
            )
    return scores


def ocsvm_scores(points: np.ndarray) -> np.ndarray:
    """Compute exact one-class SVM scores at ``nu`` = 0.5, using SMO on the full kernel matrix."""
    kernel = np.exp(-((points[:, None] - points) ** 2).mean(axis=2))
    weights = np.full(len(points), 0.5)
    gradient = kernel @ weights
    while True:
        up_idx = np.where(weights < 1, gradient, np.inf).argmin()
        down_idx = np.where(weights > 0, gradient, -np.inf).argmax()
        if gradient[down_idx] - gradient[up_idx] < 1e-4:
            return np.median(gradient) - gradient
        unclipped_step = (gradient[down_idx] - gradient[up_idx]) / (
            2 - 2 * kernel[up_idx, down_idx]
        )
        step = min(unclipped_step, 1 - weights[up_idx], weights[down_idx])
        weights[[up_idx, down_idx]] += step, -step
        gradient += step * (kernel[up_idx] - kernel[down_idx])


def flag_outliers(scores: np.ndarray | pd.Series, percentile: float = 95) -> np.ndarray:
    """Flag scores strictly above the given percentile of the non-missing scores."""
    return np.asarray(scores > np.nanpercentile(scores, percentile))


def rank_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Return Spearman's rank correlation coefficient."""
    return pd.Series(np.asarray(x)).rank().corr(pd.Series(np.asarray(y)).rank())
