"""K-means clustering on standardised features, with multiple restarts.

Running MLlib's k-means once per restart would scan the table about 300 times, and its result
depends on the partitioning. Instead, each restart is initialised on a coreset sampled from all
points by distance from the mean. The restarts are then refined together on the full dataset, one
scan per iteration, until all converge. The one with the lowest cost on all rows is selected.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, desc

from claimlens.detectors.training import (
    ConvergenceError,
    Point,
    Settings,
    TrainingSet,
    apply_point_udf,
    standardise_points,
)
from claimlens.functions.numbers import TIE_DECIMALS

START_ROWS = 32_768
MAX_STEPS = 1000

# A run has converged when every centre is this close to its cluster mean, in standardised units.
TOLERANCE = 0.01
START_TOLERANCE = 0.0005


@dataclass(frozen=True)
class KMeans:
    """Standardised cluster centres and cluster sizes, ordered by descending size."""

    scaling: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "KMeans":
        """Fit ``settings.clusters`` clusters, or one per distinct point if there are fewer."""
        scaling = training.scaling
        init_fn = partial(_init_centres, scaling, settings.clusters)
        initial_centres = np.concatenate(
            training.fit_on_coreset(
                init_fn, settings.restarts, START_ROWS, settings.seed
            )
        )

        def compute_totals(centres: np.ndarray) -> np.ndarray:
            return training.total(
                lambda x, weights: _compute_cluster_totals(
                    centres, standardise_points(x, scaling), weights
                )
            )

        centres, sizes = _run_lloyd(initial_centres, compute_totals, TOLERANCE)
        for _ in range(settings.clusters):
            model = cls(scaling, centres[sizes > 0], sizes[sizes > 0])
            furthest_point = None if sizes.all() else model._furthest_point(training)
            if furthest_point is None:
                break
            centres[sizes.argmin()] = furthest_point
            centres, sizes = _run_lloyd(centres[None], compute_totals, TOLERANCE)
        return cls(scaling, centres[sizes > 0], sizes[sizes > 0])._largest_first(
            training
        )

    def cluster_id(self, point: Point) -> Column:
        """Return the index of the nearest centre."""
        distance_fn = partial(_compute_distances, self.scaling, self.centres)
        return apply_point_udf(
            lambda points: distance_fn(points).argmin(axis=1), point
        ).cast("int")

    def distance(self, point: Point) -> Column:
        """Return the distance to the nearest centre."""
        distance_fn = partial(_compute_distances, self.scaling, self.centres)
        return apply_point_udf(lambda points: distance_fn(points).min(axis=1), point)

    def _furthest_point(self, training: TrainingSet) -> np.ndarray | None:
        """Return the furthest point to reseed an empty cluster, or ``None`` if all are centres."""
        feature_cols = [col(name) for name in training.axes]
        distances_df = training.points.select(
            self.distance(feature_cols).alias("distance"), *feature_cols
        )
        distance, *point = distances_df.orderBy(desc("distance"), *feature_cols).first()
        return (
            standardise_points(np.array(point), self.scaling)
            if distance > 1e-9
            else None
        )

    def _largest_first(self, training: TrainingSet) -> "KMeans":
        """Sort the clusters by descending size, breaking ties by lowest row id."""
        min_row_ids = {}
        if len(set(self.sizes)) < len(self.sizes):
            cluster = self.cluster_id([col(name) for name in training.axes])
            clustered_df = training.points.select(cluster.alias("cluster"), "first_row")
            min_row_ids = dict(
                clustered_df.groupBy("cluster").min("first_row").collect()
            )
        order = sorted(
            range(len(self.sizes)),
            key=lambda i: (-self.sizes[i], min_row_ids.get(i, 0)),
        )
        return KMeans(self.scaling, self.centres[order], self.sizes[order])


def _compute_distances(
    scaling: np.ndarray, centres: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Compute all point-to-centre distances; identical points get exactly equal results."""
    return np.linalg.norm(
        standardise_points(points, scaling)[:, None] - centres, axis=2
    )


def _compute_cluster_totals(
    centres: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted feature sums, then the total weight, for each restart and cluster."""
    n_restarts, clusters, n_features = centres.shape
    flat_centres = centres.reshape(-1, n_features)
    similarity = points @ flat_centres.T - (flat_centres**2).sum(axis=1) / 2
    assignments = similarity.reshape(-1, n_restarts, clusters).argmax(axis=2)
    is_member = (assignments[:, :, None] == np.arange(clusters)).reshape(
        len(points), -1
    )
    return is_member.T @ np.column_stack([points * weights[:, None], weights])


def _run_lloyd(
    centres: np.ndarray,
    compute_totals: Callable[[np.ndarray], np.ndarray],
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence; return the best restart's centres and sizes."""
    converged_runs = []
    for _ in range(MAX_STEPS):
        totals = compute_totals(centres).reshape(*centres.shape[:2], -1)
        sums, sizes = totals[..., :-1], totals[..., -1:]
        means = np.divide(sums, sizes, centres.copy(), where=sizes > 0)
        # Mean squared distance, omitting the points' squared norms (constant across restarts).
        costs = (sizes * centres**2 - 2 * sums * centres).sum(axis=(1, 2)) / sizes[
            0
        ].sum()
        is_converged = np.linalg.norm(means - centres, axis=2).max(axis=1) <= tolerance
        converged_runs += zip(
            costs[is_converged].round(TIE_DECIMALS),
            centres[is_converged],
            sizes[is_converged, :, 0],
        )
        if is_converged.all():
            return min(converged_runs, key=lambda run: run[0])[1:]
        centres = means[~is_converged]
    raise ConvergenceError(
        f"{len(centres)} k-means starts have not settled in {MAX_STEPS} steps"
    )


def _init_centres(
    scaling: np.ndarray,
    clusters: int,
    coreset: np.ndarray,
    weights: np.ndarray,
    random: np.random.Generator,
) -> list[np.ndarray]:
    """Fit centres to the coreset, seeded by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    points = standardise_points(coreset, scaling)
    centres = np.tile(random.choice(points, p=weights / weights.sum()), (clusters, 1))
    cost = weights * ((points - centres[0]) ** 2).sum(axis=1)
    for cluster in range(1, clusters):
        if not cost.any():
            break
        candidates = points[
            random.choice(len(points), 2 + int(np.log(clusters)), p=cost / cost.sum())
        ]
        candidate_costs = np.minimum(
            cost, weights * ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best_idx = candidate_costs.sum(axis=1).argmin()
        centres[cluster], cost = candidates[best_idx], candidate_costs[best_idx]
    compute_totals = partial(_compute_cluster_totals, points=points, weights=weights)
    converged_centres, _ = _run_lloyd(centres[None], compute_totals, START_TOLERANCE)
    return [converged_centres]
