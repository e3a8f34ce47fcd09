"""Cluster-based local outlier factor (He, Xu and Deng, 2003): distance from the large clusters."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimlens.detectors.kmeans import KMeans
from claimlens.detectors.training import Point, Settings, TrainingSet

log = logging.getLogger(__name__)

# Minimum percentage of rows in large clusters, and minimum size ratio at the large/small boundary.
LARGE_CLUSTER_PERCENT = 90
CLUSTER_SIZE_RATIO = 5


def count_large_clusters(sizes: Sequence[int]) -> int:
    """Return the number of large clusters given descending sizes, or 0 if no boundary qualifies.

    Prefer the first boundary that meets both the row coverage and size ratio criteria, then the
    first that meets row coverage, then the first that meets the size ratio.
    """
    boundaries = range(1, len(sizes))
    by_coverage = [
        b
        for b in boundaries
        if 100 * sum(sizes[:b]) >= LARGE_CLUSTER_PERCENT * sum(sizes)
    ]
    by_ratio = [b for b in boundaries if sizes[b - 1] >= CLUSTER_SIZE_RATIO * sizes[b]]
    return min(set(by_coverage) & set(by_ratio) or by_coverage or by_ratio, default=0)


@dataclass(frozen=True)
class Cblof(KMeans):
    """Clusters divided into large ones, which describe ordinary claims, and small ones."""

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "Cblof":
        """Cluster the scaled features."""
        model = cls(**vars(KMeans.fit(training, settings)))
        if not model.n_large:
            log.warning(
                "The clusters cannot be split into large and small; cblof gives no scores."
            )
        return model

    @property
    def n_large(self) -> int:
        """The number of large clusters."""
        return count_large_clusters([int(size) for size in self.sizes])

    def score(self, rows: DataFrame, point: Point, output: str) -> DataFrame:
        """Add the distance to the nearest large-cluster centroid (the row's own, if in one)."""
        if not self.n_large:
            return rows.withColumn(output, lit(None).cast("double"))
        large_clusters = KMeans(
            self.scaling, self.centres[: self.n_large], self.sizes[: self.n_large]
        )
        return rows.withColumn(output, large_clusters.distance(point))
