"""Histograms and density curves of the detectors' scores."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    struct,
    when,
)

from claimlens import schema as S
from claimlens.session import create_local_df

HISTOGRAM_BINS = 25
DENSITY_POINTS = 200

# This cell width and series length evaluate a sum of Gaussians to double precision.
CELLS_PER_BANDWIDTH = 8
SERIES_TERMS = 10

# Kernel cutoff in bandwidths. Beyond it a Gaussian is below 1e-31 of its peak and is negligible.
KERNEL_RADIUS = 12


def compute_score_ranges(
    results: DataFrame, scores: Mapping[str, str] = S.SCORES
) -> DataFrame:
    """Return the count, min, max and sample standard deviation for each model that has scores."""
    stats = (
        struct(count(c), F.min(c), F.max(c), stddev_samp(c)) for c in scores.values()
    )
    rows = [
        (model, *row)
        for model, row in zip(scores, results.agg(*stats).first())
        if row[0]
    ]
    schema = "model string, n long, low double, high double, deviation double"
    return create_local_df(results.sparkSession, rows, schema)


def _join_score_ranges(
    results: DataFrame, scores: Mapping[str, str], ranges: DataFrame
) -> DataFrame:
    wide_scores = results.select(
        *(col(column).alias(model) for model, column in scores.items())
    )
    long_scores = wide_scores.unpivot([], list(scores), "model", "score").filter(
        isnotnull("score")
    )
    return long_scores.join(broadcast(ranges), "model")


def _grid_value(index: Column, steps: int) -> Column:
    """Return the grid value ``index`` steps from ``low``. The last value is exactly ``high``."""
    low, high = col("low"), col("high")
    return when(index == steps, high).otherwise(low + index * ((high - low) / steps))


def score_histogram(
    results: DataFrame,
    scores: Mapping[str, str] = S.SCORES,
    bins: int = HISTOGRAM_BINS,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each model's score range, including empty bins.

    Bins cover ``lo <= score < hi``, and the last also includes the maximum. If all scores are
    equal, the range is widened by 0.5 on each side. Pass the output of ``compute_score_ranges``
    as ``ranges`` to save a scan.
    """
    ranges = compute_score_ranges(results, scores) if ranges is None else ranges
    margin = "if(low = high, 0.5d, 0d)"
    padded_ranges = ranges.selectExpr(
        "model", f"low - {margin} AS low", f"high + {margin} AS high"
    )

    # Rounding can put the index off by one near an edge, so check it against the output bin edges.
    score = col("score")
    approx_index = col("guess")
    index = (
        when(score < _grid_value(approx_index, bins), approx_index - 1)
        .when(score >= _grid_value(approx_index + 1, bins), approx_index + 1)
        .otherwise(approx_index)
    )
    counts = (
        _join_score_ranges(results, scores, padded_ranges)
        .withColumn("guess", expr(f"int((score - low) / (high - low) * {bins})"))
        .groupBy("model", least(index + 1, lit(bins)).alias("bin"))
        .count()
    )
    all_bins = padded_ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    return all_bins.join(broadcast(counts), ["model", "bin"], "left").select(
        "model",
        "bin",
        _grid_value(col("bin") - 1, bins).alias("lo"),
        _grid_value(col("bin"), bins).alias("hi"),
        coalesce("count", lit(0)).alias("n"),
    )


def score_density(
    results: DataFrame,
    scores: Mapping[str, str] = S.SCORES,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Compute each model's Gaussian kernel density on a uniform grid, using Scott's bandwidth.

    ``expected_count`` scales the curve to overlay a histogram of ``bins`` bins.

    To avoid a cross join of scores and grid points, scores are pre-aggregated per narrow cell into
    the terms of a power series about the cell centre (Greengard and Strain, 1991). Only the cells
    are evaluated at the grid points. The result is exact up to floating-point rounding.
    """
    ranges = compute_score_ranges(results, scores) if ranges is None else ranges
    kde_params = ranges.filter("low < high").withColumn(
        "bandwidth", expr("deviation * pow(n, -0.2)")
    )
    bandwidth = col("bandwidth")
    span = col("high") - col("low")
    x = _grid_value(col("point") - 1, points - 1)

    def to_grid_index(position: Column) -> Column:
        point = rint(position * bandwidth / span * (points - 1)) + 1
        return least(greatest(point, lit(1)), lit(points)).cast("int")

    centre = col("centre")
    points_in_radius = sequence(
        to_grid_index(centre - KERNEL_RADIUS), to_grid_index(centre + KERNEL_RADIUS)
    )
    series = " + ".join(
        f"term{k} * pow(distance, {k}) / {math.factorial(k)}"
        for k in range(SERIES_TERMS)
    )
    kernel_sums = (
        _sum_series_terms(_join_score_ranges(results, scores, kde_params))
        .join(broadcast(kde_params), "model")
        .withColumn("point", explode(points_in_radius))
        .withColumn("distance", (x - col("low")) / bandwidth - centre)
        .groupBy("model", "point")
        .agg(expr(f"sum(exp(-distance * distance / 2) * ({series}))").alias("kernels"))
    )
    density = coalesce("kernels", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(math.tau)
    )
    all_points = kde_params.withColumn("point", explode(sequence(lit(1), lit(points))))
    return all_points.join(broadcast(kernel_sums), ["model", "point"], "left").select(
        "model",
        "point",
        x.alias("x"),
        density.alias("density"),
        (density * col("n") * span / bins).alias("expected_count"),
    )


def _sum_series_terms(long_scores: DataFrame) -> DataFrame:
    """Sum ``exp(-d^2 / 2) * d^k`` per model and cell, where ``d`` is the offset from ``centre``."""
    terms = (expr(f"sum(kernel{' * d' * k}) AS term{k}") for k in range(SERIES_TERMS))
    position = (col("score") - col("low")) / col("bandwidth")
    centre = rint(position * CELLS_PER_BANDWIDTH) / CELLS_PER_BANDWIDTH
    return (
        long_scores.select(
            "model", centre.alias("centre"), (position - centre).alias("d")
        )
        .withColumn("kernel", expr("exp(-d * d / 2)"))
        .groupBy("model", "centre")
        .agg(*terms)
    )
