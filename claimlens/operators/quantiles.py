"""Exact percentiles for arbitrarily large DataFrames.

Spark's ``percentile`` merges every distinct value into one buffer. This module instead locates each
target rank in a histogram and refines only the bins that contain one. Each pass is a bounded-size
aggregation: a hundred thousand rows take two passes, and a trillion take about four.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    posexplode,
    signum,
    when,
)

from claimlens.functions.numbers import finite_or_null, flag_above
from claimlens.scratch import materialize
from claimlens.session import create_local_df

FLAG_PERCENTILE = 95

# The first histogram is log-scaled, so it needs no min or max; doubles span 2,098 octaves per sign.
BINS_PER_OCTAVE = 32
SMALLEST_OCTAVE = -1075
BINS_PER_SPLIT = 4096

# The true percentile is expected within this many percentage points of the sample estimate.
WINDOW_PERCENT = 1


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values in ``[low, high]``; ``below`` counts smaller values."""

    column: int
    below: int
    size: int
    low: float
    high: float

    def holds(self, col_index: int, rank: int) -> bool:
        return col_index == self.column and self.below <= rank < self.below + self.size

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bin's bounds determine it, otherwise ``None``."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


class _InterpolationBounds(NamedTuple):
    """The two values bracketing a percentile, with ``share`` as the interpolation fraction."""

    low: float
    high: float
    share: Fraction

    def interpolate(self) -> float:
        return float(
            Fraction(self.low) + self.share * (Fraction(self.high) - Fraction(self.low))
        )


def compute_percentiles(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's linearly interpolated percentiles; ``None`` if no value is finite."""
    bounds_by_col = _find_interpolation_bounds(rows, columns, percents)
    return {
        name: [bounds and bounds.interpolate() for bounds in bounds_by_col[name]]
        for name in columns
    }


def compute_sample_guided_percentiles(
    rows: DataFrame,
    sample: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute exact percentiles when ``rows`` is too expensive to recompute on every pass.

    The input is materialized once, with values far from the ``sample`` percentiles collapsed to
    save space. It is recomputed and materialized in full only if the sample is unrepresentative.
    """
    edge_percents = [
        p + sign * WINDOW_PERCENT for p in sorted(percents) for sign in (-1, 1)
    ]
    edge_percents = [min(max(p, 0), 100) for p in edge_percents]
    edges = compute_percentiles(
        materialize(sample.select(*columns)), columns, edge_percents
    )
    if not any(None in edges[name] for name in columns):
        windows = {
            name: list(zip(edges[name][::2], edges[name][1::2])) for name in columns
        }
        collapsed_df = rows.select(
            *(_collapse_outside_windows(name, windows[name]) for name in columns)
        )
        bounds_by_col = _find_interpolation_bounds(
            materialize(collapsed_df), columns, percents
        )

        def is_exact(name: str, bounds: _InterpolationBounds) -> bool:
            return any(
                low <= bounds.low and bounds.high <= high for low, high in windows[name]
            )

        if all(
            bounds and is_exact(name, bounds)
            for name in columns
            for bounds in bounds_by_col[name]
        ):
            return {
                name: [bounds.interpolate() for bounds in bounds_by_col[name]]
                for name in columns
            }
    return compute_percentiles(materialize(rows.select(*columns)), columns, percents)


def _collapse_outside_windows(
    column: str, windows: Sequence[tuple[float, float]]
) -> Column:
    """Collapse each range outside the ascending ``windows`` to one value, preserving sort order."""
    value = finite_or_null(col(column).cast("double"))
    collapsed = when(value.isNotNull(), math.nextafter(windows[0][0], -math.inf))
    for low, high in windows:
        upper_sentinel = lit(math.nextafter(high, math.inf))
        collapsed = when(value >= low, least(value, upper_sentinel)).otherwise(
            collapsed
        )
    return collapsed.alias(column)


def _find_interpolation_bounds(
    rows: DataFrame, columns: Sequence[str], percents: Sequence[float]
) -> dict[str, list[_InterpolationBounds | None]]:
    value_array = array(*(col(name).cast("double") for name in columns))
    values_df = rows.select(posexplode(value_array).alias("column", "value"))
    values_df = values_df.filter(finite_or_null(col("value")).isNotNull())
    bins = _count_bins(
        values_df.withColumn("below", lit(0)), _logarithmic_bin(col("value"))
    )

    positions_by_col = {}
    for last_bin in bins:
        max_rank = last_bin.below + last_bin.size - 1
        positions_by_col[last_bin.column] = [
            Fraction(str(p)) * max_rank / 100 for p in percents
        ]
    ranks = {
        (col_index, round_fn(position))
        for col_index, positions in positions_by_col.items()
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(values_df, bins, ranks)

    def get_bounds(col_index: int, position: Fraction) -> _InterpolationBounds:
        low = values_by_rank[col_index, math.floor(position)]
        high = values_by_rank[col_index, math.ceil(position)]
        return _InterpolationBounds(low, high, position % 1)

    bounds_by_col = {name: [None] * len(percents) for name in columns}
    for col_index, positions in positions_by_col.items():
        bounds_by_col[columns[col_index]] = [
            get_bounds(col_index, position) for position in positions
        ]
    return bounds_by_col


def flag_by_contamination(
    rows: DataFrame, score: str, percentile: float = FLAG_PERCENTILE
) -> DataFrame:
    """Add the score's percentile as ``threshold`` and set ``flagged`` to 1 strictly above it."""
    (threshold,) = compute_percentiles(rows, [score], [percentile])[score]
    return rows.withColumns(
        {
            "threshold": lit(threshold).cast("double"),
            "flagged": flag_above(finite_or_null(col(score)), threshold),
        }
    )


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    values_by_rank = {}
    while True:
        bins_to_split = set()
        for col_index, rank in ranks - values_by_rank.keys():
            containing_bin = next(
                candidate for candidate in bins if candidate.holds(col_index, rank)
            )
            value = containing_bin.value_at(rank)
            if value is None:
                bins_to_split.add(containing_bin)
            else:
                values_by_rank[col_index, rank] = value
        if not bins_to_split:
            return values_by_rank
        bins = _split_bins(values_df, sorted(bins_to_split))


def _logarithmic_bin(value: Column) -> Column:
    bin_index = ceil((log2(F.abs(value)) - SMALLEST_OCTAVE) * BINS_PER_OCTAVE)
    return when(value == 0, 0).otherwise(signum(value) * bin_index)


def _split_bins(values_df: DataFrame, bins: list[_Bin]) -> list[_Bin]:
    """Split large bins into equal-width bins and small ones into distinct values.

    ``bins`` contains at most two bins per percentile.
    """
    schema = "column int, below long, size long, low double, high double"
    parent_bins_df = create_local_df(values_df.sparkSession, bins, schema)
    value = col("value")
    low = col("low")
    high = col("high")
    in_range_df = values_df.join(broadcast(parent_bins_df), "column").filter(
        value.between(low, high)
    )
    bin_index = floor((value - low) / (high - low) * BINS_PER_SPLIT)
    return _count_bins(
        in_range_df, when(col("size") > BINS_PER_SPLIT, bin_index).otherwise(value)
    )


def _count_bins(values_df: DataFrame, key: Column) -> list[_Bin]:
    """Build histogram bins by grouping on ``key``, which must be non-decreasing in the value."""
    histogram_df = values_df.groupBy("column", "below", key).agg(
        count("*"), F.min("value"), F.max("value")
    )
    bins = []
    for (col_index, rank_offset), child_bins in groupby(
        sorted(histogram_df.collect()), lambda row: row[:2]
    ):
        for *_, size, low, high in child_bins:
            bins.append(_Bin(col_index, rank_offset, size, low, high))
            rank_offset += size
    return bins
