"""Measure feature drift between new claims and the detectors' training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null, round_for_comparison
from claimlens.operators.quantiles import compute_percentiles
from claimlens.scratch import materialize

DECILES = tuple(range(10, 100, 10))

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4


def feature_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] = S.FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI) for ``current`` vs ``baseline``.

    Values are binned at the baseline's deciles, with a separate bin for missing values. By
    convention, a PSI above 0.25 means that saved models should be retrained. The PSI is null if
    either DataFrame is empty.
    """
    values = [
        round_for_comparison(finite_or_null(col(column))).alias(column)
        for column in columns
    ]
    baseline_values = materialize(baseline.select(*values))
    edges = compute_percentiles(baseline_values, columns, DECILES)
    bins = array(*(_bin_index(col(column), edges[column]) for column in columns))
    counts = (
        baseline_values.withColumn("is_past", lit(True))
        .unionByName(current.select(*values, lit(False).alias("is_past")))
        .select("is_past", posexplode(bins).alias("place", "bin"))
        .groupBy("place", "bin")
        .agg(count_if("is_past").alias("past"), count_if(~col("is_past")).alias("now"))
    )
    expected, actual = (_bin_share(count_column) for count_column in ("past", "now"))
    both_have_rows = (F.sum("past") > 0) & (F.sum("now") > 0)
    return (
        counts.withColumn("term", (actual - expected) * log(actual / expected))
        .groupBy(lit(list(columns))[col("place")].alias("feature"))
        .agg(
            F.sum("past").alias("n_baseline"),
            F.sum("now").alias("n_current"),
            when(both_have_rows, F.sum("term")).alias("stability_index"),
        )
    )


def _bin_index(value: Column, edges: Sequence[float | None]) -> Column:
    """Return the number of distinct edges below ``value``, or null if ``value`` is null."""
    exceeded = ((value > edge).cast("int") for edge in sorted(set(edges) - {None}))
    return sum(exceeded, when(value.isNotNull(), 0))


def _bin_share(count_column: str) -> Column:
    """Return a bin's share of its feature's rows. Each window partition has one row per bin."""
    total = F.sum(count_column).over(Window.partitionBy("place"))
    return greatest(try_divide(count_column, total), lit(MIN_BIN_SHARE))
