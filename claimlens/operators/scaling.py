"""Log-transform and standardize features so that no single feature dominates distance metrics."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    posexplode,
    stddev_pop,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import clipped_log1p
from claimlens.scratch import materialize

# Right-skewed features that are log-transformed before being passed to the detectors.
LOG_TRANSFORMED_FEATURES = (S.DAILY_PAYMENT, S.VELOCITY, S.DUPLICATE_COUNT)


class Moments(NamedTuple):
    """Population moments per feature. Constant features have standard deviation and skewness 0."""

    size: int
    mean: np.ndarray
    deviation: np.ndarray
    skewness: np.ndarray


def compute_feature_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments at each position of an array column in a single scan."""
    has_variance = F.min("value") < F.max("value")
    feature_stats_df = (
        df.select(posexplode(vector).alias("feature", "value"))
        .groupBy("feature")
        .agg(
            count("value"),
            avg("value"),
            when(has_variance, stddev_pop("value")).otherwise(0.0),
            when(has_variance, F.skewness("value")).otherwise(0.0),
        )
    )
    _, counts, *moments = (
        np.array(sorted(feature_stats_df.collect()), dtype=float).reshape(-1, 5).T
    )
    return Moments(int(counts.max(initial=0)), *moments)


def log_transform_features(
    features_df: DataFrame, columns: Sequence[str] = LOG_TRANSFORMED_FEATURES
) -> DataFrame:
    """Replace each of ``columns`` with ``ln(1 + max(x, 0))``."""
    return features_df.withColumns(
        {column: clipped_log1p(col(column)) for column in columns}
    )


def standardize(
    features_df: DataFrame, columns: Sequence[str] = S.FEATURES, prefix: str = "scaled_"
) -> DataFrame:
    """Add each column scaled to mean 0 and population variance 1. Constant columns scale to 0."""
    moments = compute_feature_moments(
        features_df, array(*columns).cast("array<double>")
    )
    scaled_exprs = {prefix + column: when(isnotnull(column), 0.0) for column in columns}
    for column, mean, stddev in zip(columns, moments.mean, moments.deviation):
        if stddev > 0:
            scaled_exprs[prefix + column] = (col(column) - float(mean)) / float(stddev)
    return features_df.withColumns(scaled_exprs)


def build_scaled_feature_matrix(
    features_df: DataFrame, key_col: str = S.ROW_ID
) -> DataFrame:
    """Return log-transformed and standardized features for claims that have all seven features."""
    log_features_df = materialize(
        log_transform_features(features_df.select(key_col, *S.FEATURES))
    ).dropna(subset=S.FEATURES)
    return standardize(log_features_df).select(
        key_col,
        *(col(column).alias(f"log_{column}") for column in LOG_TRANSFORMED_FEATURES),
        *(f"scaled_{column}" for column in S.FEATURES),
    )
