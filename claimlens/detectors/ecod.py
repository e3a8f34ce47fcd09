"""ECOD (Li et al., 2022): score claims by the empirical tail probability of each feature.

The model is a table with one row per distinct value of each feature. Each feature's most frequent
values are broadcast, and only claims with a rarer value are shuffled, once. Scoring is exact and
uses no Python UDFs.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    length,
    lit,
    log,
    posexplode,
    row_number,
    when,
)

from claimlens import schema as S
from claimlens.detectors.training import Point, Settings, TrainingSet
from claimlens.operators.joins import (
    SALT_HASH,
    get_broadcast_threshold,
    join_lookup,
    join_shuffled,
    materialize_if_large,
)
from claimlens.operators.ranking import with_running_totals
from claimlens.scratch import materialize

# A feature with absolute skewness below this is treated as symmetric, so both tails contribute.
SYMMETRY_TOLERANCE = 1e-12

# Cumulative counts are partitioned by value band. Values have nine decimal places, so a band
# holds at most a million distinct values.
BANDS_PER_UNIT = 1000

# Memory used by one value and its term in a broadcast hash table.
BYTES_PER_VALUE = 64

# Join key placeholder for any broadcast value. It cannot collide, as model values are finite.
NOT_RARE_SENTINEL = float("inf")


@dataclass(frozen=True)
class Ecod:
    """Counts of rows ``equal`` to and ``below`` each ``value`` per ``feature``, out of ``size``.

    ``asked`` is the value's frequency in the rows to be scored; joins use it to detect hot keys.
    """

    counts: DataFrame
    size: int
    varies: np.ndarray
    symmetric: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet, settings: Settings) -> "Ecod":
        """Compute value counts for the log-transformed, unscaled features."""
        by_value = _explode_features(training.rows, training.point).groupBy(
            "feature", "value"
        )
        value_counts = _with_cumulative_counts(
            by_value.agg(F.count("*").alias("equal"))
        )
        counts = materialize(value_counts).withColumn("asked", col("equal"))
        moments = training.moments
        symmetric = abs(moments.skewness) < SYMMETRY_TOLERANCE
        return cls(counts, moments.size, moments.deviation > 0, symmetric)

    def covering(self, rows: DataFrame, point: Point) -> "Ecod":
        """Return this model for just the values in ``rows``, including any unseen in training."""
        scoring_values = _explode_features(rows, point).selectExpr(
            "*", "0 AS equal", "1 AS asked"
        )
        merged = (
            self.counts.selectExpr("feature", "value", "equal", "0 AS asked")
            .unionByName(scoring_values)
            .groupBy("feature", "value")
            .agg(F.sum("equal").alias("equal"), F.sum("asked").alias("asked"))
        )
        return replace(
            self,
            counts=materialize(_with_cumulative_counts(merged).filter("asked > 0")),
        )

    def score(
        self, rows: DataFrame, point: Point, output: str, reread: bool = False
    ) -> DataFrame:
        """Add the sum of the per-feature terms to materialized rows whose values the model covers.

        Set ``reread`` to materialize the shuffled claims if the result is read more than once.
        """
        term_cols = [f"_term{feature}" for feature in range(len(point))]
        with_terms = self._look_up(rows, point, ["term"], reread)
        return with_terms.withColumn(output, expr(" + ".join(term_cols))).drop(
            *term_cols
        )

    def explain(
        self,
        rows: DataFrame,
        point: Point,
        feature_names: Sequence[str],
        key: str = S.ROW_ID,
    ) -> DataFrame:
        """Add the top contributing feature (the first on ties) and its tail to materialized rows.

        ``key`` must be unique per row. All feature values are looked up in a single join, which
        is cheaper than one lookup per feature for a small subset of the claims.
        """
        values = rows.select(key, posexplode(array(*point)).alias("feature", "value"))
        counts = join_shuffled(
            values, self.counts.drop("asked"), ["feature", "value"], "inner"
        )
        term_window = Window.partitionBy(key).orderBy(desc("term"), "feature")
        feature_name = lit(list(feature_names))[col("feature")]
        reasons = (
            replace(self, counts=counts)
            ._terms()
            .withColumn("_place", row_number().over(term_window))
            .filter("_place = 1")
            .select(
                key,
                feature_name.alias("top_feature"),
                "tail",
                col("term").alias("top_term"),
            )
        )
        return rows.join(reasons, key, "left").select(
            *rows.columns, *reasons.drop(key).columns
        )

    def _terms(self) -> DataFrame:
        """Return each value's smaller ``tail`` and its ``term`` (negative log tail probability)."""

        def neg_log_prob(count: Column) -> Column:
            return 0.0 - log(greatest(count, lit(1)) / self.size)

        def is_feature_in(mask: np.ndarray) -> Column:
            return col("feature").isin(np.flatnonzero(mask).tolist())

        below = col("below")
        low = neg_log_prob(below + col("equal"))
        high = neg_log_prob(self.size - below)
        term = (
            when(is_feature_in(~self.varies), 0.0)
            .when(is_feature_in(self.symmetric), low + high)
            .otherwise(greatest(low, high))
        )
        tail = when(low > high, "low").otherwise("high")
        return self.counts.withColumns({"term": term, "tail": tail})

    def _look_up(
        self,
        rows: DataFrame,
        point: Point,
        columns: Sequence[str],
        reread: bool = False,
    ) -> DataFrame:
        """Join ``columns`` from ``_terms`` once per feature, suffixed with the feature index."""
        terms, cutoffs = self._terms(), self._rare_below()
        join_keys = [f"_value{i}" for i in range(len(point))]
        lookups = [
            terms.filter(f"feature = {i}").selectExpr(
                f"value AS {key}",
                "asked",
                *(f"{name} AS _{name}{i}" for name in columns),
            )
            for i, key in enumerate(join_keys)
        ]

        def join_frequent(claims: DataFrame, features: Iterable[int]) -> DataFrame:
            for i in features:
                frequent = (
                    lookups[i].filter(col("asked") >= cutoffs.get(i, 0)).drop("asked")
                )
                keyed = claims.withColumn(join_keys[i], point[i])
                claims = keyed.join(broadcast(frequent), join_keys[i], "left")
            return claims

        if cutoffs:
            joined = join_frequent(rows, cutoffs)
            rare_keys = [join_keys[i] for i in cutoffs]
            is_unmatched = {
                join_keys[i]: f"isnotnull({join_keys[i]}) AND isnull(_{columns[0]}{i})"
                for i in cutoffs
            }
            is_rare = expr(" OR ".join(is_unmatched.values()))
            masked_keys = {
                key: when(expr(is_unmatched[key]), col(key)) for key in rare_keys
            }
            rare_rows = (
                joined.filter(is_rare)
                .withColumns(masked_keys)
                .select(*rows.columns, *rare_keys)
            )
            # Shuffle only the rare keys through each lookup, then join back to the claims once.
            rare_terms = rare_rows.groupBy(*rare_keys).agg(
                F.count("*").alias("_claims")
            )
            for i, cutoff in cutoffs.items():
                renames = {f"_{name}{i}": f"_rare_{name}{i}" for name in columns}
                lookup = (
                    lookups[i].filter(col("asked") < cutoff).withColumnsRenamed(renames)
                )
                salted = rare_terms.withColumn(SALT_HASH, F.hash(*rare_keys))
                rare_terms = join_shuffled(
                    salted, lookup, [join_keys[i]], weight="asked"
                ).drop(SALT_HASH)
            rare_rows, rare_terms = (
                df.fillna(NOT_RARE_SENTINEL, rare_keys)
                for df in (rare_rows, rare_terms)
            )
            rare_rows = join_frequent(
                join_lookup(rare_rows, rare_terms, rare_keys, weight="_claims"), cutoffs
            )
            lookup_cols = [f"_{name}{i}" for name in columns for i in cutoffs]
            coalesced = {name: coalesce(name, f"_rare{name}") for name in lookup_cols}
            frequent_rows = joined.filter(~is_rare).drop(*rare_keys)
            rare_rows = rare_rows.withColumns(coalesced).select(frequent_rows.columns)
            rows = frequent_rows.unionByName(
                materialize(rare_rows) if reread else rare_rows
            )
        return join_frequent(
            rows, (i for i in range(len(point)) if i not in cutoffs)
        ).drop(*join_keys)

    def _rare_below(self) -> dict[int, int]:
        """Return the minimum ``asked`` to broadcast for each feature over the broadcast limit."""
        max_values = (
            get_broadcast_threshold(self.counts.sparkSession) // BYTES_PER_VALUE
        )
        log2_histogram = self.counts.groupBy("feature", length(F.bin("asked"))).count()
        cutoffs, n_values = {}, Counter()
        for feature, bit_length, bucket_size in sorted(
            log2_histogram.collect(), reverse=True
        ):
            n_values[feature] += bucket_size
            if n_values[feature] > max_values:
                cutoffs.setdefault(feature, 2**bit_length)
        return cutoffs


def _explode_features(rows: DataFrame, point: Point) -> DataFrame:
    return rows.select(posexplode(array(*point)).alias("feature", "value"))


def _with_cumulative_counts(counts: DataFrame) -> DataFrame:
    return (
        materialize_if_large(counts)
        .withColumn("band", floor(col("value") * BANDS_PER_UNIT))
        .transform(
            with_running_totals, "feature", "band", "value", {"at_most": "equal"}
        )
        .selectExpr(*counts.columns, "at_most - equal AS below")
    )
