"""Incremental summaries of the claims a stream has processed, updated with each batch."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    datediff,
    expr,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    unix_date,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import stable_moment, safe_scale_factor
from claimlens.operators import features
from claimlens.operators.cleaning import fill_null_keys, null_non_finite
from claimlens.operators.joins import join_lookup
from claimlens.session import run_concurrently
from claimlens.sources.batches import BatchTable, sum_by_key


def filter_nearby_dates(
    stored_df: DataFrame, incoming_df: DataFrame, days: int
) -> DataFrame:
    """Return the stored rows whose start date is within ``days`` of any incoming row.

    The predicate is a union of date ranges, bounded in number by the calendar, and is pushed down
    to the Parquet scan. A late claim adds only its own range to the scan, not the days in between.
    """
    ranges: list[list[int]] = []
    for (day,) in sorted(
        incoming_df.select(unix_date(S.START_DATE)).dropna().distinct().collect()
    ):
        if ranges and day - days <= ranges[-1][1] + 1:
            ranges[-1][1] = day + days
        else:
            ranges.append([day - days, day + days])
    return stored_df.filter(_in_date_ranges(ranges) if ranges else lit(False))


def _in_date_ranges(ranges: Sequence[Sequence[int]]) -> Column:
    if len(ranges) > 1:
        return _in_date_ranges(ranges[: len(ranges) // 2]) | _in_date_ranges(
            ranges[len(ranges) // 2 :]
        )
    return col(S.START_DATE).between(
        *(date_from_unix_date(lit(day)) for day in ranges[0])
    )


def find_nearby_rows(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Apply ``filter_nearby_dates``, then keep rows within ``days`` of their key's date range.

    The range spans the start dates of the incoming rows with the same ``keys``. Adds
    ``days_away``, the distance from that range.
    """
    start_date = col(S.START_DATE)
    nearby_df = filter_nearby_dates(stored_df, incoming_df, days)
    ranges_df = incoming_df.groupBy(*keys).agg(
        F.min(start_date).alias("_first"), F.max(start_date).alias("_last")
    )
    days_away = greatest(datediff("_first", start_date), datediff(start_date, "_last"))
    return (
        join_lookup(nearby_df, ranges_df, keys, "inner")
        .filter(days_away <= days)
        .select(*stored_df.columns, greatest(days_away, lit(0)).alias("days_away"))
    )


class KnownClaims:
    """Mergeable partial aggregates for the four feature summaries, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._peers = BatchTable(spark, f"{folder}/peers", _merge_moments)

        def create_count_table(
            name: str, keys: Sequence[str], sort_column: str
        ) -> BatchTable:
            return BatchTable(
                spark, f"{folder}/{name}", sum_by_key(keys), order=sort_column
            )

        self._provider_days = create_count_table(
            "provider_days", S.PROVIDER_DAY_KEYS, S.START_DATE
        )
        self._history_days = create_count_table(
            "history_days", S.HISTORY_DAY_KEYS, S.START_DATE
        )
        self._pairs = create_count_table("pairs", S.PHYSICIAN_PAIR_KEYS, S.ATTENDING)
        self._roles = {
            role: create_count_table(f"totals_{role}", [role], role)
            for role in S.PHYSICIAN_PAIR_KEYS
        }

    def add(self, batch_id: int, claims: DataFrame) -> None:
        """Add a batch of claims to the summaries. Idempotent for a given ``batch_id``."""
        updates = (
            (self._peers, _compute_peer_moments),
            (self._provider_days, features.count_claims_by_provider_day),
            (self._pairs, features.pair_counts),
            (self._history_days, features.count_claims_by_history_day),
            *(
                (table, partial(_count_claims_by_role, role))
                for role, table in self._roles.items()
            ),
        )

        def append_if_new(
            table: BatchTable, aggregate: Callable[[DataFrame], DataFrame]
        ) -> None:
            if table.last_batch() < batch_id:
                table.append(batch_id, aggregate(claims))

        run_concurrently(
            self._spark, *(partial(append_if_new, *update) for update in updates)
        )

    def summaries_for(self, claims: DataFrame) -> features.FeatureSummaries:
        """Return the cumulative summaries needed for ``claims``, which must already be added."""
        incoming_df = fill_null_keys(claims, (*S.HISTORY_KEYS, *S.PHYSICIAN_PAIR_KEYS))

        def read_nearby_rows(
            table: BatchTable, keys: Sequence[str], days: int
        ) -> DataFrame:
            return table.read(
                lambda df: find_nearby_rows(df, incoming_df, keys, days).drop(
                    "days_away"
                )
            )

        def read_matching_rows(table: BatchTable, keys: Sequence[str]) -> DataFrame:
            keys_df = incoming_df.select(*keys).distinct()
            return table.read(lambda df: join_lookup(df, keys_df, keys, "left_semi"))

        def read_pair_lookup() -> DataFrame:
            role_counts = [
                read_matching_rows(table, [role]) for role, table in self._roles.items()
            ]
            return features.build_pair_lookup(
                read_matching_rows(self._pairs, S.PHYSICIAN_PAIR_KEYS), role_counts
            )

        return features.build_summaries(
            self._spark,
            peers=lambda: _build_peer_profile(self._peers.read()),
            provider_days=lambda: read_nearby_rows(
                self._provider_days, S.PROVIDER_DAY_KEYS, 0
            ),
            pairs=read_pair_lookup,
            duplicates=lambda: features.find_duplicate_days(
                read_nearby_rows(
                    self._history_days, S.HISTORY_KEYS, features.DUPLICATE_DAYS
                )
            ),
        )


def _count_claims_by_role(role: str, claims: DataFrame) -> DataFrame:
    by_physician = fill_null_keys(claims, [role]).groupBy(role)
    return by_physician.agg(count(S.CLAIM_ID).alias("pair_claims"))


def _compute_peer_moments(claims: DataFrame) -> DataFrame:
    """Compute count, mean, population standard deviation, min and max per DRG and measure."""
    measures = (col(column).alias(name) for name, column, _ in features.PEER_MEASURES)
    return (
        null_non_finite(claims)
        .select(S.DRG, *measures)
        .unpivot(S.DRG, None, "measure", "value")
        .dropna()
        .groupBy(S.DRG, "measure")
        .agg(
            count("*").alias("n"),
            stable_moment(avg, "value").alias("mean"),
            stable_moment(stddev_pop, "value").alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Merge per-batch moments. Each window partition has one row per folder being merged."""
    n, scale = col("n"), col("unit")
    mean = col("mean") / scale
    stddev = col("deviation") / scale
    sum_of_squares = F.sum(n * (stddev**2 + (mean - col("pooled")) ** 2))
    window = Window.partitionBy(S.DRG, "measure")
    max_abs = F.max(greatest(F.abs("low"), F.abs("high"))).over(window)
    return (
        parts.withColumn("unit", safe_scale_factor(max_abs))
        .withColumn("pooled", F.sum(n * mean).over(window) / F.sum(n).over(window))
        .groupBy(S.DRG, "measure")
        .agg(
            F.sum(n).alias("n"),
            F.max(col("pooled") * scale).alias("mean"),
            (sqrt(sum_of_squares / F.sum(n)) * F.max(scale)).alias("deviation"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def _build_peer_profile(moments_df: DataFrame) -> DataFrame:
    sample_stddev = expr("if(low < high, deviation * sqrt(n / (n - 1)), NULL)")
    aggregations = [F.max("n").alias(features.N_ROWS)]
    for name, _, _ in features.PEER_MEASURES:
        is_measure = col("measure") == name
        aggregations.append(F.max(when(is_measure, col("mean"))).alias(f"{name}_mean"))
        aggregations.append(F.max(when(is_measure, sample_stddev)).alias(f"{name}_sd"))
    return moments_df.groupBy(S.DRG).agg(*aggregations)
