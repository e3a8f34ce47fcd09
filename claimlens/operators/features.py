"""Compute the seven billing features for each claim.

Each group-level feature is built from a summary table, aggregated before the shuffle and joined
back to the claims. No window function runs over claims, so a skewed DRG, provider or physician is
never processed by a single task. The summaries are parameters, so callers can compute features
for new claims against summaries that they maintain themselves.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null, stable_moment, zscore
from claimlens.operators.cleaning import fill_null_keys, null_non_finite
from claimlens.operators.joins import (
    SALT_HASH,
    fits_broadcast,
    join_broadcast_hot_keys,
    join_lookup,
    join_with_bloom_filter,
    find_duplicate_candidates,
    materialize_if_large,
    with_salt_hash,
)
from claimlens.session import run_concurrently, repartition_if_small

DUPLICATE_DAYS = 5
INPUT_COLUMNS = (*S.CONTEXT_COLUMNS, S.START_DATE, S.DIAGNOSIS)

# Every summary includes a claim count per row, which joins use to detect hot keys.
N_ROWS = "n_rows"

# Total claim counts for the two physicians in a pair, each in their respective role.
ROLE_TOTALS = ("attending_claims", "operating_claims")

# Measures compared against DRG peers: (profile column prefix, claim column, feature column).
PEER_MEASURES = (
    ("payment", S.PAYMENT, S.PAYMENT_ZSCORE),
    ("stay", S.LENGTH_OF_STAY, S.LOS_ZSCORE),
)


def _row_count_expr() -> Column:
    return count("*").alias(N_ROWS)


def compute_drg_peer_stats(claims: DataFrame, by: str = S.DRG) -> DataFrame:
    """Compute per-group total and unpaid counts, and mean and sample stddev of payment and stay."""
    agg_exprs = []
    for prefix, column, _ in PEER_MEASURES:
        is_constant = (count(column) > 1) & (F.min(column) == F.max(column))
        stddev = when(is_constant, 0.0).otherwise(stable_moment(stddev_samp, column))
        agg_exprs += [
            stable_moment(avg, column).alias(f"{prefix}_mean"),
            stddev.alias(f"{prefix}_sd"),
        ]
    return (
        null_non_finite(claims.select(by, S.PAYMENT, S.LENGTH_OF_STAY))
        .filter(isnotnull(by))
        .groupBy(by)
        .agg(
            _row_count_expr(),
            count_if(col(S.PAYMENT) == 0).alias("n_unpaid"),
            *agg_exprs,
        )
    )


def _nullify_group_stddevs(
    profile: DataFrame, groups: Sequence[str], by: str = S.DRG
) -> DataFrame:
    """Set the stddevs of ``groups`` to null, keeping their rows because joins need the counts."""
    if not groups:
        return profile
    stddev_columns = (f"{prefix}_sd" for prefix, _, _ in PEER_MEASURES)
    is_peer_group = ~col(by).isin(*groups)
    return profile.withColumns(
        {name: when(is_peer_group, col(name)) for name in stddev_columns}
    )


def with_peer_zscores(
    claims: DataFrame,
    profile: DataFrame | None = None,
    by: str = S.DRG,
    exclude_groups: Sequence[str] = (),
) -> DataFrame:
    """Add payment and length-of-stay z-scores relative to each claim's peer group.

    The z-score defaults to 0 if the value is missing, the group is missing or excluded, or the
    group has fewer than two distinct values.
    """
    if profile is None:
        profile = compute_drg_peer_stats(claims, by)
    profile = _nullify_group_stddevs(profile, exclude_groups, by)
    zscore_exprs = []
    for prefix, column, feature in PEER_MEASURES:
        score = zscore(col(column), col(f"{prefix}_mean"), col(f"{prefix}_sd"))
        zscore_exprs.append(coalesce(score, lit(0.0)).alias(feature))
    scored = join_lookup(claims, profile, [by], weight=N_ROWS).select(
        "*", *zscore_exprs
    )
    return scored.drop(*profile.drop(by).columns)


def payment_per_los(claims: DataFrame) -> DataFrame:
    """Add the payment per day, counting a stay of less than a day as one day."""
    length_of_stay = finite_or_null(col(S.LENGTH_OF_STAY))
    days = when(length_of_stay < 1, 1.0).otherwise(length_of_stay)
    return claims.withColumn(S.DAILY_PAYMENT, finite_or_null(col(S.PAYMENT)) / days)


def _has_provider_day() -> Column:
    return isnotnull(S.PROVIDER) & isnotnull(S.START_DATE)


def count_claims_by_provider_day(claims: DataFrame) -> DataFrame:
    """Count claims with a non-null ID per provider and start date."""
    valid_claims = claims.filter(_has_provider_day())
    return valid_claims.groupBy(*S.PROVIDER_DAY_KEYS).agg(
        _row_count_expr(), count(S.CLAIM_ID).alias(S.VELOCITY)
    )


def provider_velocity(
    claims: DataFrame, day_counts: DataFrame | None = None, all_counted: bool = False
) -> DataFrame:
    """Add the provider's claim count for the start date, or null if provider or date is missing.

    Set ``all_counted`` only if ``day_counts`` includes these claims. This lets the join skip the
    many provider-days with a single claim.
    """
    if day_counts is None:
        day_counts = count_claims_by_provider_day(claims)
        all_counted = True
    day_counts = materialize_if_large(day_counts)
    if fits_broadcast(day_counts) or not all_counted:
        return join_lookup(claims, day_counts, S.PROVIDER_DAY_KEYS, weight=N_ROWS)
    has_single_claim = (col(N_ROWS) == 1) & (col(S.VELOCITY) == 1)
    joined = join_with_bloom_filter(
        claims, day_counts.filter(~has_single_claim), S.PROVIDER_DAY_KEYS, weight=N_ROWS
    )
    return joined.withColumn(
        S.VELOCITY, coalesce(S.VELOCITY, when(_has_provider_day(), 1))
    )


def with_same_physician_flag(claims: DataFrame) -> DataFrame:
    """Add a 0/1 flag for matching attending and operating physicians. Two unknowns also match."""
    attending, operating = (
        coalesce(role, lit(S.UNKNOWN)) for role in S.PHYSICIAN_PAIR_KEYS
    )
    return claims.withColumn(S.SAME_PHYSICIAN, (attending == operating).cast("int"))


def pair_counts(claims: DataFrame) -> DataFrame:
    """Count claims with a non-null ID per ordered (attending, operating) physician pair."""
    grouped = fill_null_keys(claims, S.PHYSICIAN_PAIR_KEYS).groupBy(
        *S.PHYSICIAN_PAIR_KEYS
    )
    return grouped.agg(_row_count_expr(), count(S.CLAIM_ID).alias("pair_claims"))


def compute_pair_concentration(
    counts: DataFrame, role_counts: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Add both physicians' totals and the pair's share of the smaller total to ``pair_counts``.

    ``Unknown`` is treated as one physician, and a physician's only claim has a share of 1, so a
    high share is meaningful only when ``pair_claims`` is also high. If ``counts`` is a subset of
    the pairs, ``role_counts`` must supply all ``pair_claims`` for their attending and operating
    physicians, respectively.
    """
    counts = materialize_if_large(counts)
    role_totals = _aggregate_role_totals(role_counts or (counts, counts))
    return _with_concentration(
        counts, role_totals, weight=None if role_counts else "n_pairs"
    )


def _aggregate_role_totals(role_counts: Sequence[DataFrame]) -> list[DataFrame]:
    return [
        counts.groupBy(role).agg(
            F.sum("pair_claims").alias(total_column), count("*").alias("n_pairs")
        )
        for role, total_column, counts in zip(
            S.PHYSICIAN_PAIR_KEYS, ROLE_TOTALS, role_counts
        )
    ]


def _with_concentration(
    rows: DataFrame, role_totals: Sequence[DataFrame], weight: str | None
) -> DataFrame:
    for role, lookup in zip(S.PHYSICIAN_PAIR_KEYS, role_totals):
        rows = join_lookup(rows, lookup, [role], weight=weight).drop("n_pairs")
    ratio = try_divide("pair_claims", least(*ROLE_TOTALS))
    is_same_physician = col(S.ATTENDING) == col(S.OPERATING)
    return rows.withColumn(
        S.CONCENTRATION, when(is_same_physician, 0.0).otherwise(ratio)
    )


def build_pair_lookup(
    counts: DataFrame, role_counts: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Select the ``compute_pair_concentration`` columns needed to join back to claims."""
    return compute_pair_concentration(counts, role_counts).select(
        *S.PHYSICIAN_PAIR_KEYS, N_ROWS, S.CONCENTRATION
    )


def pair_concentration(
    claims: DataFrame, pairs: DataFrame | None = None, all_counted: bool = False
) -> DataFrame:
    """Add the pair concentration: how exclusively a claim's two physicians bill together.

    Null physicians become ``Unknown``. ``pairs`` is the output of ``build_pair_lookup`` or the full
    output of ``pair_counts``. Set ``all_counted`` only if those counts include these claims. This
    lets the join skip the many single-claim pairs, provided the physician totals can be broadcast.
    """
    if pairs is None:
        pairs, all_counted = pair_counts(claims), True
    filled_claims = fill_null_keys(claims, S.PHYSICIAN_PAIR_KEYS)
    if S.CONCENTRATION not in pairs.columns:
        counts = materialize_if_large(pairs)
        role_totals = [
            materialize_if_large(df) for df in _aggregate_role_totals((counts, counts))
        ]
        if (
            all_counted
            and not fits_broadcast(counts)
            and all(map(fits_broadcast, role_totals))
        ):
            non_singleton_pairs = counts.filter(
                (col(N_ROWS) != 1) | (col("pair_claims") != 1)
            )
            joined = join_broadcast_hot_keys(
                filled_claims,
                non_singleton_pairs,
                S.PHYSICIAN_PAIR_KEYS,
                N_ROWS,
                join_with_bloom_filter,
            )
            enriched = _with_concentration(
                joined.fillna({"pair_claims": 1}), role_totals, "n_pairs"
            )
            return enriched.drop("pair_claims", *ROLE_TOTALS)
        pairs = _with_concentration(counts, role_totals, "n_pairs").select(
            *S.PHYSICIAN_PAIR_KEYS, N_ROWS, S.CONCENTRATION
        )
    return join_broadcast_hot_keys(filled_claims, pairs, S.PHYSICIAN_PAIR_KEYS, N_ROWS)


def count_claims_by_history_day(claims: DataFrame) -> DataFrame:
    """Count claims per patient, primary diagnosis, DRG and start date."""
    dated_claims = fill_null_keys(claims, S.HISTORY_KEYS).filter(
        isnotnull(S.START_DATE)
    )
    return dated_claims.groupBy(*S.HISTORY_DAY_KEYS).agg(_row_count_expr())


def date_range_window(days: int) -> WindowSpec:
    """Return a range window of +/- ``days`` around the start date, partitioned by history key.

    Over daily counts, partition size is bounded by the number of calendar days.
    """
    window = Window.partitionBy(*S.HISTORY_KEYS).orderBy(unix_date(S.START_DATE))
    return window.rangeBetween(-days, days)


def count_duplicates(day_counts: DataFrame, days: int = DUPLICATE_DAYS) -> DataFrame:
    """Add the per-claim near-duplicate count to the output of ``count_claims_by_history_day``."""
    return day_counts.withColumn(
        S.DUPLICATE_COUNT, F.sum(N_ROWS).over(date_range_window(days)) - 1
    )


def find_duplicate_days(day_counts: DataFrame, days: int = DUPLICATE_DAYS) -> DataFrame:
    """Return the few rows of ``count_duplicates`` with at least one near-duplicate."""
    return count_duplicates(day_counts, days).filter(col(S.DUPLICATE_COUNT) > 0)


def _find_duplicate_days_from_claims(
    claims: DataFrame, days: int = DUPLICATE_DAYS
) -> DataFrame:
    """Find days with near-duplicates, prefiltering because most history keys have only one claim."""
    candidates = find_duplicate_candidates(
        fill_null_keys(claims, S.HISTORY_KEYS), S.HISTORY_KEYS
    )
    return find_duplicate_days(count_claims_by_history_day(candidates), days)


def with_duplicate_counts(claims: DataFrame, days: int = DUPLICATE_DAYS) -> DataFrame:
    """Add the count of other claims for that patient, diagnosis and DRG starting within ``days``.

    Nulls in those three columns become ``Unknown``. Claims without a start date get a count of 0.
    """
    duplicates = _find_duplicate_days_from_claims(claims, days)
    filled_claims = fill_null_keys(claims, S.HISTORY_KEYS)
    return join_with_bloom_filter(
        filled_claims, duplicates, S.HISTORY_DAY_KEYS, weight=N_ROWS
    ).fillna({S.DUPLICATE_COUNT: 0})


class FeatureSummaries(NamedTuple):
    """Aggregates of the reference claims, used to compute group-level features."""

    peers: DataFrame
    provider_days: DataFrame
    pairs: DataFrame
    duplicates: DataFrame


def build_summaries(
    spark: SparkSession, **builders: Callable[[], DataFrame]
) -> FeatureSummaries:
    """Build the summaries concurrently, materializing those that may be large."""
    tasks = (
        lambda builder=builder: materialize_if_large(builder())
        for builder in builders.values()
    )
    return FeatureSummaries(**dict(zip(builders, run_concurrently(spark, *tasks))))


def summarise_claims(
    claims: DataFrame, exclude_drgs: Sequence[str] = ()
) -> FeatureSummaries:
    """Build the four summaries from ``claims``. ``exclude_drgs`` are not used as peer groups."""
    return build_summaries(
        claims.sparkSession,
        peers=lambda: _nullify_group_stddevs(
            compute_drg_peer_stats(claims), exclude_drgs
        ),
        provider_days=lambda: count_claims_by_provider_day(claims),
        pairs=lambda: pair_counts(claims),
        duplicates=lambda: _find_duplicate_days_from_claims(claims),
    )


def with_features(
    claims: DataFrame, summaries: FeatureSummaries, all_counted: bool = False
) -> DataFrame:
    """Add the seven features. Set ``all_counted`` only if the summaries include these claims.

    Duplicates are joined first: that join shuffles few claims, and later shuffles can omit its wide
    keys. Pairs come next because their join evaluates its upstream plan twice. Peer stats are
    joined last so that z-scores are never shuffled.
    A claim with a null DRG has no peer group, although its DRG is ``Unknown`` everywhere else.
    """
    peers, provider_days, pairs, duplicates = summaries
    return (
        with_salt_hash(null_non_finite(claims))
        .withColumn("_has_drg", isnotnull(S.DRG))
        .transform(fill_null_keys, S.HISTORY_KEYS)
        .transform(
            join_with_bloom_filter, duplicates, S.HISTORY_DAY_KEYS, weight=N_ROWS
        )
        .fillna({S.DUPLICATE_COUNT: 0})
        .transform(pair_concentration, pairs, all_counted)
        .transform(provider_velocity, provider_days, all_counted)
        .withColumn(S.DRG, when(col("_has_drg"), col(S.DRG)))
        .transform(with_peer_zscores, peers)
        .drop("_has_drg", SALT_HASH)
        .transform(fill_null_keys, [S.DRG])
        .transform(payment_per_los)
        .transform(with_same_physician_flag)
    )


def get_feature_columns(
    claims: DataFrame, keep: Sequence[str] = (S.ROW_ID,)
) -> list[str]:
    """Return the feature table's columns, including any ``keep`` and label columns in ``claims``."""
    keys = S.present_columns(claims, keep)
    labels = S.present_columns(claims, S.LABEL_COLUMNS)
    return [*keys, *S.CONTEXT_COLUMNS, *S.FEATURES, *labels]


def select_claim_context(claims: DataFrame) -> DataFrame:
    """Select ``row_id`` and the context columns, cleaned as in the feature table."""
    context = null_non_finite(claims.select(S.ROW_ID, *S.CONTEXT_COLUMNS))
    return fill_null_keys(
        context, S.present_columns(context, (*S.HISTORY_KEYS, *S.PHYSICIAN_PAIR_KEYS))
    )


def build_claim_features(
    claims: DataFrame,
    keep: Sequence[str] = (S.ROW_ID,),
    exclude_drgs: Sequence[str] = (),
) -> DataFrame:
    """Build one row per typed claim with its context columns, seven features and any labels.

    Claims whose DRG is in ``exclude_drgs`` get z-scores of 0.
    """
    S.require_columns(claims, INPUT_COLUMNS, "the claims export")
    passthrough_columns = [
        c
        for c in S.present_columns(claims, (*keep, *S.LABEL_COLUMNS))
        if c not in INPUT_COLUMNS
    ]
    inputs = claims.select(*INPUT_COLUMNS, *passthrough_columns)
    summaries = summarise_claims(inputs, exclude_drgs)
    features = with_features(repartition_if_small(inputs), summaries, all_counted=True)
    return features.select(get_feature_columns(inputs, keep))
