"""Score claims with the four detectors and refer those that meet the vote threshold."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, monotonically_increasing_id

from claimlens import schema as S
from claimlens.detectors.ensemble import fit_ensemble, score_claims, store_scored_claims
from claimlens.detectors.storage import load_ensemble, save_ensemble
from claimlens.detectors.training import Settings
from claimlens.operators.distributions import (
    score_density,
    score_histogram,
    compute_score_ranges,
)
from claimlens.operators.evaluation import compute_recall_by_pattern
from claimlens.operators.features import select_claim_context, build_claim_features
from claimlens.operators.joins import join_with_bloom_filter
from claimlens.operators.referrals import (
    MIN_VOTES,
    compute_vote_distribution,
    count_flags_per_model,
    is_referred,
    referrals,
)
from claimlens.operators.rings import find_physician_rings, with_ring_size
from claimlens.plans.reporting import log, collect_and_log_rows
from claimlens.scratch import with_scratch_scope, materialize
from claimlens.session import run_concurrently, repartition_if_small
from claimlens.sources import files
from claimlens.sources.exports import read_export
from claimlens.sources.locations import (
    CsvFiles,
    ParquetFiles,
    LocationLike,
    resolve_location,
)


@with_scratch_scope
def run_scoring(
    spark: SparkSession,
    features: LocationLike,
    output: LocationLike,
    distributions_folder: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score the feature table, write and return the results, and log flag and vote counts.

    If ``distributions_folder`` is set, write each detector's histogram and density curve there as CSV.
    """
    features_df = repartition_if_small(resolve_location(features).read(spark))
    target = resolve_location(output)
    # The reports scan the results several times, which is cheap only in Parquet.
    write_directly = isinstance(target, ParquetFiles) and not files.is_input_path(
        target.path, features_df
    )
    if write_directly:
        results = store_scored_claims(features_df, target, settings)
    else:
        results = score_claims(features_df, settings)
    steps = [
        lambda: results if write_directly else target.replace(results),
        lambda: collect_and_log_rows(
            "Flags per detector", count_flags_per_model(results)
        ),
        lambda: _log_vote_summary(results),
    ]
    if distributions_folder:
        steps.append(lambda: _write_score_distributions(results, distributions_folder))
    return run_concurrently(spark, *steps)[0]


def _log_vote_summary(results: DataFrame) -> None:
    vote_distribution = collect_and_log_rows(
        "Claims per vote count", compute_vote_distribution(results)
    )
    n_referred = sum(
        row.n for row in vote_distribution if row[S.VOTE_COUNT] >= MIN_VOTES
    )
    log.info("Claims with at least %d votes: %d", MIN_VOTES, n_referred)


def _write_score_distributions(results: DataFrame, folder: str) -> None:
    histograms = CsvFiles(f"{folder}/score_histograms.csv")
    densities = CsvFiles(f"{folder}/score_densities.csv")
    ranges = compute_score_ranges(results)
    run_concurrently(
        results.sparkSession,
        lambda: histograms.replace(score_histogram(results, ranges=ranges)),
        lambda: densities.replace(score_density(results, ranges=ranges)),
    )


def get_referred_claims(
    claims: DataFrame, exclude_drgs: Sequence[str] = ()
) -> DataFrame:
    """Score all typed claims and return the referred ones with context, features and scores.

    Few claims are referred, so context columns are joined back on ``row_id`` after scoring. If a
    referred claim's ID is null or not unique, fall back to scoring all claims with their context.
    """
    features = build_claim_features(claims, exclude_drgs=exclude_drgs).drop(
        *S.LABEL_COLUMNS
    )
    scored = score_claims(features.select(S.ROW_ID, *S.FEATURES))
    referred = materialize(scored.filter(is_referred()))
    enriched = materialize(
        join_with_bloom_filter(
            select_claim_context(claims), referred, [S.ROW_ID], "inner"
        )
    )
    n_referred, n_with_id = referred.agg(count("*"), count(S.ROW_ID)).first()
    if enriched.count() == n_referred == n_with_id:
        return enriched
    return score_claims(features).filter(is_referred())


def run_referrals(
    results: DataFrame, output: LocationLike, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Write and return the referral list for investigators, sorted by descending vote count."""
    referred = referrals(results, min_votes)
    # Duplicate claims tie on every column, so add a unique tiebreaker to avoid partition skew.
    sorted_referrals = (
        referred.withColumn("_place", monotonically_increasing_id())
        .orderBy(desc(S.VOTE_COUNT), desc(S.SCORES["ecod"]), S.CLAIM_ID, "_place")
        .drop("_place")
    )
    written_referrals, _ = run_concurrently(
        results.sparkSession,
        lambda: resolve_location(output).replace(sorted_referrals),
        lambda: log.info("Claims referred for review: %d", referred.count()),
    )
    return written_referrals


@with_scratch_scope
def run_training(
    spark: SparkSession,
    export: LocationLike,
    models_folder: str,
    settings: Settings = Settings(),
) -> None:
    """Fit the detectors and their thresholds on historical claims and save them to a new folder."""
    features = build_claim_features(read_export(spark, export))
    training_df = features.select(
        S.present_columns(features, (S.ROW_ID, *settings.features))
    )
    ensemble, _ = fit_ensemble(training_df, settings)
    save_ensemble(spark, ensemble, models_folder)


@with_scratch_scope
def run_saved_scoring(
    spark: SparkSession, export: LocationLike, models_folder: str, output: LocationLike
) -> DataFrame:
    """Score new claims with saved detectors, then write and return the results.

    Peer statistics are computed from the new claims only. Redelivered feed messages are deduplicated.
    """
    claims = read_export(spark, export)
    if S.FEED_ID in claims.columns:
        claims = materialize(claims.distinct())
    features = build_claim_features(claims, keep=(S.ROW_ID, S.FEED_ID))
    return resolve_location(output).replace(
        load_ensemble(spark, models_folder).score(features)
    )


@with_scratch_scope
def run_ring_aware_scoring(
    spark: SparkSession,
    export: LocationLike,
    output: LocationLike,
    settings: Settings = Settings(),
) -> DataFrame:
    """Score claims with physician ring size as an eighth feature."""
    claims = read_export(spark, export)
    features, rings = run_concurrently(
        spark,
        lambda: build_claim_features(claims),
        lambda: find_physician_rings(claims),
    )
    ring_settings = replace(
        settings,
        features=(*settings.features, S.RING_SIZE),
        logged=(*settings.logged, S.RING_SIZE),
    )
    results = store_scored_claims(
        with_ring_size(features, rings), resolve_location(output), ring_settings
    )
    if set(S.LABEL_COLUMNS) <= set(results.columns):
        collect_and_log_rows(
            f"Recall per fraud pattern at {MIN_VOTES} votes",
            compute_recall_by_pattern(results),
        )
    return results
