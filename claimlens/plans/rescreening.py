"""Rescreen historical and newly delivered claims together and report referral changes.

New claims affect peer group means, provider counts and the fitted detectors, so an unchanged
historical claim can gain or lose its referral.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimlens import schema as S
from claimlens.operators.joins import join_with_bloom_filter
from claimlens.operators.referrals import STATUS, is_referred, referral_changes
from claimlens.plans.features import run_features
from claimlens.plans.loading import CurrentClaims
from claimlens.plans.reporting import collect_and_log_rows
from claimlens.plans.scoring import run_referrals, run_scoring
from claimlens.plans.screening import OUTPUT_NAMES, ScreeningPipeline
from claimlens.scratch import with_scratch_scope, materialize, scratch_path
from claimlens.session import run_concurrently
from claimlens.sources import files
from claimlens.sources.exports import read_export
from claimlens.sources.locations import LocationLike, resolve_location

HISTORY, FEED = "history", "feed"

# Context and feature columns in the score and referral outputs, excluding the claim ID.
EVIDENCE = [
    column for column in (*S.CONTEXT_COLUMNS, *S.FEATURES) if column != S.CLAIM_ID
]


@with_scratch_scope
def run_rescreening(
    spark: SparkSession, earlier: ScreeningPipeline, delivery: LocationLike, folder: str
) -> DataFrame:
    """Rescreen the ``earlier`` run's claims with the feed's current claims, reusing its settings.

    Historical claims must have a ``row_id``. The earlier run is not modified. ``delivery`` holds
    the feed messages received since that run. Writes the new export, features, scores and
    referrals to ``folder``, along with ``new_referrals.csv``, ``withdrawn_referrals.csv`` and
    ``changes``. Returns the ``changes`` table, which has each claim's ``source``, ``source_id``,
    detector results and ``referral_status``.
    """
    paths = {
        name: f"{folder}/{relative_path}"
        for name, relative_path in OUTPUT_NAMES.items()
    }
    before_df = _with_source(
        HISTORY, S.ROW_ID, resolve_location(earlier.output("scores")).read(spark)
    )
    files.require_safe_overwrite(paths["scores"], before_df)

    current_claims = CurrentClaims(spark, scratch_path(spark, "current_claims"))
    current_claims.upsert(0, read_export(spark, delivery))
    columns = [*S.SOURCE_KEYS, *S.EXPORT_COLUMNS]
    history_df = _with_source(
        HISTORY, S.ROW_ID, read_export(spark, earlier.export)
    ).select(columns)
    feed_df = _with_source(FEED, S.FEED_ID, current_claims.read()).select(columns)
    resolve_location(paths["export"]).replace(history_df.union(feed_df))

    run_features(spark, paths["export"], paths["features"], earlier.exclude_drgs)
    results = run_scoring(
        spark, paths["features"], paths["scores"], settings=earlier.settings
    )
    predictions = results.drop(*EVIDENCE)
    changes = resolve_location(f"{folder}/changes").replace(
        _compare_runs(before_df, predictions, earlier.min_votes)
    )
    cases = materialize(_compare_referred(before_df, results, earlier.min_votes))

    def write_referrals(status: str) -> None:
        resolve_location(f"{folder}/{status}_referrals.csv").replace(
            cases.filter(col(STATUS) == status)
        )

    run_concurrently(
        spark,
        lambda: run_referrals(cases, paths["referrals"], earlier.min_votes),
        lambda: collect_and_log_rows(
            "Claims per referral status", changes.groupBy(STATUS).count()
        ),
        *(partial(write_referrals, status) for status in ("new", "withdrawn")),
    )
    return changes


def _compare_runs(
    before_df: DataFrame, after_df: DataFrame, min_votes: int
) -> DataFrame:
    compare = partial(referral_changes, keys=S.SOURCE_KEYS, min_votes=min_votes)
    history_changes = compare(before_df, after_df.filter(col(S.SOURCE) == HISTORY))
    # Feed claims have no previous results, so compare them to an empty DataFrame to avoid a shuffle.
    return history_changes.union(
        compare(before_df.limit(0), after_df.filter(col(S.SOURCE) == FEED))
    )


def _compare_referred(
    before_df: DataFrame, after_df: DataFrame, min_votes: int
) -> DataFrame:
    """Compare only claims referred in either run, to avoid shuffling evidence columns for the rest."""

    def semi_join(rows: DataFrame, other_df: DataFrame) -> DataFrame:
        return join_with_bloom_filter(
            rows,
            materialize(other_df.select(*S.SOURCE_KEYS)),
            S.SOURCE_KEYS,
            "left_semi",
        )

    referred = is_referred(min_votes)
    cases = after_df.filter(referred).union(
        semi_join(after_df.filter(~referred), before_df.filter(referred))
    )
    return _compare_runs(semi_join(before_df, cases), cases, min_votes)


def _with_source(source: str, key: str, rows: DataFrame) -> DataFrame:
    S.require_columns(rows, [key], f"the {source}")
    return rows.withColumns({S.SOURCE: lit(source), S.SOURCE_ID: col(key)})
