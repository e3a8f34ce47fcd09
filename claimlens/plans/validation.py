"""Evaluate the detectors against claims with known fraud labels.

Injected fraud patterns verify that features, detectors and voting work together. They say little
about performance on real fraud, which is likely to be subtler.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.operators.evaluation import compute_recall_by_pattern, validation_report
from claimlens.operators.referrals import MIN_VOTES
from claimlens.plans.reporting import log, collect_and_log_rows
from claimlens.scratch import materialize
from claimlens.session import run_concurrently
from claimlens.sources.locations import (
    LocationLike,
    truncate_if_exists,
    resolve_location,
    resolve_dataframe,
)


def run_validation(
    spark: SparkSession, results: LocationLike | DataFrame, output: LocationLike
) -> DataFrame | None:
    """Write precision, recall and F1 per detector and vote threshold, and return them with counts.

    If the results have no labels, truncate any report from a previous run and return ``None``.
    """
    scored = resolve_dataframe(spark, results)
    S.require_columns(
        scored,
        (*S.FLAGS.values(), *S.SCORES.values(), S.VOTE_COUNT),
        "the results table",
    )
    if S.LABEL not in scored.columns:
        log.warning(
            "The results have no %s column, so there is nothing to validate.", S.LABEL
        )
        truncate_if_exists(spark, output)
        return None
    report = materialize(validation_report(scored))
    steps = [
        lambda: resolve_location(output).replace(
            report.select("model", *S.QUALITY_METRICS)
        ),
        lambda: collect_and_log_rows(
            "Detectors and vote thresholds against the labels", report
        ),
    ]
    if S.PATTERN in scored.columns:
        title = f"Recall per fraud pattern at {MIN_VOTES} votes"
        steps.append(
            lambda: collect_and_log_rows(title, compute_recall_by_pattern(scored))
        )
    run_concurrently(spark, *steps)
    return report
