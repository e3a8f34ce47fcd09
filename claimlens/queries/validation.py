"""Queries that evaluate features, detectors and ensemble votes against injected fraud labels."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.detectors.single import ecod
from claimlens.operators import evaluation
from claimlens.plans.charts import run_charts
from claimlens.plans.validation import run_validation
from claimlens.queries import tables
from claimlens.queries.features import labelled_features
from claimlens.queries.referrals import claim_verdicts, scored_claims
from claimlens.scratch import scratch_path

# Claims starting on or after this date are held out when the referral rule is tuned.
TEST_PERIOD_START = datetime.date(2010, 1, 1)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job to evaluate each detector and vote threshold against the labels."""
    report_path = scratch_path(spark, "validation.csv")
    results = claim_verdicts(spark, data_dir, *S.LABEL_COLUMNS)
    return run_validation(spark, results, report_path).drop("n_flagged")


def chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job: payment bands, physician overlap, votes and the validation curve."""
    export_path = tables.path(data_dir, tables.LABELLED_CLAIMS)
    results = claim_verdicts(spark, data_dir, *S.LABEL_COLUMNS)
    report_path = scratch_path(spark, "validation.csv")
    run_validation(spark, results, report_path)
    return run_charts(
        spark, export_path, results, report_path, scratch_path(spark, "charts")
    )


def recall_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the referral rule's recall for each injected fraud pattern."""
    return evaluation.compute_recall_by_pattern(
        claim_verdicts(spark, data_dir, *S.LABEL_COLUMNS)
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and review workload at each vote threshold."""
    sweep = evaluation.threshold_sweep(claim_verdicts(spark, data_dir, S.LABEL))
    return evaluation.validation_curve(sweep).drop("fp", "fn")


def detector_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detectors using ranking metrics, which are independent of the flag rate."""
    return evaluation.compute_ranking_metrics(scored_claims(spark, data_dir, S.LABEL))


def single_feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each feature alone against each fraud pattern, as a baseline for the detectors."""
    return evaluation.evaluate_single_features(labelled_features(spark, data_dir))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ECOD at contamination rates from 1% to 10% to validate the 5% default."""
    scored = ecod(labelled_features(spark, data_dir).select(S.LABEL, *S.FEATURES))
    return evaluation.sweep_contamination(scored, S.SCORES["ecod"])


def tune_referral_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the flag percentile and vote threshold on earlier claims and test on later claims."""
    results = claim_verdicts(spark, data_dir, S.START_DATE, S.LABEL)
    return evaluation.tune_referral_rule(results, TEST_PERIOD_START)
