"""Evaluate flags against known fraud labels. A claim without a score counts as unflagged."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    substr,
    try_divide,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import flag_above, round_for_comparison, share
from claimlens.operators.quantiles import FLAG_PERCENTILE, compute_percentiles
from claimlens.operators.ranking import with_running_totals
from claimlens.operators.referrals import MIN_VOTES, is_referred, is_scored
from claimlens.scratch import materialize

ENSEMBLE_PREFIX = "ensemble_agree>="
VOTE_THRESHOLDS = tuple(range(1, len(S.DETECTORS) + 1))
SWEEP_PERCENTILES = tuple(range(90, 100))


def _is_positive() -> Column:
    return col(S.LABEL) == 1


def compute_flag_metrics(
    df: DataFrame, rules: Mapping[str | int, Column], key_column: str
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each flagging rule in one scan.

    Rule keys are returned in ``key_column``. Ratios with a zero denominator are 0.
    """
    S.require_columns(df, [S.LABEL], "the table to validate")
    positive = _is_positive()
    rule_counts = (
        struct(
            lit(key).alias(key_column),
            count_if(flagged).alias("n_flagged"),
            count_if(flagged & positive).alias("tp"),
        )
        for key, flagged in rules.items()
    )
    tp = col("tp")
    n_flagged = col("n_flagged")
    n_positive = col("n_positive")
    return (
        df.agg(
            array(*rule_counts).alias("outcomes"),
            count_if(positive).alias("n_positive"),
        )
        .select(inline("outcomes"), n_positive)
        .select(
            key_column,
            n_positive,
            n_flagged,
            tp,
            (n_flagged - tp).alias("fp"),
            (n_positive - tp).alias("fn"),
            share(tp, n_flagged).alias("precision"),
            share(tp, n_positive).alias("recall"),
            share(2 * tp, n_flagged + n_positive).alias("f1"),
        )
    )


def _build_detector_rules() -> dict[str, Column]:
    return {detector: col(flag) == 1 for detector, flag in S.FLAGS.items()}


def _build_vote_rules(thresholds: Sequence[int]) -> dict[str, Column]:
    return {f"{ENSEMBLE_PREFIX}{votes}": is_referred(votes) for votes in thresholds}


def model_metrics(results: DataFrame) -> DataFrame:
    """Compute classification metrics for each detector's flag."""
    return compute_flag_metrics(results, _build_detector_rules(), "model")


def threshold_sweep(
    results: DataFrame, thresholds: Sequence[int] = VOTE_THRESHOLDS
) -> DataFrame:
    """Compute classification metrics for referrals at each vote threshold."""
    return compute_flag_metrics(results, _build_vote_rules(thresholds), "model")


def validation_report(results: DataFrame) -> DataFrame:
    """Compute classification metrics for the four detectors and the four vote thresholds."""
    return compute_flag_metrics(
        results, _build_detector_rules() | _build_vote_rules(VOTE_THRESHOLDS), "model"
    )


def validation_curve(report: DataFrame) -> DataFrame:
    """Select a report's vote threshold rows, replacing the model name with ``min_votes``."""
    min_votes = substr("model", lit(len(ENSEMBLE_PREFIX) + 1)).try_cast("int")
    return report.filter(col("model").startswith(ENSEMBLE_PREFIX)).select(
        min_votes.alias("min_votes"), *report.drop("model").columns
    )


def compute_recall_by_pattern(
    results: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Count scored and referred claims and compute recall for each known fraud pattern."""
    return (
        results.filter(_is_positive() & isnotnull(S.PATTERN))
        .groupBy(S.PATTERN)
        .agg(
            count("*").alias("n_positive"),
            count_if(is_scored()).alias("n_scored"),
            count_if(is_referred(min_votes)).alias("n_referred"),
        )
        .withColumn("recall", col("n_referred") / col("n_positive"))
    )


def compute_ranking_metrics(
    results: DataFrame, scores: Mapping[str, str] = S.SCORES
) -> DataFrame:
    """Compute threshold-independent ranking metrics for each model over the claims it scored.

    ``roc_auc`` is the probability that a positive claim outscores a negative one; ties count half.
    ``average_precision`` is the mean precision using each positive's score as the threshold.
    Both are exact. Both are null without positives, and ``roc_auc`` is also null without negatives.
    """
    score_columns = (col(column).alias(model) for model, column in scores.items())
    score_counts = (
        results.select(S.LABEL, *score_columns)
        .unpivot(S.LABEL, list(scores), "model", "score")
        .filter(isnotnull("score"))
        .groupBy("model", "score")
        .agg(count("*").alias("n"), count_if(_is_positive()).alias("hits"))
        .repartitionByRange("model", desc("score"))
        .withColumn("band", spark_partition_id())
    )
    cumulative_counts = with_running_totals(
        materialize(score_counts),
        "model",
        "band",
        desc("score"),
        {"n_flagged": "n", "tp": "hits"},
    )
    return cumulative_counts.groupBy("model").agg(
        F.sum("n").alias("n_scored"),
        F.sum("hits").alias("n_positive"),
        try_divide(
            expr("sum((n - hits) * (tp - hits / 2))"),
            expr("double(sum(n - hits)) * sum(hits)"),
        ).alias("roc_auc"),
        expr("try_divide(sum(hits * (tp / n_flagged)), sum(hits))").alias(
            "average_precision"
        ),
    )


def evaluate_single_features(
    features: DataFrame,
    columns: Sequence[str] = S.FEATURES,
    percentile: float = FLAG_PERCENTILE,
) -> DataFrame:
    """Evaluate each feature on its own per fraud pattern, flagging values above ``percentile``."""
    pattern = when(_is_positive(), col(S.PATTERN)).alias(S.PATTERN)
    values = materialize(
        features.select(
            pattern, *(round_for_comparison(col(c)).alias(c) for c in columns)
        )
    )
    thresholds = compute_percentiles(values, columns, [percentile])
    flag_counts = [count_if(col(c) > lit(thresholds[c][0])) for c in columns]
    feature_counts = (
        struct(
            lit(column).alias("feature"),
            lit(n_flagged).cast("long").alias("n_flagged"),
            count("*").alias("n_positive"),
            pattern_tp.alias("tp"),
        )
        for column, pattern_tp, n_flagged in zip(
            columns, flag_counts, values.agg(*flag_counts).first()
        )
    )
    return (
        values.filter(isnotnull(S.PATTERN))
        .groupBy(S.PATTERN)
        .agg(array(*feature_counts).alias("outcomes"))
        .select(S.PATTERN, inline("outcomes"))
        .select(
            "feature",
            S.PATTERN,
            "n_flagged",
            "n_positive",
            "tp",
            (col("tp") / col("n_positive")).alias("recall"),
            share(col("tp"), col("n_flagged")).alias("share_of_flags"),
        )
    )


def sweep_contamination(
    scored: DataFrame, score: str, percentiles: Sequence[int] = SWEEP_PERCENTILES
) -> DataFrame:
    """Compute the threshold and classification metrics for one score column at each percentile."""
    thresholds = compute_percentiles(scored, [score], percentiles)[score]
    rules = {
        p: col(score) > lit(threshold) for p, threshold in zip(percentiles, thresholds)
    }
    threshold_map = map_from_arrays(
        lit(list(percentiles)), lit(thresholds).cast("array<double>")
    )
    return compute_flag_metrics(scored, rules, "flag_percentile").select(
        "flag_percentile",
        threshold_map[col("flag_percentile")].alias("threshold"),
        "n_flagged",
        "tp",
        *S.QUALITY_METRICS,
    )


def tune_referral_rule(
    results: DataFrame,
    test_from: datetime.date,
    percentiles: Sequence[int] = SWEEP_PERCENTILES,
) -> DataFrame:
    """Grid-search flag percentiles and vote thresholds using a time-based train/test split.

    The rule with the highest F1 on claims that start before ``test_from`` is selected, with ties
    going to the strictest. All other claims, including undated ones, form the test set.
    """
    thresholds = compute_percentiles(results, list(S.SCORES.values()), percentiles)
    votes_by_percentile = (
        struct(
            lit(percentile).alias("flag_percentile"),
            sum(
                flag_above(col(s), cutoffs[i]) for s, cutoffs in thresholds.items()
            ).alias("votes"),
        )
        for i, percentile in enumerate(percentiles)
    )
    is_training = (col(S.START_DATE) < lit(test_from)).eqNullSafe(True)
    vote_counts = (
        results.select(
            when(is_training, "train").otherwise("test").alias("side"),
            _is_positive().alias("positive"),
            inline(array(*votes_by_percentile)),
        )
        .groupBy("side", "positive", "flag_percentile", "votes")
        .count()
    )
    all_percentiles = results.sparkSession.tvf.explode(lit(list(percentiles))).toDF(
        "flag_percentile"
    )
    trials = (
        vote_counts.unionByName(all_percentiles, allowMissingColumns=True)
        .withColumn("min_votes", explode(lit(list(VOTE_THRESHOLDS))))
        .groupBy("flag_percentile", "min_votes")
        .agg(*_split_metrics("train"), *_split_metrics("test"))
    )
    ranking_key = struct("train_f1", "flag_percentile", "min_votes")
    return (
        trials.agg(
            collect_list(struct("*")).alias("trials"), F.max(ranking_key).alias("best")
        )
        .select(inline("trials"), "best")
        .select(*trials.columns, (ranking_key == col("best")).alias("chosen"))
    )


def _split_metrics(split: str) -> list[Column]:
    def count_where(condition: Column) -> Column:
        return F.sum(
            when((col("side") == split) & condition, col("count")).otherwise(0)
        )

    meets_min_votes = col("votes") >= col("min_votes")
    n_positive = count_where(col("positive"))
    n_referred = count_where(meets_min_votes)
    tp = count_where(col("positive") & meets_min_votes)
    return [
        n_positive.alias(f"{split}_positives"),
        n_referred.alias(f"{split}_referred"),
        tp.alias(f"{split}_tp"),
        share(2 * tp, n_referred + n_positive).alias(f"{split}_f1"),
    ]
