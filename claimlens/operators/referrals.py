"""Build referrals and summary reports for investigators from detector votes.

A referral prioritizes a claim for review; it is not a finding of fraud.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null
from claimlens.functions.text import is_known_id
from claimlens.operators.joins import join_lookup
from claimlens.operators.profiles import is_unassigned_drg
from claimlens.operators.ranking import ORDINAL, rank_by_frequency, with_group_ordinal

MIN_VOTES = 3

STATUS = "referral_status"
EARLIER_VOTES = f"earlier_{S.VOTE_COUNT}"


def is_referred(min_votes: int = MIN_VOTES) -> Column:
    """Return whether at least ``min_votes`` detectors flagged the claim."""
    return col(S.VOTE_COUNT) >= min_votes


def is_scored() -> Column:
    """Return whether the claim had no missing features and was therefore scored."""
    return isnotnull(S.SCORES["ecod"])


def referrals(results_df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return the referred claims with their evidence, dropping the label columns."""
    return (
        results_df.filter(is_referred(min_votes))
        .drop(*S.LABEL_COLUMNS)
        .select("*", is_unassigned_drg())
    )


def referral_changes(
    earlier: DataFrame,
    later: DataFrame,
    keys: Sequence[str],
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Add the earlier run's ECOD score and vote count, and a ``referral_status``, to ``later``.

    The status is ``kept``, ``new``, ``withdrawn`` or ``none``. ``keys`` must be unique in each run.
    A claim missing from the earlier run is treated as not previously referred.
    """
    score_col = S.SCORES["ecod"]
    earlier_scores_df = earlier.select(*keys, score_col, S.VOTE_COUNT).toDF(
        *keys, f"earlier_{score_col}", EARLIER_VOTES
    )
    was_referred = col(EARLIER_VOTES) >= min_votes
    status = (
        when(is_referred(min_votes) & was_referred, "kept")
        .when(is_referred(min_votes), "new")
        .when(was_referred, "withdrawn")
        .otherwise("none")
    )
    return later.join(earlier_scores_df, list(keys), "left").withColumn(STATUS, status)


def count_referrals(results_df: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return a single row with the count ``n`` of referred claims."""
    return results_df.agg(count_if(is_referred(min_votes)).alias("n"))


def compute_vote_distribution(results_df: DataFrame) -> DataFrame:
    """For each observed vote count, count claims with exactly and with at least that many votes."""
    votes = col(S.VOTE_COUNT)
    vote_stats = (
        struct(
            lit(n_votes).alias(S.VOTE_COUNT),
            count_if(votes == n_votes).alias("n"),
            count_if(votes >= n_votes).alias("n_at_least"),
        )
        for n_votes in range(len(S.DETECTORS) + 1)
    )
    return (
        results_df.agg(array(*vote_stats).alias("levels"))
        .select(inline("levels"))
        .filter("n > 0")
    )


def count_flags_per_model(results_df: DataFrame) -> DataFrame:
    """Count each detector's total flags, exclusive flags and overlap with every other detector."""
    flag_exprs = {
        detector: col(flag_col) == 1 for detector, flag_col in S.FLAGS.items()
    }
    model_stats = (
        struct(
            lit(detector).alias("model"),
            count_if(is_scored()).alias("n_complete"),
            count_if(flagged).alias("n_flagged"),
            count_if(flagged & (col(S.VOTE_COUNT) == 1)).alias("n_alone"),
            *(
                count_if(flagged & other_flagged).alias(f"with_{other}")
                for other, other_flagged in flag_exprs.items()
            ),
        )
        for detector, flagged in flag_exprs.items()
    )
    return results_df.agg(array(*model_stats).alias("models")).select(inline("models"))


def rank_providers_by_referrals(
    results_df: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Rank providers by referral count, including referral rate and total referred payment."""
    referred = is_referred(min_votes)
    provider_stats_df = results_df.groupBy(S.PROVIDER).agg(
        count("*").alias("n_rows"),
        count_if(is_scored()).alias("n_scored"),
        count_if(referred).alias("n_referred"),
        (count_if(referred) / count("*")).alias("referral_rate"),
        F.sum(when(referred, col(S.PAYMENT)).otherwise(0.0)).alias("referred_payment"),
    )
    return rank_by_frequency(provider_stats_df, "n_referred", S.PROVIDER)


def get_referred_patient_histories(
    claims_df: DataFrame, results_df: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return all claims for each known patient with a referral, numbered in date order."""
    referred_df = results_df.filter(
        is_referred(min_votes) & is_known_id(col(S.PATIENT))
    )
    detail_cols = (S.CLAIM_ID, S.PROVIDER, S.START_DATE, S.DRG, S.DIAGNOSIS)
    payment = finite_or_null(col(S.PAYMENT)).alias(S.PAYMENT)
    return (
        claims_df.select(S.ROW_ID, S.PATIENT, *detail_cols, payment)
        .transform(
            join_lookup,
            referred_df.select(S.PATIENT).distinct(),
            [S.PATIENT],
            "left_semi",
        )
        .join(
            referred_df.select(S.ROW_ID, lit(True).alias("referred")), S.ROW_ID, "left"
        )
        .fillna({"referred": False})
        .transform(
            with_group_ordinal, [S.PATIENT], [asc_nulls_last(S.START_DATE), S.ROW_ID]
        )
        .select(S.ROW_ID, S.PATIENT, ORDINAL, *detail_cols, S.PAYMENT, "referred")
    )
