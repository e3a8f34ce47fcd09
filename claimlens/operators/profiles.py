"""Descriptive summaries of payments, diagnoses and providers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    struct,
    when,
)

from claimlens import schema as S
from claimlens.functions.buckets import (
    PAYMENT_BAND_EDGES,
    PAYMENT_BANDS,
    bucket,
    payment_range,
)
from claimlens.functions.numbers import (
    finite_or_null,
    round_for_comparison,
    share,
    zscore,
)
from claimlens.functions.text import safe_number
from claimlens.operators.cleaning import fill_null_keys
from claimlens.operators.features import (
    N_ROWS,
    compute_drg_peer_stats,
    with_peer_zscores,
    count_claims_by_provider_day,
)
from claimlens.operators.joins import join_lookup
from claimlens.operators.ranking import (
    ORDINAL,
    rank_by_frequency,
    get_top_n,
    with_ordinal,
)
from claimlens.scratch import materialize


def compute_category_distribution(
    df: DataFrame, count_exprs: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return the ``ordinal``, count ``n`` and ``pct`` of each category, including empty ones.

    ``count_exprs`` maps each category, in order, to the aggregate over ``df`` that counts it.
    """
    counts_df = df.agg(
        array(*count_exprs.values()).alias("sizes"),
        sum(count_exprs.values()).alias("total"),
    ).select("total", posexplode("sizes").alias("place", "n"))
    return counts_df.select(
        lit(list(count_exprs))[col("place")].alias(label_col),
        (col("place") + 1).alias(ORDINAL),
        "n",
        share(100 * col("n"), col("total")).alias("pct"),
    )


def is_unassigned_drg() -> Column:
    """Flag claims in the unassigned DRG, where mostly unpaid peers inflate z-scores."""
    return col(S.DRG).eqNullSafe(S.UNASSIGNED_DRG).alias("unassigned_drg")


def payment_range_counts(cleaned_df: DataFrame) -> DataFrame:
    """Count cleaned, string-typed claims per payment range. Blank payments are treated as 0."""
    payment_text = col(S.PAYMENT)
    amount = when(rtrim(payment_text) == "", 0.0).otherwise(safe_number(payment_text))
    return (
        cleaned_df.select(amount.alias("amount"))
        .groupBy(payment_range(col("amount")).alias("payment_range"))
        .agg(count("*").alias("n"))
    )


def compute_payment_band_distribution(claims_df: DataFrame) -> DataFrame:
    """Return the count and percentage of typed claims in each of the chart's payment bands."""
    band = bucket(finite_or_null(col(S.PAYMENT)), PAYMENT_BAND_EDGES, PAYMENT_BANDS)
    count_exprs = {label: count_if(col("band") == label) for label in PAYMENT_BANDS}
    return compute_category_distribution(
        claims_df.select(band.alias("band")), count_exprs, "bucket"
    )


def _rank_by_distinct_count(
    claims_df: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    counts_df = claims_df.groupBy(key_col).agg(
        count_distinct(value_col).alias(count_col)
    )
    return rank_by_frequency(counts_df, count_col, key_col)


def diagnosis_frequency(claims_df: DataFrame) -> DataFrame:
    """Rank primary diagnoses by distinct patient count."""
    return _rank_by_distinct_count(
        claims_df, S.DIAGNOSIS, S.PATIENT, "patient_frequency"
    )


def provider_claim_counts(claims_df: DataFrame) -> DataFrame:
    """Rank providers by distinct claim count."""
    return _rank_by_distinct_count(claims_df, S.PROVIDER, S.CLAIM_ID, "claim_count")


def find_provider_peak_days(claims_df: DataFrame) -> DataFrame:
    """Compare each provider's busiest start date (earliest on ties) with its daily average."""
    busiest_first = struct(-col(S.VELOCITY), S.START_DATE)
    return (
        count_claims_by_provider_day(claims_df.filter(isnotnull(S.CLAIM_ID)))
        .groupBy(S.PROVIDER)
        .agg(
            count("*").alias("active_days"),
            F.sum(S.VELOCITY).alias("n_claims"),
            F.max(S.VELOCITY).alias("peak_claims"),
            min_by(S.START_DATE, busiest_first).alias("peak_date"),
        )
        .withColumn(
            "peak_ratio", col("peak_claims") / (col("n_claims") / col("active_days"))
        )
    )


def compute_provider_payment_excess(claims_df: DataFrame) -> DataFrame:
    """Compare each provider's total payment with the expected payment for its DRG mix.

    Mild overbilling across many claims produces no claim-level outliers, but adds up to a high
    ``excess_zscore``. Claims with no finite payment or an ungrouped DRG are excluded.
    """
    payment = finite_or_null(col(S.PAYMENT))
    eligible_df = claims_df.filter(
        payment.isNotNull() & ~col(S.DRG).isin(*S.UNGROUPED_DRGS)
    )
    total_payment = F.sum("paid")
    expected_payment = expr("sum(n * payment_mean)")
    excess_zscore = zscore(
        total_payment, expected_payment, expr("sqrt(sum(n * payment_sd * payment_sd))")
    )
    return (
        eligible_df.groupBy(S.PROVIDER, S.DRG)
        .agg(count("*").alias("n"), F.sum(S.PAYMENT).alias("paid"))
        .transform(
            join_lookup, compute_drg_peer_stats(eligible_df), [S.DRG], weight=N_ROWS
        )
        .groupBy(S.PROVIDER)
        .agg(
            F.sum("n").alias("n_rows"),
            total_payment.alias("total_payment"),
            expected_payment.alias("expected_payment"),
            coalesce(excess_zscore, lit(0.0)).alias("excess_zscore"),
        )
    )


def get_top_payment_outliers(claims_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the claims with the highest payment z-scores relative to their DRG peers."""
    detail_cols = (S.PATIENT, S.CLAIM_ID, S.PROVIDER, S.DRG)
    scored_df = with_peer_zscores(
        claims_df.select(S.ROW_ID, *detail_cols, S.PAYMENT, S.LENGTH_OF_STAY)
    )
    order = [-round_for_comparison(col(S.PAYMENT_ZSCORE)), col(S.ROW_ID)]
    return get_top_n(
        scored_df.drop(S.LENGTH_OF_STAY, S.LOS_ZSCORE), order, limit
    ).select(
        S.ROW_ID,
        ORDINAL,
        *detail_cols,
        finite_or_null(col(S.PAYMENT)).alias(S.PAYMENT),
        S.PAYMENT_ZSCORE,
        is_unassigned_drg(),
    )


def number_claims_in_history_order(claims_df: DataFrame) -> DataFrame:
    """Add a global row number ordered by patient, primary diagnosis, DRG and start date.

    Ties are broken by ``ROW_KEYS``, or by position in a materialized copy if those are absent.
    """
    tiebreakers = S.present_columns(claims_df, S.ROW_KEYS)
    if not tiebreakers:
        indexed_df = materialize(claims_df).withColumn(
            S.ROW_ID, monotonically_increasing_id()
        )
        return number_claims_in_history_order(indexed_df).drop(S.ROW_ID)
    order = [*S.HISTORY_KEYS, asc_nulls_last(S.START_DATE), *tiebreakers]
    return with_ordinal(fill_null_keys(claims_df, S.HISTORY_KEYS), order)
