"""Detect admissions that overlap the same patient's inpatient stay at another provider.

Uses a sweep line instead of a pairwise self-join. Each stay emits +1 on its start date and -1 on
its end date, and a running sum gives the number of open stays. Events are aggregated by day, so
window partition size is bounded by the date range, even for a placeholder patient ID with millions
of claims.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from claimlens import schema as S
from claimlens.functions.text import is_known_id
from claimlens.operators.joins import join_lookup, materialize_if_large

OPEN_ELSEWHERE = "open_stays_elsewhere"
PATIENT_DAY_KEYS = (S.PATIENT, S.START_DATE)
STAY_DAY_KEYS = (S.PATIENT, S.PROVIDER, S.START_DATE)


def find_overlapping_stays(claims: DataFrame) -> DataFrame:
    """Return claims that start during the patient's stays at other providers, with the overlap count.

    A stay includes its start date and excludes its end date, so a transfer on the day of discharge
    is not an overlap. Claims without a known patient, provider or start date are ignored.
    """
    has_valid_keys = (
        is_known_id(col(S.PATIENT))
        & is_known_id(col(S.PROVIDER))
        & isnotnull(S.START_DATE)
    )
    stays = claims.filter(has_valid_keys)
    daily_deltas = materialize_if_large(_compute_daily_stay_deltas(stays))
    patient_open_stays = (
        daily_deltas.groupBy(*PATIENT_DAY_KEYS)
        .agg(F.sum("change").alias("change"), count("*").alias("providers"))
        .select(
            *PATIENT_DAY_KEYS,
            "providers",
            _running_open_stay_count(S.PATIENT).alias("anywhere")
        )
        .filter("anywhere > 0")
    )
    overlaps = (
        daily_deltas.withColumn("here", _running_open_stay_count(S.PATIENT, S.PROVIDER))
        .filter("admissions > 0")
        .transform(
            join_lookup,
            patient_open_stays,
            PATIENT_DAY_KEYS,
            "inner",
            weight="providers",
        )
        .filter("anywhere > here")
        .select(*STAY_DAY_KEYS, expr("anywhere - here").alias(OPEN_ELSEWHERE))
    )
    return join_lookup(stays, overlaps, STAY_DAY_KEYS, "inner")


def _compute_daily_stay_deltas(stays: DataFrame) -> DataFrame:
    """Aggregate ``admissions`` and the net ``change`` in open stays by patient, provider and day."""
    delta = when(col(S.END_DATE) > col(S.START_DATE), 1).otherwise(0)

    def build_event(date_col: str, change: Column, admissions: int) -> Column:
        day = col(date_col).alias(S.START_DATE)
        return struct(day, change.alias("change"), lit(admissions).alias("admissions"))

    events = array(
        build_event(S.START_DATE, delta, 1), build_event(S.END_DATE, -delta, 0)
    )
    return (
        stays.select(S.PATIENT, S.PROVIDER, inline(events))
        .filter("change <> 0 OR admissions > 0")
        .groupBy(*STAY_DAY_KEYS)
        .agg(F.sum("change").alias("change"), F.sum("admissions").alias("admissions"))
    )


def _running_open_stay_count(*partition_cols: str) -> Column:
    return F.sum("change").over(
        Window.partitionBy(*partition_cols).orderBy(S.START_DATE)
    )
