"""Clean raw claims and parse their string columns into typed values."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null
from claimlens.functions.text import (
    is_blank,
    is_negative,
    null_if_missing,
    safe_date,
    safe_number,
)
from claimlens.operators.joins import join_lookup, join_with_bloom_filter
from claimlens.session import repartition_if_small

# Categorical columns whose blank values are standardised to 'Unknown'.
NOMINAL_COLUMNS = (*S.PHYSICIAN_COLUMNS, S.ADMITTING_DIAGNOSIS, S.DRG, S.PROCEDURE)

REASON = "reason"
NEGATIVE_AMOUNT = "negative_amount"
NEGATIVE_SIBLING = "negative_sibling"
NO_PHYSICIAN = "no_physician"


def _has_negative_amount() -> Column:
    return reduce(or_, (is_negative(col(amount)) for amount in S.AMOUNT_COLUMNS))


def _all_blank(columns: Sequence[str]) -> Column:
    return reduce(and_, (is_blank(col(column)) for column in columns))


def select_claim_columns(raw: DataFrame) -> DataFrame:
    """Select the 22 working columns in table order, cast to strings."""
    S.require_columns(raw, S.WORKING_COLUMNS, "the raw claims table")
    return raw.selectExpr(
        *(f"CAST({column} AS STRING)" for column in S.WORKING_COLUMNS)
    )


def reversed_claim_ids(raw: DataFrame) -> DataFrame:
    """Return the distinct IDs of claims that have a negative amount on any row."""
    # A separate minus-sign predicate can be pushed down to the scan, enabling row group skipping.
    has_minus = reduce(or_, (col(amount).contains("-") for amount in S.AMOUNT_COLUMNS))
    negative_rows = raw.filter(
        has_minus & isnotnull(S.CLAIM_ID) & _has_negative_amount()
    )
    return negative_rows.select(S.CLAIM_ID).distinct()


def drop_negative_rows(raw: DataFrame) -> DataFrame:
    """Drop individual rows that have a negative amount."""
    return raw.filter(~_has_negative_amount())


def drop_negative_claims(raw: DataFrame) -> DataFrame:
    """Drop all rows of claims with a negative amount. Null-ID rows are checked individually."""
    rows = drop_negative_rows(repartition_if_small(raw))
    return join_with_bloom_filter(
        rows, reversed_claim_ids(raw), [S.CLAIM_ID], "left_anti"
    )


def drop_all_blank(
    raw: DataFrame, columns: Sequence[str] = S.PHYSICIAN_COLUMNS
) -> DataFrame:
    """Drop rows where all of ``columns`` are blank."""
    return raw.filter(~_all_blank(columns))


def fill_blank_nominals(
    raw: DataFrame, columns: Sequence[str] = NOMINAL_COLUMNS, token: str = S.UNKNOWN
) -> DataFrame:
    """Replace blanks in ``columns`` with ``token``."""
    return raw.withColumns(
        {
            name: when(is_blank(col(name)), token).otherwise(col(name))
            for name in columns
        }
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Drop reversed claims and rows with no physician, then standardise blanks."""
    return fill_blank_nominals(drop_all_blank(drop_negative_claims(raw)))


def export_claims(raw: DataFrame) -> DataFrame:
    """Return the cleaned claims with the 15 export columns, still as strings."""
    return clean_claims(raw.select(*S.EXPORT_COLUMNS))


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first cleaning rule that rejects the row, or null for valid rows."""
    reversals = reversed_claim_ids(raw).withColumn("_reversed", lit(True))
    reason = (
        when(_has_negative_amount(), NEGATIVE_AMOUNT)
        .when(col("_reversed"), NEGATIVE_SIBLING)
        .when(_all_blank(S.PHYSICIAN_COLUMNS), NO_PHYSICIAN)
    )
    return join_lookup(raw, reversals, [S.CLAIM_ID]).select(
        *raw.columns, reason.alias(REASON)
    )


def type_claims(export: DataFrame) -> DataFrame:
    """Parse the export columns into numbers, dates and nulls. Codes remain strings."""
    parsers = {
        **dict.fromkeys(S.NUMERIC_COLUMNS, safe_number),
        **dict.fromkeys(S.DATE_COLUMNS, safe_date),
    }
    return export.withColumns(
        {
            name: parsers.get(name, null_if_missing)(col(name))
            for name in S.EXPORT_COLUMNS
        }
    )


def null_non_finite(claims: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts and lengths of stay in typed claims with null."""
    numeric_columns = S.present_columns(claims, S.NUMERIC_COLUMNS)
    return claims.withColumns(
        {name: finite_or_null(col(name)) for name in numeric_columns}
    )


def fill_null_keys(
    claims: DataFrame,
    columns: Sequence[str] = (*S.PHYSICIAN_PAIR_KEYS, *S.HISTORY_KEYS),
    token: str = S.UNKNOWN,
) -> DataFrame:
    """Replace null grouping keys with ``token`` so that those claims form a regular group."""
    return claims.fillna(token, subset=list(columns))
