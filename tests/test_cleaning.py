"""Tests for text parsing, auditing and cleaning, with hand-computed expected results."""

import datetime

import pytest
from pyspark.sql.functions import col

from claimlens import schema as S
from claimlens.functions.csv_lines import split_fields
from claimlens.functions.text import is_blank, is_negative, safe_date, safe_number
from claimlens.operators import cleaning
from claimlens.operators.profiles import (
    compute_payment_band_distribution,
    payment_range_counts,
)
from claimlens.session import create_local_df
from tests.support import (
    row_multiset,
    broadcast_threshold,
    raw_claims,
    count_shuffled_rows,
    values,
)

JANUARY_FIFTH = datetime.date(2008, 1, 5)

# The malformed values are synthetic test data.
PARSER_CASES = {
    safe_number: {
        **{"12.5": 12.5, "1E3": 1000.0, " +.5 ": 0.5, "9.": 9.0, "-007": -7.0},
        **dict.fromkeys(
            [None, "", "abc", "NaN", "-inf", "1d", "1e999", "1,200", "5\n", ".", "٣"]
        ),
    },
    safe_date: {
        **{
            "20080105": JANUARY_FIFTH,
            "2008-01-05": JANUARY_FIFTH,
            "20080229": datetime.date(2008, 2, 29),
        },
        **dict.fromkeys(
            [None, "", "20090229", "2008-1-5", "200801", " 20080105", "00000101"]
        ),
    },
    is_blank: {None: True, "": True, "   ": True, "\t": False, " a": False},
    is_negative: {
        " -1 ": True,
        "-0.00": False,
        "1e-3": False,
        "-inf": False,
        None: False,
    },
    split_fields: {
        **{
            "a,,b,": ["a", "", "b", ""],
            '"a,""b""",c': ['a,"b"', "c"],
            '"",""""': ["", '"'],
        },
        **{'"' + 'x""' * 50_000 + '"': ['x"' * 50_000]},
        **dict.fromkeys(['a"b,c', '"a,b', '"a"b', ' "a"']),
    },
}


@pytest.mark.parametrize("read", PARSER_CASES)
def test_parsers_return_expected_values(spark, read):
    texts_df = create_local_df(
        spark, [(text,) for text in PARSER_CASES[read]], "text string"
    )
    assert (
        dict(texts_df.select("text", read(col("text"))).collect()) == PARSER_CASES[read]
    )


def test_drops_negative_claim_but_keeps_other_claims_for_patient(spark):
    raw_df = raw_claims(
        spark,
        desynpuf_id="P",
        clm_id=["A", "A", "B", "C", None, None],
        clm_pmt_amt=["10", "-1", "10", "bad", "5", "-5"],
    )
    actual = row_multiset(cleaning.drop_negative_claims(raw_df), S.CLAIM_ID, S.PAYMENT)
    assert actual == {("B", "10"): 1, ("C", "bad"): 1, (None, "5"): 1}


def test_only_rows_without_any_physician_are_dropped(spark):
    cleaned_df = cleaning.export_claims(
        raw_claims(spark, at_physn_npi="", ot_physn_npi=["  ", "N1"])
    )
    assert row_multiset(cleaned_df, *S.PHYSICIAN_COLUMNS, S.DIAGNOSIS) == {
        ("Unknown", "Unknown", "N1", None): 1
    }
    assert row_multiset(cleaning.export_claims(cleaned_df)) == row_multiset(cleaned_df)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="lacks the columns segment"):
        cleaning.select_claim_columns(raw_claims(spark, clm_id=["A"]).drop(S.SEGMENT))


def test_payment_ranges_and_bands_differ_at_boundaries(spark):
    amounts = ["4999", "5000", "10000", "10000.5", "15000", "15001", "", None]
    raw_df = raw_claims(spark, clm_pmt_amt=amounts)
    expected_counts = {
        "Under 5000": 2,
        "5000-10000": 2,
        "10001-15000": 1,
        "Over 15000": 3,
    }
    assert dict(payment_range_counts(raw_df).collect()) == expected_counts
    assert values(
        compute_payment_band_distribution(cleaning.type_claims(raw_df)), "n", "ordinal"
    ) == [2, 1, 2, 1]


def test_avoids_full_shuffle_when_reversals_exceed_broadcast_threshold(spark):
    ids = [str(i // 2) for i in range(2000)]
    raw_df = raw_claims(
        spark, clm_id=[*ids, None], clm_pmt_amt=["-5", "5"] * 50 + ["5"] * 1901
    )
    with broadcast_threshold(spark, "256"):
        cleaned_df = cleaning.drop_negative_claims(raw_df)
        assert 100 <= count_shuffled_rows(cleaned_df) < 500
        assert row_multiset(cleaned_df, S.CLAIM_ID) == {(None,): 1} | {
            (claim_id,): 2 for claim_id in ids[100:]
        }
