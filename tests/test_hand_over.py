"""Tests that a freshly written CSV export is read back without scanning for line breaks."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from claimlens import schema as S
from claimlens.queries import features, tables
from claimlens.queries.features_sql import RAW_CLAIM_FEATURES
from claimlens.sources.locations import CsvFiles
from tests.support import assert_same_rows, row_multiset, raw_claims, run_sql


# Synthetic test strings.
@pytest.mark.parametrize(
    "text, multi_line",
    [
        (None, False),
        ("", False),
        ('5" a,b', False),
        ("a\nb", True),
        ("a\rb", True),
        ("\r\n", True),
    ],
)
def test_multiline_detection_on_write_matches_file_scan(
    spark, tmp_path, text, multi_line
):
    claims_df = raw_claims(
        spark, clm_id=["1", "1", None], icd9_dgns_cd_1=[text, text, "x"]
    )
    location = CsvFiles(str(tmp_path / "export.csv"), header=False)
    export = location.hand_over(claims_df)
    assert export.multi_line == location._is_multi_line(spark) == multi_line
    assert row_multiset(export.read_as(spark, S.RAW_CLAIMS_SCHEMA)) == row_multiset(
        claims_df
    )


@pytest.mark.parametrize("keep", ["false", "clm_id = 'absent'"])
def test_empty_export_is_not_multiline(spark, sample_dir, tmp_path, keep):
    empty_df = tables.raw_claims(spark, sample_dir).filter(keep).repartition(S.CLAIM_ID)
    assert (
        CsvFiles(str(tmp_path / "export.csv")).hand_over(empty_df).multi_line is False
    )


def test_raw_claims_to_features_skips_text_scan(spark, awkward_dir):
    with patch.object(
        DataFrameReader, "text", side_effect=AssertionError("scanned as text")
    ):
        actual_df = features.raw_claims_to_features(spark, awkward_dir)
    assert_same_rows(actual_df, run_sql(RAW_CLAIM_FEATURES, awkward_dir))
