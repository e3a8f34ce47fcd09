"""Tests that large tables are scored directly to the output with the same thresholds as small ones."""

import pytest

from claimlens import schema as S
from claimlens.detectors import ensemble
from claimlens.detectors.training import Settings
from claimlens.operators.quantiles import (
    compute_percentiles,
    compute_sample_guided_percentiles,
)
from claimlens.plans import scoring
from claimlens.queries import tables
from claimlens.queries.features import labelled_features
from claimlens.session import temporary_settings
from claimlens.sources.locations import ParquetFiles
from tests.support import assert_same_rows, capture_intermediate_tables


@pytest.fixture
def written(monkeypatch):
    """Record the paths of the Parquet tables that jobs write, including raw scores."""
    original_replace, paths = ParquetFiles.replace, []

    def recording_replace(location, df):
        paths.append(location.path)
        return original_replace(location, df)

    monkeypatch.setattr(ParquetFiles, "replace", recording_replace)
    return paths


@pytest.fixture(autouse=True)
def sample_counts_as_large(monkeypatch):
    monkeypatch.setattr(ensemble, "GUIDE_CLAIMS", 900)


@pytest.mark.parametrize("sampled", ["id % 3 = 0", "id < 100", "false"])
def test_percentiles_are_exact_regardless_of_sample_quality(spark, sampled):
    df = spark.range(3000).selectExpr(
        "id",
        "sqrt(id) - 20 AS smooth",
        "if(id % 50 = 0, double('nan'), id % 7) AS tied",
    )
    columns = ["smooth", "tied"]
    percentiles = [95, 50, 50.5]
    with capture_intermediate_tables() as intermediates:
        actual = compute_sample_guided_percentiles(
            df, df.filter(sampled), columns, percentiles
        )
    assert actual == compute_percentiles(df, columns, percentiles)
    assert (len(intermediates[-1]["smooth"].unique()) < 200) == (
        sampled == "id % 3 = 0"
    )


@pytest.mark.parametrize("exact_tails", [True, False])
def test_scoring_writes_parquet_output_without_staging(
    spark, sample_dir, tmp_path, written, exact_tails
):
    settings = Settings(trees=10, restarts=2, exact_tails=exact_tails)
    source = ParquetFiles(str(tmp_path / "features"))
    features_df = source.replace(labelled_features(spark, sample_dir))
    expected = ensemble.score_claims(features_df, settings)
    written.clear()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        actual = scoring.run_scoring(
            spark, source, str(tmp_path / "scores"), settings=settings
        )
    assert written == [str(tmp_path / "scores")]
    assert_same_rows(actual, expected)


def test_ring_aware_scoring_writes_output_without_staging(
    spark, sample_dir, tmp_path, written
):
    input_path = tables.path(sample_dir, tables.LABELLED_CLAIMS)
    output_path = str(tmp_path / "scores")
    actual = scoring.run_ring_aware_scoring(
        spark, input_path, output_path, Settings(trees=10, restarts=2)
    )
    assert written == [output_path]
    assert actual.count() == tables.labelled_claims(spark, sample_dir).count()
