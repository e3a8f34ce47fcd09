"""End-to-end job tests covering CLI invocation and recovery from an interrupted run."""

import logging
from dataclasses import replace

import pytest

from claimlens import schema as S
from claimlens.cli import parse_arguments, run_job
from claimlens.detectors.training import Settings
from claimlens.plans.loading import CurrentClaims
from claimlens.plans.reporting import collect_and_log_rows
from claimlens.plans.screening import ScreeningPipeline
from claimlens.queries import (
    cleaning_sql,
    features_sql,
    loading_sql,
    profiles_sql,
    streams_sql,
    tables,
)
from claimlens.sources.locations import DatabaseTable, resolve_location
from claimlens.sources.monthly import MonthlyClaims
from tests.support import assert_same_rows, read_csv_rows, run_sql


@pytest.fixture
def run(spark, caplog):
    caplog.set_level(logging.INFO, "claimlens")
    return lambda *args: run_job(spark, parse_arguments([str(arg) for arg in args]))


def test_jobs_chain_via_csv_for_unlabelled_claims(
    spark, run, sample_dir, tmp_path, caplog
):
    export_path, features_path, results_path = (
        tmp_path / f"{stem}.csv" for stem in ("export", "features", "results")
    )
    run("preprocess", tables.path(sample_dir, tables.RAW_CLAIMS), tmp_path)
    run("features", export_path, features_path)
    run(
        "score",
        features_path,
        results_path,
        "--distributions",
        tmp_path,
        "--compact-tails",
    )
    run("refer", results_path, tmp_path / "referrals.csv")
    run("validate", results_path, tmp_path / "report.csv")
    run(
        "charts",
        export_path,
        results_path,
        tmp_path / "charts",
        "--report",
        tmp_path / "report.csv",
    )

    for name, sql in {
        "diagnosis_frequency": cleaning_sql.DIAGNOSIS_FREQUENCY,
        "provider_claim_counts": cleaning_sql.PROVIDER_CLAIM_COUNTS,
        "features.csv": features_sql.RAW_CLAIM_FEATURES,
    }.items():
        assert_same_rows(
            resolve_location(str(tmp_path / name)).read(spark), run_sql(sql, sample_dir)
        )
    assert tuple(read_csv_rows(export_path)[0]) == S.EXPORT_COLUMNS
    assert len(read_csv_rows(tmp_path / "score_histograms.csv")) == 100
    assert len(read_csv_rows(tmp_path / "score_densities.csv")) == 800

    votes = [row[S.VOTE_COUNT] for row in read_csv_rows(tmp_path / "referrals.csv")]
    assert votes[::-1] == sorted(
        row[S.VOTE_COUNT]
        for row in read_csv_rows(results_path)
        if row[S.VOTE_COUNT] >= "3"
    )
    assert not (tmp_path / "report.csv").exists()
    chart_names = {chart.stem for chart in (tmp_path / "charts").iterdir()}
    assert chart_names == {"payment_bands", "physician_overlap", "model_agreement"}
    for expected_message in (
        "negative_clm_pmt_amt",
        "Under 5000",
        f"Claims loaded: {len(read_csv_rows(export_path))}",
        "Flags per detector",
        f"Claims with at least 3 votes: {len(votes)}",
        f"Claims referred for review: {len(votes)}",
        "nothing to validate",
        "validation chart is skipped",
    ):
        assert expected_message in caplog.text


def test_preprocess_database_overwrites_existing_tables(
    spark, run, awkward_dir, tmp_path
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:claims;create=true"
    DatabaseTable(url, "raw_claims").replace(tables.raw_claims(spark, awkward_dir))
    DatabaseTable(url, "cleaned_claims").replace(spark.range(3))
    (tmp_path / "url").write_text(f"{url}\n")
    partition_args = ("--split-on", 'LENGTH("clm_pmt_amt")', "--connections", 3)
    run(
        "preprocess-database",
        f"@{tmp_path}/url",
        "raw_claims",
        tmp_path / "export.csv",
        *partition_args,
    )

    assert DatabaseTable(url, "working_claims").read(spark).columns == list(
        S.WORKING_COLUMNS
    )
    for name, sql in {
        "cleaned_claims": cleaning_sql.CLEANED_CLAIMS,
        "diagnosis_frequency": cleaning_sql.DIAGNOSIS_FREQUENCY,
        "provider_claim_counts": cleaning_sql.PROVIDER_CLAIM_COUNTS,
    }.items():
        expected = run_sql(sql, awkward_dir)
        stored_df = DatabaseTable(url, name).read(spark)
        assert_same_rows(stored_df.select(expected.column_names), expected)


def test_rules_job_logs_when_no_itemsets_are_frequent(
    run, sample_dir, tmp_path, caplog
):
    export_path = tables.path(sample_dir, tables.LABELLED_CLAIMS)
    run("rules", export_path, tmp_path / "rules.csv", "--min-support", 0.99)
    assert "No itemset is frequent" in caplog.text and "Rules found: 0" in caplog.text
    assert read_csv_rows(tmp_path / "rules.csv") == []


def test_load_job_quarantines_malformed_lines(spark, run, tmp_path):
    # Synthetic input file; the last line is deliberately truncated.
    (tmp_path / "saved.txt").write_text(
        f"{','.join(S.EXPORT_COLUMNS)}\nP,007{',' * 13}\n\nP,008\n"
    )
    run(
        "load", tmp_path / "saved.txt", tmp_path / "claims", tmp_path / "quarantine.csv"
    )
    (claim,) = spark.read.parquet(str(tmp_path / "claims")).collect()
    assert (claim.line_no, claim.clm_id) == (2, "007")
    expected = {"file_name": claim.file_name, "line_no": "4", "line": "P,008"}
    assert read_csv_rows(tmp_path / "quarantine.csv") == [expected]


def test_screening_hand_saved_files_clears_stale_validation_outputs(
    spark, run, sample_dir, tmp_path
):
    lines = (
        tables.export_lines(spark, sample_dir).orderBy("file_name", "line_no").collect()
    )
    (tmp_path / "saved.txt").write_text(
        "\n".join([*(row.line for row in lines), "cut,short"])
    )
    run_dir = tmp_path / "run"
    stale_paths = [
        run_dir / "validation.csv",
        run_dir / "charts" / "validation_curve.csv",
    ]
    for path in stale_paths:
        resolve_location(str(path)).replace(spark.range(3))
    run("screen", "--hand-saved", tmp_path / "saved.txt", run_dir, "--compact-tails")

    n_claims = len(run_sql(loading_sql.LOADED_CLAIMS, sample_dir))
    assert spark.read.parquet(str(run_dir / "scores")).count() == n_claims
    assert "cut,short" in [
        row["line"] for row in read_csv_rows(run_dir / "quarantine.csv")
    ]
    assert read_csv_rows(run_dir / "distributions" / "score_histograms.csv")
    assert list(map(read_csv_rows, stale_paths)) == [[], []]


def test_screening_raw_claims_writes_preprocessing_summaries(run, sample_dir, tmp_path):
    raw_path = tables.path(sample_dir, tables.RAW_CLAIMS)
    run("screen", "--raw", raw_path, tmp_path, "--stage", "export")
    for name in (
        "payment_range_counts",
        "diagnosis_frequency",
        "provider_claim_counts",
    ):
        expected = run_sql(getattr(cleaning_sql, name.upper()), sample_dir)
        assert len(read_csv_rows(tmp_path / "summaries" / f"{name}.csv")) == len(
            expected
        )


def test_features_can_be_written_in_history_order(run, sample_dir, tmp_path):
    export_path = tables.path(sample_dir, tables.LABELLED_CLAIMS)
    run("features", export_path, tmp_path / "features.csv", "--history-order")
    expected_ids = run_sql(profiles_sql.HISTORY_ORDER, sample_dir).sort_by("ordinal")[
        S.ROW_ID
    ]
    actual_ids = [
        int(row[S.ROW_ID]) for row in read_csv_rows(tmp_path / "features.csv")
    ]
    assert actual_ids == expected_ids.to_pylist()


def test_report_is_logged_without_truncation(spark, caplog):
    caplog.set_level(logging.INFO, "claimlens")
    assert (
        len(collect_and_log_rows("Numbers", spark.range(250))) == 250
        and "249" in caplog.text
    )


def test_stream_job_runs_from_cli(spark, run, sample_dir, tmp_path):
    tables.claim_feed(spark, sample_dir).write.parquet(str(tmp_path / "landing"))
    output_path = str(tmp_path / "baselines")
    run(
        "stream",
        tmp_path / "landing",
        tmp_path / "peers",
        "--keep",
        "peers",
        "--output",
        output_path,
    )
    assert list(tmp_path.glob("peers/summary/*/_SUCCESS"))
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql(streams_sql.FEED_PEER_PROFILE, sample_dir),
    )
    with pytest.raises(SystemExit):
        run("stream", tmp_path / "landing", tmp_path / "alerts", "--keep", "payments")


def test_upsert_refresh_and_publish_jobs_run_from_cli(spark, run, sample_dir, tmp_path):
    output_path = str(tmp_path / "output")
    feed_path = tables.path(sample_dir, tables.CLAIM_FEED)
    run(
        "upsert",
        feed_path,
        tmp_path / "current",
        "--batch",
        20110101,
        "--output",
        output_path,
    )
    current_df = spark.read.parquet(output_path).drop(S.RECEIVED_AT)
    assert_same_rows(current_df, run_sql(loading_sql.CURRENT_CLAIMS, sample_dir))

    export_path = tables.path(sample_dir, tables.LABELLED_CLAIMS)
    expected = run_sql(features_sql.LABELLED_FEATURES, sample_dir)
    run(
        "refresh",
        export_path,
        tmp_path / "features",
        "--batch",
        1,
        "--output",
        output_path,
    )
    assert_same_rows(spark.read.parquet(output_path), expected)

    for _ in range(2):
        run("publish", export_path, tmp_path / "monthly")
    assert MonthlyClaims(spark, str(tmp_path / "monthly")).read().count() == len(
        expected
    )


def test_query_job_resolves_queries_by_name(spark, run, sample_dir, tmp_path):
    run("query", "cleaning.audit_raw_claims", sample_dir, tmp_path)
    audit_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(audit_df, run_sql(cleaning_sql.RAW_CLAIMS_AUDIT, sample_dir))
    for invalid_name in ("cleaning", "cleaning.nothing", "nowhere.nothing"):
        with pytest.raises(SystemExit):
            run("query", invalid_name, sample_dir, tmp_path)


def test_screening_pipeline_resumes_after_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    source = tables.path(sample_dir, tables.LABELLED_CLAIMS)
    pipeline = ScreeningPipeline(spark, source, str(tmp_path))
    with pytest.raises(RuntimeError, match="needs features"):
        pipeline.run_stage("scores")

    def fail_after_partial_write(_spark, _features, output, **_options):
        spark.range(5).write.parquet(output)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("claimlens.plans.screening.run_scoring", fail_after_partial_write)
        pipeline.run()
    assert pipeline.finished() == {"features": 1, "rules": 1}
    completed_stage_files = {
        *tmp_path.glob("features/*"),
        *tmp_path.glob("rules.csv/*"),
    }

    ScreeningPipeline(spark, source, str(tmp_path)).run()
    assert list(pipeline.finished().values()) == [1, 1, 2, 2, 2]
    assert completed_stage_files == {
        *tmp_path.glob("features/*"),
        *tmp_path.glob("rules.csv/*"),
    }
    scores_df = spark.read.parquet(pipeline.output("scores"))
    assert scores_df.count() == spark.read.parquet(source).count()
    lifts = [
        round(float(rule["lift"]), 9) for rule in read_csv_rows(tmp_path / "rules.csv")
    ]
    assert lifts and lifts == sorted(lifts, reverse=True)
    report = read_csv_rows(tmp_path / "validation.csv")
    assert [tuple(row) for row in report] == [
        ("model", "precision", "recall", "f1")
    ] * 8

    assert replace(pipeline, source=f"{source}.new").finished() == {}
    assert list(replace(pipeline, settings=Settings(seed=1)).finished()) == [
        "features",
        "rules",
    ]
    assert list(replace(pipeline, exclude_drgs=["000"]).finished()) == ["rules"]
    assert set(pipeline.stages) - set(
        replace(pipeline, min_support=0.1).finished()
    ) == {"rules"}
    pipeline.run_stage("features")
    assert pipeline.finished() == {"features": 3, "rules": 1}


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    feed_df = tables.claim_feed(spark, awkward_dir)
    current_claims = CurrentClaims(spark, str(tmp_path))
    for batch_id, predicate in (
        (0, "feed_id % 2 = 0"),
        (0, "feed_id % 2 = 0"),
        (1, "feed_id % 4 <> 0"),
    ):
        current_claims.upsert(batch_id, feed_df.filter(predicate))
    expected = run_sql(loading_sql.CURRENT_CLAIMS, awkward_dir)
    assert_same_rows(current_claims.read().drop(S.RECEIVED_AT), expected)
    null_claim_id_sql = "SELECT DISTINCT feed_id FROM claim_feed WHERE clm_id IS NULL"
    assert_same_rows(
        current_claims.quarantine.read().select(S.FEED_ID),
        run_sql(null_claim_id_sql, awkward_dir),
    )
