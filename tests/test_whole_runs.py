"""End-to-end tests for screening manually saved exports and rescreening after a feed delivery."""

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from claimlens import schema as S
from claimlens.cli import parse_arguments, run_job
from claimlens.operators.profiles import number_claims_in_history_order
from claimlens.operators.referrals import STATUS, referral_changes
from claimlens.plans import rescreening
from claimlens.plans.loading import get_latest_versions
from claimlens.plans.screening import ScreeningPipeline
from claimlens.queries import tables
from claimlens.queries.detection_sql import ECOD_SCORES, ecod_scores
from claimlens.queries.features_sql import HISTORY, with_features_sql
from claimlens.queries.loading_sql import CURRENT_CLAIMS, LOADED_CLAIMS
from claimlens.queries.values_sql import EXPORT_COLUMNS
from claimlens.sources.locations import resolve_location
from tests.support import (
    assert_same_rows,
    row_multiset,
    broadcast_threshold,
    read_csv_rows,
    count_shuffled_rows,
    run_sql,
    make_typed_claims,
    values,
)

NUMBERED_LINES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {HISTORY}, clm_from_dt, file_name, line_no) AS row_id
FROM ({with_features_sql(LOADED_CLAIMS)})
"""

HISTORY_AND_FEED_SQL = f"""
SELECT 'history' || row_id AS row_id, {EXPORT_COLUMNS} FROM labelled_claims
UNION ALL SELECT 'feed' || feed_id, {EXPORT_COLUMNS} FROM ({CURRENT_CLAIMS})
"""


def test_manual_export_preserves_line_positions_and_sorts_by_patient(
    spark, sample_dir, tmp_path
):
    lines_path = tables.path(sample_dir, tables.EXPORT_LINES)
    pipeline = ScreeningPipeline(
        spark, lines_path, str(tmp_path), is_hand_saved=True, history_order=True
    )
    pipeline.run()
    scores, features, history = (
        resolve_location(pipeline.output(name)).read(spark)
        for name in ("scores", "features", "history")
    )

    numbered = scores.withColumnRenamed("ordinal", S.ROW_ID)
    expected_features = run_sql(NUMBERED_LINES_SQL, sample_dir).select(
        [*S.POSITION_KEYS, S.ROW_ID, *S.FEATURES]
    )
    for expected in (
        expected_features,
        run_sql(ecod_scores(NUMBERED_LINES_SQL), sample_dir),
    ):
        assert_same_rows(numbered.select(expected.column_names), expected)
    assert_same_rows(history, features)
    csv_ordinals = [
        int(row["ordinal"]) for row in read_csv_rows(tmp_path / "patient_histories.csv")
    ]
    assert csv_ordinals == list(range(1, len(expected_features) + 1))


def test_claims_without_key_get_unique_ordinals(spark):
    claims = make_typed_claims(spark, desynpuf_id=["B", "A", "B", None, "B"]).drop(
        S.ROW_ID
    )
    numbered = number_claims_in_history_order(claims)
    assert numbered.columns == [*claims.columns, "ordinal"]
    assert sorted(row_multiset(numbered, "ordinal", S.PATIENT)) == list(
        enumerate([*"ABBB", "Unknown"], 1)
    )


def test_referral_status_is_kept_new_withdrawn_or_none(spark):
    schema = f"row_id long, ecod_score double, {S.VOTE_COUNT} int"
    previous_scores = spark.createDataFrame(
        [(i, 1.0, n) for i, n in enumerate([3, 2, 4, 0])], schema
    )
    current_scores = spark.createDataFrame(
        [(i, 2.0, n) for i, n in enumerate([4, 3, 2, 2, 3, 0])], schema
    )
    changes = referral_changes(previous_scores, current_scores, [S.ROW_ID])
    assert values(changes, STATUS) == [
        "kept",
        "new",
        "withdrawn",
        "none",
        "new",
        "none",
    ]
    assert values(changes, "earlier_ecod_score") == [1.0] * 4 + [None] * 2


def test_rescreening_refits_without_modifying_previous_run(spark, sample_dir, tmp_path):
    export_path, feed_path = (
        tables.path(sample_dir, t) for t in (tables.LABELLED_CLAIMS, tables.CLAIM_FEED)
    )
    previous_dir = tmp_path / "earlier"
    current_dir = tmp_path / "later"
    ScreeningPipeline(spark, export_path, str(previous_dir), distributions=False).run(
        until="scores"
    )
    mtimes = {path: path.stat().st_mtime_ns for path in previous_dir.rglob("*")}
    with pytest.raises(FileExistsError):
        run_job(
            spark,
            parse_arguments(
                [
                    "rescreen",
                    export_path,
                    str(previous_dir),
                    feed_path,
                    str(previous_dir),
                ]
            ),
        )
    run_job(
        spark,
        parse_arguments(
            ["rescreen", export_path, str(previous_dir), feed_path, str(current_dir)]
        ),
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in previous_dir.rglob("*")}

    changes = spark.read.parquet(str(current_dir / "changes"))
    scores = changes.select(
        concat(*S.SOURCE_KEYS).alias(S.ROW_ID), "ecod_score", "ecod_is_fraud"
    )
    assert_same_rows(
        scores,
        run_sql(ecod_scores(with_features_sql(HISTORY_AND_FEED_SQL)), sample_dir),
    )
    previous_scores = changes.filter("source = 'history'").select(
        S.SOURCE_ID, "earlier_ecod_score"
    )
    expected = run_sql(ECOD_SCORES, sample_dir).drop_columns("ecod_is_fraud")
    assert_same_rows(previous_scores.toDF(*expected.column_names), expected)

    counts = {status: n for (status,), n in row_multiset(changes, STATUS).items()}
    for status in ("new", "withdrawn"):
        assert (
            len(read_csv_rows(current_dir / f"{status}_referrals.csv"))
            == counts[status]
        )
    assert (
        len(read_csv_rows(current_dir / "referrals.csv"))
        == counts["new"] + counts["kept"]
    )


def test_feed_claims_are_not_joined_with_previous_scores(
    spark, sample_dir, tmp_path, monkeypatch
):
    export_path, feed_path = (
        tables.path(sample_dir, t) for t in (tables.LABELLED_CLAIMS, tables.CLAIM_FEED)
    )
    previous_run = ScreeningPipeline(spark, export_path, str(tmp_path / "earlier"))
    current_dir = str(tmp_path / "later")
    joined_sources = set()

    def score_all_as_referred(claims_path):
        score_columns = {"ecod_score": lit(1.0), S.VOTE_COUNT: lit(4)}
        return spark.read.parquet(claims_path).withColumns(score_columns)

    def spy_referral_changes(previous_scores, current_scores, *args, **kwargs):
        if not previous_scores.isEmpty():
            joined_sources.update(row_multiset(current_scores, S.SOURCE))
        return referral_changes(previous_scores, current_scores, *args, **kwargs)

    resolve_location(previous_run.output("scores")).replace(
        score_all_as_referred(export_path)
    )
    monkeypatch.setattr(
        rescreening,
        "run_scoring",
        lambda _, path, *args, **kwargs: score_all_as_referred(path),
    )
    monkeypatch.setattr(rescreening, "referral_changes", spy_referral_changes)
    changes = rescreening.run_rescreening(spark, previous_run, feed_path, current_dir)
    assert joined_sources == {("history",)}
    assert set(row_multiset(changes, S.SOURCE, STATUS)) == {
        ("history", "kept"),
        ("feed", "new"),
    }
    assert row_multiset(changes, *S.SOURCE_KEYS) == row_multiset(
        spark.read.parquet(f"{current_dir}/export"), *S.SOURCE_KEYS
    )


def test_comparison_includes_detail_columns_only_for_referred_claims(
    spark, sample_dir, tmp_path, monkeypatch
):
    export_path, feed_path = (
        tables.path(sample_dir, t) for t in (tables.LABELLED_CLAIMS, tables.CLAIM_FEED)
    )
    previous_run = ScreeningPipeline(spark, export_path, str(tmp_path / "earlier"))
    current_dir = tmp_path / "later"

    def make_scores(claims_path, votes_expr):
        score_columns = {
            "ecod_score": lit(1.0),
            S.VOTE_COUNT: expr(f"int({votes_expr})"),
        }
        return spark.read.parquet(claims_path).withColumns(score_columns)

    def fake_run_scoring(_, features_path, *args, **kwargs):
        return make_scores(features_path, "source_id % 5")

    previous_scores = resolve_location(previous_run.output("scores")).replace(
        make_scores(export_path, "row_id % 4")
    )
    monkeypatch.setattr(rescreening, "run_scoring", fake_run_scoring)
    changes = rescreening.run_rescreening(
        spark, previous_run, feed_path, str(current_dir)
    )

    previous_scores = previous_scores.selectExpr(
        "*", "'history' AS source", "row_id AS source_id"
    )
    expected = referral_changes(
        previous_scores,
        fake_run_scoring(spark, str(current_dir / "features")),
        S.SOURCE_KEYS,
    )
    assert not {S.PATIENT, *S.FEATURES} & set(changes.columns)
    assert_same_rows(changes, expected.select(changes.columns))
    for status in ("new", "withdrawn"):
        referrals = resolve_location(
            str(current_dir / f"{status}_referrals.csv")
        ).read_as(spark, expected.schema)
        assert_same_rows(referrals, expected.filter(col(STATUS) == status))


def test_single_message_segments_are_not_shuffled(spark):
    messages = spark.range(4000).selectExpr(
        "id AS feed_id",
        "-id AS received_at",
        "1 AS segment",
        "string(id % 3950) AS clm_id",
    )
    with broadcast_threshold(spark, "512"):
        latest = get_latest_versions(messages)
        assert count_shuffled_rows(latest) < 400
        assert values(latest, S.FEED_ID, S.FEED_ID) == list(range(3950))
