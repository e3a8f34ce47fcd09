"""Hand-computed test cases for the seven features and their incremental updates."""

import itertools
import math

import pytest
from pyspark.sql.functions import col, date_add, lit, udf

from claimlens import schema as S
from claimlens.operators import features
from claimlens.operators.drift import feature_drift
from claimlens.operators.duplicates import (
    duplicate_billing_episodes,
    duplicate_billing_links,
    duplicate_billing_pairs,
)
from claimlens.operators.profiles import compute_provider_payment_excess
from claimlens.operators.scaling import standardize
from claimlens.operators.stays import OPEN_ELSEWHERE, find_overlapping_stays
from claimlens.plans.features import FeatureTable
from claimlens.queries.tables import labelled_claims
from claimlens.sources.batches import BatchTable
from tests.support import (
    assert_same_rows,
    row_multiset,
    day,
    capture_intermediate_tables,
    make_typed_claims,
    values,
)


def test_zscores_are_zero_without_two_distinct_peer_values(spark):
    claims = make_typed_claims(
        spark,
        clm_drg_cd=["A", "A", "A", "A", "A", "B", "B", "B", "C", None, None],
        clm_pmt_amt=[10, 20, 30, None, math.nan, 0.1, 0.1, 0.1, 9, 1, 3],
    )
    assert (
        values(features.with_peer_zscores(claims), S.PAYMENT_ZSCORE)
        == [-1, 0, 1] + [0] * 8
    )
    excluded = features.with_peer_zscores(claims, exclude_groups=["A"])
    assert set(values(excluded, S.PAYMENT_ZSCORE)) == {0}


def test_daily_payment_treats_zero_los_as_one_day_and_missing_los_as_null(spark):
    claims = make_typed_claims(
        spark, clm_pmt_amt=100, clm_utlztn_day_cnt=[0, 4, None, math.nan]
    )
    assert values(features.payment_per_los(claims), S.DAILY_PAYMENT) == [
        100,
        25,
        None,
        None,
    ]


def test_velocity_counts_rows_with_non_null_claim_id(spark):
    claims = make_typed_claims(
        spark,
        prvdr_num="H",
        clm_id=["A", "A", None, "B"],
        clm_from_dt=[day(0)] * 3 + [None],
    )
    assert values(features.provider_velocity(claims), S.VELOCITY) == [2, 2, 2, None]


def test_pair_concentration_is_relative_to_lower_volume_physician(spark):
    claims = make_typed_claims(
        spark,
        clm_id=["1", "2", "3", "4", "5", None],
        at_physn_npi=["a", "a", "a", "c", None, "x"],
        op_physn_npi=["b", "b", "a", "b", None, "y"],
    )
    actual = features.pair_concentration(features.with_same_physician_flag(claims))
    assert values(actual, S.CONCENTRATION) == [2 / 3, 2 / 3, 0, 1, 0, None]
    assert values(actual, S.SAME_PHYSICIAN) == [0, 0, 1, 0, 1, 0]


def test_duplicates_use_five_day_window_and_episodes_chain_transitively(spark):
    dates = [day(n) for n in (0, 0, 5, 6, 12, None, None)]
    claims = make_typed_claims(spark, clm_id="A", clm_pmt_amt=1, clm_from_dt=dates)
    assert values(features.with_duplicate_counts(claims), S.DUPLICATE_COUNT) == [
        2,
        2,
        3,
        1,
        0,
        0,
        0,
    ]
    episodes = duplicate_billing_episodes(claims).drop(*S.HISTORY_KEYS)
    assert row_multiset(episodes) == {(day(0), day(6), 4, 1, 4.0): 1}


def test_splitting_skewed_days_emits_each_pair_exactly_once(spark):
    days = [0, 3, 5, 6, 0, 3, 0, 20] * 6
    claims = make_typed_claims(spark, clm_from_dt=[day(n) for n in days])
    expected = {
        (a, b, abs(days[a] - days[b])): 1
        for a, b in itertools.combinations(range(len(days)), 2)
        if abs(days[a] - days[b]) <= 5
    }
    pairs = duplicate_billing_pairs(claims, slice_rows=4)
    assert row_multiset(pairs, "row_id_a", "row_id_b", "days_apart") == expected


def test_standardize_uses_population_stddev(spark):
    claims = make_typed_claims(spark, clm_pmt_amt=[0, 2, 4], clm_utlztn_day_cnt=0.1)
    scaled = standardize(claims, [S.PAYMENT, S.LENGTH_OF_STAY], prefix="")
    assert values(scaled, S.PAYMENT) == pytest.approx([-1.224745, 0, 1.224745])
    assert values(scaled, S.LENGTH_OF_STAY) == [0, 0, 0]


def test_upsert_removes_corrected_claims_from_previous_groups(
    spark, awkward_dir, tmp_path
):
    claims = labelled_claims(spark, awkward_dir)
    is_corrected = col(S.ROW_ID) % 7 == 0
    corrections = claims.filter(is_corrected).withColumns(
        {
            S.START_DATE: date_add(S.START_DATE, 40),
            S.PATIENT: lit("moved"),
            S.DRG: lit("002"),
        }
    )
    table = FeatureTable(spark, str(tmp_path))
    table.merge(0, claims)
    table.merge(1, corrections)
    table.merge(0, claims)
    expected = features.build_claim_features(
        claims.filter(~is_corrected).unionByName(corrections)
    )
    assert_same_rows(FeatureTable(spark, str(tmp_path)).read(), expected)


def test_merge_updates_duplicate_counts_up_to_window_boundary(spark, tmp_path):
    days = [5, 6, 10, 11, 16, None, 0]
    claims = make_typed_claims(
        spark, clm_from_dt=[day(n) for n in days], prvdr_num="H", clm_id="A"
    )
    table = FeatureTable(spark, str(tmp_path))
    table.merge(0, claims.filter("row_id < 6"))
    table.merge(1, claims.filter("row_id = 6"))
    assert values(table.read(), S.DUPLICATE_COUNT) == [3, 3, 3, 3, 1, 0, 1]
    assert values(table.read(), S.VELOCITY) == [1, 1, 1, 1, 1, None, 1]


def test_counts_update_when_claim_date_is_changed_and_reverted(spark, tmp_path):
    claims = make_typed_claims(
        spark, clm_from_dt=[day(0), day(0), day(30)], prvdr_num="H", clm_id="A"
    )
    first_claim = claims.filter("row_id = 0")
    table = FeatureTable(spark, str(tmp_path))
    table.merge(0, claims)
    table.merge(1, first_claim.withColumn(S.START_DATE, lit(day(28))))
    assert row_multiset(
        table.read(), S.ROW_ID, S.VELOCITY, S.DUPLICATE_COUNT
    ).keys() == {
        (0, 1, 1),
        (1, 1, 0),
        (2, 1, 1),
    }
    table.merge(2, first_claim)
    table.merge(3, claims.limit(0).drop(*S.LABEL_COLUMNS))
    assert_same_rows(table.read(), features.build_claim_features(claims))
    assert spark.read.parquet(f"{tmp_path}/claims/*").count() == 5


@pytest.mark.usefixtures("frequent_merges")
def test_partially_failed_batch_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    dates = [day(0), day(1), day(2)]
    claims = make_typed_claims(
        spark, clm_from_dt=dates, prvdr_num="H", clm_id="A", clm_drg_cd="1"
    )
    claims = claims.withColumn(S.PAYMENT, col(S.ROW_ID) * 10.0)
    table = FeatureTable(spark, str(tmp_path))
    table.merge(0, claims.filter("row_id < 2").withColumn(S.PAYMENT, lit(1e200)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(features, "pair_counts", lambda df: 1 / 0)
        table.merge(1, claims)

    restarted = FeatureTable(spark, str(tmp_path))
    for operation in (restarted.read, lambda: restarted.merge(2, claims)):
        with pytest.raises(RuntimeError, match="delivery 1 stopped halfway"):
            operation()
    restarted.merge(1, claims)
    assert_same_rows(restarted.read(), features.build_claim_features(claims))


@pytest.mark.parametrize(
    "number, stopped", [(0, "replaced"), (0, "peers"), (1, "duplicates")]
)
def test_failure_after_claims_are_written_does_not_double_count(
    spark, tmp_path, monkeypatch, number, stopped
):
    claims = make_typed_claims(
        spark,
        clm_from_dt=[day(0), day(1), day(2)],
        clm_pmt_amt=[1, 2, 6],
        clm_drg_cd="1",
    )
    table = FeatureTable(spark, str(tmp_path))
    original_write = BatchTable._write

    def failing_write(batch_table, *args):
        return (
            1 / 0
            if batch_table.folder.endswith(stopped)
            else original_write(batch_table, *args)
        )

    if number:
        table.merge(0, claims.filter("row_id < 2"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "_write", failing_write)
        table.merge(number, claims)

    restarted = FeatureTable(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match=f"delivery {number} stopped halfway"):
        restarted.read()
    restarted.merge(number, claims)
    assert_same_rows(restarted.read(), features.build_claim_features(claims))


def test_each_batch_is_evaluated_once_with_duplicate_ids_and_null_keys(spark, tmp_path):
    claims = make_typed_claims(
        spark,
        row_id=[0, 0, 1, 2, 2, 3],
        desynpuf_id=[None, None, "P", None, None, "P"],
        clm_from_dt=[day(0), day(0), None, day(5), day(6), day(0)],
    )
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_evaluations(row_id):
        evaluation_count.add(1)
        return row_id

    table = FeatureTable(spark, str(tmp_path))
    for batch_id, predicate in (
        (0, "row_id < 2"),
        (1, "row_id >= 2"),
        (1, "row_id >= 2"),
    ):
        table.merge(
            batch_id,
            claims.filter(predicate).withColumn(S.ROW_ID, count_evaluations(S.ROW_ID)),
        )
    assert evaluation_count.value == 6
    assert row_multiset(table.read()) == row_multiset(
        features.build_claim_features(claims)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_affected_history_keys_are_materialized_once_and_only_for_incremental_batches(
    spark, tmp_path
):
    claims = make_typed_claims(
        spark, clm_from_dt=[day(n) for n in (9, 10, 14, 20, 30, 0, 40)]
    )
    table = FeatureTable(spark, str(tmp_path))
    with capture_intermediate_tables() as intermediates:
        table.merge(0, claims.filter("row_id < 5"))
        assert not intermediates
        table.merge(1, claims.filter("row_id >= 5"))
        assert len(intermediates) == 1
    assert values(table.read(), S.DUPLICATE_COUNT) == [2, 2, 2, 0, 0, 0, 0]


def test_transfer_on_discharge_date_is_not_an_overlap(spark):
    stays = [
        ("A", 0, 9),
        ("A", 2, 3),
        ("B", 2, None),
        ("B", 9, 12),
        ("C", 9, 8),
        (None, 1, 30),
    ]
    providers, starts, ends = map(list, zip(*stays))
    dates = {S.START_DATE: list(map(day, starts)), S.END_DATE: list(map(day, ends))}
    actual = find_overlapping_stays(
        make_typed_claims(spark, desynpuf_id="P", prvdr_num=providers, **dates)
    )
    assert dict(actual.select(S.ROW_ID, OPEN_ELSEWHERE).collect()) == {2: 2, 4: 1}


def test_drift_detects_shifted_and_newly_missing_values(spark):
    baseline = spark.range(1000).selectExpr(
        "id AS steady", "id AS shifted", "id AS gaps"
    )
    current = baseline.selectExpr(
        "steady", "shifted + 300 AS shifted", "bigint(null) AS gaps"
    )
    drift = feature_drift(baseline, current, baseline.columns)
    psi = dict(drift.select("feature", "stability_index").collect())
    assert psi["steady"] == 0 and 0.25 < psi["shifted"] < psi["gaps"]


@pytest.mark.parametrize("payments", [[1.0, 2.0, 3.0, 1e200], [0.0, 0.0, 0.0, 1e-300]])
def test_zscores_are_numerically_stable_for_extreme_payments(spark, payments):
    scored = features.with_peer_zscores(
        make_typed_claims(spark, clm_drg_cd="A", clm_pmt_amt=payments)
    )
    assert values(scored, S.PAYMENT_ZSCORE) == pytest.approx([-0.5, -0.5, -0.5, 1.5])


def test_duplicate_links_to_first_claim_of_same_or_previous_billing_date(spark):
    claims = make_typed_claims(
        spark, clm_from_dt=[day(n) for n in (0, 0, 0, 5, 5, 11, None)]
    )
    links = sorted(duplicate_billing_links(claims).collect())
    assert links == [(1, 0, 0), (2, 0, 0), (3, 0, 5), (4, 3, 0)]


def test_provider_payment_excess_is_case_mix_adjusted(spark):
    claims = make_typed_claims(
        spark,
        prvdr_num=["low", "high", "high", "high", "low"],
        clm_drg_cd=["A", "A", "A", "000", "A"],
        clm_pmt_amt=[10.0, 20.0, 30.0, 999.0, None],
    )
    assert sorted(map(tuple, compute_provider_payment_excess(claims).collect())) == [
        ("high", 2, 50.0, 40.0, pytest.approx(10 / math.sqrt(200))),
        ("low", 1, 10.0, 20.0, -1.0),
    ]
