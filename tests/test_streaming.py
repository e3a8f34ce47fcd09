"""Tests for streaming job state across micro-batches and recovery from failures."""

import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimlens import schema as S
from claimlens.detectors.ensemble import fit_ensemble
from claimlens.detectors.training import Settings
from claimlens.operators.features import compute_drg_peer_stats, with_peer_zscores
from claimlens.queries import tables
from claimlens.queries.features_sql import LABELLED_FEATURES, with_features_sql
from claimlens.queries.streams_sql import MESSAGES
from claimlens.scratch import materialize
from claimlens.streaming.alerts import DuplicateAlerts, PaymentAlerts
from claimlens.streaming.known_claims import KnownClaims, filter_nearby_dates
from claimlens.streaming.referrals import ArrivalReferrals
from claimlens.streaming.summaries import IntakeAudit, ProviderVelocity
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    run_sql,
    make_typed_claims,
    values,
)


@pytest.fixture
def deliver(tmp_path):
    """Write a table to the landing directory and run a job on it.

    With ``crash``, the job fails after storing the batch and is then restarted.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, table, crash=False):
        pq.write_table(
            table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )
        if crash:
            original_store = job.store

            def store_then_fail(batch_df, batch_id):
                original_store(batch_df, batch_id)
                raise ConnectionError

            job.store = store_then_fail
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                job.start(job.read_stream(str(landing_dir))).awaitTermination()
            job.store = original_store
        job.start(job.read_stream(str(landing_dir))).awaitTermination()
        return job.result()

    return write_and_run


def messages(feed_ids: list[int], day_offsets: list[int | None]):
    dates = [day(offset) for offset in day_offsets]
    return make_arrow_table(
        S.FEED_SCHEMA, feed_id=feed_ids, clm_id="A", prvdr_num="H", clm_from_dt=dates
    )


@pytest.mark.parametrize("remember_for", [None, "90 days"])
def test_replayed_batches_and_redeliveries_are_deduplicated(
    spark, tmp_path, deliver, remember_for
):
    job = ProviderVelocity(spark, str(tmp_path / "job"))
    job.remember_for = remember_for
    counts = deliver(job, messages([1, 1, 2], [0, 0, 300]), crash=True)
    assert values(counts, S.VELOCITY, S.START_DATE) == [1, 1]
    counts = deliver(job, messages([1, 3], [0, 0]))
    assert values(counts, S.VELOCITY, S.START_DATE) == [2, 1]


def test_short_dedup_window_expires_ids_without_dropping_messages(
    spark, tmp_path, deliver
):
    job = ProviderVelocity(spark, str(tmp_path / "job"))
    job.remember_for = "1 millisecond"
    for feed_id, day_offset in ((1, 300), (2, 0), (1, 300)):
        counts = deliver(job, messages([feed_id], [day_offset]))
    assert values(counts, S.VELOCITY, S.START_DATE) == [1, 2]


def test_late_duplicate_updates_counts_for_new_and_existing_claims(
    spark, tmp_path, deliver
):
    job = DuplicateAlerts(spark, str(tmp_path / "job"))

    def collect_alerts(table, crash=False):
        return dict(
            deliver(job, table, crash).select(S.FEED_ID, S.DUPLICATE_COUNT).collect()
        )

    assert collect_alerts(messages([9], [None])) == {}
    assert collect_alerts(messages([1, 2, 3, 4], [0, 10, 15, 20])) == {2: 1, 3: 2, 4: 1}
    assert collect_alerts(messages([5, 1], [5, 0]), crash=True) == {
        1: 1,
        5: 2,
        2: 2,
        3: 2,
        4: 1,
    }


def test_late_claim_adds_only_nearby_dates_to_pushed_filter(spark):
    stored = materialize(
        make_typed_claims(spark, clm_from_dt=[day(offset) for offset in range(400)])
    )
    filtered = filter_nearby_dates(
        stored, make_typed_claims(spark, clm_from_dt=[day(20), day(390), None]), 2
    )
    assert values(filtered, S.ROW_ID) == [*range(18, 23), *range(388, 393)]
    assert (
        "PushedFilters: [Or(And("
        in filtered._jdf.queryExecution().executedPlan().toString()
    )


def test_extreme_payment_does_not_corrupt_peer_zscores(spark, tmp_path):
    payments = [1.0, 2.0, 3.0, 1e200, 0.0, 0.0, 0.0, 1e-300]
    claims = make_typed_claims(spark, clm_drg_cd=list("AAAABBBB"), clm_pmt_amt=payments)
    known_claims = KnownClaims(spark, str(tmp_path))
    for batch_id in (0, 1):
        known_claims.add(batch_id, claims.filter(f"row_id % 2 = {batch_id}"))
    scored = with_peer_zscores(claims, known_claims.summaries_for(claims).peers)
    assert values(scored, S.PAYMENT_ZSCORE) == pytest.approx(
        [-0.5, -0.5, -0.5, 1.5] * 2
    )


def test_payment_alert_fires_once_and_only_above_three_stddevs(
    spark, tmp_path, deliver
):
    history = make_typed_claims(spark, clm_drg_cd="A", clm_pmt_amt=[10.0, 20.0, 30.0])
    job = PaymentAlerts(spark, str(tmp_path / "job"), compute_drg_peer_stats(history))
    payment_data = {
        "clm_drg_cd": ["A", "A", "A", "B"],
        "clm_pmt_amt": [50.0, 60.0, 60.0, 900.0],
    }
    alerts = deliver(
        job, make_arrow_table(S.FEED_SCHEMA, feed_id=[1, 2, 2, 3], **payment_data)
    )
    assert alerts.select(S.FEED_ID, S.PAYMENT_ZSCORE).collect() == [(2, 4.0)]


def test_intake_audit_counts_all_deliveries_but_deduplicates_quality_issues(
    spark, tmp_path, deliver
):
    feed = make_arrow_table(
        S.FEED_SCHEMA,
        feed_id=[1, 1, 2, 3],
        received_at=datetime.datetime(2009, 1, 1, 23, tzinfo=datetime.timezone.utc),
        clm_from_dt=[day(0), day(0), day(-400), None],
        clm_pmt_amt=[-1.0, -1.0, None, 5.0],
        clm_utlztn_day_cnt=2.0,
        at_physn_npi=["7", "7", "Unknown", " "],
    )
    (audit,) = deliver(IntakeAudit(spark, str(tmp_path / "job")), feed).collect()
    assert audit == (day(0), 4, 3, 1, 1, 2, 1)


@pytest.mark.usefixtures("frequent_merges")
def test_incoming_claims_are_scored_against_claims_seen_so_far(
    spark, awkward_dir, tmp_path, deliver
):
    training_features = spark.createDataFrame(run_sql(LABELLED_FEATURES, awkward_dir))
    ensemble, _ = fit_ensemble(training_features, Settings(exact_tails=False), ["ecod"])
    history = tables.labelled_claims(spark, awkward_dir)
    job = ArrivalReferrals(spark, str(tmp_path / "job"), ensemble, history, min_votes=1)
    in_first_batch = "feed_id % 2 = 0"
    deliver(
        job, run_sql(f"FROM claim_feed WHERE {in_first_batch}", awkward_dir), crash=True
    )
    decisions = deliver(job, run_sql("FROM claim_feed", awkward_dir))

    def batch_features_sql(batch_filter: str, seen_filter: str) -> str:
        claims_sql = f"FROM labelled_claims UNION ALL BY NAME FROM ({MESSAGES}) WHERE {seen_filter}"
        columns = ", ".join((S.FEED_ID, *S.FEATURES))
        return f"SELECT {columns} FROM ({with_features_sql(claims_sql)}) WHERE {batch_filter}"

    union_sql = f"{batch_features_sql(in_first_batch, in_first_batch)} UNION ALL {batch_features_sql(f'NOT {in_first_batch}', 'true')}"
    expected = ensemble.score(spark.createDataFrame(run_sql(union_sql, awkward_dir)))
    assert_same_rows(decisions.select(*expected.columns), expected)
    assert (
        0
        < decisions.filter("referred").count()
        == expected.filter("ecod_is_fraud = 1").count()
    )
