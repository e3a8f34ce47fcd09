"""Streaming jobs that raise claim-level alerts as claims arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimlens import schema as S
from claimlens.functions.numbers import round_for_comparison, zscore
from claimlens.operators.cleaning import fill_null_keys
from claimlens.operators.features import DUPLICATE_DAYS, N_ROWS, with_duplicate_counts
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize
from claimlens.sources.batches import BatchTable, keep_latest
from claimlens.streaming.job import StreamJob, append_stateful
from claimlens.streaming.known_claims import filter_nearby_dates, find_nearby_rows

ALERT_ZSCORE = 3.0


class PaymentAlerts(StreamJob):
    """Emits one alert per message whose payment z-score within its DRG exceeds ``threshold``.

    Payments are scored against a static ``baseline`` from ``compute_drg_peer_stats``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline: DataFrame,
        threshold: float = ALERT_ZSCORE,
    ):
        super().__init__(spark, folder)
        self._baseline = materialize(
            baseline.select(S.DRG, N_ROWS, "payment_mean", "payment_sd")
        )
        self._limit = threshold
        self._alerts = BatchTable(spark, f"{folder}/alerts")

    def changes(self, stream: DataFrame) -> DataFrame:
        messages = stream.select(S.FEED_ID, S.CLAIM_ID, S.PROVIDER, S.DRG, S.PAYMENT)
        score = zscore(col(S.PAYMENT), col("payment_mean"), col("payment_sd"))
        # Deduplicate after filtering, so the state store holds only the IDs of alerted messages.
        return self.first_deliveries(
            join_lookup(messages, self._baseline, [S.DRG], "inner", weight=N_ROWS)
            .filter(round_for_comparison(score) > self._limit)
            .select(*messages.columns, score.alias(S.PAYMENT_ZSCORE))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_stateful(self._alerts, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._alerts.read()


class DuplicateAlerts(StreamJob):
    """Emits one alert per message that has near-duplicates, upserting it as new matches arrive.

    Earlier messages are looked up in a stored table. Keying streaming state by patient history
    would cause skew, sending all messages with a placeholder patient ID to one task.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = DUPLICATE_DAYS):
        super().__init__(spark, folder)
        self._days = days
        self._messages = BatchTable(spark, f"{folder}/messages", order=S.START_DATE)
        self._alerts = BatchTable(spark, f"{folder}/alerts", keep_latest([S.FEED_ID]))

    def changes(self, stream: DataFrame) -> DataFrame:
        dated = stream.select(S.FEED_ID, *S.HISTORY_DAY_KEYS).filter(
            isnotnull(S.START_DATE)
        )
        return self.first_deliveries(fill_null_keys(dated, S.HISTORY_KEYS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = append_stateful(self._messages, batch_id, batch_df)
        # A new message affects counts within `days` of it, which depend on rows `days` beyond that.
        nearby = find_nearby_rows(
            self._messages.read(), incoming, S.HISTORY_KEYS, 2 * self._days
        )
        with_counts = with_duplicate_counts(materialize(nearby), self._days)
        in_range = filter_nearby_dates(with_counts, incoming, self._days)
        updates = in_range.filter(
            (col("days_away") <= self._days) & (col(S.DUPLICATE_COUNT) > 0)
        )
        self._alerts.append(batch_id, updates.drop("days_away"))

    def result(self) -> DataFrame:
        return self._alerts.read()
