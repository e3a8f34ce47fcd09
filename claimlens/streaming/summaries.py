"""Streaming aggregations of the claim feed, built on the same operators as the batch versions."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    datediff,
    floor,
    isnull,
    lit,
    unix_seconds,
)

from claimlens import schema as S
from claimlens.functions.text import is_blank
from claimlens.operators import features
from claimlens.operators.cleaning import null_non_finite
from claimlens.sources.batches import BatchTable, keep_latest
from claimlens.streaming.job import StreamJob, append_stateful

LATE_AFTER_DAYS = 30
SECONDS_PER_DAY = 86_400


class RunningSummary(StreamJob):
    """A streaming aggregate by ``keys``; each batch stores only the rows that it changed."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = BatchTable(spark, f"{folder}/summary", keep_latest(self.keys))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_stateful(self._table, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class PeerBaselines(RunningSummary):
    """Mean and standard deviation of payment and length of stay per DRG."""

    keys = (S.DRG,)

    def changes(self, stream: DataFrame) -> DataFrame:
        messages = self.first_deliveries(
            stream.select(S.FEED_ID, S.DRG, S.PAYMENT, S.LENGTH_OF_STAY)
        )
        return features.compute_drg_peer_stats(messages)


class ProviderVelocity(RunningSummary):
    """Claim counts per provider and start date; a late claim updates its start date's count."""

    keys = S.PROVIDER_DAY_KEYS

    def changes(self, stream: DataFrame) -> DataFrame:
        messages = self.first_deliveries(
            stream.select(S.FEED_ID, S.CLAIM_ID, *self.keys)
        )
        return features.count_claims_by_provider_day(messages).drop(features.N_ROWS)


class PairConcentration(RunningSummary):
    """Claim counts per physician pair.

    One claim changes the share of every pair that includes either physician, so only the counts
    are stored. Totals and shares are derived on read.
    """

    keys = S.PHYSICIAN_PAIR_KEYS

    def changes(self, stream: DataFrame) -> DataFrame:
        messages = self.first_deliveries(
            stream.select(S.FEED_ID, S.CLAIM_ID, *self.keys)
        )
        return features.pair_counts(messages).drop(features.N_ROWS)

    def result(self) -> DataFrame:
        return features.compute_pair_concentration(super().result())


class IntakeAudit(RunningSummary):
    """Counts of deliveries, distinct messages and data quality issues per UTC day of receipt."""

    keys = ("received_date",)

    def changes(self, stream: DataFrame) -> DataFrame:
        utc_day = floor(unix_seconds(S.RECEIVED_AT) / SECONDS_PER_DAY)
        received_date = date_from_unix_date(utc_day.cast("int"))
        physician_missing = (
            is_blank(col(role)) | (col(role) == S.UNKNOWN)
            for role in S.PHYSICIAN_COLUMNS
        )
        metric_conditions = {
            "n_messages": lit(True),
            "n_negative": reduce(or_, (col(amount) < 0 for amount in S.AMOUNT_COLUMNS)),
            "n_missing_number": isnull(S.PAYMENT) | isnull(S.LENGTH_OF_STAY),
            "n_no_physician": reduce(and_, physician_missing),
            "n_late": datediff(received_date, S.START_DATE) > LATE_AFTER_DAYS,
        }
        date_key = received_date.alias("received_date")
        flags = (condition.alias(name) for name, condition in metric_conditions.items())
        messages = self.first_deliveries(
            null_non_finite(stream).select(S.FEED_ID, date_key, *flags)
        )
        deliveries = stream.select(date_key, lit(True).alias("n_deliveries"))
        return (
            deliveries.unionByName(messages, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                *(
                    count_if(name).alias(name)
                    for name in ("n_deliveries", *metric_conditions)
                )
            )
        )
