"""Streaming pre-payment referral of incoming claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimlens import schema as S
from claimlens.detectors.ensemble import Ensemble
from claimlens.operators.features import (
    INPUT_COLUMNS,
    get_feature_columns,
    with_features,
)
from claimlens.operators.referrals import MIN_VOTES, is_referred
from claimlens.sources.batches import BatchTable
from claimlens.streaming.job import StreamJob, append_stateful
from claimlens.streaming.known_claims import KnownClaims

MESSAGE_COLUMNS = (S.FEED_ID, S.RECEIVED_AT)


class ArrivalReferrals(StreamJob):
    """Makes one referral decision per message; later claims never change a decision.

    Features are computed from ``history`` and all messages up to and including the current batch,
    then scored with a fitted ensemble. Fitting with ``exact_tails=False`` avoids a scoring shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ensemble: Ensemble,
        history: DataFrame | None = None,
        min_votes: int = MIN_VOTES,
    ):
        super().__init__(spark, folder)
        self._ensemble = ensemble
        self._min_votes = min_votes
        self._messages = BatchTable(spark, f"{folder}/messages")
        self._decisions = BatchTable(spark, f"{folder}/decisions")
        self._known = KnownClaims(spark, f"{folder}/known")
        if history is not None:
            self._known.add(0, history)

    def changes(self, stream: DataFrame) -> DataFrame:
        return self.first_deliveries(stream.select(*MESSAGE_COLUMNS, *INPUT_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = append_stateful(self._messages, batch_id, batch_df)
        self._known.add(batch_id + 1, incoming_df)
        features_df = with_features(incoming_df, self._known.summaries_for(incoming_df))
        scored_df = self._ensemble.score(
            features_df.select(get_feature_columns(incoming_df, MESSAGE_COLUMNS))
        )
        decision_columns = {
            "referred": is_referred(self._min_votes),
            "batch": lit(batch_id).cast("long"),
        }
        self._decisions.append(batch_id, scored_df.withColumns(decision_columns))

    def result(self) -> DataFrame:
        return self._decisions.read()
