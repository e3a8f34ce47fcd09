"""Streaming ingestion and cleaning of claims."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.operators import cleaning
from claimlens.session import run_concurrently
from claimlens.sources.batches import BatchTable, ReversibleClaims
from claimlens.sources.exports import (
    classify_lines,
    parse_claim_lines,
    filter_malformed_lines,
)
from claimlens.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends typed claims parsed from export lines; malformed lines go to ``quarantine``."""

    input_schema = S.EXPORT_LINES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._claims = BatchTable(spark, f"{folder}/claims")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._claims.append(batch_id, parse_claim_lines(classified)),
            lambda: self.quarantine.append(
                batch_id, filter_malformed_lines(classified)
            ),
        )

    def result(self) -> DataFrame:
        return self._claims.read()


class ContinuousCleaning(StreamJob):
    """Cleans the export incrementally, matching a batch run over all raw rows received so far.

    A negative amount reverses a claim, excluding both its past and future rows. This only requires
    storing the claim ID, so no batch has to scan or rewrite the cleaned rows.
    """

    input_schema = S.string_schema(S.EXPORT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._cleaned = ReversibleClaims(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = cleaning.drop_all_blank(cleaning.drop_negative_rows(batch_df))
        reversed_ids = cleaning.reversed_claim_ids(batch_df)
        self._cleaned.apply(
            batch_id, cleaning.fill_blank_nominals(valid_df), reversed_ids
        )

    def result(self) -> DataFrame:
        return self._cleaned.read()
