"""Ingest manually saved exports and the claim feed into tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from claimlens import schema as S
from claimlens.operators.cleaning import null_non_finite
from claimlens.operators.joins import merge_duplicates
from claimlens.session import run_concurrently, repartition_if_small
from claimlens.sources.batches import BatchTable, ReversibleClaims, keep_latest
from claimlens.sources.exports import (
    classify_lines,
    parse_claim_lines,
    filter_malformed_lines,
)
from claimlens.sources.locations import LocationLike, resolve_location


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per claim segment. Most segments have only one and skip the shuffle."""
    keys = [S.CLAIM_ID, S.SEGMENT]
    return merge_duplicates(
        messages, keys, keep_latest(keys, version=[S.RECEIVED_AT, S.FEED_ID])
    )


def run_export_load(
    lines: DataFrame, output: LocationLike, quarantine: LocationLike
) -> DataFrame:
    """Parse export lines, quarantine malformed ones, and write and return the typed claims."""
    classified_lines = classify_lines(repartition_if_small(lines))
    written_claims, _ = run_concurrently(
        lines.sparkSession,
        lambda: resolve_location(output).replace(parse_claim_lines(classified_lines)),
        lambda: resolve_location(quarantine).replace(
            filter_malformed_lines(classified_lines)
        ),
    )
    return written_claims


class CurrentClaims:
    """The latest version of each claim segment in a feed of new, corrected and reversed claims.

    As in cleaning, a negative amount on any version permanently deletes the entire claim. The
    result is independent of batch boundaries, message order and duplicate deliveries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._claims = ReversibleClaims(spark, folder, get_latest_versions)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", keep_latest([S.FEED_ID])
        )

    def upsert(self, batch_id: int, messages: DataFrame) -> None:
        """Upsert a batch, routing messages without a claim ID to ``quarantine``."""
        messages = null_non_finite(messages.select(*S.FEED_SCHEMA.names))
        valid_messages = messages.filter(isnotnull(S.CLAIM_ID))
        is_reversal = reduce(
            or_, (col(amount_col) < 0 for amount_col in S.AMOUNT_COLUMNS)
        )
        reversed_ids = valid_messages.filter(is_reversal).select(S.CLAIM_ID).distinct()
        run_concurrently(
            messages.sparkSession,
            lambda: self._claims.apply(
                batch_id, get_latest_versions(valid_messages), reversed_ids
            ),
            lambda: self.quarantine.append(
                batch_id, messages.filter(isnull(S.CLAIM_ID))
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per claim ID and segment."""
        return self._claims.read()
