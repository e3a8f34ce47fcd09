"""Build the feature table with a full refresh or incremental upserts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimlens import schema as S
from claimlens.operators import features
from claimlens.operators.cleaning import fill_null_keys
from claimlens.operators.joins import join_lookup
from claimlens.operators.profiles import number_claims_in_history_order
from claimlens.operators.ranking import ORDINAL
from claimlens.plans.reporting import log
from claimlens.scratch import with_scratch_scope, materialize, scratch_scope
from claimlens.session import run_concurrently, repartition_if_small
from claimlens.sources.batches import BatchTable, sum_by_key, keep_latest
from claimlens.sources.exports import read_export
from claimlens.sources.locations import LocationLike, resolve_location
from claimlens.streaming.known_claims import filter_nearby_dates, find_nearby_rows

# Batch ID of the claim's delivery. Together with ``row_id``, it identifies a claim version.
DELIVERY = "delivery"


@with_scratch_scope
def run_features(
    spark: SparkSession,
    export: LocationLike,
    output: LocationLike,
    exclude_drgs: Sequence[str] = (),
    in_history_order: bool = False,
    listing: LocationLike | None = None,
) -> DataFrame:
    """Compute the seven features for each exported claim, then write and return the feature table.

    ``in_history_order`` sorts the output by patient, primary diagnosis, DRG and start date. If
    ``listing`` is set, a copy in that order is written there for reviewers. Either option adds an
    ``ordinal`` column.
    """
    claims = read_export(spark, export)
    log.info("Claims loaded: %d", claims.count())
    features_df = features.build_claim_features(
        claims, (*S.ROW_KEYS, S.DIAGNOSIS, S.START_DATE), exclude_drgs
    )
    if in_history_order or listing:
        features_df = number_claims_in_history_order(materialize(features_df))
    output_df = features_df.select(
        features.get_feature_columns(features_df, (*S.ROW_KEYS, ORDINAL))
    )
    steps = [
        lambda: resolve_location(output).replace(
            output_df.orderBy(ORDINAL) if in_history_order else output_df
        )
    ]
    if listing:
        steps.append(
            lambda: resolve_location(listing).replace(output_df.orderBy(ORDINAL))
        )
    return run_concurrently(spark, *steps)[0]


class FeatureTable:
    """An incrementally maintained feature table that matches a full rebuild.

    A delivery changes nearly every DRG mean and therefore nearly every z-score. To avoid rewriting
    existing claims, group aggregates are stored separately, so updating one aggregate row applies
    to every claim in that group. A delivery writes only its own claims, the counts for affected
    keys and the small DRG statistics table; ``read`` joins them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, *merge_args, order: str | None = None) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", *merge_args, order=order)

        self._spark = spark
        self._claims = open_table("claims", order=S.ROW_ID)
        self._replaced = open_table("replaced")
        self._peers = open_table("peers")
        self._pairs = open_table("pairs", sum_by_key(S.PHYSICIAN_PAIR_KEYS))
        self._provider_days = open_table(
            "provider_days", sum_by_key(S.PROVIDER_DAY_KEYS)
        )
        self._history_days = open_table(
            "history_days", sum_by_key(S.HISTORY_DAY_KEYS), order=S.START_DATE
        )
        self._duplicates = open_table("duplicates", keep_latest(S.HISTORY_DAY_KEYS))
        if BatchTable(spark, folder).last_batch() >= 0:
            raise FileExistsError(
                f"{folder} holds whole snapshots; deliver into a new folder"
            )

    def merge(self, batch_id: int, delivery: DataFrame) -> None:
        """Upsert claims by ``row_id``.

        Deliveries that were already applied are skipped. A partially applied delivery must be
        retried before the table can be read or accept another. The first delivery determines
        whether the schema includes labels; labels missing from later deliveries are set to null.
        """
        last_batch_ids = self._last_batches()
        if self._claims.has(batch_id) and batch_id <= min(last_batch_ids):
            return
        if batch_id != max(last_batch_ids):
            self._require_whole()
        S.require_columns(delivery, (S.ROW_ID, *features.INPUT_COLUMNS), "the delivery")
        columns = (
            S.ROW_ID,
            *features.INPUT_COLUMNS,
            *S.present_columns(delivery, S.LABEL_COLUMNS),
        )
        added = delivery.select(*columns, lit(batch_id).cast("long").alias(DELIVERY))
        with scratch_scope(self._spark):
            is_first_batch = min(last_batch_ids) < 0
            stored_claims = added.limit(0) if is_first_batch else self._current_claims()
            # Exclude any claims left by an incomplete attempt at this delivery.
            prior_claims = stored_claims.filter(col(DELIVERY) != batch_id)
            aligned_claims = added.unionByName(
                prior_claims.limit(0), allowMissingColumns=True
            )
            # Downstream steps read the written claims, so the delivery is evaluated only once.
            added = self._claims.append(
                batch_id, aligned_claims.select(*prior_claims.columns)
            )
            superseded = (
                prior_claims
                if is_first_batch
                else _find_redelivered_claims(prior_claims, added)
            )
            removed = self._replaced.append(batch_id, superseded)
            compute_deltas = partial(_compute_count_deltas, added, removed)
            current_claims = _exclude_versions(prior_claims, removed).unionByName(added)
            run_concurrently(
                self._spark,
                lambda: self._peers.replace(
                    batch_id, features.compute_drg_peer_stats(current_claims)
                ),
                lambda: self._pairs.append(
                    batch_id, compute_deltas(features.pair_counts)
                ),
                lambda: self._provider_days.append(
                    batch_id, compute_deltas(features.count_claims_by_provider_day)
                ),
                lambda: self._recount_duplicates(
                    batch_id,
                    compute_deltas(features.count_claims_by_history_day),
                    is_first_batch,
                ),
            )

    def read(self) -> DataFrame:
        """Return the features for all claims delivered so far."""
        self._require_whole()
        claims = self._current_claims()
        summaries = features.build_summaries(
            self._spark,
            peers=self._peers.read,
            provider_days=self._provider_days.read,
            pairs=lambda: features.build_pair_lookup(self._pairs.read()),
            duplicates=lambda: self._duplicates.read().filter(
                col(S.DUPLICATE_COUNT) > 0
            ),
        )
        features_df = features.with_features(repartition_if_small(claims), summaries)
        return features_df.select(features.get_feature_columns(claims))

    def _current_claims(self) -> DataFrame:
        return _exclude_versions(self._claims.read(), self._replaced.read())

    def _last_batches(self) -> set[int]:
        summaries = (self._peers, self._pairs, self._provider_days, self._duplicates)
        return {
            table.last_batch() for table in (self._claims, self._replaced, *summaries)
        }

    def _require_whole(self) -> None:
        """Raise if the tables' latest batch IDs differ, indicating a partially applied delivery."""
        if len(last_batch_ids := self._last_batches()) > 1:
            raise RuntimeError(
                f"delivery {max(last_batch_ids)} stopped halfway; apply it again"
            )

    def _recount_duplicates(
        self, batch_id: int, deltas: DataFrame, is_first_batch: bool
    ) -> None:
        changed_days = self._history_days.append(batch_id, deltas)
        counts = (
            features.count_duplicates(changed_days)
            if is_first_batch
            else self._count_near(changed_days)
        )
        # Zero counts only need to be written when a removal may have cleared a day's duplicates.
        if changed_days.filter(col(features.N_ROWS) < 0).isEmpty():
            counts = counts.filter(col(S.DUPLICATE_COUNT) > 0)
        self._duplicates.append(batch_id, counts)

    def _count_near(self, changed_days: DataFrame) -> DataFrame:
        """Recompute duplicate counts for the stored days that ``changed_days`` may affect."""
        # A changed claim affects counts up to `window_days` away, and those counts depend on rows
        # up to another `window_days` beyond that.
        window_days = features.DUPLICATE_DAYS

        def select_nearby(df: DataFrame) -> DataFrame:
            # The table's merge sums every value column, so the flag must be numeric.
            in_window = (col("days_away") <= window_days).cast("int")
            nearby_df = find_nearby_rows(
                df, changed_days, S.HISTORY_KEYS, 2 * window_days
            )
            return nearby_df.withColumn("_in_reach", in_window).drop("days_away")

        counts = features.count_duplicates(self._history_days.read(select_nearby))
        return filter_nearby_dates(
            counts.filter("_in_reach > 0").drop("_in_reach"), changed_days, window_days
        )


def _find_redelivered_claims(
    stored_claims: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Return stored claims whose ``row_id`` is in ``delivery``. The range filter enables file skipping."""
    ids = delivery.select(S.ROW_ID)
    min_id, max_id = ids.agg(F.min(S.ROW_ID), F.max(S.ROW_ID)).first()
    candidates = stored_claims.filter(col(S.ROW_ID).between(lit(min_id), lit(max_id)))
    return candidates.join(ids, S.ROW_ID, "left_semi")


def _exclude_versions(claims: DataFrame, versions: DataFrame) -> DataFrame:
    return claims.join(
        versions.select(S.ROW_ID, DELIVERY), [S.ROW_ID, DELIVERY], "left_anti"
    )


def _compute_count_deltas(
    added: DataFrame, removed: DataFrame, count: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the counts for ``added`` claims with the negated counts for ``removed`` claims."""
    removed_counts = count(removed)
    negated_cols = {
        name: -col(name)
        for name in removed_counts.columns
        if name not in removed.columns
    }
    return count(added).unionByName(removed_counts.withColumns(negated_cols))
