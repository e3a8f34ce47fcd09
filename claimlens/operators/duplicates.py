"""Report the claims that trigger the duplicate-billing signal as episodes, links and pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimlens import schema as S
from claimlens.functions.numbers import finite_or_null
from claimlens.operators.cleaning import fill_null_keys
from claimlens.operators.features import (
    DUPLICATE_DAYS,
    N_ROWS,
    find_duplicate_days,
    count_claims_by_history_day,
    date_range_window,
)
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize
from claimlens.session import get_shuffle_partitions

# Days with more claims than this are salted into slices, so one tile yields about a million pairs.
SLICE_ROWS = 1000


def duplicate_billing_episodes(
    claims: DataFrame, days: int = DUPLICATE_DAYS
) -> DataFrame:
    """Sessionise claims by history key and return one row per episode of two or more claims.

    A gap longer than ``days`` starts a new episode. The windows run over each history's distinct
    dates rather than its individual claims.
    """
    by_date = Window.partitionBy(*S.HISTORY_KEYS).orderBy(S.START_DATE)
    gap = datediff(S.START_DATE, lag(S.START_DATE).over(by_date))
    episode_start = when(gap.isNull() | (gap > days), col(S.START_DATE))
    episode_days = (
        find_duplicate_days(count_claims_by_history_day(claims), days)
        .withColumn("opening", episode_start)
        .select(
            *S.HISTORY_DAY_KEYS,
            N_ROWS,
            F.max("opening").over(by_date).alias("first_date")
        )
    )
    rows = fill_null_keys(
        claims.select(*S.HISTORY_DAY_KEYS, S.CLAIM_ID, S.PAYMENT), S.HISTORY_KEYS
    )
    return (
        join_lookup(rows, episode_days, S.HISTORY_DAY_KEYS, "inner", weight=N_ROWS)
        .groupBy(*S.HISTORY_KEYS, "first_date")
        .agg(
            F.max(S.START_DATE).alias("last_date"),
            count("*").alias("n_rows"),
            count_distinct(S.CLAIM_ID).alias("n_claims"),
            coalesce(F.sum(finite_or_null(col(S.PAYMENT))), lit(0.0)).alias(
                "total_payment"
            ),
        )
    )


def duplicate_billing_links(claims: DataFrame, days: int = DUPLICATE_DAYS) -> DataFrame:
    """Link each duplicate claim to a single earlier claim for comparison.

    A claim links to the first claim of its day by ``row_id``, which in turn links to the first of
    the nearest earlier day. An episode of ``n`` claims therefore always has ``n - 1`` links.
    """
    by_date = Window.partitionBy(*S.HISTORY_KEYS).orderBy(S.START_DATE)
    dated_claims = claims.select(S.ROW_ID, *S.HISTORY_DAY_KEYS).filter(
        isnotnull(S.START_DATE)
    )
    rows = fill_null_keys(dated_claims, S.HISTORY_KEYS)
    duplicate_days = (
        rows.groupBy(*S.HISTORY_DAY_KEYS)
        .agg(count("*").alias(N_ROWS), F.min(S.ROW_ID).alias("leader"))
        .withColumn("gap", datediff(S.START_DATE, lag(S.START_DATE).over(by_date)))
        .withColumn("earlier_leader", lag("leader").over(by_date))
        .filter((col(N_ROWS) > 1) | (col("gap") <= days))
    )
    is_same_day_repeat = col(S.ROW_ID) != col("leader")
    earlier_row_id = when(is_same_day_repeat, col("leader")).otherwise(
        col("earlier_leader")
    )
    days_apart = when(is_same_day_repeat, 0).otherwise(col("gap"))
    return (
        join_lookup(rows, duplicate_days, S.HISTORY_DAY_KEYS, "inner", weight=N_ROWS)
        .filter(days_apart <= days)
        .select(
            S.ROW_ID,
            earlier_row_id.alias("earlier_row_id"),
            days_apart.alias("days_apart"),
        )
    )


def duplicate_billing_pairs(
    claims: DataFrame, days: int = DUPLICATE_DAYS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return each pair of claims that share a history key and start at most ``days`` apart.

    Uses a salted self-join on tiles, each pairing a slice of one day with a slice of a day in
    range. Only matching claims are joined, so the cost scales with the output size and a skewed
    day is spread across many tasks. The output is quadratic in the number of claims per day;
    ``duplicate_billing_links`` connects the same claims in linear space.
    """
    salted_claims = materialize(_assign_tiles(claims, days, slice_rows))
    join_keys = [*S.HISTORY_KEYS, "earlier", "later"]
    claim = struct(S.ROW_ID, S.CLAIM_ID, S.PROVIDER)

    def build_join_side(own_key: str, other_key: str, alias: str) -> DataFrame:
        cell = col("cell").alias(own_key)
        return (
            salted_claims.select(
                *S.HISTORY_KEYS, cell, claim.alias(alias), inline("near")
            )
            .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
            .select(
                *S.HISTORY_KEYS, own_key, struct("day", "slice").alias(other_key), alias
            )
            .filter(col("earlier") <= col("later"))
            # The join fans out heavily, so AQE must not coalesce these partitions by input size.
            .repartition(get_shuffle_partitions(claims.sparkSession), *join_keys)
        )

    a, b = col("a"), col("b")
    return (
        build_join_side("earlier", "later", "a")
        .join(build_join_side("later", "earlier", "b").hint("merge"), join_keys)
        .filter((col("earlier") != col("later")) | (a[S.ROW_ID] < b[S.ROW_ID]))
        .select(
            least(a[S.ROW_ID], b[S.ROW_ID]).alias("row_id_a"),
            greatest(a[S.ROW_ID], b[S.ROW_ID]).alias("row_id_b"),
            datediff("later.day", "earlier.day").alias("days_apart"),
            (a[S.CLAIM_ID] == b[S.CLAIM_ID]).eqNullSafe(True).alias("same_claim"),
            (a[S.PROVIDER] == b[S.PROVIDER]).eqNullSafe(True).alias("same_provider"),
        )
    )


def _assign_tiles(claims: DataFrame, days: int, slice_rows: int) -> DataFrame:
    """Return matched claims with their salted day key (``cell``) and days in range (``near``)."""
    day = col(S.START_DATE).alias("day")
    sliced_days = (
        find_duplicate_days(count_claims_by_history_day(claims), days)
        .select(
            *S.HISTORY_DAY_KEYS, N_ROWS, ceil(col(N_ROWS) / slice_rows).alias("slices")
        )
        .withColumn(
            "near", collect_list(struct(day, "slices")).over(date_range_window(days))
        )
    )
    rows = claims.select(S.ROW_ID, S.CLAIM_ID, S.PROVIDER, *S.HISTORY_DAY_KEYS)
    cell = struct(day, pmod(xxhash64(S.ROW_ID), col("slices")).alias("slice"))
    return (
        fill_null_keys(rows, S.HISTORY_KEYS)
        .transform(join_lookup, sliced_days, S.HISTORY_DAY_KEYS, "inner", weight=N_ROWS)
        .select(
            S.ROW_ID,
            S.CLAIM_ID,
            S.PROVIDER,
            *S.HISTORY_KEYS,
            cell.alias("cell"),
            "near"
        )
    )
