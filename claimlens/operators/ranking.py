"""Row numbers and running totals that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize
from claimlens.session import create_integer_df

ORDINAL = "ordinal"


def with_ordinal(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``ordinal``, a 1-based global row number sorted by ``order``, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. One offset per
    partition converts those numbers into a single consecutive sequence.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_exprs = {
        "sort_range": spark_partition_id(),
        "sort_key": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(index_exprs))
    partition_stats = sorted(
        indexed_df.groupBy("sort_range").agg(F.min("sort_key"), count("*")).collect()
    )
    start_ordinals = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_key)
        for (partition_id, min_key, _), start in zip(partition_stats, start_ordinals)
    ]
    offsets_df = create_integer_df(
        rows.sparkSession, offsets, "sort_range int, _shift long"
    )
    ordinal = (col("sort_key") + col("_shift")).alias(ORDINAL)
    return indexed_df.join(broadcast(offsets_df), "sort_range").select(
        *rows.columns, ordinal
    )


def with_group_ordinal(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``ordinal``, a 1-based row number within each non-null ``group`` of any size."""
    numbered_df = with_ordinal(rows, [*group, *order])
    group_starts_df = numbered_df.groupBy(*group).agg(
        F.min(ORDINAL).alias("_first"), count("*").alias("_n")
    )
    return (
        join_lookup(numbered_df, group_starts_df, group, weight="_n")
        .withColumn(ORDINAL, col(ORDINAL) - col("_first") + 1)
        .drop("_first")
    )


def with_running_totals(
    rows: DataFrame,
    group: str,
    band: str,
    order: Column | str,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals within each ``group``, sorted by ``order``.

    ``totals`` maps each output column to the column it sums. ``band`` must be non-decreasing in
    ``order`` and split each group into moderately sized window partitions. Running sums are
    computed within each band, then offset by the totals of the preceding bands.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    band_window = Window.partitionBy(group, band).orderBy(order).rowsBetween(*frame)
    group_window = Window.partitionBy(group).orderBy(band).rowsBetween(*frame)
    offsets = (
        F.sum(F.sum(column)).over(group_window) - F.sum(column)
        for column in totals.values()
    )
    band_offsets_df = rows.groupBy(group, band).agg(
        array(*offsets).alias("_earlier"), count("*").alias("_n")
    )
    return (
        rows.withColumns(
            {name: F.sum(column).over(band_window) for name, column in totals.items()}
        )
        .transform(join_lookup, band_offsets_df, [group, band], weight="_n")
        .withColumns(
            {name: col(name) + col("_earlier")[i] for i, name in enumerate(totals)}
        )
        .drop("_earlier")
    )


def rank_by_frequency(counts_df: DataFrame, count_col: str, key_col: str) -> DataFrame:
    """Rank rows by ``count_col`` descending, breaking ties by ``key_col`` with nulls last."""
    return with_ordinal(counts_df, [desc(count_col), asc_nulls_last(key_col)])


def get_top_n(rows: DataFrame, ascending_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``ordinal``. Each task keeps only its top N."""
    sort_keys = [key.alias(f"_key{i}") for i, key in enumerate(ascending_by)]
    top_df = rows.orderBy(*ascending_by).limit(limit)
    sorted_df = top_df.agg(
        sort_array(collect_list(struct(*sort_keys, *rows.columns))).alias("best")
    )
    return sorted_df.select(posexplode("best").alias("place", "row")).select(
        *(f"row.{column}" for column in rows.columns), (col("place") + 1).alias(ORDINAL)
    )
