"""Skew-aware joins of per-key results back to their source rows."""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from claimlens.scratch import materialize
from claimlens.session import (
    create_integer_df,
    estimate_size_bytes,
    get_shuffle_partitions,
)

# Hash buckets per shuffle partition used to measure skew. Counting rows per bucket bounds the
# size of the aggregate regardless of key cardinality.
BUCKETS_PER_PARTITION = 32

# Maximum rows per salt value in a bucket, as a fraction of the average partition size.
SALT_PARTITION_FRACTION = 0.25

# Maximum materialized lookup bytes per partition for a shuffle hash join, which avoids a sort.
HASH_JOIN_BYTES = 16 * 1024 * 1024

# Histogram levels per doubling of key weight, used to find hot keys.
LEVELS_PER_OCTAVE = 8

# A Bloom filter is a table of indexed 64-bit words. Each key sets this many bits in one word.
FILTER_BITS_PER_KEY = 3
FILTER_BYTES_PER_WORD = 16

# This many keys per word gives a false positive rate of about 1%.
FILTER_KEYS_PER_WORD = 4
MIN_FILTER_WORDS = 1024

# Name of the column added by ``with_salt_hash``.
SALT_HASH = "_draw"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a potentially large table so it is computed once and its size can be measured."""
    return table if fits_broadcast(table) else materialize(table)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join ``rows`` with a ``lookup`` that has few rows per key. Null keys never match.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled,
    and hot keys are salted to spread their rows across tasks.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``weight`` names a lookup
    column holding the row count per key, which avoids recounting; it is dropped from the result.
    Omit it if a hot key may be missing from the lookup.
    """
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    if any(row_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    lookup = materialize_if_large(lookup)
    if fits_broadcast(lookup):
        return _equi_join(
            rows, broadcast(lookup.drop(weight) if weight else lookup), keys, how
        )
    return join_shuffled(rows, lookup, keys, how, weight)


def join_shuffled(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join a materialized lookup like ``join_lookup``, but never broadcast it."""
    values_df = lookup.drop(weight) if weight else lookup
    key_weights_df = (
        lookup.select(*keys, weight) if weight else rows.select(*keys, lit(1))
    )
    return _salted_join(rows, values_df, keys, how, key_weights_df.toDF(*keys, "_rows"))


def join_broadcast_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    join_cold_keys: Callable[..., DataFrame] = join_shuffled,
) -> DataFrame:
    """Left join like ``join_lookup``, shuffling only rows with cold keys. Scans ``rows`` twice.

    If the lookup is too large to broadcast, only the keys with the highest ``weight`` are
    broadcast: once for an inner join and once for an anti join. The two broadcasts together stay
    within the threshold. The remaining rows are joined by ``join_cold_keys``.
    """
    lookup = materialize_if_large(lookup)
    broadcast_fraction = get_broadcast_threshold(rows.sparkSession) / max(
        estimate_size_bytes(lookup), 1
    )
    if not 0 < broadcast_fraction < 1:
        return join_lookup(rows, lookup, keys, weight=weight)
    level = floor(log2(greatest(weight, lit(1))) * LEVELS_PER_OCTAVE)
    levels, counts = zip(
        *sorted(lookup.groupBy(level).count().collect(), reverse=True), (-1, 0)
    )
    cutoff = levels[
        bisect_right(
            list(accumulate(counts[:-1])), sum(counts) * broadcast_fraction / 2
        )
    ]
    hot_lookup_df = broadcast(lookup.filter(level > cutoff).drop(weight))
    unmatched_df = _equi_join(rows, hot_lookup_df, keys, "left_anti")
    cold_joined_df = join_cold_keys(
        unmatched_df, lookup.filter(level <= cutoff), keys, weight=weight
    )
    return _equi_join(rows, hot_lookup_df, keys, "inner").unionByName(cold_joined_df)


def join_with_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Join like ``join_lookup``, optimized for a low match rate. May scan ``rows`` twice.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Only rows that pass the filter are shuffled and joined.
    """
    lookup = materialize_if_large(lookup)
    if fits_broadcast(lookup) or not _max_filter_words(rows.sparkSession):
        return join_lookup(rows, lookup, keys, how, weight)
    bloom_df, might_match = _build_bloom_filter(
        lookup.select(xxhash64(*keys).alias("hash")), keys
    )
    might_match &= ~_has_null_key(keys)
    joined_df = join_lookup(
        rows.join(bloom_df, might_match, "left_semi"), lookup, keys, how, weight
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        rows.join(bloom_df, might_match, "left_anti"), allowMissingColumns=True
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, shuffling only key hashes."""
    if fits_broadcast(rows) or not _max_filter_words(rows.sparkSession):
        return rows
    return rows.join(
        *_build_bloom_filter(materialize(_find_duplicate_hashes(rows, keys)), keys),
        "left_semi",
    )


def merge_duplicates(
    rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge duplicate keys without shuffling most unique rows.

    ``merge`` must leave rows with a unique key unchanged.
    """
    if fits_broadcast(rows) or not _max_filter_words(rows.sparkSession):
        return merge(rows)
    bloom_filter = _build_bloom_filter(
        materialize(_find_duplicate_hashes(rows, keys)), keys
    )
    return merge(rows.join(*bloom_filter, "left_semi")).unionByName(
        rows.join(*bloom_filter, "left_anti")
    )


def with_salt_hash(rows: DataFrame) -> DataFrame:
    """Precompute the row hash used to salt hot keys, ahead of a series of salted joins.

    Otherwise each join would rehash all columns, which prevents both column pruning in upstream
    shuffles and predicate pushdown past the join.
    """
    return rows.withColumn(SALT_HASH, _row_hash(rows))


def _find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(xxhash64(*keys).alias("hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _max_filter_words(spark: SparkSession) -> int:
    """Return the maximum Bloom filter size in words, or 0 if broadcasting is disabled.

    Uses the larger of Spark's Bloom filter size limit and its broadcast threshold.
    """
    if get_broadcast_threshold(spark) <= 0:
        return 0
    max_bits = int(spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.maxNumBits"))
    return max(get_broadcast_threshold(spark) // FILTER_BYTES_PER_WORD, max_bits // 64)


def _build_bloom_filter(
    hashes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a size-bounded Bloom filter table and the join condition that probes it.

    A row matches if the ``xxhash64`` of its keys is in the ``hash`` column. The filter grows with
    the number of hashes, so the false positive rate rises only once it hits ``_max_filter_words``.
    """
    required_words = max(hashes_df.count() // FILTER_KEYS_PER_WORD, MIN_FILTER_WORDS)
    n_words = min(required_words, _max_filter_words(hashes_df.sparkSession))

    def word_index(key_hash: Column) -> Column:
        high_bits = shiftright(key_hash, 6 * FILTER_BITS_PER_KEY)
        return pmod(high_bits, lit(n_words))

    def bit_mask(key_hash: Column) -> Column:
        positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63)
            for i in range(FILTER_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", expr("1L"), pos.cast("int")) for pos in positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

    build_hash = col("hash")
    probe_hash = xxhash64(*keys)
    words_df = hashes_df.groupBy(word_index(build_hash).alias("_word")).agg(
        bit_or(bit_mask(build_hash)).alias("_bits")
    )
    all_bits_set = bitwise_not("_bits").bitwiseAND(bit_mask(probe_hash)) == 0
    return broadcast(words_df), (word_index(probe_hash) == col("_word")) & all_bits_set


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, (isnull(key) for key in keys))


def _equi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``rows`` (unlike a join by name)."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), keys_match, how).drop(
        *aliases.values()
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_weights_df: DataFrame,
) -> DataFrame:
    """Join with one salt per row, replicating each lookup row for every salt in its bucket."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(BUCKETS_PER_PARTITION * n_partitions))
    hot_buckets_df = _find_hot_buckets(key_weights_df, bucket, n_partitions)

    def with_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.withColumn("_bucket", bucket)
            .join(broadcast(hot_buckets_df), "_bucket", "left")
            .withColumn("_salt", salt)
            .drop("_bucket", "_slices")
        )

    n_salts = coalesce("_slices", lit(1))
    n_row_salts = when(_has_null_key(keys), n_partitions).otherwise(n_salts)
    row_salt = when(n_row_salts > 1, pmod(_row_hash(rows), n_row_salts)).otherwise(0)
    lookup_salts = explode(sequence(lit(0), n_salts - 1))
    strategy = (
        "shuffle_hash"
        if estimate_size_bytes(lookup) <= HASH_JOIN_BYTES * n_partitions
        else "merge"
    )
    salted_lookup_df = with_salt(lookup, lookup_salts).hint(strategy)
    return _equi_join(
        with_salt(rows, row_salt), salted_lookup_df, [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_buckets(
    key_weights_df: DataFrame, bucket: Column, n_partitions: int
) -> DataFrame:
    """Return the buckets that need salting, with the number of salts for each.

    There are fewer than ``1 / SALT_PARTITION_FRACTION`` such buckets per partition.
    """
    rows_per_salt = greatest(
        F.sum("size") * (SALT_PARTITION_FRACTION / n_partitions), lit(1)
    )
    hot_buckets_df = (
        key_weights_df.groupBy(bucket.alias("bucket"))
        .agg(F.sum("_rows").alias("size"))
        .agg(
            expr("collect_list(struct(bucket, size)) AS totals"),
            rows_per_salt.alias("slice_rows"),
        )
        .selectExpr("inline(totals)", "slice_rows")
        .filter("size > slice_rows")
        .selectExpr("bucket", "ceil(size / slice_rows)")
    )
    return create_integer_df(
        key_weights_df.sparkSession,
        hot_buckets_df.collect(),
        "_bucket long, _slices int",
    )


def _row_hash(rows: DataFrame) -> Column:
    """Return a hash that is stable across task retries by ignoring row order and float values.

    The partition id is included to spread exact duplicates, which a content hash alone cannot do.
    """
    if SALT_HASH in rows.columns:
        return col(SALT_HASH)
    exact_types = (IntegralType, StringType, DateType)
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, exact_types)
    ]
    return F.hash(spark_partition_id(), *hash_cols)
