"""Uniform random shuffle into equal-sized shards with a single exchange (Gustedt, 2003).

Under a uniformly random permutation, the row counts sent from each partition to each shard follow
a multivariate hypergeometric distribution. This communication matrix is sampled first. Each
partition then permutes its rows and distributes them according to its row of the matrix, and each
shard permutes the rows it receives. Every step, including sampling, is a DataFrame expression, and
all randomness comes from hashes, so task retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from claimlens.functions.numbers import uniform
from claimlens.llm.rows import (
    restore_column_names,
    to_positional_columns,
    let,
    row_digest,
    with_interval_index,
    with_offsets,
)
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize, scratch_scope
from claimlens.session import get_shuffle_partitions

# Sampling only considers outcomes within this many standard deviations of the mean, plus a margin.
# The tails have a total probability under 1e-20, far below the resolution of a 52-bit uniform.
TAIL_DEVIATIONS = 10
TAIL_MARGIN_OUTCOMES = 40

# Number of matrix bisection levels between repartitions.
LEVELS_PER_STAGE = 6

# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
ROW_INDEX_MASK = 2**33 - 1


def assign_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    Shard sizes differ by at most one row, with the remainder going to the first shards. Every row
    is assigned exactly once regardless of its content, including duplicates. The assignment is
    deterministic for the same rows, partitioning and ``seed``.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    position_columns = {
        "partition": spark_partition_id(),
        "place": monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK),
    }
    permuted_df = materialize(
        to_positional_columns(df, {"draw": xxhash64(lit(seed), row_digest(df))})
        .sortWithinPartitions("draw")
        .withColumns(position_columns)
        .drop("draw")
    )
    sizes_df = materialize(
        permuted_df.groupBy("partition").agg(F.count("*").alias("size"))
    )
    n_bands = math.isqrt((sizes_df.agg(F.sum("size")).first()[0] or 0) // n_shards) + 1
    offsets_df = _compute_shard_offsets(
        sample_communication_matrix(sizes_df, n_shards, seed)
    )
    sharded_df = (
        join_lookup(permuted_df, offsets_df, ["partition"], weight="size")
        .transform(with_interval_index, "place", "starts", n_shards, "shard")
        .drop("starts")
        .withColumn("draw", uniform(lit(seed), "partition", "place"))
        .withColumn("band", floor(col("draw") * n_bands))
        .transform(with_offsets, "shard", ["draw", "partition", "place"], lit(1))
        .withColumnRenamed("before", "slot")
    )
    return restore_column_names(sharded_df, df.columns, ["shard", "slot"])


def write_shards(df: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write Parquet to a new directory, with a ``shard=N`` partition for each non-empty shard.

    Multiple tasks write to each shard, and each file is sorted by ``slot``.
    """
    with scratch_scope(df.sparkSession):
        sharded_df = assign_shards(df, n_shards, seed).sortWithinPartitions(
            "shard", "slot"
        )
        sharded_df.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    sizes_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Sample the row ``counts`` that each ``partition`` of a given ``size`` sends to the shards.

    All partitions start in one group that fills every shard. Each level bisects the groups and
    samples how many of a group's rows in each shard come from its first half.
    """
    n_partitions, n_rows = sizes_df.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    base_size, remainder = divmod(n_rows, n_shards)
    groups_df = sizes_df.agg(
        expr("sort_array(collect_list(struct(partition, size))) AS members"),
        expr(
            f"transform(sequence(1, {n_shards}), s -> {base_size}L + int(s <= {remainder})) AS counts"
        ),
    )
    for level in range(max(n_partitions - 1, 0).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            n_tasks = min(2**level, get_shuffle_partitions(sizes_df.sparkSession))
            groups_df = groups_df.repartition(n_tasks, expr("members[0].partition"))
        groups_df = _bisect_groups(groups_df, xxhash64(lit(seed), lit(level)))
    return groups_df.selectExpr("inline(members)", "counts")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in a ``population`` are drawn without replacement.

    Each outcome's log probability is computed from the previous one. The Gumbel-max trick then
    selects an outcome with the exact distribution, without needing a normalising constant.
    """
    mean = draws * (successes / greatest(population, lit(1)))
    radius = TAIL_DEVIATIONS * sqrt(mean) + TAIL_MARGIN_OUTCOMES
    lower_bound = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper_bound = least(draws, successes, ceil(mean + radius))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("key"), outcome.alias("outcome"))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def score_outcome(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        score = acc.log_weight - log(-log(uniform(seed, k)))
        return make_state(
            acc.log_weight + log(pmf_ratio),
            greatest(acc.best, make_candidate(score, k)),
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), lower_bound))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, score_outcome
    ).best.outcome


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _bisect_groups(groups_df: DataFrame, seed: Column) -> DataFrame:
    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_shard(acc: Column, count: Column) -> Column:
        def update_state(n_drawn: Column) -> Column:
            return make_state(
                acc.population - count,
                acc.draws - n_drawn,
                concat(acc.drawn, array(n_drawn)),
            )

        shard_seed = xxhash64(seed, expr("first[0].partition"), size(acc.drawn))
        return let(
            sample_hypergeometric(acc.population, count, acc.draws, shard_seed),
            update_state,
        )

    empty_array = array().cast("array<long>")
    initial_state = make_state(
        _array_sum(col("counts")), _array_sum(col("first.size")), empty_array
    )
    return (
        groups_df.selectExpr(
            "counts",
            "filter(members, (_, i) -> 2 * i < size(members)) AS first",
            "filter(members, (_, i) -> 2 * i >= size(members)) AS second",
        )
        .withColumn("drawn", aggregate("counts", initial_state, sample_shard).drawn)
        .selectExpr(
            """inline(array(
                struct(first AS members, drawn AS counts),
                struct(second AS members, zip_with(counts, drawn, (a, b) -> a - b) AS counts)))"""
        )
        .filter("size(members) > 0")
    )


def _compute_shard_offsets(matrix_df: DataFrame) -> DataFrame:
    """Compute ``starts``, the row offset at which each shard begins within each ``partition``."""
    running_count = F.sum("count").over(
        Window.partitionBy("partition").orderBy("shard")
    )
    return (
        matrix_df.selectExpr(
            "partition", "size", "posexplode(counts) AS (shard, count)"
        )
        .withColumn("start", running_count - col("count"))
        .groupBy("partition", "size")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .transform(materialize)
    )
