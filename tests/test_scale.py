"""Scalability tests for distributed operators, skew handling and physical query plans."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from claimlens import schema as S
from claimlens.operators import quantiles
from claimlens.operators.joins import join_broadcast_hot_keys, join_lookup
from claimlens.operators.ranking import get_top_n, with_group_ordinal, with_ordinal
from claimlens.plans import scoring
from claimlens.queries import profiles, steps, tables
from claimlens.queries.features import labelled_features
from claimlens.scratch import materialize
from claimlens.session import (
    estimate_size_bytes,
    repartition_if_small,
    temporary_settings,
)
from claimlens.sources.locations import ParquetFiles
from tests.support import row_multiset, count_shuffled_rows, values

ROWS = 12_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have null keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(ROWS, numPartitions=16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, without_broadcasts, how):
    lookup_df = skewed.where("key % 2 = 0").groupBy("key").count()
    assert row_multiset(join_lookup(skewed, lookup_df, ["key"], how)) == row_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("weight", ["count", None])
def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, skewed, without_broadcasts, weight
):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            skewed, skewed.groupBy("key").count(), ["key"], weight=weight
        )
        partition_sizes = row_multiset(
            joined_df.select(spark_partition_id().alias("task"))
        ).values()
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 4


def test_small_lookup_join_avoids_shuffle(spark, skewed):
    joined_df = join_lookup(skewed, spark.range(10).toDF("key"), ["key"], "inner")
    assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_large_lookup_join_avoids_shuffling_hot_key_rows(spark):
    key = expr("CASE WHEN id < 1000 THEN id WHEN id >= 1100 THEN id % 5 END")
    df = spark.range(ROWS).select(key.alias("key"))
    counts_df = df.where("key < 900").groupBy("key").count()
    lookup_df = materialize(counts_df.selectExpr("*", "-key AS value"))
    threshold_bytes = str(estimate_size_bytes(lookup_df) // 10)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold_bytes,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, spark_conf):
        joined_df = join_broadcast_hot_keys(df, lookup_df, ["key"], "count")
        assert count_shuffled_rows(joined_df) <= 1100 + 900
        assert row_multiset(joined_df) == row_multiset(
            df.join(lookup_df.drop("count"), "key", "left")
        )


def test_only_small_tables_are_repartitioned(spark):
    small_df = spark.range(10**6, numPartitions=1)
    large_df = spark.range(10**9, numPartitions=1)
    assert (
        repartition_if_small(small_df) is not small_df
        or spark.sparkContext.defaultParallelism <= 2
    )
    assert repartition_if_small(large_df) is large_df


@pytest.mark.parametrize("bins_per_split", [quantiles.BINS_PER_SPLIT, 8])
def test_percentiles_are_exact(spark, monkeypatch, bins_per_split):
    monkeypatch.setattr(quantiles, "BINS_PER_SPLIT", bins_per_split)
    rng = np.random.default_rng(3)
    columns = {
        "smooth": rng.normal(size=3001),
        "tied": rng.choice([-0.0, 0.0, 1000.0, 1000.0, 2000.0], 3001),
        "crowded": 1e6 + rng.integers(0, 500, 3001) * 2.0**-30,
        "extreme": rng.choice([-1, 1], 3001) * 10 ** rng.uniform(-320, 307, 3001),
        "gaps": np.where(rng.random(3001) < 0.5, np.nan, rng.random(3001)),
    }
    percentiles = [0, 25, 50, 95, 99.9, 100]
    actual = quantiles.compute_percentiles(
        spark.createDataFrame(pa.table(columns)), list(columns), percentiles
    )
    for name, column in columns.items():
        assert actual[name] == pytest.approx(
            np.nanpercentile(column, percentiles), rel=1e-11, abs=0
        )


@pytest.mark.parametrize(
    ("score", "threshold", "n_flagged"),
    [("id", 19.05, 1), ("7", 7.0, 0), ("double(null)", None, 0)],
)
def test_flags_only_scores_strictly_above_percentile(
    spark, score, threshold, n_flagged
):
    scores_df = spark.range(1, 21).selectExpr(f"{score} AS score")
    flagged_df = quantiles.flag_by_contamination(scores_df, "score")
    assert flagged_df.agg(F.max("threshold"), F.sum("flagged")).first() == (
        threshold,
        n_flagged,
    )


def test_ordinals_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 5, 9) AS patient")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        global_ordinals = values(with_ordinal(df, [desc("id")]), "ordinal", "id")
        group_ordinals = (
            with_group_ordinal(df, ["patient"], ["id"]).toPandas().sort_values("id")
        )
    assert global_ordinals == list(range(3000, 0, -1))
    assert list(group_ordinals.ordinal) == list(
        group_ordinals.groupby("patient").cumcount() + 1
    )


def test_top_n_ranks_all_rows_when_limit_exceeds_row_count(spark):
    assert row_multiset(get_top_n(spark.range(3), [-col("id")], 10)) == {
        (2, 1): 1,
        (1, 2): 1,
        (0, 3): 1,
    }


def test_feature_plan_avoids_python_udfs_and_non_scalable_operators(
    spark, sample_dir, without_broadcasts
):
    plan = get_executed_plan(labelled_features(spark, sample_dir))
    for forbidden_operator in (
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "Python",
        "Window",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_parquet_codec_defaults_to_zstd_unless_configured(
    spark, tmp_path, chosen, codec
):
    with temporary_settings(spark, chosen):
        ParquetFiles(str(tmp_path / "table")).replace(spark.range(10, numPartitions=1))
    (part_file,) = (tmp_path / "table").glob("part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == codec


def test_training_selects_only_id_and_feature_columns(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "fit_ensemble", lambda df, _: (df.columns, None))
    training_columns = []
    monkeypatch.setattr(
        scoring,
        "save_ensemble",
        lambda _, columns, __: training_columns.extend(columns),
    )
    scoring.run_training(
        spark, tables.path(sample_dir, tables.LABELLED_CLAIMS), str(tmp_path)
    )
    assert training_columns == [S.ROW_ID, *S.FEATURES]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        payment_bands_plan = get_executed_plan(
            profiles.payment_band_shares(spark, sample_dir)
        )
        drop_negatives_plan = get_executed_plan(
            steps.drop_negative_claims(spark, sample_dir)
        )
    assert "ReadSchema: struct<clm_pmt_amt:double>" in payment_bands_plan
    assert "StringContains(clm_pmt_amt,-)" in drop_negatives_plan
