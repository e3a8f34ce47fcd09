"""Tests for hypergeometric sampling, the communication matrix and shard assignment."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from claimlens.llm import queries
from claimlens.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    edge_case_documents,
    add_conflicting_columns,
)
from tests.support import row_multiset


def draws(spark, count, *params):
    sample_col = sample_hypergeometric(
        *(lit(n).cast("long") for n in params), col("id")
    )
    return spark.range(count).select(sample_col).toArrow()[0].to_numpy()


def assert_exact_shards(rows, num_shards):
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == sorted(
        (i % num_shards, i // num_shards) for i in range(len(rows))
    )


def test_samples_follow_hypergeometric_distribution(spark):
    frequencies = np.bincount(draws(spark, 40_000, 20, 13, 9), minlength=10) / 40_000
    pmf = [math.comb(13, k) * math.comb(7, 9 - k) / math.comb(20, 9) for k in range(10)]
    assert frequencies == pytest.approx(pmf, abs=0.008) and not frequencies[:2].any()


def test_sampling_is_accurate_for_a_hundred_billion_rows(spark):
    samples = draws(spark, 500, 10**11, 10**10, 10**5)
    assert samples.mean() == pytest.approx(10**4, abs=15)
    assert samples.std() == pytest.approx(math.sqrt(9000), rel=0.1)


def test_matrix_has_exact_marginals_and_uniform_shuffle_variance(spark):
    sizes_df = spark.range(70).selectExpr(
        "int(3 * id) AS partition", "200 + id AS size"
    )
    matrix = np.array(
        [
            row.counts
            for row in sorted(sample_communication_matrix(sizes_df, 6, 1).collect())
        ]
    )
    assert matrix.sum(axis=1).tolist() == list(range(200, 270))
    assert np.ptp(matrix.sum(axis=0)) == 1
    expected = np.outer(matrix.sum(axis=1), matrix.sum(axis=0)) / matrix.sum()
    assert ((matrix - expected) ** 2 / expected).sum() == pytest.approx(
        69 * 5, rel=0.25
    )


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(
    spark, without_broadcasts
):
    df = spark.range(0, 5003, numPartitions=5)
    assigned = assign_shards(df, 7).collect()
    assert_exact_shards(assigned, 7)
    assert abs(np.corrcoef(np.array(assigned).T)[0, 1:]).max() < 0.05
    assert row_multiset(assign_shards(df, 7)) == Counter(map(tuple, assigned))
    assert row_multiset(assign_shards(df, 7, seed=1)) != Counter(map(tuple, assigned))


@pytest.mark.parametrize(
    "rows, shards", [(edge_case_documents(), 4), (edge_case_documents(), 16), ([], 3)]
)
def test_edge_case_documents_are_assigned_exactly_once(spark, rows, shards):
    assigned = assign_shards(
        add_conflicting_columns(documents(spark, rows), "Shard"), shards
    ).collect()
    assert_rows_preserved(assigned, rows)
    assert_exact_shards(assigned, shards)


def test_written_shards_are_balanced_for_duplicate_rows(spark, tmp_path):
    duplicates_df = spark.range(0, 100, numPartitions=3).selectExpr("'same' AS text")
    write_shards(duplicates_df, str(tmp_path / "shards"), 3)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    assert_exact_shards(spark.read.parquet(str(tmp_path / "shards")).collect(), 3)


def test_manifest_describes_every_document(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir).collect()
    manifest = queries.shard_manifest(spark, sample_dir).collect()
    assert_exact_shards(manifest, 16)
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = (
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(row[:3] for row in manifest) == sorted(expected)


def test_manifest_is_computed_from_text_after_shard_assignment(
    spark, tmp_path, monkeypatch
):
    def assign_and_append_marker(df, shards):
        return assign_shards(df, shards).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(queries, "assign_shards", assign_and_append_marker)
    docs = documents(spark, [(1, "one", "s"), (2, None, "s")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    manifest = queries.shard_manifest(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in manifest) == [
        (1, 5, zlib.crc32(b"one!")),
        (2, 1, 0),
    ]
