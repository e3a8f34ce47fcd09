"""Tests for data mixing: source targets, blocks and the low-discrepancy schedule."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from claimlens.llm import queries
from claimlens.llm.mixing import find_golden_stride, plan_mix, cyclic_weights
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_prose,
    round_to_whole_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import row_multiset


def brute_force_targets(rows):
    """Return the word count and target word count of each source.

    A budget of 1.5 times the total word count is allocated using cyclic weights 5, 2, 1,
    with each source capped at twice its size.
    """
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weights[source] / sum(weights.values())
            for source in weights
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, {**capped, **shares}
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def skewed_source_rows():
    sources = ["hot", "hot", "hot", "a", "B", "é", "😀", "～", None, ""]
    rows = [(i, generate_prose(i, i * 37 % 200), sources[i % 10]) for i in range(300)]
    return [*rows, (300, None, "blank")]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        documents(spark, skewed_source_rows()), cyclic_weights(5, 2, 1), 1.5, 2, 32
    )


def test_each_source_meets_its_target(mix):
    rows = skewed_source_rows()
    sampled_words = Counter()
    sizes, targets = brute_force_targets(rows)
    usage = mix.usage().collect()
    assert len(usage) == len(rows)
    for row in usage:
        _, text, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_have_equal_size_and_are_interleaved_by_weight(mix):
    slots = defaultdict(list)
    for piece in sorted(
        mix.pieces.collect(), key=lambda piece: (piece.slot, piece.offset)
    ):
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    sources = np.array([pieces[0].source_number for pieces in slots.values()])
    points = np.arange(len(slots)) * find_golden_stride(len(slots)) % len(slots)
    assert (
        sources == np.searchsorted(np.bincount(sources).cumsum(), points, "right")
    ).all()
    for source in set(sources):
        source_mask = sources == source
        assert np.ptp(np.cumsum(source_mask - source_mask.mean())) < 6
        blocks = [slots[slot] for slot in np.flatnonzero(source_mask)]
        assert [pieces[0].block for pieces in blocks] == list(range(len(blocks)))
        assert all(
            sum(piece.length for piece in pieces) == 32 for pieces in blocks[:-1]
        )


def test_partitioning_and_join_strategy_do_not_change_the_mix(
    spark, mix, without_broadcasts
):
    docs = documents(spark, skewed_source_rows()[::-1], partitions=7)
    repartitioned_mix = plan_mix(docs, cyclic_weights(5, 2, 1), 1.5, 2, 32)
    assert row_multiset(repartitioned_mix.pieces.drop("row")) == row_multiset(
        mix.pieces.drop("row")
    )


def test_mix_handles_edge_case_documents(spark):
    rows = edge_case_documents()
    sampled_words = Counter()
    mix = queries.plan_production_mix(add_conflicting_columns(documents(spark, rows)))
    for row in mix.documents().collect():
        assert (row.doc_id, row.text, row.source) in rows
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)
        sampled_words[row.source] += len(split_words(row.text))
    epoch_totals = (
        mix.pieces.groupBy("source", "size", "row", "epoch").sum("length").collect()
    )
    partial_docs = [
        (source, size, words)
        for source, size, _, _, words in epoch_totals
        if words < size
    ]
    assert len(partial_docs) == len({source for source, _, _ in partial_docs})
    for source, size, words in partial_docs:
        sampled_words[source] -= round_to_whole_documents(words, size) - words
    assert all(
        abs(sampled_words[s] - target) <= 0.5
        for s, target in brute_force_targets(rows)[1].items()
    )


def test_quota_is_rounded_to_whole_documents(spark):
    text = generate_prose(0, 10)
    docs = documents(spark, [(quota, text, str(quota)) for quota in (4, 5, 14, 17)])
    mixed_df = plan_mix(docs, col("source").cast("int"), max_epochs=2).documents()
    assert row_multiset(mixed_df, "doc_id", "text") == {
        (5, text): 1,
        (14, text): 1,
        (17, text): 2,
    }


def test_unweighted_source_is_not_sampled_and_others_are_capped(spark):
    docs = documents(spark, [(1, "a b c", "x"), (2, "d e", "y")])
    usage_df = plan_mix(docs, when(col("source") == "x", 1), total_share=9).usage()
    assert row_multiset(usage_df, "doc_id", "target", "taken") == {
        (1, 3.0, 3): 1,
        (2, 0.0, 0): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    empty_mix = queries.plan_production_mix(documents(spark, []))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []


def test_golden_stride_of_fibonacci_number_is_its_predecessor():
    assert [find_golden_stride(n) for n in (0, 1, 2, 89, 12_586_269_025)] == [
        1,
        1,
        1,
        55,
        7_778_742_049,
    ]
