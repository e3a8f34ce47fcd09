"""Tests comparing paragraph sketches with exact set differences."""

import random

import pytest
import xxhash

from claimlens.llm.paragraph_sketch import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    add_conflicting_columns,
    split_words,
)


def hash_paragraphs(text):
    lines = (line.encode() for line in (text or "").split("\n") if split_words(line))
    return {
        int.from_bytes(xxhash.xxh64_digest(line, 42), "big", signed=True)
        for line in lines
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}" for number in numbers)


def make_versions_df(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string")


def test_decoding_recovers_exactly_the_differing_paragraphs(spark):
    rng = random.Random(0)
    texts = [
        make_paragraphs(rng.choices(range(120), k=rng.randint(0, 80)))
        for _ in range(150)
    ]
    texts += [text for _, text, _ in edge_case_documents()] + [
        make_paragraphs(range(20_000))
    ]
    pairs = [*zip(texts, texts[1:]), (None, None)]
    actual = compare_versions(
        add_conflicting_columns(make_versions_df(spark, pairs), "added"), "old", "new"
    ).collect()
    assert len(actual) == len(pairs)
    for row in actual:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        assert (row.decoded, row.removed, row.added) == (
            True,
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)
        assert len(row.new_fingerprint) <= 1688
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)
    assert {48, 192} < {row.cells for row in actual}


def test_fingerprint_difference_decodes_small_diff_and_flags_large_diff(spark):
    long_text = make_paragraphs(range(3000))
    pairs = [
        (long_text, make_paragraphs(range(3, 3002))),
        (long_text, make_paragraphs(range(100, 3000))),
    ]
    difference = fingerprint_difference(fingerprint("old"), fingerprint("new"))
    (small_diff,), (large_diff,) = (
        make_versions_df(spark, pairs).select(difference.alias("found")).collect()
    )
    assert small_diff.decoded and not large_diff.decoded
    assert set(small_diff.removed) == hash_paragraphs(make_paragraphs(range(3)))
    assert set(small_diff.added) == hash_paragraphs(make_paragraphs([3000, 3001]))


def test_empty_input_returns_no_rows(spark):
    assert compare_versions(make_versions_df(spark, []), "old", "new").collect() == []
