"""Tests comparing SimHash fingerprints, pigeonring search and grouping with brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimlens.llm import queries
from claimlens.llm.pigeonring import Ring, find_similar_pairs
from claimlens.llm.simhash import keep_one_per_group, simhash_groups
from claimlens.session import temporary_settings
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)


def brute_force_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(rows):
    """Return each row's ID, its fingerprint and the smallest ID in its connected component."""
    fingerprints = [brute_force_fingerprint(row[1]) for row in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    ids = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            fingerprint,
            min(
                (i for i, value in ids if value in components[fingerprint]),
                default=None,
            ),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_every_two_bit_difference_matches_a_probe_within_budget():
    ring = Ring(2)
    assert all(mask.bit_count() == 48 for _, mask in ring.probes())
    for bits in combinations(range(64), 2):
        difference = sum(1 << bit for bit in bits)
        prefix_distances = (
            np.cumsum(
                [(difference & segment).bit_count() for segment in ring.chain(start)]
            )
            for start, mask in ring.probes()
            if not difference & mask
        )
        assert any(
            (distances <= ring.budgets()).all() for distances in prefix_distances
        )


@pytest.mark.parametrize("ring", [Ring(0), Ring(2), Ring(3), Ring(4, segments=7)])
def test_search_finds_exactly_the_pairs_within_max_distance(spark, ring):
    rng, values = random.Random(0), {0, -1, -(2**63)}
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 3)))
        values.add(rng.choice(sorted(values)) ^ flip_mask)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = sorted(map(tuple, find_similar_pairs(fingerprints_df, ring).collect()))
    pairs = combinations(sorted(values), 2)
    assert actual == [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= ring.max_distance
    ]


def test_groups_transitive_near_duplicates_and_edge_case_documents(
    spark, without_broadcasts
):
    words = split_words(generate_prose(9, 900))
    rows = edge_case_documents()
    for step in range(60):
        words[step * 15] = "changed"
        rows += [
            (200 - step, " ".join(words), "s"),
            (300 + step, generate_prose(8, 30).title(), "s"),
        ]
    actual = simhash_groups(
        add_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()
    expected = brute_force_groups(rows)
    assert Counter(
        (i, value % 2**64, group) for i, value, group in actual
    ) == Counter(expected)
    assert (
        len({value for _, value, _ in expected})
        > len({group for _, _, group in expected}) + 10
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = edge_case_documents()
    deduplicated = keep_one_per_group(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_rows_preserved(
        deduplicated, [row for row in set(rows) if split_words(row[1]) or row[0] == 7]
    )
    assert keep_one_per_group(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(queries.read_table(spark, sample_dir).collect())
    actual = map(tuple, queries.near_duplicate_groups(spark, sample_dir).collect())
    assert sorted(actual) == sorted(
        (i, f"{value:016x}", group) for i, value, group in expected
    )
