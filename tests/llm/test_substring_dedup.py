"""Tests comparing suffix automata and repeated span removal with brute force."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.llm import queries, repeat_routing, substring_dedup
from claimlens.llm.substring_dedup import annotate_repeated_spans, deduplicate_spans
from claimlens.llm.suffix_automaton import RepeatFinder, SuffixAutomaton
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def expected_retained_words(rows, window):
    """Map each (doc_id, text) to the words not covered by a previously seen n-gram."""
    seen, retained = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is None, doc[0])
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed
        ]
    return retained


def assert_equals_brute_force(actual, rows, window):
    expected = expected_retained_words(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        retained = expected[row.doc_id, row.text]
        assert split_words(row.kept_text) == retained
        assert (row.n_words, row.n_removed) == (
            len(split_words(row.text)),
            row.n_words - len(retained),
        )
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed


@settings(deadline=None)
@given(st.lists(WORD_LISTS, min_size=1, max_size=3), WORD_LISTS)
def test_matching_statistics_return_longest_match_lengths(texts, query):
    serialized = SuffixAutomaton.of(dict(enumerate(texts))).to_bytes()
    lengths, _ = RepeatFinder(
        SuffixAutomaton.from_bytes(serialized), 3
    ).matching_statistics(query)
    joined = b"|".join(map(b"".join, texts))
    assert lengths.tolist() == [
        max(
            size
            for size in range(end + 1)
            if b"".join(query[end - size : end]) in joined
        )
        for end in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize("window", [1, 7])
def test_repeats_are_found_across_passages_shards_and_bundles(
    spark, without_broadcasts, monkeypatch, window
):
    monkeypatch.setattr(repeat_routing, "PASSAGE_WINDOWS", 5)
    monkeypatch.setattr("claimlens.llm.texts.PORTION_BYTES", 200)
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 3)
    monkeypatch.setattr(substring_dedup, "BUNDLE_PASSAGES", 4)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("xyz", k=rng.randint(0, 60))) for _ in range(60)]
    rows = [
        (i, text, "s") for i, text in enumerate(texts + [generate_prose(1, 25)] * 30)
    ]
    actual = annotate_repeated_spans(documents(spark, rows), window).collect()
    assert_equals_brute_force(actual, rows, window)


def test_handles_edge_case_documents_and_repeats_at_length_threshold(spark):
    below_threshold = generate_prose(30, 19)
    at_threshold = generate_prose(31, 20)
    rows = [
        *edge_case_documents(),
        (20, f"a {below_threshold} b {at_threshold} c", "s"),
        (21, f"d {below_threshold} e {at_threshold} f", "s"),
        (22, "echo " * 21, "s"),
    ]
    actual = annotate_repeated_spans(
        add_conflicting_columns(documents(spark, rows), "kept_text")
    ).collect()
    assert_rows_preserved(actual, rows)
    assert_equals_brute_force(actual, rows, 20)
    removed_counts = {row.doc_id: row.n_removed for row in actual if row.source == "s"}
    assert removed_counts == {20: 0, 21: 20, 22: 20}


def test_deduplication_preserves_layout_and_drops_emptied_documents(spark):
    texts = ["p q r", "One  p q r\nTwo\tp q r three\n", "p q r", "p q r end", None, " "]
    deduplicated_df = deduplicate_spans(
        documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), 3
    )
    expected = {0: "p q r", 1: "One\nTwo\tthree\n", 3: "end", 4: None, 5: " "}
    assert dict(deduplicated_df.drop("source").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert annotate_repeated_spans(documents(spark, [])).collect() == []


def test_report_contains_sha256_of_retained_words(spark, sample_dir):
    expected = expected_retained_words(
        queries.read_table(spark, sample_dir).collect(), 20
    )
    report_df = queries.repeated_span_removals(spark, sample_dir).select(
        "doc_id", "kept_sha256"
    )
    assert dict(report_df.collect()) == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for (doc_id, _), words in expected.items()
    }
