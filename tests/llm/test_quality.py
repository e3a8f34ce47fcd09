"""Tests for the compression classifier, text signals and line frequency rules."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimlens.llm import compression_quality, queries
from claimlens.llm.compression_quality import CompressionClassifier
from claimlens.llm.line_frequency import LineThresholds, remove_frequent_lines
from claimlens.llm.text_signals import with_text_signals
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(
        f"{word.upper()}$$$" for word in split_words(generate_prose(seed, 120))
    )


def make_labelled_documents(spark, count=40):
    rows = [
        (i, generate_prose(i, 150) if i % 2 else generate_corrupted_text(i), "s")
        for i in range(100, 100 + count)
    ]
    labels = spark.createDataFrame(
        [(i, i % 2) for i, _, _ in rows], "doc_id long, quality int"
    )
    return documents(spark, rows), labels


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    rows = held_out_df.join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.94
    assert sum((row.score - row.quality) ** 2 for row in rows) / len(rows) < 0.04
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_invalid_labels_and_partitioning_do_not_change_the_classifier(spark):
    docs, labels = make_labelled_documents(spark)
    noise = [(None, 1), (999, 0), (101, None), (101, 1), (103, 7), (1, 0), (1, 1)]
    noisy_docs = docs.union(
        documents(
            spark,
            [(1, generate_prose(1, 99), "s"), (None, generate_corrupted_text(2), "s")],
        )
    )
    noisy_labels = labels.union(spark.createDataFrame(noise, labels.schema))
    noisy_model = CompressionClassifier.fit(
        add_conflicting_columns(noisy_docs, "label", "quality"), noisy_labels
    )
    assert noisy_model == CompressionClassifier.fit(docs.coalesce(1), labels)


def test_edge_case_documents_are_scored_on_full_text(spark):
    rows = [
        *edge_case_documents(),
        (
            20,
            generate_prose(20, 400) + "".join(map(generate_corrupted_text, range(40))),
            "a",
        ),
    ]
    model = CompressionClassifier.fit(*make_labelled_documents(spark))
    scored = model.score(
        add_conflicting_columns(documents(spark, rows), "score")
    ).collect()
    assert_rows_preserved(scored, rows)
    scores = {row.doc_id: row.score for row in scored}
    assert scores[7] == scores[8] == scores[9] == 0
    assert scores[20] < 0.3 < scores[2**62] <= 1
    assert model.keep_good(documents(spark, rows)).count() == sum(
        row.predicted for row in scored
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        compression_quality, "_calibrate", lambda e, _: samples.extend(e) or (0, 0, 0)
    )
    CompressionClassifier.fit(*make_labelled_documents(spark), max_examples=5)
    CompressionClassifier.fit(*make_labelled_documents(spark), max_bytes=4000)
    assert [len(texts) for texts in samples[:2]] == [5, 5]
    assert all(0 < sum(map(len, texts)) <= 4000 for texts in samples[2:])


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs, labels = make_labelled_documents(spark, 6)
    model = CompressionClassifier.fit(docs, labels.filter("quality = 1"))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [0.8] * 6
    )
    empty_df = documents(spark, [])
    assert CompressionClassifier.fit(empty_df, labels).score(empty_df).collect() == []


def brute_force_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_starts = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_starts[tuple(words[i : i + 3])].append(i)
    repeated = {
        i + k
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_text_signals_match_brute_force(spark):
    rows = [*edge_case_documents(), (20, "a b c\n \na b c\n \na b c \nd a b", "a")]
    actual = with_text_signals(
        add_conflicting_columns(documents(spark, rows), "N_WORDS")
    ).collect()
    assert_rows_preserved(actual, rows)
    assert all(tuple(row)[-6:] == brute_force_signals(row.text) for row in actual)


def test_removes_frequent_lines_per_host_and_flags_depleted_documents(
    spark, without_broadcasts
):
    def make_page(i):
        return f"Page {i} of 99\n{generate_prose(i, 40)}\n\n{'  FOLLOW   us' if i % 2 else 'Follow us'}"

    rows = [
        *((i, make_page(i), None) for i in range(5)),
        *((i, make_page(i), "small") for i in (5, 6)),
        *((i, generate_prose(7, 40), "copies") for i in range(10, 40)),
        (40, "Follow us\n" * 30 + generate_prose(40, 40), None),
        (41, "Follow us\n" + generate_prose(41, 10), None),
    ]
    actual = {
        row.doc_id: row
        for row in remove_frequent_lines(documents(spark, rows)).collect()
    }
    assert all(actual[i].clean_text == generate_prose(i, 40) + "\n" for i in range(5))
    assert all(actual[i].clean_text == actual[i].text for i in (5, 6, *range(10, 40)))
    assert (actual[40].n_removed_lines, actual[40].n_words_left) == (30, 40)
    assert {i for i, row in actual.items() if row.depleted} == {40, 41}


@pytest.mark.parametrize(
    "limits, removed",
    [
        (LineThresholds(20, 0.1), 5),
        (LineThresholds(3, 1.0), 9),
        (LineThresholds(5, 1.0), 0),
    ],
)
def test_removes_lines_only_above_a_threshold(spark, limits, removed):
    footers = ["in four"] * 4 + ["in five"] * 5 + [""] * 31
    rows = [
        (i, f"{generate_prose(i, 30)}\n{footer}", "s")
        for i, footer in enumerate(footers)
    ]
    cleaned_df = remove_frequent_lines(documents(spark, rows), limits)
    assert cleaned_df.agg(F.sum("n_removed_lines")).first()[0] == removed


def test_line_removal_handles_edge_cases_and_empty_input(spark):
    rows = edge_case_documents()
    actual = remove_frequent_lines(
        add_conflicting_columns(documents(spark, rows), "depleted")
    ).collect()
    assert_rows_preserved(actual, rows)
    for row in actual:
        assert (row.clean_text, row.n_words_left) == (
            row.text or "",
            len(split_words(row.text)),
        )
        assert row.depleted == (row.n_words_left < 25)
    assert (
        remove_frequent_lines(with_text_signals(documents(spark, []))).collect() == []
    )
