"""Tests for exchange clustering and the class-based language model against reference counts."""

import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from claimlens.llm import class_language_model, queries
from claimlens.llm.class_language_model import END, ClassLanguageModel
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


def get_word_classes(model, words):
    item_by_word = {row.word.decode(): row.item for row in model.vocabulary.collect()}
    pools = model.items.pool_of(pa.array([word.encode() for word in words]))
    items = [item_by_word.get(word, pool) for word, pool in zip(words, pools)]
    return dict(zip(words, model.item_classes[items]))


def test_scores_match_brute_force_given_fitted_classes(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(class_language_model, "COMMON_WORDS", 100)
    monkeypatch.setattr("claimlens.llm.texts.PORTION_BYTES", 500)
    train_rows = edge_case_documents()
    rows = [*train_rows, (20, f"never seen {generate_prose(20, 50)}", "s")]
    model = ClassLanguageModel.fit(
        add_conflicting_columns(documents(spark, train_rows)), classes=4, pools=16
    )
    scored = model.score(
        add_conflicting_columns(documents(spark, rows), "score")
    ).collect()
    assert_rows_preserved(scored, rows)

    word_classes = get_word_classes(
        model, list({token for _, text, _ in rows for token in tokenize(text)})
    )
    counts = Counter(token for _, text, _ in train_rows for token in tokenize(text))
    transition_counts = Counter(
        (word_classes[a], word_classes[b])
        for _, text, _ in train_rows
        for a, b in pairwise([END, *tokenize(text)])
    )
    total = counts.total()
    class_counts = Counter(map(word_classes.get, counts.elements()))
    class_vocab_sizes = Counter(map(word_classes.get, counts))

    def bigram_probability(prev_word, word):
        a, b = word_classes[prev_word], word_classes[word]
        transition_prob = (
            transition_counts[a, b] + 4 * (class_counts[b] + 1) / (total + 4)
        ) / (class_counts[a] + 4)
        return (
            transition_prob
            * (counts[word] + 0.1)
            / (class_counts[b] + 0.1 * (class_vocab_sizes[b] + 1))
        )

    assert (model.n_tokens, model.n_words) == (total, len(counts))
    for row in scored:
        tokens = tokenize(row.text)
        unigram_probs = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.unigram_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        bigram_probs = map(bigram_probability, [END, *tokens], tokens)
        assert row.score == pytest.approx(sum(map(math.log10, bigram_probs)))
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))


def test_exchange_clustering_recovers_parts_of_speech_of_synthetic_grammar(spark):
    rng = random.Random(0)
    parts_of_speech = [
        [f"{stem}{i}" for i in range(12)] for stem in ("article", "noun", "verb")
    ]
    texts = [" ".join(map(rng.choice, parts_of_speech * 10)) for _ in range(100)]
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    model = ClassLanguageModel.fit(documents(spark, rows), classes=6)
    class_sets = [
        set(get_word_classes(model, words).values()) for words in parts_of_speech
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))

    reversed_text = " ".join(reversed(texts[0].split()))
    scored = model.score(
        documents(spark, [(0, texts[0], "s"), (1, reversed_text, "s")])
    )
    original_row, reversed_row = scored.orderBy("doc_id").collect()
    assert original_row.perplexity < 15 and reversed_row.perplexity > 1000
    refitted_model = ClassLanguageModel.fit(
        documents(spark, rows[::-1], partitions=5), classes=6
    )
    assert (refitted_model.item_classes == model.item_classes).all()


def test_frequent_words_are_clustered_individually_by_context(spark, monkeypatch):
    monkeypatch.setattr(class_language_model, "COMMON_WORDS", 100)
    # These synthetic words share a suffix and span several blocks; two are very long.
    words_by_template = {
        template: [f"{stem}{i}ling" for i in [*range(9000), "x" * 80]]
        for template, stem in (("the {}", "noun"), ("{} it", "verb"))
    }
    texts = [
        template.format(word)
        for template, words in words_by_template.items()
        for word in words
    ]
    rows = [
        (i, text, "s")
        for i, text in enumerate(texts * class_language_model.MIN_OWN_COUNT)
    ]
    model = ClassLanguageModel.fit(documents(spark, rows))

    eval_rows = [
        (int(template == train_template), template.format(word), "s")
        for train_template, words in words_by_template.items()
        for word in words
        for template in words_by_template
    ]
    scored = model.score(documents(spark, eval_rows)).collect()
    mismatched_scores, matched_scores = (
        [row.score for row in scored if row.doc_id == is_match] for is_match in (0, 1)
    )
    assert min(matched_scores) > max(mismatched_scores) + 3
    assert model.vocabulary.select("item").distinct().count() == model.n_words == 18_005


def test_class_model_beats_unigram_baseline_on_held_out_text(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_model_fitted_on_empty_corpus_can_score(spark):
    model = ClassLanguageModel.fit(documents(spark, []), classes=10)
    (row,) = model.score(documents(spark, [(1, "two words", "s")])).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, pytest.approx(-3))
    assert model.score(documents(spark, [])).collect() == []
