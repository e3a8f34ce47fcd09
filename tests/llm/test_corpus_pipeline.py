"""End-to-end tests of the five stages on sample documents, injected cases and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, length

from claimlens.llm import queries
from claimlens.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    round_to_whole_documents,
    add_conflicting_columns,
    split_words,
)

COPY, NEAR_COPY, QUOTER, JUNK = range(9000, 9004)


@pytest.fixture(scope="module")
def outputs(spark, medium_dir):
    """The pipeline input, followed by the output of each stage."""
    docs = queries.read_table(spark, medium_dir)
    positive_labels = queries.read_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    original = (
        docs.join(positive_labels, "doc_id")
        .orderBy(desc("n_chars"), "doc_id")
        .first()
        .text
    )
    words = split_words(original)
    # Synthetic cases derived from the longest high-quality document.
    injected = [
        (COPY, original, "src0"),
        (NEAR_COPY, original + " more", "src0"),
        (QUOTER, " ".join(words[299:199:-1] + words[:60]), "src0"),
        (JUNK, " ".join(f"{word}$$$" for word in words[:200]), "src0"),
    ]
    edge_cases = [
        (i and i + 10_000, text, source) for i, text, source in edge_case_documents()
    ]
    extra_docs = documents(spark, injected + edge_cases).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = [
        materialize(
            add_conflicting_columns(
                docs.unionByName(extra_docs, allowMissingColumns=True)
            )
        )
    ]
    for _, stage in STAGES:
        tables.append(materialize(stage(spark, tables[-1], medium_dir)))
    return tables


def test_each_filter_stage_removes_its_injected_case_and_keeps_the_rest(outputs):
    texts = [dict(table.select("doc_id", "text").collect()) for table in outputs[:4]]
    remaining_ids = [
        set(stage_texts) & {COPY, NEAR_COPY, QUOTER, JUNK} for stage_texts in texts[1:]
    ]
    assert remaining_ids == [{COPY, NEAR_COPY, QUOTER}, {QUOTER}, {QUOTER}]
    assert split_words(texts[3][QUOTER]) == split_words(texts[0][QUOTER])[:100]
    assert sum(
        text == texts[0][doc_id] for doc_id, text in texts[3].items()
    ) > 0.6 * len(texts[0])


def test_stages_preserve_schema_and_keep_char_counts_accurate(outputs):
    for table in outputs[1:-1]:
        assert table.dtypes == outputs[0].dtypes
        assert table.filter("n_chars != length(text)").isEmpty()


def test_source_mix_matches_plan_and_is_fully_packed(outputs):
    deduplicated, mixed, sequences = (table.collect() for table in outputs[3:])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    usage = queries.plan_production_mix(outputs[3]).usage().collect()
    assert sum(row.taken for row in usage) == pytest.approx(1.5 * words_before, abs=15)
    assert words_after == sum(
        round_to_whole_documents(row.taken, row.size) for row in usage
    )
    assert {(r.doc_id, r.text) for r in mixed} <= {
        (r.doc_id, r.text) for r in deduplicated
    }
    packed_doc_ids = (
        i
        for row in sequences
        for i, start in zip(row.doc_ids, row.starts)
        if start == 0
    )
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)
    assert sum(row.padding for row in sequences) < 0.02 * 1024 * len(sequences)


def test_empty_input_produces_no_sequences(spark, medium_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, medium_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
