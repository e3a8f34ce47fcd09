"""Substring deduplication with suffix automata: remove later occurrences of long word sequences.

Text that may be repeated elsewhere is split into reference shards of bounded size, and a task
builds each shard's suffix automaton. The automata are joined to the documents' passages. They are
broadcast if they fit within the broadcast threshold, and otherwise sent only to the tasks that
need them. Streaming a passage through an automaton gives its matching statistics, and the maximal
spans of long matches that also occur earlier are removed.

``repeat_routing`` determines which passages must be matched against each shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    struct,
    xxhash64,
)

from claimlens.llm.repeat_routing import find_candidate_passages, route_passages
from claimlens.llm.rows import (
    KEY_COLUMNS,
    restore_column_names,
    to_positional_columns,
    alias_columns,
    get_positional_name,
    text_key,
)
from claimlens.llm.suffix_automaton import RepeatFinder, SuffixAutomaton, merge_spans
from claimlens.llm.texts import apply_text_udf, to_utf8, find_word_offsets
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize, materialize_and_cleanup
from claimlens.session import temporary_settings

# Together with ``PASSAGE_WINDOWS``, these limit an automaton to about 35,000 words and each bundle
# of passages matched against it to about 1 MB.
SHARD_PASSAGES = 64
BUNDLE_PASSAGES = 256

# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

SPANS = "doc_order long, doc_digest long, start long, end long"
CUT_TEXT = "text binary, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def annotate_repeated_spans(
    docs: DataFrame, min_words: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` (as word positions).

    A word is removed if it is part of ``min_words`` consecutive words that also start earlier in
    the input, either in a document with a smaller id or earlier in the same document. The
    remaining text keeps its formatting.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    result_columns = {
        "kept_text": col("cut.text").cast("string"),
        "n_words": col("cut.n_words"),
        "n_removed": col("cut.n_removed"),
        "removed_spans": col("cut.spans"),
    }
    removals_df = _with_span_removals(docs, min_words, doc_id, text)
    return restore_column_names(
        removals_df.withColumns(result_columns), docs.columns, list(result_columns)
    )


def deduplicate_spans(
    docs: DataFrame, min_words: int = 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the spans found by ``annotate_repeated_spans``, keeping the input columns.

    Rows that lose all their words are dropped. Rows with nothing to remove are unchanged, even if
    they have no words.
    """
    text_col = get_positional_name(docs, text)
    deduplicated_df = (
        _with_span_removals(docs, min_words, doc_id, text)
        .filter("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
        .withColumn(
            text_col, expr(f"if(cut.n_removed = 0, {text_col}, string(cut.text))")
        )
    )
    return restore_column_names(deduplicated_df, docs.columns, [])


def _with_span_removals(
    docs: DataFrame, min_words: int, doc_id: str, text: str
) -> DataFrame:
    """Rename the columns by position and add a ``cut`` struct with the ``CUT_TEXT`` schema."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    join_key = text_key(doc_id, text)
    texts_df = docs.select(*alias_columns(join_key), to_utf8(text).alias("text"))
    with temporary_settings(docs.sparkSession, DROP_FINISHED_SHUFFLES):
        spans_df = materialize_and_cleanup(
            docs.sparkSession, lambda: _find_spans(texts_df, min_words)
        )
    stripped = apply_text_udf(
        _strip_spans,
        CUT_TEXT,
        get_positional_name(docs, text),
        "spans.start",
        "spans.end",
    )
    joined_df = join_lookup(
        to_positional_columns(docs, join_key), spans_df, KEY_COLUMNS
    )
    # Use a generator so the UDF is evaluated once; a plain column would be inlined into filters.
    return joined_df.withColumn("cut", explode(array(stripped)))


def _find_spans(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``spans`` of each document with repeats, sorted by start. Spans may overlap."""
    spark = texts_df.sparkSession
    passages_df = find_candidate_passages(texts_df, min_words)
    routes_df = materialize_and_cleanup(
        spark, lambda: route_passages(passages_df, min_words)
    )
    routes_df = routes_df.withColumn("shard", expr(f"reference DIV {SHARD_PASSAGES}"))

    references_df = routes_df.selectExpr("reference AS passage", "shard").distinct()
    automata_df = (
        references_df.join(passages_df.select("passage", "text"), "passage")
        .groupBy("shard")
        .applyInArrow(_build_automaton, "shard long, automaton binary")
    )
    assignments_df = materialize(routes_df.select("passage", "shard").distinct())
    return (
        join_lookup(
            _bundle_passages(assignments_df, passages_df),
            materialize(automata_df),
            ["shard"],
            "inner",
        )
        .mapInArrow(partial(_match_bundles, min_words), SPANS)
        .groupBy(*KEY_COLUMNS)
        .agg(expr("sort_array(collect_set(struct(start, end))) AS spans"))
    )


def _bundle_passages(assignments_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    """Bundle the passages assigned to each shard, splitting hot shards into multiple bundles."""
    shard_counts_df = assignments_df.groupBy("shard").agg(
        count("*").alias("n"), ceil(count("*") / BUNDLE_PASSAGES).alias("bundles")
    )
    return (
        join_lookup(assignments_df, shard_counts_df, ["shard"], weight="n")
        .join(passages_df, "passage")
        .groupBy("shard", pmod(xxhash64("passage"), "bundles"))
        .agg(
            collect_list(struct("passage", "text", "start", *KEY_COLUMNS)).alias(
                "passages"
            )
        )
        .select("shard", "passages")
    )


def _build_automaton(shard: pa.Table) -> pa.Table:
    words = map(bytes.split, shard["text"].to_pylist())
    automaton = SuffixAutomaton.of(dict(zip(shard["passage"].to_pylist(), words)))
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]})


def _match_bundles(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for automaton, bundle in zip(batch["automaton"], batch["passages"]):
            finder = RepeatFinder(
                SuffixAutomaton.from_bytes(automaton.as_py()), min_words
            )
            spans = [
                (*doc_key, offset + start, offset + end)
                for passage_id, text, offset, *doc_key in map(
                    dict.values, bundle.as_py()
                )
                for start, end in finder.repeated_spans(passage_id, text.split())
            ]
            if spans:
                yield pa.record_batch(
                    list(zip(*spans)), names=[*KEY_COLUMNS, "start", "end"]
                )


def _strip_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Remove word spans from the text and return a ``CUT_TEXT`` tuple.

    An interior span is replaced by the whitespace before it, or by the whitespace after it if only
    that contains a newline.
    """
    word_starts, word_ends = find_word_offsets(text)
    n_words = len(word_starts)
    segments = []
    cursor = 0
    spans = merge_spans(np.array(starts), np.array(ends)) if starts else []
    for start, end in spans:
        if start > 0:
            segments.append(text[cursor : word_ends[start - 1]])
        if start > 0 and end < n_words:
            separators = (text[word_ends[i - 1] : word_starts[i]] for i in (start, end))
            segments.append(max(separators, key=lambda separator: b"\n" in separator))
        cursor = word_starts[end] if end < n_words else len(text)
    n_removed = sum(end - start for start, end in spans)
    return b"".join([*segments, text[cursor:]]), n_words, n_removed, spans
