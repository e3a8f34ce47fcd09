"""Remove boilerplate lines repeated across a host's documents: menus, notices and signatures."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_distinct,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from claimlens.llm.rows import (
    KEY_COLUMNS,
    with_lookup_results,
    let,
    alias_columns,
    get_positional_name,
    text_key,
)
from claimlens.llm.texts import null_to_empty, normalise_whitespace, word_count
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize, materialize_and_cleanup


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and flagging depleted documents.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in
    more than ``max_share`` of them and at least ``min_documents``. A document is depleted if fewer
    than ``min_words_left`` words, or less than ``min_share_left`` of its words, remain.
    """

    max_documents: int = 20
    max_share: float = 0.05
    min_documents: int = 3
    min_words_left: int = 25
    min_share_left: float = 0.5


def normalise_line(line: Column | str) -> Column:
    """Lowercase the line, collapse whitespace and replace each run of digits with 0."""
    return regexp_replace(lower(normalise_whitespace(line)), "[0-9]+", "0")


def remove_frequent_lines(
    docs: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    host: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``n_words_left`` and ``depleted`` to every row.

    Document frequency counts distinct texts, so exact copies and duplicate rows do not turn their
    lines into boilerplate. Null hosts form their own group. Blank lines are always kept. Null text
    is treated as empty, and therefore depleted. Only hashes are shuffled unless a text column is
    selected.
    """
    host_hash = xxhash64(isnull(host), host)
    key = {
        **text_key(doc_id, text),
        "doc_digest": xxhash64(host_hash, null_to_empty(text)),
    }
    exploded_lines = posexplode(split(text, "\n")).alias("number", "line")
    lines = docs.select(*alias_columns(key), host_hash.alias("host"), exploded_lines)
    removals = materialize_and_cleanup(
        docs.sparkSession, lambda: _compute_line_removals(lines, thresholds)
    )

    removed_indices = coalesce("removed", array().cast("array<int>"))
    words_left = coalesce("words_left", lit(0))
    total_words = coalesce("words", lit(0))
    results = {
        "clean_text": _drop_lines(
            null_to_empty(get_positional_name(docs, text)), removed_indices
        ),
        "n_removed_lines": size(removed_indices).cast("long"),
        "n_words_left": words_left,
        "depleted": (words_left < thresholds.min_words_left)
        | (words_left < thresholds.min_share_left * total_words),
    }
    return with_lookup_results(docs, key, removals, results)


def _compute_line_removals(lines: DataFrame, thresholds: LineThresholds) -> DataFrame:
    """Return each document's ``removed`` line indices and ``words`` and ``words_left`` counts."""
    line_columns = {
        "line": xxhash64(normalise_line("line")),
        "words": word_count("line"),
    }
    hashed_lines = materialize(
        lines.filter(col("line").rlike(r"\S")).withColumns(line_columns)
    )
    return (
        join_lookup(
            hashed_lines,
            _find_frequent_lines(hashed_lines, thresholds),
            ["host", "line"],
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            expr(
                "collect_set(struct(number, words, documents IS NULL AS stays)) AS lines"
            )
        )
        .selectExpr(
            *KEY_COLUMNS,
            "sort_array(filter(lines, line -> NOT line.stays).number) AS removed",
            "aggregate(lines, 0L, (n, line) -> n + line.words) AS words",
            "aggregate(lines, 0L, (n, line) -> n + if(line.stays, line.words, 0)) AS words_left",
        )
    )


def _find_frequent_lines(
    hashed_lines: DataFrame, thresholds: LineThresholds
) -> DataFrame:
    doc_count = count_distinct("doc_digest")
    host_counts = hashed_lines.groupBy("host").agg(doc_count.alias("host_documents"))
    cutoff = least(
        lit(thresholds.max_documents),
        greatest(
            thresholds.max_share * col("host_documents"),
            lit(thresholds.min_documents - 1),
        ),
    )
    candidates = (
        hashed_lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(
            col("documents")
            > min(thresholds.max_documents, thresholds.min_documents - 1)
        )
    )
    with_host_counts = join_lookup(materialize(candidates), host_counts, ["host"])
    return with_host_counts.filter(col("documents") > cutoff).drop("host_documents")


def _drop_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), indices)
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(size(indices) == 0, text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )
