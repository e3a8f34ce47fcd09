"""Mix sources to target weights, interleaved so that any contiguous range preserves the weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. The mix has one slot per block. Slot ``i`` maps to the
point ``i / golden ratio`` modulo 1 and is assigned to the source whose cumulative weight interval
contains that point. A source's ``k``-th slot receives its ``k``-th block.

The points are rounded to a lattice with one point per block, so each source gets exactly as many
slots as it has blocks. Planning uses only DataFrame operations on sizes and never shuffles text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    sqrt,
    when,
)

from claimlens.functions.numbers import uniform
from claimlens.llm.rows import (
    KEY_COLUMNS,
    restore_column_names,
    alias_columns,
    join_selected_rows,
    row_key,
    with_offsets,
)
from claimlens.llm.texts import word_count
from claimlens.operators.joins import join_lookup
from claimlens.operators.ranking import ORDINAL, with_ordinal
from claimlens.scratch import materialize

GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Search radius around the golden section when choosing the lattice stride.
STRIDE_SEARCH = 200


def cyclic_weights(*weights: float) -> Column:
    """Build a ``plan_mix`` weight expression that assigns ``weights`` to sources round-robin."""
    return array(*map(lit, weights))[(col("source_number") % len(weights)).cast("int")]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and interleaving plan for ``docs``.

    ``sized`` has one record per document, identified by ``row``. ``pieces`` is the schedule: each
    record places ``length`` words of a document, beginning at word ``start``, at ``offset`` in
    block ``slot`` for a given ``epoch``.
    """

    docs: DataFrame
    doc_id: str
    text: str
    sized: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.sized.join(words_taken, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents in full, once per epoch in which they are sampled.

        A document that crosses its source's quota is included if at least half of it fits, so a
        source deviates from its quota by at most half of that document.
        """
        doc_epochs = self.pieces.groupBy("row", "epoch", "size", *KEY_COLUMNS)
        selected = doc_epochs.agg(F.sum("length").alias("words")).filter(
            "2 * words >= size"
        )
        return restore_column_names(
            join_selected_rows(self.docs, self.doc_id, selected), self.docs.columns, []
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
    source_col: str = "source",
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated by source ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_number`` (zero-based,
    in code point order); null or negative weights count as 0. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. Each source
    meets its target to the nearest word, and no document is sampled more than ``max_epochs`` times.

    Null is treated as a separate source, numbered last. Null and blank texts have size 0 and are
    never sampled. Duplicate rows count as separate documents. The mix is deterministic given the
    rows and ``seed``.
    """
    if block_words < 1 or max_epochs < 1 or total_share < 0:
        raise ValueError(
            "block_words and max_epochs must be positive, total_share not negative"
        )
    key = row_key(docs, doc_id_col)
    source_name = col(source_col).cast("string")
    metadata_cols = {
        "doc_id": col(doc_id_col),
        "source": source_name,
        # Joins would drop a null source, so build a non-null join key that also sorts null last.
        "label": coalesce(concat(lit("+"), source_name), lit("~")),
        "size": word_count(text_col),
        "row": monotonically_increasing_id(),
    }
    doc_metadata = materialize(
        docs.select(*alias_columns(key), *alias_columns(metadata_cols))
    )
    targets = _with_targets(
        _aggregate_sources(doc_metadata), weight, total_share, max_epochs
    )
    sources = _with_blocks(targets, block_words)
    source_lookup = sources.drop("source", "blocks", "before").withColumn(
        "n", col("documents")
    )
    sized = materialize(
        join_lookup(doc_metadata, source_lookup, ["label"], weight="n").drop("label")
    )
    blocks = _split_into_blocks(sized, block_words, seed)
    pieces = blocks.join(build_source_schedule(sources), ["source_number", "block"])
    return MixPlan(docs, doc_id_col, text_col, sized, pieces)


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Assign each zero-based ``slot`` a ``source_number`` and a ``block`` index in that source.

    In ``sources``, ``blocks`` is each source's block count and ``before`` is the cumulative block
    count of the preceding sources.
    """
    sources = sources.filter("blocks > 0").select("source_number", "before", "blocks")
    n_sources, n_slots = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    point_sql = f"bigint(CAST(id AS decimal(19)) * {find_golden_stride(n_slots)} % {max(n_slots, 1)})"
    # Bin the range join between points and sources, using about one cell per source.
    cell_size = max(n_slots // max(n_sources, 1), 1)
    cells_sql = f"explode(sequence(before DIV {cell_size}, (before + blocks - 1) DIV {cell_size}))"
    slots = (
        sources.sparkSession.range(n_slots)
        .selectExpr("id AS slot", f"{point_sql} AS point")
        .withColumn("cell", expr(f"point DIV {cell_size}"))
        .transform(
            join_lookup,
            sources.selectExpr("*", f"{cells_sql} AS cell"),
            ["cell"],
            "inner",
        )
        .filter("point >= before AND point < before + blocks")
        .select("slot", "source_number", "before")
    )
    ranked = with_ordinal(slots, ["source_number", "slot"])
    return ranked.selectExpr(
        "slot", "source_number", f"{ORDINAL} - 1 - before AS block"
    )


def find_golden_stride(n_slots: int) -> int:
    """Find a stride near ``n_slots / golden ratio`` that visits all ``n_slots`` points evenly.

    The discrepancy of the sequence is bounded by the sum of the continued fraction terms of
    ``stride / n_slots``. The golden ratio's terms are all 1, so choose the nearby stride with the
    smallest sum.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots / GOLDEN_RATIO)
    candidates = range(
        max(ideal - STRIDE_SEARCH, 1), max(min(ideal + STRIDE_SEARCH, n_slots), 2)
    )
    coprime = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
    )


def _aggregate_sources(doc_metadata: DataFrame) -> DataFrame:
    totals = doc_metadata.groupBy("label", "source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    numbered = with_ordinal(totals, ["label"])
    return numbered.withColumn("source_number", col(ORDINAL) - 1).drop(ORDINAL)


def _with_targets(
    sources: DataFrame, weight: Column, total_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = greatest(weight.cast("double"), lit(0.0))
    cap = col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota``, its number of ``blocks`` and its block offset ``before``."""
    quotas = (
        sources.withColumn("quota", rint("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn("band", floor(sqrt("source_number")))
        .withColumn("whole", lit(0))
    )
    offsets = with_offsets(
        materialize(quotas), "whole", ["source_number"], col("blocks")
    )
    return materialize(offsets.drop("band", "whole"))


def _split_into_blocks(sized: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source every epoch and split its words into blocks, up to its quota."""
    n_bands = ceil(sqrt("documents"))
    doc_epochs = (
        sized.filter("size > 0 AND quota > 0")
        .withColumn("epoch", expr("explode(sequence(0, (quota - 1) DIV source_size))"))
        .withColumn("draw", uniform(lit(seed), "epoch", *KEY_COLUMNS))
        .withColumn("band", col("epoch") * n_bands + floor(col("draw") * n_bands))
    )
    spanned_blocks = expr(f"sequence(before DIV {block_words}, last DIV {block_words})")
    return (
        with_offsets(doc_epochs, "source_number", ["draw", "row"], col("size"))
        .filter("before < quota")
        .withColumn("last", expr("least(before + size, quota) - 1"))
        .withColumn("block", explode(spanned_blocks))
        .withColumn("first", expr(f"greatest(before, block * {block_words})"))
        .selectExpr(
            *(
                "row",
                *KEY_COLUMNS,
                "doc_id",
                "source",
                "source_number",
                "size",
                "epoch",
                "block",
            ),
            "first - before AS start",
            f"least(last + 1, (block + 1) * {block_words}) - first AS length",
            f"first % {block_words} AS offset",
        )
    )
