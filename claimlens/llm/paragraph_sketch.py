"""Document fingerprints for recovering the paragraph-level difference between two versions.

A fingerprint is an invertible Bloom lookup table, or IBLT (Goodrich and Mitzenmacher, 2011). Each
distinct paragraph's digest is inserted into three cells, each storing a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs,
regardless of their number. A cell with a single remaining digest can be decoded, and removing that
digest from its other cells may make them decodable too. If this peeling process stalls, both
versions are sketched again with larger tables.

Everything runs as row-level Spark SQL expressions, so there is no shuffle. Tables are sparse, so
the cost depends on the number of paragraphs rather than the table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimlens.llm.rows import restore_column_names, to_positional_columns, let
from claimlens.llm.texts import null_to_empty

# A table has one row of ``width`` cells per hash function.
NUM_HASHES = 3
FINGERPRINT_WIDTH = 16
RETRY_WIDTHS = [FINGERPRINT_WIDTH * 4**step for step in range(1, 16)]

# Each round peels every pure (single-digest) cell. A table that needs more rounds is overloaded.
PEELING_ROUNDS = 16

FORMAT_NAME = f"iblt{NUM_HASHES}x{FINGERPRINT_WIDTH}"
HEX_DIGITS = {"cell": 2, "count": 8, "digest": 16, "checksum": 8}


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct XXH64 hashes of the text's non-blank lines."""
    paragraphs = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S")
    )
    return array_distinct(transform(paragraphs, lambda line: xxhash64(line)))


def fingerprint(text: Column | str) -> Column:
    """Serialize the text's IBLT to at most 1,688 characters, regardless of text length.

    The result depends only on the set of paragraphs, so null, empty and blank texts have the same
    fingerprint.
    """

    def serialize_cell(cell: Column) -> Column:
        fields = (
            lpad(F.hex(cell[name]), size, "0") for name, size in HEX_DIGITS.items()
        )
        return lower(concat(*fields))

    cells = _sum_entries_by_cell(
        _build_cell_entries(paragraph_digests(text), 1, lit(FINGERPRINT_WIDTH))
    )
    return concat_ws("-", lit(FORMAT_NAME), transform(cells, serialize_cell))


def fingerprint_difference(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Return a struct of ``removed`` and ``added`` paragraph digests, using only the fingerprints.

    The arrays are complete if ``decoded`` is true, which is likely for up to about 25 differences.
    ``cells`` is the table size.
    """
    cells = _sum_entries_by_cell(
        concat(
            _parse_fingerprint(old_fingerprint, 1),
            _parse_fingerprint(new_fingerprint, -1),
        )
    )
    return _peel_cells(cells, lit(FINGERPRINT_WIDTH))


def version_difference(
    old_text: Column, new_text: Column, old_fingerprint: Column, new_fingerprint: Column
) -> Column:
    """Compute ``fingerprint_difference``, rebuilding larger tables from the texts until it decodes.

    The struct also includes ``likeness``: the Jaccard similarity of the two paragraph sets, or 1
    if both are empty.
    """

    def retry(attempt: Column, width: Column) -> Column:
        old_entries = _build_cell_entries(paragraph_digests(old_text), 1, width)
        new_entries = _build_cell_entries(paragraph_digests(new_text), -1, width)
        next_attempt = _peel_cells(
            _sum_entries_by_cell(concat(old_entries, new_entries)), width
        )
        return when(attempt.decoded, attempt).otherwise(next_attempt)

    def with_similarity(diff: Column) -> Column:
        def compute_jaccard(old_count: Column) -> Column:
            similarity = try_divide(
                old_count - F.size(diff.removed), old_count + F.size(diff.added)
            )
            return coalesce(similarity, lit(1.0))

        entry_count = aggregate(
            _parse_fingerprint(old_fingerprint, 1)["count"],
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return diff.withField(
            "likeness", let(entry_count / NUM_HASHES, compute_jaccard)
        )

    widths = array(*map(lit, RETRY_WIDTHS))
    return aggregate(
        widths,
        fingerprint_difference(old_fingerprint, new_fingerprint),
        retry,
        with_similarity,
    )


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add both texts' fingerprints and the fields of their ``version_difference``.

    Each row is compared independently, and null text is treated as empty.
    """
    fingerprints = {
        "old_fingerprint": fingerprint(old_col),
        "new_fingerprint": fingerprint(new_col),
    }
    inputs = {"old": col(old_col), "new": col(new_col), **fingerprints}
    difference = inline(array(version_difference(*map(col, inputs))))
    compared = to_positional_columns(df, inputs).select("*", difference)
    output_cols = [*fingerprints, "removed", "added", "decoded", "cells", "likeness"]
    return restore_column_names(compared, df.columns, output_cols)


def _build_cell(*values: Column) -> Column:
    return struct(
        *(value.cast("long").alias(name) for name, value in zip(HEX_DIGITS, values))
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build the per-cell entries for inserting (``sign`` 1) or deleting (-1) the digests."""
    width = width.cast("long")

    def build_digest_entries(digest: Column) -> Column:
        indices = (
            k * width + pmod(xxhash64(digest, width + k), width)
            for k in range(NUM_HASHES)
        )
        return array(
            *(
                _build_cell(index, lit(sign), digest, _checksum(digest))
                for index in indices
            )
        )

    return flatten(transform(digests, build_digest_entries))


def _parse_fingerprint(serialized: Column, sign: int) -> Column:
    def parse_cell(cell_hex: Column) -> Column:
        values, start = [], 1
        for size in HEX_DIGITS.values():
            values.append(conv(cell_hex.substr(start, size), 16, -10).cast("long"))
            start += size
        index, count, digest, checksum = values
        return _build_cell(index, sign * count, digest, checksum)

    return transform(F.filter(split(serialized, "-"), lambda _, i: i > 0), parse_cell)


def _sum_entries_by_cell(entries: Column) -> Column:
    """Group entries by cell by sorting them, sum each group and return the non-empty cells."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xors = (acc[name].bitwiseXOR(entry[name]) for name in ("digest", "checksum"))
        return _build_cell(entry.cell, acc["count"] + entry["count"], *xors)

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_entries, i).cell.eqNullSafe(
                get(sorted_entries, i - 1).cell
            )

        def sum_group(start: Column, end: Column) -> Column:
            indices = sequence(start, end - 1)
            return aggregate(
                indices, empty_cell, lambda acc, i: add_entry(acc, sorted_entries[i])
            )

        def sum_groups(boundaries: Column) -> Column:
            return transform(
                boundaries, lambda start, k: sum_group(start, get(boundaries, k + 1))
            )

        return let(
            F.filter(sequence(lit(0), F.size(sorted_entries)), is_boundary), sum_groups
        )

    empty_cell = _build_cell(*[lit(0)] * len(HEX_DIGITS))
    cells = let(sort_array(entries), aggregate_sorted)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell.digest != 0))


def _peel_cells(cells: Column, width: Column) -> Column:
    def build_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "is_moving": made_progress,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells, lambda c: (c["count"] == sign) & (c.checksum == _checksum(c.digest))
        )
        return array_distinct(pure_cells["digest"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            entries = concat(
                state.cells,
                _build_cell_entries(removed, -1, width),
                _build_cell_entries(added, 1, width),
            )
            made_progress = F.size(removed) + F.size(added) > 0
            remaining = when(made_progress, _sum_entries_by_cell(entries)).otherwise(
                state.cells
            )
            recovered = concat(state.removed, removed), concat(state.added, added)
            return build_state(remaining, *recovered, made_progress)

        pure_digests = array(
            find_pure_digests(state.cells, 1), find_pure_digests(state.cells, -1)
        )
        return when(state.is_moving, let(pure_digests, remove_digests)).otherwise(state)

    def build_result(final_state: Column) -> Column:
        return struct(
            sort_array(final_state.removed).alias("removed"),
            sort_array(final_state.added).alias("added"),
            (F.size(final_state.cells) == 0).alias("decoded"),
            (NUM_HASHES * width.cast("long")).alias("cells"),
        )

    empty_array = array().cast("array<long>")
    rounds = sequence(lit(1), lit(PEELING_ROUNDS))
    return aggregate(
        rounds,
        build_state(cells, empty_array, empty_array, lit(True)),
        peel,
        build_result,
    )
