"""Tests for tokenization, best-fit decreasing and the sequence packing round trip."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimlens.llm import queries
from claimlens.llm.best_fit import best_fit_decreasing
from claimlens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from claimlens.llm.tokenizing import TextEncoder
from tests.llm.corpus import documents, edge_case_documents, add_conflicting_columns
from tests.support import row_multiset

CHARACTERS = " \t\r\n\x0b\x1c\x85\xa0\u3000\u0301.,'-1éà×ÿ中😀"
FRAGMENTS = st.sampled_from([*CHARACTERS, "  ", "the", "'s", "<|endoftext|>"])
TEXTS = st.lists(FRAGMENTS | st.text(max_size=2)).map("".join)


def load_reference_tokenizer(name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def brute_force_fills(lengths, window):
    """Run best-fit decreasing one piece at a time and return the sorted window fill levels."""
    fills = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= window]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


def expected_pieces(rows, window):
    encode = load_reference_tokenizer()
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 0]
        for start in range(0, len(ids), window):
            yield doc_id, start, tuple(ids[start : start + window]), len(ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    cached_encoder = TextEncoder(
        Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), 4
    )
    reference = load_reference_tokenizer(name)

    @settings(deadline=None, max_examples=600)
    @given(st.lists(TEXTS, max_size=3))
    def assert_encodings_match(texts):
        actual = cached_encoder([text.encode() for text in texts])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == list(
            map(reference, texts)
        )

    assert_encodings_match()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)), st.integers(24, 33))
def test_plan_from_length_counts_matches_brute_force(counts, window):
    fills, placed_counts = Counter(), Counter()
    for step in best_fit_decreasing(counts, window):
        assert step.first_rank == placed_counts[step.length]
        placed_counts[step.length] += step.pieces
        for i in range(step.pieces):
            window_id = step.first_window + i // step.per_window
            assert (
                fills[window_id]
                == step.first_offset + i % step.per_window * step.length
            )
            fills[window_id] += step.length
    assert placed_counts == counts and sorted(fills) == list(range(len(fills)))
    assert sorted(fills.values()) == brute_force_fills(
        Counter(counts).elements(), window
    )


def test_packing_preserves_token_ids_of_edge_case_documents(spark, without_broadcasts):
    rows, actual = edge_case_documents(), Counter()
    docs = add_conflicting_columns(documents(spark, rows), "ids", "length")
    pieces_df = tokenize_and_split(docs, queries.tokenizer_path(), 96, id_bytes=2)
    for sequence in assemble_sequences(
        pack_pieces(add_conflicting_columns(pieces_df), 96), 96
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u2")
        assert len(ids) == sequence.n_tokens <= 96
        assert sequence.padding == (0 if len(ids).bit_count() == 1 else 96 - len(ids))
        parts = np.split(ids, np.cumsum(sequence.lengths)[:-1])
        actual.update(zip(sequence.doc_ids, sequence.starts, map(tuple, parts)))
    assert actual == Counter(piece[:3] for piece in expected_pieces(rows, 96))


def test_report_matches_global_best_fit_packing(spark, sample_dir):
    report_df = queries.packed_pieces(spark, sample_dir)
    fills = Counter()
    pieces = sorted(report_df.collect(), key=lambda piece: piece.offset)
    expected = expected_pieces(queries.read_table(spark, sample_dir).collect(), 1024)
    assert Counter(piece[:5] for piece in pieces) == Counter(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), total)
        for doc_id, start, ids, total in expected
    )
    for piece in pieces:
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills.values()) == brute_force_fills(
        [piece.length for piece in pieces], 1024
    )
    assert row_multiset(
        pack_pieces(report_df.drop("sequence_id", "offset").repartition(5))
    ) == row_multiset(report_df)


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    empty_df = tokenize_and_split(documents(spark, []), queries.tokenizer_path())
    assert assemble_sequences(pack_pieces(empty_df)).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.range(1, 10).toDF("length"), window=8)
