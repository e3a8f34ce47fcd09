"""Tests comparing NumPy word tokenization and hashing with ``bytes.split``."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimlens.llm.texts import (
    normalise_whitespace,
    find_word_offsets,
    tokenize_and_hash,
)

TEXT_FRAGMENTS = [*" \t\n\v\f\r", *"ab\0\b\x0e\x1c\x85\xa0é", "aaaaaaaa"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(
    lambda parts: "".join(parts).encode()
)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_tokenization_matches_split_and_hashes_are_position_independent(texts):
    for text in texts:
        assert [
            text[start:end] for start, end in zip(*find_word_offsets(text))
        ] == text.split()
    hashes, offsets = tokenize_and_hash(
        pa.array([b"not in the slice", *texts], pa.binary())[1:]
    )
    words = b" ".join(texts).split()
    assert list(offsets[1:] - offsets[:-1]) == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte():
    words = {
        b"a" * prefix_len + byte + b"a" * suffix_len
        for prefix_len in range(20)
        for byte in (b"a", b"b", b"\0")
        for suffix_len in range(20)
    }
    assert len(set(tokenize_and_hash(pa.array(words))[0])) == len(words)


def test_normalises_only_ascii_whitespace(spark):
    texts = [
        f"{first}x{first}{second}y{second}"
        for first in TEXT_FRAGMENTS
        for second in TEXT_FRAGMENTS
    ]
    normalised_df = spark.createDataFrame(zip(texts), "text string").select(
        "text", normalise_whitespace("text")
    )
    for text, actual in normalised_df.collect():
        assert actual.encode() == b" ".join(text.encode().split())
