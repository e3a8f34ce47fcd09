"""Tokenization with a ``tokenizers`` file, encoding each distinct word once per worker.

A byte-level tokenizer pre-tokenizes text before running its model. Chunks split only at guaranteed
pre-tokenizer boundaries produce the same ids as the whole text, and they repeat so often that
caching saves most of the work. Other tokenizers fall back to encoding whole texts.
"""

import json
import re
import string
import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_FORMATS = {2: "H", 4: "I"}

# The cache holds at most this many chunks, each of at most this many bytes.
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 64

# Bit flags for the classes guaranteed by a character's last byte. ``SOLID`` means non-whitespace.
SPACE, PUNCTUATION, LETTER, SOLID = 1, 2, 4, 8
WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
BYTE_FLAGS = bytes(
    SPACE * (chr(byte) in " \t\r\n")
    + PUNCTUATION * (chr(byte) in string.punctuation)
    + LETTER * (chr(byte) in string.ascii_letters)
    + SOLID * (byte not in WHITESPACE_LAST_BYTES)
    for byte in range(256)
)

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CODE_POINT = [
    0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte
    for byte in range(256)
]

# An optional space followed by UTF-8 encoded letters from A to U+00FF.
PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]|\xc3[^\x97\xb7])+")


class TextEncoder:
    """Encodes texts as packed little-endian token ids, given a tokenizer's JSON ``definition``.

    No special tokens are added, and any that appear in a text are encoded as ordinary text. The
    tokenizer is built lazily, and its cache is kept for the lifetime of the encoder.
    """

    def __init__(self, definition: str, id_bytes: int):
        self._definition = definition
        self._id_bytes = id_bytes
        self._is_chunked = _supports_chunked_encoding(json.loads(definition))
        self._cache: _ChunkCache | None = None

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._cache is None:
            self._cache = _ChunkCache(self._definition, self._id_bytes)
        if not self._is_chunked:
            return list(map(self._cache.encode, texts))
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_split = _find_safe_splits(joined)
        is_split[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        )
        dict_array = chunks.dictionary_encode()
        packed_ids = map(
            self._cache.__getitem__,
            dict_array.dictionary.to_numpy(zero_copy_only=False),
        )
        _, offsets, ids = (
            pa.array(list(packed_ids), pa.large_binary())
            .take(dict_array.indices)
            .buffers()
        )
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return [
            ids[start:end].to_pybytes() for start, end in pairwise(id_offsets.tolist())
        ]


def pack_ids(ids: Sequence[int], id_bytes: int) -> bytes:
    """Pack token ids as unsigned little-endian integers of 2 or 4 bytes."""
    return struct.pack(f"<{len(ids)}{ID_FORMATS[id_bytes]}", *ids)


def _supports_chunked_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_safe_splits(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer is guaranteed to split.

    These are at the start of whitespace, where punctuation follows a letter, and between a lone
    newline and a following letter.
    """
    codes = np.frombuffer(text, np.uint8)
    flags = np.frombuffer(text.translate(BYTE_FLAGS), np.uint8).copy()
    is_accented = (codes[:-1] == 0xC3) & (codes[1:] != 0x97) & (codes[1:] != 0xB7)
    flags[1:][is_accented] = LETTER | SOLID
    prev_flags, next_flags = flags[:-1], flags[1:]
    is_split = np.zeros(len(text) + 1, bool)
    is_split[1:-1] = (prev_flags & SOLID > 0) & (next_flags & SPACE > 0)
    is_split[2:-1] |= (
        is_split[1:-2] & (codes[1:-1] == ord("\n")) & (next_flags[1:] & LETTER > 0)
    )
    is_split[1:-1] |= (prev_flags & LETTER > 0) & (next_flags & PUNCTUATION > 0)
    return is_split


class _ChunkCache(dict):
    """Maps chunks to their packed token ids, encoding on a cache miss."""

    def __init__(self, definition: str, id_bytes: int):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_bytes = id_bytes

    def encode(self, text: bytes) -> bytes:
        """Encode any text with the full tokenizer pipeline and return the packed ids."""
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids, self._id_bytes)

    def __missing__(self, chunk: bytes) -> bytes:
        if len(chunk) > MAX_CACHED_CHUNK_BYTES:
            return self.encode(chunk)
        if PLAIN_WORD_PATTERN.fullmatch(chunk):
            # Skip the pre-tokenizer: it would not split this chunk and costs more than the model.
            tokens = self._model.tokenize(
                chunk.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
            ids = pack_ids([token.id for token in tokens], self._id_bytes)
        else:
            ids = self.encode(chunk)
        if len(self) >= MAX_CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids
