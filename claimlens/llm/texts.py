"""Word tokenization and helpers for passing whole texts to Python in size-limited batches.

A word is a run of characters other than ASCII whitespace. Java's ``\\S+`` and Python's
``bytes.split`` both match this definition exactly, so texts are passed to Python as UTF-8 bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

PORTION_BYTES = 2 * 1024 * 1024

# The JVM builds Arrow batches in off-heap buffers that double as they grow. At Spark's default of
# 64 MB per batch, they can exhaust an executor's memory overhead.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"

# Masks for the first 0 to 8 bytes of a little-endian integer, and the SplitMix64 multipliers.
BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

Batches = Iterator[pa.RecordBatch]


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = PORTION_BYTES
) -> Batches:
    """Split batches by row into slices of about ``size`` bytes of ``text``, or one longer text."""
    for batch in batches:
        slice_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def to_arrow_strings(texts: pa.Array) -> pa.Array:
    """Convert bytes to Arrow strings, copying them because kernels misread a cast slice."""
    return pa.concat_arrays([texts]).cast(pa.binary()).view(pa.string())


def dictionary_encode_words(
    strings: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index in it, and the offsets of each string's words.

    A string without words counts as one empty word.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(strings))
    encoded = word_lists.values.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary())
    return vocabulary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()


def hash_word_array(words: pa.Array, hash_bytes: Callable[[bytes], int]) -> np.ndarray:
    """Hash each word. NumPy unpacks an array of bytes many times faster than ``to_pylist``."""
    return np.fromiter(
        map(hash_bytes, words.to_numpy(zero_copy_only=False)), np.uint64, len(words)
    )


def find_word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word."""
    codes = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the offsets of each text's words.

    Words of up to 16 bytes are read as one or two integers, so only longer ones need a Python call.
    """
    joined = b" ".join([*texts.to_numpy(zero_copy_only=False), b" " * 8])
    starts, ends = find_word_offsets(joined)
    lengths = ends - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    prefixes = uint64_view[starts] & BYTE_MASKS.take(lengths, mode="clip")
    hashes = _mix_bits(prefixes + lengths.view(np.uint64) * HASH_MULTIPLIERS[0])
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = _mix_bits(
        hashes[long_indices] ^ uint64_view[ends[long_indices] - 8]
    )
    fallback_indices = long_indices[lengths[long_indices] > 16]
    words = (
        joined[a:b]
        for a, b in zip(
            starts[fallback_indices].tolist(), ends[fallback_indices].tolist()
        )
    )
    hashes[fallback_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(fallback_indices)
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.append(0, np.searchsorted(starts, text_ends))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ values >> 31


def iter_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_batches(
    rows: DataFrame,
    compute: Callable[[Batches], Batches],
    schema: str,
    size: int = PORTION_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches sliced by ``split_batches``. Requires a ``text`` column."""
    limit_arrow_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: compute(split_batches(batches, size)), schema
    )


def apply_text_udf(
    compute: Callable,
    schema: str,
    text: Column | str,
    *extra_columns: Column | str,
    setup: Callable[[], Any] | None = None,
) -> Column:
    """Apply ``compute(text_bytes, *extra_columns)`` to each row using an Arrow UDF.

    If given, ``setup`` runs once per batch and its result is passed as the first argument to
    ``compute``. Use it for objects that cannot be serialized with the task.
    """
    limit_arrow_batch_bytes(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        compute_row = partial(compute, setup()) if setup else compute
        names = ["text", *map(str, range(1, len(columns)))]
        results = [
            pa.array([compute_row(*row) for row in iter_rows(batch)], arrow_type)
            for batch in split_batches([pa.record_batch(list(columns), names=names)])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, schema)(to_utf8(text), *extra_columns)
