"""Per-document text quality signals and the basic quality rule derived from them."""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimlens.llm.rows import with_struct_fields
from claimlens.llm.texts import apply_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Every UTF-8 code point has exactly one byte that is not a continuation byte.
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def with_text_signals(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    text: str = "text",
) -> DataFrame:
    """Add the ``SIGNALS_SCHEMA`` columns and flag short or repetitive texts as ``base_failed``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more
    than once. Rows are evaluated independently. Null text is treated as empty, so it fails.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, apply_text_udf(_compute_signals, SIGNALS_SCHEMA, text)
    ).withColumn("base_failed", failed)


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    is_repeated = np.fromiter(map(counts.get, windows), int, len(windows)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW, int))))
