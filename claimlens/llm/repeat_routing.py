"""Generate candidate passage pairs so that matching scales linearly with corpus size.

Streaming every document through every reference shard would be quadratic. Hashing prunes the
candidates in two steps. Hashes only select what to compare; a hash match alone never removes text.

1. Each window of words has an anchor, the minimum hash of its shorter n-grams (winnowing;
   Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor, and neighbouring
   windows usually share one, so counting relatively few anchors rules out text that cannot be
   part of a repeat.
2. The remaining text is split into passages. Each is routed to the passages containing the first
   occurrence of each of its window hashes or, for an exact duplicate, to the first identical
   passage. Each copy of a window gets one route, regardless of how many copies exist.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, md5, xxhash64

from claimlens.llm.rows import KEY_COLUMNS
from claimlens.llm.suffix_automaton import merge_spans
from claimlens.llm.texts import Batches, map_text_batches, iter_rows, tokenize_and_hash
from claimlens.operators.joins import join_lookup
from claimlens.operators.ranking import ORDINAL, with_ordinal
from claimlens.scratch import materialize, materialize_and_cleanup

# Maximum number of windows per passage. Neighbouring passages share words but never a window.
PASSAGE_WINDOWS = 512

# Anchor length as a fraction of the window. Shorter n-grams give fewer anchors, but more of them
# repeat by chance.
ANCHOR_SHARE = 0.4

# Mask for the low bits that store each hash's position during the sliding minimum search.
POSITION_BITS = 2**32 - 1

# Hashing allocates several arrays with one element per word, so keep its text batches small.
HASHED_BYTES = 256 * 1024

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PASSAGES = "doc_order long, doc_digest long, start long, text binary"
ANCHORS = "anchor long, doc long, start int, windows int, recurs boolean"
WINDOWS = "hash long, passage long, times long"


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return passages covering every occurrence of every repeated window in ``texts``.

    Each row has the document's ``KEY_COLUMNS``, the ``start`` word offset in that document, the
    ``text``, and a ``passage`` number in corpus order.
    """
    texts = texts.withColumn("doc", xxhash64(*KEY_COLUMNS))
    ranges = materialize_and_cleanup(
        texts.sparkSession, lambda: _find_candidate_ranges(texts, window)
    )
    passages = (
        join_lookup(texts, ranges, ["doc"], "inner", weight="rows")
        .select(*KEY_COLUMNS, "text", "ranges.start", "ranges.end")
        .transform(map_text_batches, partial(_extract_passages, window), PASSAGES)
        .distinct()
    )
    return with_ordinal(passages, [*KEY_COLUMNS, "start"]).withColumnRenamed(
        ORDINAL, "passage"
    )


def route_passages(passages: DataFrame, window: int) -> DataFrame:
    """Pair each ``passage`` with every ``reference`` passage (itself or earlier) it may repeat."""
    digests = passages.select("passage", md5("text").alias("digest"))
    originals = digests.groupBy("digest").agg(
        F.min("passage").alias("reference"), count("*").alias("n")
    )
    duplicates = join_lookup(
        digests, originals.filter("n > 1"), ["digest"], "inner", weight="n"
    )
    windows = materialize(
        passages.groupBy("text")
        .agg(F.min("passage").alias("passage"))
        .transform(
            map_text_batches, partial(_hash_windows, window), WINDOWS, HASHED_BYTES
        )
    )
    first_occurrences = (
        windows.groupBy("hash")
        .agg(F.min("passage").alias("reference"), F.sum("times").alias("n"))
        .filter("n > 1")
    )
    return (
        join_lookup(windows, first_occurrences, ["hash"], "inner", weight="n")
        .filter("reference < passage OR times > 1")
        .select("passage", "reference")
        .distinct()
        .union(duplicates.filter("reference < passage").select("passage", "reference"))
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return, per ``doc``, the ``ranges`` of windows whose anchor is repeated in the corpus."""
    doc_texts = texts.select("doc", "text")
    anchors = materialize(
        map_text_batches(
            doc_texts, partial(_extract_anchors, window), ANCHORS, HASHED_BYTES
        )
    )
    occurrences = F.sum(1 + col("recurs").cast("int"))
    repeated = anchors.groupBy("anchor").agg(occurrences.alias("n")).filter("n > 1")
    ranges = expr("sort_array(collect_set(struct(start, start + windows AS end)))")
    return (
        join_lookup(
            anchors.drop("recurs"), repeated, ["anchor"], "left_semi", weight="n"
        )
        .groupBy("doc")
        .agg(ranges.alias("ranges"), (count("*") / F.size(ranges)).alias("rows"))
    )


def _hash_ngrams(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``size``-gram hash at each word of the concatenated texts, and the text bounds."""
    word_hashes, bounds = tokenize_and_hash(batch["text"])
    hashes = np.zeros_like(word_hashes)
    for shift in range(size):
        hashes[: len(word_hashes[shift:])] += word_hashes[shift:]
        hashes *= ODD_MULTIPLIER
    return hashes.view(np.int64), bounds


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of the ``width`` hashes starting at each position, leftmost on ties."""
    minima = hashes & ~POSITION_BITS | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & POSITION_BITS


def _extract_anchors(window: int, portions: Batches) -> Batches:
    """Emit one row per run of ``windows`` sharing an anchor, flagging if it ``recurs`` in the run."""
    ngram_size = max(1, round(ANCHOR_SHARE * window))
    for batch in portions:
        hashes, bounds = _hash_ngrams(batch, ngram_size)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        starts = np.flatnonzero(
            np.arange(len(row_indices)) + window <= bounds[row_indices + 1]
        )
        if len(starts) == 0:
            continue
        anchor_positions = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
        row_indices = row_indices[starts]
        anchors = hashes[anchor_positions]
        changes = np.flatnonzero(
            (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1])
        )
        run_starts = np.append(0, changes + 1)
        run_ends = np.append(changes, len(starts) - 1)
        runs = {
            "anchor": anchors[run_starts],
            "doc": batch["doc"].take(row_indices[run_starts]),
            "start": (starts[run_starts] - bounds[row_indices[run_starts]]).astype(
                np.int32
            ),
            "windows": (run_ends - run_starts + 1).astype(np.int32),
            "recurs": anchor_positions[run_starts] != anchor_positions[run_ends],
        }
        yield pa.record_batch(runs)


def _extract_passages(window: int, portions: Batches) -> Batches:
    for batch in portions:
        passages = []
        for *key, text, starts, ends in iter_rows(batch):
            words = text.split()
            for span_start, span_end in merge_spans(np.array(starts), np.array(ends)):
                # Documents with colliding hashes share ranges, so a range may overrun the text.
                for start in range(
                    span_start, min(span_end, len(words) - window + 1), PASSAGE_WINDOWS
                ):
                    stop = min(start + PASSAGE_WINDOWS, span_end) + window - 1
                    passages.append((*key, start, b" ".join(words[start:stop])))
        if passages:
            yield pa.record_batch(
                list(zip(*passages)), names=[*KEY_COLUMNS, "start", "text"]
            )


def _hash_windows(window: int, portions: Batches) -> Batches:
    for batch in portions:
        hashes, bounds = _hash_ngrams(batch, window)
        hashes_by_passage = (
            hashes[start : end - window + 1] for start, end in pairwise(bounds.tolist())
        )
        unique_hashes, counts = zip(
            *(np.unique(group, return_counts=True) for group in hashes_by_passage)
        )
        passage_ids = np.repeat(
            batch["passage"].to_numpy(), list(map(len, unique_hashes))
        )
        columns = [np.concatenate(unique_hashes), passage_ids, np.concatenate(counts)]
        yield pa.record_batch(columns, names=["hash", "passage", "times"])
