"""Exchange clustering (Kneser and Ney, 1993): find word classes that maximise bigram likelihood.

Each iteration uses Spark to count how often every item is followed and preceded by each class.
These count profiles are stored with one row per block of items. Tasks then reassign each block's
items, holding the neighbours' classes and all other blocks fixed at their start-of-iteration state.
Only the transition matrix and the class assignment are serialised in the task closures.
"""

import zlib
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from claimlens.llm.texts import Batches, iter_rows
from claimlens.scratch import materialize, scratch_scope
from claimlens.session import get_shuffle_partitions

# Convergence threshold: the minimum gain in log likelihood per bigram needed to keep iterating.
TOLERANCE = 2e-3

# Consecutive items per block. A task holds one block's profiles in memory at a time.
BLOCK_ITEMS = 2**14

# Maximum number of a block's bigrams stored in one row.
ROW_PAIRS = 2**16

# Limits on a reassignment mini-batch: its item count and its approximate share of all bigrams.
STEP_ITEMS = 128
STEP_SHARE = 2**-10

NEIGHBOURS_SCHEMA = "task int, block long, counts binary"
PROFILES_SCHEMA = "block long, counts binary, transitions binary"


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers. The first byte stores the integer width in bytes."""
    dtype = np.min_scalar_type(values.max(initial=0))
    return bytes([dtype.itemsize]) + zstandard.compress(
        values.astype(dtype).tobytes(), level=1
    )


def decompress_ints(data: bytes) -> np.ndarray:
    """Decode the output of ``compress_ints`` into a flat int64 array."""
    return np.frombuffer(zstandard.decompress(data[1:]), f"u{data[0]}").astype(np.int64)


def count_neighbours(sequence: np.ndarray, n_tasks: int) -> Batches:
    """Count each item's successors and predecessors in a circular sequence.

    Yields ``NEIGHBOURS_SCHEMA`` rows, range-partitioned by item across ``n_tasks`` tasks so that
    each task gets an equal share and touches few blocks, even when item frequencies are skewed.
    """
    for direction, shift in enumerate((-1, 1)):
        pairs, counts = np.unique(
            sequence << 32 | np.roll(sequence, shift), return_counts=True
        )
        block_starts = np.arange(0, (pairs[-1] >> 32) + 1, BLOCK_ITEMS) << 32
        splits = np.union1d(
            np.searchsorted(pairs, block_starts), np.arange(0, len(pairs), ROW_PAIRS)
        )
        for start, end in pairwise([*splits.tolist(), len(pairs)]):
            blocks, offsets = np.divmod(pairs[start:end] >> 32, BLOCK_ITEMS)
            neighbour_ids = pairs[start:end] & 0xFFFFFFFF
            data = compress_ints(
                np.stack([2 * offsets + direction, neighbour_ids, counts[start:end]])
            )
            task = (start + zlib.crc32(data) % (end - start)) * n_tasks // len(pairs)
            columns = {
                "task": pa.array([task], pa.int32()),
                "block": blocks[:1],
                "counts": [data],
            }
            yield pa.record_batch(columns)


def partition_neighbours(neighbours: DataFrame) -> DataFrame:
    """Repartition ``NEIGHBOURS_SCHEMA`` rows by task and sort each partition by block."""
    partitioned = neighbours.repartitionById(
        get_shuffle_partitions(neighbours.sparkSession), "task"
    )
    return partitioned.sortWithinPartitions("block").drop("task")


def exchange_classes(
    neighbours: DataFrame, n_items: int, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the items and return the class assignment and the class transition count matrix.

    ``neighbours`` is the materialised output of ``partition_neighbours``.
    """
    assignment = np.resize(
        np.arange(classes, dtype=np.min_scalar_type(classes)), n_items
    )
    best, best_likelihood = None, -np.inf
    while True:
        with scratch_scope(neighbours.sparkSession):
            profiles = materialize(_build_profiles(neighbours, assignment, classes))
            transitions = np.zeros((classes, classes))
            for (block_transitions,) in profiles.select("transitions").collect():
                transitions += decompress_ints(block_transitions).reshape(
                    classes, classes
                )
            likelihood = class_likelihood(transitions)
            gain = likelihood - best_likelihood
            if gain > 0:
                best, best_likelihood = (assignment, transitions), likelihood
            if gain < TOLERANCE:
                return best
            exchange = partial(_exchange_blocks, assignment, transitions)
            updates = profiles.mapInArrow(
                exchange, "block long, classes binary"
            ).collect()
        assignment = assignment.copy()
        for block, new_classes in updates:
            _slice_block(assignment, block)[:] = decompress_ints(new_classes)


def class_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the log likelihood per bigram."""
    marginal_terms = (
        _x_log_x(transitions.sum(axis=0)).sum()
        + _x_log_x(transitions.sum(axis=1)).sum()
    )
    return (_x_log_x(transitions).sum() - marginal_terms) / max(transitions.sum(), 1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _slice_block(assignment: np.ndarray, block: int) -> np.ndarray:
    return assignment[block * BLOCK_ITEMS : (block + 1) * BLOCK_ITEMS]


def _build_profiles(
    neighbours: DataFrame, assignment: np.ndarray, classes: int
) -> DataFrame:
    """Per block, count each item's successors then predecessors by class, and class transitions."""
    count_partition = partial(_count_by_class, assignment, classes)
    partial_profiles = neighbours.mapInArrow(
        count_partition, "block long, counts binary"
    )
    by_block = partial_profiles.repartition("block").sortWithinPartitions("block")
    return by_block.mapInArrow(
        partial(_merge_partial_profiles, assignment, classes), PROFILES_SCHEMA
    )


def _group_by_block(batches: Batches) -> groupby:
    return groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
    )


def _encode_sparse(profiles: np.ndarray) -> bytes:
    indices = np.flatnonzero(profiles != 0)
    return compress_ints(np.stack([np.diff(indices, prepend=0), profiles[indices]]))


def _add_sparse(profiles: np.ndarray, data: bytes) -> None:
    index_deltas, counts = decompress_ints(data).reshape(2, -1)
    profiles[index_deltas.cumsum()] += counts


def _count_by_class(assignment: np.ndarray, classes: int, batches: Batches) -> Batches:
    for block, rows in _group_by_block(batches):
        profiles = np.zeros(
            len(_slice_block(assignment, block)) * 2 * classes, np.int64
        )
        for _, data in rows:
            profile_rows, neighbour_ids, counts = decompress_ints(data).reshape(3, -1)
            np.add.at(
                profiles, profile_rows * classes + assignment[neighbour_ids], counts
            )
        yield pa.record_batch({"block": [block], "counts": [_encode_sparse(profiles)]})


def _merge_partial_profiles(
    assignment: np.ndarray, classes: int, batches: Batches
) -> Batches:
    for block, rows in _group_by_block(batches):
        block_classes = _slice_block(assignment, block)
        profiles = np.zeros(len(block_classes) * 2 * classes, np.int64)
        for _, data in rows:
            _add_sparse(profiles, data)
        transitions = np.zeros((classes, classes), np.int64)
        np.add.at(
            transitions,
            block_classes,
            profiles.reshape(len(block_classes), -1)[:, :classes],
        )
        columns = {
            "counts": [_encode_sparse(profiles)],
            "transitions": [compress_ints(transitions)],
        }
        yield pa.record_batch({"block": [block], **columns})


def _exchange_blocks(
    assignment: np.ndarray, transitions: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        for block, data, _ in iter_rows(batch):
            block_classes = _slice_block(assignment, block)
            profiles = np.zeros(len(block_classes) * 2 * len(transitions))
            _add_sparse(profiles, data)
            new_classes = _reassign_items(
                profiles.reshape(len(block_classes), -1), block_classes, transitions
            )
            yield pa.record_batch(
                {"block": [block], "classes": [compress_ints(new_classes)]}
            )


def _reassign_items(
    profiles: np.ndarray, assignment: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Greedily reassign each item to the class with the highest likelihood gain."""

    def append_frequency(counts: np.ndarray) -> np.ndarray:
        return np.column_stack([counts, counts.sum(axis=1) / 2])

    assignment = assignment.copy()
    profiles = append_frequency(profiles)
    totals = append_frequency(np.hstack([transitions, transitions.T]))
    observed = np.flatnonzero(profiles[:, -1])
    share_buckets = profiles[observed, -1].cumsum() // (STEP_SHARE * transitions.sum())
    splits = np.union1d(
        np.flatnonzero(np.diff(share_buckets)) + 1,
        np.arange(0, len(observed), STEP_ITEMS),
    )
    for batch in np.split(observed, splits[1:]):
        old = assignment[batch]
        new = assignment[batch] = _compute_likelihood_gains(
            profiles[batch], old, totals
        ).argmax(axis=1)
        changed = new != old
        np.subtract.at(totals, old[changed], profiles[batch[changed]])
        np.add.at(totals, new[changed], profiles[batch[changed]])
    return assignment


def _compute_likelihood_gains(
    profiles: np.ndarray, old_classes: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the likelihood gain of adding each item to each class after removal from its own."""
    items, columns = np.nonzero(profiles)
    counts = profiles[items, columns]
    old_index = (np.arange(len(items)), old_classes[items])
    class_counts = totals.T[columns]
    base_terms = _x_log_x(totals).T[columns]
    gains = _x_log_x(class_counts + counts[:, None]) - base_terms
    gains[old_index] = base_terms[old_index] - _x_log_x(
        class_counts[old_index] - counts
    )
    # The last column is the item's frequency, which appears in both marginals of the likelihood.
    gains[columns == profiles.shape[1] - 1] *= -2
    return np.add.reduceat(gains, np.searchsorted(items, np.arange(len(profiles))))
