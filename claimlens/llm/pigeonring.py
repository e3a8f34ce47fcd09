"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the pigeonring principle.

Arrange a fingerprint's segments in a ring. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``k`` consecutive segments differs in at most
``k * d / segments`` bits (Qin and Xiao, 2018). These distance budgets are applied twice:

* As a shuffle key. The budgets allow only a few segments of a chain to differ, so fingerprints
  share a bucket only if they match on all its other segments.
* As a filter on candidate pairs within a bucket: the cumulative distance along the chain must stay
  within the budgets. The full Hamming distance is computed only for pairs that pass.

With eight segments and ``d`` = 2, a key fixes 48 bits. A bucket then holds at most 65,536 distinct
fingerprints for any corpus, so bucket sizes do not need to be capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class Ring:
    """Fingerprint segment layout. A chain omits one segment; the Hamming check covers them all."""

    max_distance: int
    segments: int = 8

    def __post_init__(self):
        if (
            not 0 <= self.max_distance < self.segments
            or not 2 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "max_distance must be below the number of segments, which is 2 to 64"
            )

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance allowed for each chain prefix, shortest first."""
        return [k * self.max_distance // self.segments for k in range(1, self.segments)]

    def chain(self, start: int) -> list[int]:
        """Return the bit masks of the segments in the chain beginning at ``start``."""
        boundaries = [
            1 << (FINGERPRINT_BITS * i // self.segments)
            for i in range(self.segments + 1)
        ]
        indices = ((start + k) % self.segments for k in range(self.segments - 1))
        return [boundaries[index + 1] - boundaries[index] for index in indices]

    def probes(self) -> list[tuple[int, int]]:
        """Return (chain start, mask of bits that must match) for each allowed mismatch pattern."""
        budgets = self.budgets()
        mismatch_patterns = [
            positions
            for positions in combinations(range(len(budgets)), budgets[-1])
            if all(
                budgets[position] > n_mismatches
                for n_mismatches, position in enumerate(positions)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for k, mask in enumerate(self.chain(start))
                    if k not in positions
                ),
            )
            for start in range(self.segments)
            for positions in mismatch_patterns
        ]


def find_similar_pairs(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Given distinct ``fingerprint`` values, find all ``a`` < ``b`` within ``ring.max_distance``."""
    masks = ", ".join(f"{np.uint64(mask).view(np.int64)}L" for _, mask in ring.probes())
    return (
        fingerprints.selectExpr(
            "fingerprint", f"posexplode(array({masks})) AS (probe, mask)"
        )
        .selectExpr("probe", "fingerprint & mask AS key", "fingerprint")
        .repartition("probe", "key")
        .sortWithinPartitions("key", "probe")
        .mapInArrow(partial(_search_buckets, ring), "a long, b long")
        .distinct()
    )


def _search_buckets(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the preceding rows in its bucket. Buckets may span batches."""
    prefixes = [list(accumulate(ring.chain(start))) for start, _ in ring.probes()]
    prefix_masks = np.array(prefixes, np.uint64).T
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        probe_ids, _, fingerprints = rows
        bucket_ids = np.append(0, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0).cumsum())
        rank_in_bucket = np.arange(len(bucket_ids)) - np.searchsorted(
            bucket_ids, bucket_ids
        )
        row_indices = np.arange(carryover.shape[1], len(bucket_ids))
        pairs = []
        for lag in range(1, rank_in_bucket.max() + 1):
            candidates = row_indices = row_indices[rank_in_bucket[row_indices] >= lag]
            diff_bits = (
                fingerprints[row_indices] ^ fingerprints[row_indices - lag]
            ).view(np.uint64)
            for masks, budget in zip(prefix_masks, ring.budgets()):
                within_budget = (
                    np.bitwise_count(diff_bits & masks[probe_ids[candidates]]) <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            pairs.append(
                np.sort([fingerprints[matches], fingerprints[matches - lag]], axis=0)
            )
        if pairs:
            yield pa.record_batch(list(np.hstack(pairs)), names=["a", "b"])
        carryover = rows[:, bucket_ids == bucket_ids[-1]]
