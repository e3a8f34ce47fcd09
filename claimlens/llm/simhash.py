"""Grouping near-duplicate documents by the SimHash (Charikar, 2002) of their word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from claimlens.llm.pigeonring import FINGERPRINT_BITS, Ring, find_similar_pairs
from claimlens.llm.rows import (
    KEY_COLUMNS,
    restore_column_names,
    alias_columns,
    join_selected_rows,
    row_key,
)
from claimlens.llm.texts import apply_text_udf
from claimlens.operators.graphs import connected_components
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize, materialize_and_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Bit counts for a long text are accumulated in batches of this many shingles.
SHINGLE_BATCH_SIZE = 32_768


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit fingerprint of the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is a single shingle. A text that is null or has no words has fingerprint 0.
    """
    return apply_text_udf(partial(_compute_fingerprint, shingle_words), "long", text)


def simhash_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. A connected component is
    identified by its smallest document id, or null if all its ids are null. Texts without words
    share a fingerprint like any other duplicates. Fingerprints are deduplicated before the search,
    so a group of duplicates costs no more than one document.
    """
    members_df = _assign_groups(docs, Ring(max_distance), shingle_words, doc_id, text)
    return members_df.select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each of the ``simhash_groups``.

    Rows are returned unchanged. Null ids sort last, and ties are broken by a hash of the whole row.
    """
    members_df = _assign_groups(docs, Ring(max_distance), shingle_words, doc_id, text)
    min_keys_df = members_df.groupBy("component").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    return restore_column_names(
        join_selected_rows(docs, doc_id, min_keys_df.select("first.*")),
        docs.columns,
        [],
    )


def _assign_groups(
    docs: DataFrame, ring: Ring, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    columns = {"doc_id": col(doc_id), "fingerprint": simhash(text, shingle_words)}
    fingerprints_df = docs.select(
        *alias_columns(row_key(docs, doc_id)), *alias_columns(columns)
    )
    return materialize_and_cleanup(
        docs.sparkSession, lambda: _with_components(materialize(fingerprints_df), ring)
    )


def _with_components(fingerprints_df: DataFrame, ring: Ring) -> DataFrame:
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        )
    )
    components_df = connected_components(find_similar_pairs(distinct_df, ring)).toDF(
        "fingerprint", "component"
    )
    nodes_df = materialize(distinct_df.join(components_df, "fingerprint"))
    component_ids_df = nodes_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("nodes")
    )
    labelled_df = join_lookup(
        nodes_df.drop("doc_id", "n"), component_ids_df, ["component"], weight="nodes"
    )
    groups_df = distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint",
        "n",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )
    return join_lookup(fingerprints_df, groups_df, ["fingerprint"], weight="n")


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
