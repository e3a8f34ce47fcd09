"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

    P(word | previous word) = P(class | previous class) * P(word | class)

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context of the first word. Classes are learned by exchange clustering, which assigns each frequent
word individually. Rare words have too few neighbours to be assigned reliably, so they are pooled by
suffix hash, which also gives out-of-vocabulary words a class. Every word keeps its exact count.

The vocabulary stays distributed. Only its most frequent words are shipped in the task closure, so
most tokens are resolved locally and only the rest need a join.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    length,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from claimlens.llm.rows import KEY_COLUMNS, with_lookup_results, alias_columns, text_key
from claimlens.llm.texts import (
    Batches,
    to_arrow_strings,
    hash_word_array,
    map_text_batches,
    dictionary_encode_words,
    to_utf8,
)
from claimlens.llm.word_classes import (
    NEIGHBOURS_SCHEMA,
    count_neighbours,
    exchange_classes,
    partition_neighbours,
    compress_ints,
    decompress_ints,
)
from claimlens.operators.joins import join_lookup
from claimlens.operators.ranking import ORDINAL, with_ordinal
from claimlens.scratch import materialize, materialize_and_cleanup, scratch_scope
from claimlens.session import get_shuffle_partitions

# Upper case, so it cannot collide with a lowercased word.
END = "END"

# Limit the words shipped in the task closure to 16 MB.
COMMON_WORDS = 2**18
COMMON_WORD_BYTES = 64

# Minimum count for clustering a word individually, and the suffix length used to pool the rest.
MIN_OWN_COUNT = 10
ENDING_BYTES = 4

# Number of text batches whose bigram counts a task pre-aggregates before emitting them.
COUNTED_PORTIONS = 16

ENCODED = "tokens binary, starts binary, pools binary, rare array<binary>"
SUMS = """doc_order long, doc_digest long, n_tokens long, n_known long, log_counts double,
    log_steps double"""


@dataclass(frozen=True)
class ItemCounts:
    """The items to cluster: ``own`` frequent words, followed by ``pools`` rare-word pools."""

    own: int
    pools: int

    def __len__(self) -> int:
        return self.own + self.pools

    def pool_of(self, words: pa.Array) -> np.ndarray:
        """Return the item id of each word's suffix pool, used if the word has no id of its own."""
        suffixes = pc.binary_slice(words, -ENDING_BYTES).dictionary_encode()
        pool_ids = (
            hash_word_array(suffixes.dictionary, zlib.crc32).astype(np.int64)
            % self.pools
        )
        return self.own + pool_ids[suffixes.indices.to_numpy()]


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds each word's ``count`` and ``item``; ``common`` is its most frequent rows.
    ``log_steps[c, d]`` is log10 of P(d | c) over the smoothed number of tokens in class ``d``, so
    a token's log probability is ``log_steps[c, d] + log10(count + smoothing)``.
    """

    vocabulary: DataFrame
    common: pa.Table
    items: ItemCounts
    item_classes: np.ndarray
    log_steps: np.ndarray
    smoothing: float
    n_tokens: int
    n_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 32,
        pools: int = 8192,
        smoothing: float = 0.1,
        text: str = "text",
    ) -> "ClassLanguageModel":
        """Count every token and bigram of ``docs``, and cluster the words.

        Emissions use additive smoothing, reserving one unseen word per class, and transitions are
        smoothed towards the class priors. Null text is treated as empty and duplicate rows are
        not deduplicated. For empty input, all classes are equally likely.
        """
        spark = docs.sparkSession
        texts = docs.select(to_utf8(text).alias("text"))
        partial_counts = map_text_batches(texts, _count_words, "word binary, n long")
        counts = partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
        vocabulary = materialize_and_cleanup(
            spark, lambda: _with_item_ids(materialize(counts), pools)
        )
        frequent_words = vocabulary.filter(col("count") >= MIN_OWN_COUNT)
        common = _collect_common_words(vocabulary)
        items = ItemCounts(frequent_words.count(), pools)

        def build_bigram_counts() -> DataFrame:
            count_fn = partial(
                _count_bigrams,
                common.drop_columns("word"),
                get_shuffle_partitions(spark),
            )
            return partition_neighbours(
                _join_vocabulary(texts, frequent_words, common, items).mapInArrow(
                    count_fn, NEIGHBOURS_SCHEMA
                )
            )

        with scratch_scope(spark):
            neighbours = materialize_and_cleanup(spark, build_bigram_counts)
            item_classes, transitions = exchange_classes(
                neighbours, len(items), classes
            )

        tokens_per_class = transitions.sum(axis=0)
        words_per_class = _count_words_per_class(vocabulary, item_classes, classes)
        class_priors = (tokens_per_class + 1) / (tokens_per_class.sum() + classes)
        transition_probs = (transitions + classes * class_priors) / (
            tokens_per_class[:, None] + classes
        )
        log_steps = np.log10(
            transition_probs / (tokens_per_class + smoothing * (words_per_class + 1))
        )
        totals = int(tokens_per_class.sum()), int(words_per_class.sum())
        return cls(
            vocabulary, common, items, item_classes, log_steps, smoothing, *totals
        )

    def score(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add ``score``, the whole text's log10 probability, and its ``perplexity`` per token.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``unigram_score``, the
        log10 probability under the smoothed word counts alone. A null or empty text consists of
        just the end token. Identical texts get the same score regardless of their ids.
        """
        key = text_key(doc_id, text)
        texts = docs.select(*alias_columns(key), to_utf8(text).alias("text"))
        sums = materialize_and_cleanup(docs.sparkSession, lambda: self._sums(texts))
        n_tokens = col("n_tokens")
        n_known = col("n_known")
        log_counts = col("log_counts")
        log_total = math.log10(self.n_tokens + self.smoothing * (self.n_words + 1))
        score = log_counts + col("log_steps")
        results = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "unigram_score": log_counts - n_tokens * log_total,
            "score": score,
            "perplexity": F.pow(10.0, -score / n_tokens),
        }
        return with_lookup_results(docs, key, sums, results)

    def _sums(self, texts: DataFrame) -> DataFrame:
        """Return the per-document token counts and log sums needed to compute the scores."""
        model_params = (
            self.common.drop_columns("word"),
            self.item_classes,
            self.log_steps,
        )
        encoded = _join_vocabulary(texts, self.vocabulary, self.common, self.items)
        sums = encoded.mapInArrow(
            partial(_score_texts, *model_params, self.smoothing), SUMS
        )
        return sums.dropDuplicates(list(KEY_COLUMNS))


def _with_item_ids(counts: DataFrame, pools: int) -> DataFrame:
    """Add ``item``: the frequency rank if the count reaches ``MIN_OWN_COUNT``, else the pool."""
    is_frequent = col("count") >= MIN_OWN_COUNT
    items = ItemCounts(counts.filter(is_frequent).count(), pools)

    def assign_pools(words: pa.Array) -> pa.Array:
        return pa.array(items.pool_of(words))

    frequent_words = counts.filter(is_frequent).withColumn("rarity", -col("count"))
    ranked = with_ordinal(frequent_words, ["rarity", "word"])
    pooled = counts.filter(~is_frequent).withColumn(
        "item", arrow_udf(assign_pools, "long")("word")
    )
    return ranked.selectExpr("word", "count", f"{ORDINAL} - 1 AS item").unionByName(
        pooled
    )


def _collect_common_words(vocabulary: DataFrame) -> pa.Table:
    """Collect short words above the lowest count cutoff that yields at most ``COMMON_WORDS``."""
    short_words = vocabulary.filter(length("word") <= COMMON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    top_counts = histogram.orderBy(desc("count")).limit(COMMON_WORDS + 1).toArrow()
    exceeds_limit = top_counts["words"].to_numpy().cumsum() > COMMON_WORDS
    cutoff = int(top_counts["count"].to_numpy()[exceeds_limit].max(initial=0))
    common = short_words.filter(col("count") > cutoff).toArrow()
    return common.sort_by([("count", "descending"), ("word", "ascending")])


def _count_words_per_class(
    vocabulary: DataFrame, item_classes: np.ndarray, classes: int
) -> np.ndarray:
    def lookup_classes(items: pa.Array) -> pa.Array:
        return pa.array(item_classes[items.to_numpy()], pa.int64())

    word_classes = vocabulary.select(
        arrow_udf(lookup_classes, "long")("item").alias("class")
    )
    class_counts = word_classes.groupBy("class").count().toArrow()
    return np.bincount(
        class_counts["class"].to_numpy(), class_counts["count"].to_numpy(), classes
    )


def _find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase each text, append the end token and dictionary-encode the words."""
    lowercased = pc.ascii_lower(to_arrow_strings(batch["text"]))
    return dictionary_encode_words(pc.binary_join_element_wise(lowercased, END, " "))


def _count_words(portions: Batches) -> Batches:
    for batch in portions:
        words, tokens, _ = _tokenize_batch(batch)
        yield pa.record_batch({"word": words, "n": np.bincount(tokens)})


def _join_vocabulary(
    texts: DataFrame, words: DataFrame, common: pa.Table, items: ItemCounts
) -> DataFrame:
    """Encode each text batch as one row, with its rare words' matches in ``words`` as ``found``."""
    passthrough_fields = (
        f"{name} array<{dtype}>" for name, dtype in texts.drop("text").dtypes
    )
    encode_fn = partial(_encode_batches, common["word"].combine_chunks(), items)
    encoded = map_text_batches(
        texts, encode_fn, ", ".join([ENCODED, *passthrough_fields])
    )
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    matches = (
        encoded.select("row", posexplode("rare").alias("place", "word"))
        .transform(join_lookup, words, ["word"], "inner")
        .groupBy("row")
        .agg(collect_list(struct("place", "item", "count")).alias("found"))
    )
    return encoded.drop("rare").join(matches, "row", "left")


def _encode_batches(
    common_words: pa.Array, items: ItemCounts, portions: Batches
) -> Batches:
    """Encode tokens as indices into the common words followed by the batch's ``rare`` words."""
    for batch in portions:
        words, tokens, offsets = _tokenize_batch(batch)
        indices = _find_word_indices(words, common_words).copy()
        is_rare = indices == len(common_words)
        rare_words = words.filter(is_rare)
        indices[is_rare] += np.arange(len(rare_words))
        int_arrays = {
            "tokens": indices[tokens],
            "starts": offsets,
            "pools": items.pool_of(rare_words),
        }
        row = {name: [compress_ints(values)] for name, values in int_arrays.items()}
        passthrough = batch.drop_columns("text")
        for name, values in [
            ("rare", rare_words),
            *zip(passthrough.column_names, passthrough.columns),
        ]:
            row[name] = pa.ListArray.from_arrays([0, len(values)], values)
        yield pa.record_batch(row)


def _decode_batches(
    common: pa.Table, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each ``_join_vocabulary`` row, its token indices, and the item and count per index."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        pools = decompress_ints(row["pools"][0].as_py())
        items = np.append(common["item"].to_numpy(), pools)
        counts = np.append(common["count"].to_numpy(), np.zeros_like(pools))
        rare_index, item, count = (
            field.to_numpy() for field in row["found"].flatten().flatten()
        )
        items[len(common) + rare_index], counts[len(common) + rare_index] = item, count
        yield row, decompress_ints(row["tokens"][0].as_py()), items, counts


def _count_bigrams(common: pa.Table, tasks: int, batches: Batches) -> Batches:
    sequences = (
        items[tokens] for _, tokens, items, _ in _decode_batches(common, batches)
    )
    while chunk := list(islice(sequences, COUNTED_PORTIONS)):
        # Every text ends with the end token, so with wraparound one precedes each first word.
        yield from count_neighbours(np.concatenate(chunk), tasks)


def _score_texts(
    common: pa.Table,
    item_classes: np.ndarray,
    log_steps: np.ndarray,
    smoothing: float,
    batches: Batches,
) -> Batches:
    for row, tokens, items, counts in _decode_batches(common, batches):
        offsets = decompress_ints(row["starts"][0].as_py())
        classes = item_classes[items][tokens]
        columns = {
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[tokens], offsets[:-1], dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                np.log10(counts + smoothing)[tokens], offsets[:-1]
            ),
            "log_steps": np.add.reduceat(
                log_steps[np.roll(classes, 1), classes], offsets[:-1]
            ),
        }
        yield pa.record_batch(
            {**{name: row[name].flatten() for name in KEY_COLUMNS}, **columns}
        )
