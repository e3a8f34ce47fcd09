"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the document schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimlens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from claimlens.llm.queries import (
    quality_classifier,
    read_table,
    tokenizer_path,
    plan_production_mix,
)
from claimlens.llm.simhash import keep_one_per_group
from claimlens.llm.substring_dedup import deduplicate_spans
from claimlens.scratch import materialize_and_cleanup

# The tokenizer has fewer than 65,536 ids.
ID_BYTES = 2


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Drops blank texts."""
    return quality_classifier(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest id with nulls last."""
    return keep_one_per_group(docs)


def remove_repeated_spans(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus, dropping documents that lose all words."""
    return _update_char_counts(deduplicate_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, preserving ids. Excludes blank texts."""
    return _update_char_counts(plan_production_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all input rows into one row per sequence. A null text yields only its end token."""
    chunks = tokenize_and_split(docs, tokenizer_path(), id_bytes=ID_BYTES)
    return assemble_sequences(pack_pieces(chunks))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_spans),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from ``text``."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
