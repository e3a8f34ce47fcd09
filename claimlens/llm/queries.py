"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, source), ``labels.parquet`` (doc_id,
quality) and ``pages.parquet`` (page_id, url, html). Where an operator returns long texts or token
ids, the query reports their digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, sha2

from claimlens.llm.class_language_model import ClassLanguageModel
from claimlens.llm.compression_quality import CompressionClassifier
from claimlens.llm.html_extraction import extract_main_text, fit_block_tree
from claimlens.llm.labelled_pages import generate_labelled_pages
from claimlens.llm.line_frequency import remove_frequent_lines
from claimlens.llm.mixing import MixPlan, plan_mix, cyclic_weights
from claimlens.llm.packing import tokenize_and_split, pack_pieces
from claimlens.llm.sharding import assign_shards
from claimlens.llm.simhash import simhash_groups
from claimlens.llm.substring_dedup import annotate_repeated_spans
from claimlens.llm.text_signals import with_text_signals
from claimlens.llm.texts import normalise_whitespace, to_utf8
from claimlens.queries.tables import path
from claimlens.session import repartition_if_small

QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SHARDS = 16


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning across cores if it is a single small file."""
    return repartition_if_small(spark.read.parquet(path(data_dir, table)))


def is_held_out(n_folds: int) -> Column:
    """Return whether a row is excluded from training: one in ``n_folds`` ids, plus null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on ``docs`` with the labels in ``data_dir``, excluding held-out labels."""
    labels = docs.sparkSession.read.parquet(path(data_dir, "labels"))
    return CompressionClassifier.fit(docs, labels.filter(~is_held_out(QUALITY_FOLDS)))


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan the production mix: 1.5 times the corpus size, sampling each document at most twice."""
    return plan_mix(docs, cyclic_weights(*SOURCE_WEIGHTS), MIX_SHARE, MIX_EPOCHS)


def tokenizer_path() -> str:
    """Return the path to the production tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir)
    scored = quality_classifier(docs, data_dir).score(docs)
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept after boilerplate removal."""
    annotated = remove_frequent_lines(with_text_signals(read_table(spark, data_dir)))
    return annotated.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        "NOT (base_failed OR depleted) AS kept",
        "n_removed_lines",
        "n_words_left",
    )


def repeated_span_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicate spans, and a digest of the rest."""
    kept_sha256 = sha2(normalise_whitespace("kept_text"), 256).alias("kept_sha256")
    deduplicated = annotate_repeated_spans(read_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    extracted = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near-duplicates."""
    groups = simhash_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the production mix, with its source's target."""
    return plan_production_mix(read_table(spark, data_dir)).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_and_split(read_table(spark, data_dir), tokenizer_path())
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the class model and the unigram baseline."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = ClassLanguageModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count.

    ``law`` names the balancing criterion. Changing the shard count reshuffles all rows, so
    ``grown_shard`` is always null.
    """
    sharded = assign_shards(spark.read.parquet(path(data_dir, "documents")), SHARDS)
    return sharded.select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
