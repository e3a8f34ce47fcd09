"""Extract a page's main text by classifying its blocks (Kohlschütter et al., 2010).

A decision tree classifies each block using the word counts and link densities of the block and its
two neighbours. These cannot distinguish a long comment or notice from a paragraph, so the tree also
uses four structural features from the markup. The fitted tree is compiled to a column expression,
so extraction requires no shuffle.
"""

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimlens.llm.html_blocks import BLOCK_SCHEMA, parse_text_blocks
from claimlens.llm.rows import let
from claimlens.llm.texts import null_to_empty, apply_text_udf

# Each feature is a (block offset, field) pair. Offsets beyond either end of the page yield 0.
FEATURES = (
    *((offset, field) for offset in (0, -1, 1) for field in ("words", "link_density")),
    *(
        (0, field)
        for field in ("is_heading", "in_furniture", "article_side", "in_bulk")
    ),
)


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are bools, where True means main text."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def extract_page_blocks(html: Column | str) -> Column:
    """Return the page's text blocks as an array of structs, which is empty for null input."""
    return apply_text_udf(parse_text_blocks, f"array<{BLOCK_SCHEMA}>", html)


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = 8,
    min_leaf_blocks: int = 4,
    max_pages: int = 1000,
    html: str = "html",
    main_text: str = "main_text",
) -> Split | bool:
    """Fit a decision tree on a hash-based sample of at most ``max_pages`` labelled pages.

    A block is a positive example if it matches a line of ``main_text``. If there are no training
    blocks, the tree keeps every block.
    """
    examples = (
        labelled_pages.select(html, null_to_empty(main_text))
        .toDF("html", "main_text")
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
        .select(
            extract_page_blocks("html").alias("blocks"),
            split("main_text", "\n").alias("lines"),
        )
        .select(inline(transform("blocks", _build_training_example)))
        .select("label", array_to_vector(col("features")).alias("features"))
        .cache()
    )
    try:
        if examples.count() == 0:
            return True
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_blocks
        )
        return _from_mllib(classifier.setSeed(0).fit(examples)._java_obj.rootNode())
    finally:
        examples.unpersist()


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks classified as main text, in document order and one per line.

    Each page is parsed in full, independently of other rows. A null page, or one without main
    text, yields an empty string. Malformed markup is parsed on a best-effort basis.
    """

    def build_main_text(blocks: Column) -> Column:
        main_blocks = F.filter(
            blocks,
            lambda _, i: _predict_is_main_text(tree, _build_block_features(blocks, i)),
        )
        return array_join(main_blocks["text"], "\n")

    return pages.withColumn("text", let(extract_page_blocks(html), build_main_text))


def _build_block_features(blocks: Column, index: Column) -> list[Column]:
    values = (get(blocks, index + offset)[field] for offset, field in FEATURES)
    return [coalesce(value.cast("double"), lit(0.0)) for value in values]


def _build_training_example(block: Column, index: Column) -> Column:
    return struct(
        array_contains("lines", block.text).cast("double").alias("label"),
        array(*_build_block_features(col("blocks"), index)).alias("features"),
    )


def _from_mllib(node) -> Split | bool:
    if node.numDescendants() == 0:
        return node.prediction() == 1
    children = map(_from_mllib, (node.leftChild(), node.rightChild()))
    return Split(node.split().featureIndex(), node.split().threshold(), *children)


def _predict_is_main_text(node: Split | bool, features: list[Column]) -> Column:
    if isinstance(node, bool):
        return lit(node)
    left = _predict_is_main_text(node.at_most, features)
    right = _predict_is_main_text(node.above, features)
    return when(features[node.feature] <= node.threshold, left).otherwise(right)
