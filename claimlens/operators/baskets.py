"""Convert each claim into a basket of items for association rule mining."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    sort_array,
)

from claimlens import schema as S
from claimlens.functions.buckets import (
    PAYMENT_BUCKETS,
    STAY_BUCKET_EDGES,
    STAY_BUCKETS,
    bucket,
    physician_item,
)
from claimlens.functions.numbers import finite_or_null
from claimlens.operators.quantiles import compute_percentiles

ITEMS = "items"
BASKET_ITEMS = 6
PAYMENT_BUCKET = "payment_bucket"
STAY_BUCKET = "los_bucket"

# Item prefix for each code column.
CODE_PREFIXES = {S.DRG: "DRG=", S.DIAGNOSIS: "DX=", S.PROCEDURE: "PRC="}
INPUT_COLUMNS = (*CODE_PREFIXES, S.PAYMENT, S.LENGTH_OF_STAY, *S.PHYSICIAN_PAIR_KEYS)


def payment_quartile_edges(claims: DataFrame) -> list[float | None]:
    """Return the exact minimum, three quartiles and maximum of the finite payments."""
    return compute_percentiles(claims, [S.PAYMENT], [0, 25, 50, 75, 100])[S.PAYMENT]


def with_payment_quartile(
    claims: DataFrame, edges: Sequence[float | None] | None = None
) -> DataFrame:
    """Add the payment quartile bucket. Ties share a bucket, so buckets may be uneven or empty."""
    inner_edges = (edges or payment_quartile_edges(claims))[1:-1]
    bucket_edges = [float("-inf"), *inner_edges, float("inf")]
    quartile = bucket(finite_or_null(col(S.PAYMENT)), bucket_edges, PAYMENT_BUCKETS)
    return claims.withColumn(PAYMENT_BUCKET, quartile)


def with_los_bucket(claims: DataFrame) -> DataFrame:
    """Add the length-of-stay bucket, which is null for stays of 0 days or over 1,000 days."""
    return claims.withColumn(
        STAY_BUCKET, bucket(col(S.LENGTH_OF_STAY), STAY_BUCKET_EDGES, STAY_BUCKETS)
    )


def build_claim_baskets(
    claims: DataFrame,
    missing_item: str | None = None,
    edges: Sequence[float | None] | None = None,
) -> DataFrame:
    """Add ``items``: a sorted array of the claim's three codes, two buckets and physician pairing.

    Null codes and buckets are omitted to avoid mining rules about missing data, unless
    ``missing_item`` provides a placeholder. Pass another dataset's ``payment_quartile_edges`` as
    ``edges`` to keep the payment buckets consistent with that dataset.
    """
    S.require_columns(claims, INPUT_COLUMNS, "the claims export")

    def fill_missing(column: str) -> Column:
        return coalesce(column, lit(missing_item)) if missing_item else col(column)

    codes = [
        concat(lit(prefix), fill_missing(column))
        for column, prefix in CODE_PREFIXES.items()
    ]
    pairing = physician_item(col(S.ATTENDING), col(S.OPERATING))
    item_exprs = (
        *codes,
        pairing,
        fill_missing(STAY_BUCKET),
        fill_missing(PAYMENT_BUCKET),
    )
    # Unlike array_compact, this supports whole-stage code generation.
    non_empty = array_remove(
        array(*(coalesce(item, lit("")) for item in item_exprs)), ""
    )
    items = sort_array(array_distinct(non_empty) if missing_item else non_empty)
    return with_los_bucket(with_payment_quartile(claims, edges)).select(
        *claims.columns, items.alias(ITEMS)
    )


def payment_stay_buckets(claims: DataFrame) -> DataFrame:
    """Count claims per payment and length-of-stay bucket, including the payment bucket's edges."""
    edges = payment_quartile_edges(claims)
    edges_array = lit(edges).cast("array<double>")
    quartile = array_position(lit(list(PAYMENT_BUCKETS)), col(PAYMENT_BUCKET)).cast(
        "int"
    )
    return (
        with_los_bucket(with_payment_quartile(claims, edges))
        .groupBy(PAYMENT_BUCKET, STAY_BUCKET)
        .agg(
            get(edges_array, quartile - 1).alias("lower_edge"),
            get(edges_array, quartile).alias("upper_edge"),
            count("*").alias("n"),
        )
    )
