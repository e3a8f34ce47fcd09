"""Payment and length-of-stay buckets, and basket item formatting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat, lit, sort_array, when

from claimlens.schema import UNKNOWN

# Payment band labels and edges used in charts.
PAYMENT_BANDS = ("Under 5000", "5001-10000", "10001-15000", "Over 15000")
PAYMENT_BAND_EDGES = (-1, 5000, 10000, 15000, math.inf)

# Basket item labels for payment quartiles and length-of-stay buckets (edges in days).
PAYMENT_BUCKETS = ("pmt_low", "pmt_med", "pmt_high", "pmt_very_high")
STAY_BUCKETS = ("los_1-2", "los_3-5", "los_6-10", "los_10+")
STAY_BUCKET_EDGES = (0, 2, 5, 10, 1000)


def bucket(
    value: Column, edges: Sequence[float | None], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(lower, upper]`` interval containing the value, or null."""
    label = when(value <= lit(edges[0]), None)
    for upper, name in zip(edges[1:], labels, strict=True):
        label = label.when(value <= lit(upper), name)
    return label


def payment_range(payment: Column) -> Column:
    """Return the payment range label used in the preprocessing summary.

    The last range is a catch-all that also includes null payments and those strictly
    between 10000 and 10001. The ``PAYMENT_BANDS`` used in charts have no such gaps.
    """
    return (
        when(payment < 5000, "Under 5000")
        .when(payment <= 10000, "5000-10000")
        .when(payment.between(10001, 15000), "10001-15000")
        .otherwise("Over 15000")
    )


def physician_item(attending: Column, operating: Column) -> Column:
    """Build the basket item for a claim's attending and operating physicians."""
    attending_npi, operating_npi = (
        coalesce(npi, lit(UNKNOWN)) for npi in (attending, operating)
    )
    pair_item = concat(lit("PHYS_PAIR="), attending_npi, lit("_"), operating_npi)
    return when(attending_npi == operating_npi, "SOLO_PHYSICIAN").otherwise(pair_item)


def format_itemset(items: Column) -> Column:
    """Sort the items by code point and join them with commas."""
    return array_join(sort_array(items), ", ")
