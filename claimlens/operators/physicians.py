"""Classify physicians as attending, operating or both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, posexplode, when

from claimlens import schema as S
from claimlens.functions.text import is_known_id
from claimlens.operators.profiles import compute_category_distribution

ROLE = "physician_role"
BOTH = "both"
ATTENDING_ONLY = "attending_only"
OPERATING_ONLY = "operating_only"

# Chart label for each role, in display order.
ROLE_CATEGORIES = {
    BOTH: "Common Physicians",
    ATTENDING_ONLY: "Unique Attending Physicians",
    OPERATING_ONLY: "Unique Operating Physicians",
}


def get_known_physicians(claims_df: DataFrame, role_col: str) -> DataFrame:
    """Return the distinct, non-missing ids in a physician column as ``npi``."""
    return (
        claims_df.filter(is_known_id(col(role_col)))
        .select(col(role_col).alias("npi"))
        .distinct()
    )


def physician_roles(claims_df: DataFrame) -> DataFrame:
    """Return the role of each known attending or operating physician, in one scan and shuffle."""
    exploded_df = claims_df.select(
        posexplode(array(*S.PHYSICIAN_PAIR_KEYS)).alias("operates", "npi")
    )
    role = (
        when(F.max("operates") == 0, ATTENDING_ONLY)
        .when(F.min("operates") == 1, OPERATING_ONLY)
        .otherwise(BOTH)
    )
    return (
        exploded_df.filter(is_known_id(col("npi"))).groupBy("npi").agg(role.alias(ROLE))
    )


def get_physicians_in_both_roles(claims_df: DataFrame) -> DataFrame:
    """Return physicians who appear as both attending and operating across all claims."""
    return physician_roles(claims_df).filter(col(ROLE) == BOTH).select("npi")


def get_physicians_in_one_role(claims_df: DataFrame) -> DataFrame:
    """Return physicians who appear only as attending or only as operating."""
    return physician_roles(claims_df).filter(col(ROLE) != BOTH)


def physician_overlap(claims_df: DataFrame) -> DataFrame:
    """Return the count and percentage of physicians in both roles and in each role alone."""
    count_exprs = {
        label: count_if(col(ROLE) == role) for role, label in ROLE_CATEGORIES.items()
    }
    return compute_category_distribution(
        physician_roles(claims_df), count_exprs, "category"
    )
