"""Readers for the four claim tables, each a Parquet file or directory named after the table."""

from pyspark.sql import DataFrame, SparkSession

from claimlens import schema as S
from claimlens.sources.locations import ParquetFiles

RAW_CLAIMS = "inpatient_claims"
LABELLED_CLAIMS = "labelled_claims"
CLAIM_FEED = "claim_feed"
EXPORT_LINES = "export_lines"


def path(data_dir: str, table: str) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source system's raw claim segments, with all columns as strings."""
    return ParquetFiles(path(data_dir, RAW_CLAIMS)).read(spark)


def labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed export, which has a unique ``row_id`` and labels for injected fraud."""
    return spark.read.schema(S.LABELLED_CLAIMS_SCHEMA).parquet(
        path(data_dir, LABELLED_CLAIMS)
    )


def claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of claim versions; rows sharing a ``feed_id`` are duplicates of one message."""
    return spark.read.schema(S.FEED_SCHEMA).parquet(path(data_dir, CLAIM_FEED))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of manual CSV exports."""
    return spark.read.schema(S.EXPORT_LINES_SCHEMA).parquet(
        path(data_dir, EXPORT_LINES)
    )
