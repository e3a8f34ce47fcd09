"""Typed claims partitioned by start month, so each month can be read or reloaded independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from claimlens import schema as S
from claimlens.sources import files

MONTH = "claim_month"
UNDATED = "undated"


def claim_month() -> Column:
    """Return the start date as ``yyyy-MM``, or ``undated`` if it is null."""
    return coalesce(col(S.START_DATE).cast("string").substr(1, 7), lit(UNDATED))


@dataclass(frozen=True)
class MonthlyClaims:
    """A Parquet table of the export columns, partitioned by ``claim_month``."""

    spark: SparkSession
    path: str

    def publish(self, claims: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(claims, "static")

    def replace_months(self, claims: DataFrame) -> None:
        """Overwrite only the month partitions present in ``claims``."""
        self._write(claims, "dynamic")

    def read(self) -> DataFrame:
        """Read the stored claims. Filtering on the month enables partition pruning."""
        schema = S.declared_schema((*S.EXPORT_COLUMNS, MONTH))
        return self.spark.read.schema(schema).parquet(self.path)

    def latest_month(self) -> str | None:
        """Return the latest month that has dated claims."""
        return self.read().filter(col(MONTH) != UNDATED).agg(F.max(MONTH)).first()[0]

    def control_totals(self) -> DataFrame:
        """Return the row count, distinct claim count and total payment for each month."""
        by_month = self.read().groupBy(MONTH)
        return by_month.agg(
            count("*").alias("n_rows"),
            count_distinct(S.CLAIM_ID).alias("n_claims"),
            coalesce(F.sum(S.PAYMENT), lit(0.0)).alias("total_payment"),
        )

    def _write(self, claims: DataFrame, overwrite_mode: str) -> None:
        files.require_safe_overwrite(self.path, claims)
        # Rebalancing writes a small month as one file and splits a large month across many tasks.
        by_month = claims.select(*S.EXPORT_COLUMNS, claim_month().alias(MONTH))
        writer = by_month.hint("rebalance", MONTH).write.partitionBy(MONTH)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )
