"""Load the reports from a raw claims screening run into a single table."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from claimlens import schema as S
from claimlens.operators.distributions import HISTOGRAM_BINS
from claimlens.plans.screening import ScreeningPipeline
from claimlens.sources.locations import CsvFiles

# Maps each summary name to its (label column, count column).
SUMMARY_COLUMNS = {
    "payment_range_counts": ("payment_range", "n"),
    "diagnosis_frequency": (S.DIAGNOSIS, "patient_frequency"),
    "provider_claim_counts": (S.PROVIDER, "claim_count"),
}


def load_run_reports(pipeline: ScreeningPipeline) -> DataFrame:
    """Load a finished run's reports, with one row per ``report`` and ``label``.

    Audit and summary rows have their count in ``n``. Each ``score_histograms`` row represents a
    bin and has one count column per detector instead.
    """
    if not (
        pipeline.is_raw and pipeline.distributions and "scores" in pipeline.finished()
    ):
        raise ValueError(
            f"{pipeline.folder} holds no finished raw run with score distributions"
        )

    def read_report(output: str, name: str) -> DataFrame:
        return CsvFiles(f"{pipeline.output(output)}/{name}.csv").read(pipeline.spark)

    audit = read_report("summaries", "audit_raw_claims")
    reports = {
        "audit_raw_claims": _select_label_counts(
            audit.unpivot([], audit.columns, "label", "n")
        )
    }
    for name, columns in SUMMARY_COLUMNS.items():
        reports[name] = _select_label_counts(read_report("summaries", name), *columns)
    reports["score_histograms"] = _pivot_histograms(
        read_report("distributions", "score_histograms")
    )
    named_reports = (
        df.select(lit(name).alias("report"), "*") for name, df in reports.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), named_reports
    )


def _select_label_counts(
    summary: DataFrame, label_col: str = "label", count_col: str = "n"
) -> DataFrame:
    return summary.select(
        col(label_col).alias("label"), col(count_col).cast("long").alias("n")
    )


def _pivot_histograms(histograms: DataFrame) -> DataFrame:
    """Pivot to one row per bin and one count column per detector, filling missing counts with 0."""

    def sum_detector_counts(detector: str) -> Column:
        detector_count = when(
            col("model") == detector, col("n").cast("long")
        ).otherwise(0)
        return F.sum(detector_count).alias(f"n_{detector}")

    all_bins = histograms.sparkSession.range(1, HISTOGRAM_BINS + 1, numPartitions=1)
    return (
        histograms.unionByName(
            all_bins.selectExpr("string(id) AS bin"), allowMissingColumns=True
        )
        .groupBy(col("bin").alias("label"))
        .agg(*map(sum_detector_counts, S.DETECTORS))
    )
