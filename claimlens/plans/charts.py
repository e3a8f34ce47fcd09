"""Export summary chart data as small tables that any charting tool can read."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimlens import schema as S
from claimlens.operators.evaluation import validation_curve
from claimlens.operators.physicians import physician_overlap
from claimlens.operators.profiles import compute_payment_band_distribution
from claimlens.operators.ranking import ORDINAL
from claimlens.operators.referrals import compute_vote_distribution
from claimlens.plans.reporting import log
from claimlens.scratch import with_scratch_scope
from claimlens.session import run_concurrently
from claimlens.sources.exports import read_export
from claimlens.sources.locations import (
    CsvFiles,
    LocationLike,
    truncate_if_exists,
    resolve_location,
    resolve_dataframe,
)


@with_scratch_scope
def run_charts(
    spark: SparkSession,
    export: LocationLike,
    results: LocationLike | DataFrame,
    report: LocationLike | None,
    folder: str,
) -> DataFrame:
    """Write one CSV table per chart to ``folder`` and return their union.

    If there is no validation report, skip that chart and truncate its output from any previous run.
    """
    claims = read_export(spark, export)
    scored = S.require_columns(
        resolve_dataframe(spark, results), [S.VOTE_COUNT], "the results table"
    )
    vote_distribution = compute_vote_distribution(scored)
    charts = {
        "payment_bands": _to_chart_series(
            compute_payment_band_distribution(claims), lit("claims"), "bucket"
        ),
        "physician_overlap": _to_chart_series(
            physician_overlap(claims), lit("physicians"), "category"
        ),
        "model_agreement": _to_chart_series(
            vote_distribution, lit("claims"), S.VOTE_COUNT, S.VOTE_COUNT
        ),
    }
    if report is not None and resolve_location(report).exists(spark):
        charts["validation_curve"] = _build_validation_series(
            resolve_location(report).read(spark)
        )
    else:
        log.warning(
            "There is no validation report, so the validation chart is skipped."
        )
        truncate_if_exists(spark, f"{folder}/validation_curve.csv")
    written_charts = run_concurrently(
        spark, *(partial(_write_chart, folder, *chart) for chart in charts.items())
    )
    return reduce(DataFrame.unionByName, written_charts)


def sort_chart_rows(chart: DataFrame) -> DataFrame:
    """Sort a small chart table into plotting order."""
    return chart.orderBy(*S.present_columns(chart, ("chart", "series")), ORDINAL)


def _to_chart_series(
    df: DataFrame, series: Column, label_col: str, ordinal_col: str = ORDINAL
) -> DataFrame:
    return df.select(
        series.alias("series"),
        col(label_col).cast("string").alias("label"),
        col(ordinal_col).cast("int").alias(ORDINAL),
        col("n").cast("double").alias("value"),
    )


def _build_validation_series(report: DataFrame) -> DataFrame:
    S.require_columns(report, ("model", *S.QUALITY_METRICS), "the validation report")
    metrics = validation_curve(report).unpivot(
        "min_votes", list(S.QUALITY_METRICS), "metric", "n"
    )
    return _to_chart_series(metrics, col("metric"), "min_votes", "min_votes")


def _write_chart(folder: str, name: str, chart: DataFrame) -> DataFrame:
    named_chart = chart.select(lit(name).alias("chart"), "*")
    return CsvFiles(f"{folder}/{name}.csv").replace(sort_chart_rows(named_chart))
