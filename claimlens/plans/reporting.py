"""Log small result tables from batch jobs."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("claimlens")


def collect_and_log_rows(title: str, df: DataFrame) -> list[Row]:
    """Collect and log an entire summary table, sorted by its first column, and return its rows."""
    rows = df.orderBy(df.columns[0]).collect()
    cells = [df.columns, *([_format_value(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = (
        "  ".join(map(str.ljust, row_cells, widths)).rstrip() for row_cells in cells
    )
    log.info("%s\n  %s", title, "\n  ".join(lines))
    return rows


def _format_value(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
