"""Test helpers for building small inputs and comparing results."""

import csv
import datetime
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimlens import schema as S
from claimlens import scratch
from claimlens.queries import tables
from claimlens.session import temporary_settings

TABLES = (
    tables.RAW_CLAIMS,
    tables.LABELLED_CLAIMS,
    tables.CLAIM_FEED,
    tables.EXPORT_LINES,
)


def day(number: int | None) -> datetime.date | None:
    """Return the date ``number`` days after 2009-01-01, or None if ``number`` is None."""
    return (
        None
        if number is None
        else datetime.date(2009, 1, 1) + datetime.timedelta(number)
    )


def make_arrow_table(schema: StructType, **columns) -> pa.Table:
    """Build an Arrow table from one list per column.

    Scalars are repeated for every row. Omitted columns are null, except for the row ID,
    which defaults to the row index.
    """
    num_rows = max(
        len(values) for values in columns.values() if isinstance(values, list)
    )
    provided = {S.ROW_ID: list(range(num_rows)), **columns}
    column_values = (provided.get(name) for name in schema.names)
    arrays = [
        values if isinstance(values, list) else [values] * num_rows
        for values in column_values
    ]
    return pa.table(arrays, schema=to_arrow_schema(schema))


def make_typed_claims(spark: SparkSession, **columns) -> DataFrame:
    """Build a labelled claims DataFrame with row IDs starting at 0."""
    return spark.createDataFrame(make_arrow_table(S.LABELLED_CLAIMS_SCHEMA, **columns))


def raw_claims(spark: SparkSession, **columns) -> DataFrame:
    """Build a raw claims DataFrame with the 22 columns used by the pipeline."""
    return spark.createDataFrame(make_arrow_table(S.RAW_CLAIMS_SCHEMA, **columns))


def values(df: DataFrame, column: str, order_by: str = S.ROW_ID) -> list:
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def read_csv_rows(folder: Path) -> list[dict]:
    """Read a directory of CSV part files in filename order, as an external tool would."""
    rows = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def run_queries(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> Iterator[dict[Callable, Future]]:
    """Run queries concurrently, since a single query on a small table leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            q: pool.submit(lambda q=q: q(spark, data_dir).toArrow()) for q in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(tables.path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any row order, with 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).removeprefix("large_"))
        for column in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(column.type) for column in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [(v is None, v) for v, is_float in zip(row, float_mask) if not is_float]
        rounded = [
            (v is None, v and round(v, 6))
            for v, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def broadcast_threshold(spark: SparkSession, threshold: str):
    """Temporarily set the auto broadcast join threshold and disable adaptive query execution."""
    return temporary_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.enabled": "false",
        },
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the shuffle records written. Requires a non-adaptive plan."""

    def count_records_written(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@contextmanager
def capture_intermediate_tables() -> Iterator[list[pa.Table]]:
    """Capture the contents of intermediate tables written within this context."""
    original_write, captured = scratch._write, []

    def write_and_capture(df: DataFrame, path: str) -> DataFrame:
        stored_df = original_write(df, path)
        captured.append(stored_df.toArrow())
        return stored_df

    with patch.object(scratch, "_write", write_and_capture):
        yield captured
