"""Spark session setup and helpers for configuration and parallelism."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs a millisecond per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full screening run generates several hundred classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("claimlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings within a block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small parameter DataFrame via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_integer_df(
    spark: SparkSession, rows: Sequence[Sequence[int]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of integers using an inline SQL table."""
    fields = [field.split() for field in schema.split(",")]
    columns = (
        f"CAST(col{i} AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(fields, 1)
    )
    values = "), (".join(
        ", ".join(map(str, row)) for row in rows or [[0] * len(fields)]
    )
    return spark.sql(
        f"SELECT {', '.join(columns)} FROM VALUES ({values}) LIMIT {len(rows)}"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, defaulting to zstd, which compresses IDs better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a stored table, else an overestimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files to parallelize expensive per-row work.

    One task reads a whole Parquet row group, so such a table would otherwise use only one core.
    A larger table already has enough input splits and is returned without a shuffle. Hash
    partitioning on the first two columns avoids the sort that round-robin partitioning requires.
    """
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, math.ceil(size_bytes / MIN_TASK_BYTES))
    if size_bytes > ROW_GROUP_BYTES or num_partitions <= 2 * max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions, *df.columns[:2])
