"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and gives Spark its true size for planning
the joins that follow.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import get_parquet_codec
from claimlens.sources.files import ManagedFolder

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    if key not in _application_dirs:
        folder = ManagedFolder(spark, f"{shared_dir}/claimlens-{uuid.uuid4().hex}")
        folder.remove_at_exit()
        _application_dirs[key] = folder.path
    return _application_dirs[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary path, deleted on scope exit, or on application exit if unscoped."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{uuid.uuid4().hex[:12]}-{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a stage's or micro-batch's intermediate tables on exit, after output is written."""
    folder = ManagedFolder(spark, scratch_path(spark, "scope"))
    token = _scope_dir.set(folder.path)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        folder.remove()


def with_scratch_scope(job: Callable) -> Callable:
    """Wrap a job in its own ``scratch_scope``. The job's first argument must be the session."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, unless already materialized."""
    return (
        rows
        if rows in _materialized
        else _write(rows, scratch_path(rows.sparkSession, "table"))
    )


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write(compute(), path)


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression=get_parquet_codec(rows.sparkSession))
    return mark_materialized(rows.sparkSession.read.schema(rows.schema).parquet(path))


def mark_materialized(df: DataFrame) -> DataFrame:
    """Mark a plain Parquet scan as materialized so that ``materialize`` does not rewrite it."""
    _materialized.add(df)
    return df
