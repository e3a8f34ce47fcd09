"""Replay a stored table through a streaming job for backfills or testing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, unix_seconds

from claimlens.functions.numbers import flag_above
from claimlens.operators.quantiles import compute_percentiles
from claimlens.scratch import scratch_path
from claimlens.session import (
    MIN_TASK_BYTES,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from claimlens.sources import files
from claimlens.streaming.job import StreamJob

DELIVERIES = 3


def assign_deliveries_by_time(
    df: DataFrame, time_column: str, num_deliveries: int = DELIVERIES
) -> Column:
    """Bucket rows by timestamp into deliveries of roughly equal size, numbered from 0."""
    seconds = unix_seconds(time_column)
    percentiles = [100 * i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = compute_percentiles(
        df.select(seconds.alias(time_column)), [time_column], percentiles
    )[time_column]
    return sum((flag_above(seconds, boundary) for boundary in boundaries), lit(0))


def replay(
    job: StreamJob, df: DataFrame, delivery_id: Column | None = None
) -> DataFrame:
    """Feed ``df`` to a new job as files, in ``delivery_id`` order, and return the job's result.

    The job stops after each delivery and resumes from its checkpoint for the next. By default rows
    are assigned round-robin, so that related rows and redeliveries fall into different batches.
    """
    spark = job.spark
    if delivery_id is None:
        delivery_id = monotonically_increasing_id() % DELIVERIES
    staging_dir = scratch_path(spark, "waiting")
    landing_dir = files.ManagedFolder(spark, scratch_path(spark, "landing")).path
    input_df = df.select(*job.input_schema.names, delivery_id.alias("delivery"))
    input_df.write.partitionBy("delivery").parquet(staging_dir)
    if not files.find(spark, staging_dir, "delivery=*"):
        input_df.drop("delivery").write.parquet(f"{staging_dir}/delivery=0")

    num_partitions = min(
        get_shuffle_partitions(spark), 2 + estimate_size_bytes(df) // MIN_TASK_BYTES
    )
    delivery_dirs = files.find(spark, staging_dir, "delivery=*")
    for index, delivery_dir in sorted(
        (int(path.rsplit("=", 1)[1]), path) for path in delivery_dirs
    ):
        files.move(spark, delivery_dir, f"{landing_dir}/{index}")
        job.start(
            job.read_stream(f"{landing_dir}/*"), partitions=num_partitions
        ).awaitTermination()
    return job.result()
