"""Parquet tables that are updated incrementally, one batch at a time.

Parquet files are immutable, so each batch writes its changes to a separate folder and they are
merged on read. A folder is committed once Spark writes its ``_SUCCESS`` marker: a partially
written batch is never read, and replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from claimlens import schema as S
from claimlens.operators.joins import join_lookup
from claimlens.sources import files

BATCH = "_batch"

# Compaction levels for a single batch's changes and for a full table snapshot.
CHANGES, SNAPSHOT = 0, 99

Merge = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str], version: Sequence[str] = (BATCH,)) -> Merge:
    """Return a merge function that keeps the row with the highest ``version`` for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest = max_by(struct(*df.drop(*keys).columns), struct(*version))
        merged = df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")
        return merged.select(*df.columns)

    return merge


def sum_by_key(keys: Sequence[str]) -> Merge:
    """Return a merge function that sums all non-key columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = df.drop(BATCH, *keys).columns
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge


class _BatchPart(NamedTuple):
    """A folder of data up to batch ``number``. It supersedes earlier parts of lower ``level``."""

    number: int
    level: int


class BatchTable:
    """A table stored as numbered batches, which ``merge`` combines into its current rows.

    Without ``merge``, the table is append-only. Whenever ``fan_in`` folders accumulate at one
    level, they are compacted into one folder at the next. Readers therefore open few folders, and
    a row is rewritten only four times in 65,536 batches.

    Files are sorted by the ``order`` column, so that a filter on it skips most Parquet pages.
    Only one writer at a time is supported. It lists the folder once, then maintains a manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Merge | None = None,
        fan_in: int = 16,
        order: str | None = None,
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self.spark = spark
        self.folder = folder
        self._merge = merge
        self._fan_in = fan_in
        self._order = order
        self._schema: StructType | None = None
        self._manifest: set[_BatchPart] | None = None

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(
            part.number == batch_id and self._is_finished(part)
            for part in self._parts()
        )

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 for a new table."""
        return next(
            (part.number for part in self._newest_first() if self._is_finished(part)),
            -1,
        )

    def append(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Write a batch's changes unless already committed, and return the stored rows."""
        stored = self._write(_BatchPart(batch_id, CHANGES), changes)
        while len(parts := self._newest_pile()) >= self._fan_in:
            self._write(
                _BatchPart(parts[0].number, parts[0].level + 1), self._read(parts)
            )
        return stored

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Write a full snapshot of the table as of the given batch."""
        self._write(_BatchPart(batch_id, SNAPSHOT), df)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. ``prefilter`` may drop entire keys first to reduce merge work."""
        parts = self._current_parts()
        if not parts:
            raise FileNotFoundError(f"no batch has been stored in {self.folder}")
        return self._read(parts, prefilter)

    def superseded(self) -> list[str]:
        """List the folders that can be deleted once in-flight readers have finished."""
        self._manifest = None
        last_batch_id = self.last_batch()
        active_parts = self._current_parts()
        older_parts = (
            part for part in self._newest_first() if part.number < last_batch_id
        )
        return [self._path(part) for part in older_parts if part not in active_parts]

    def _path(self, part: _BatchPart) -> str:
        return f"{self.folder}/{part.number:012d}-level{part.level}"

    def _is_finished(self, part: _BatchPart) -> bool:
        return files.exists(self.spark, f"{self._path(part)}/_SUCCESS")

    def _parts(self) -> set[_BatchPart]:
        if self._manifest is not None:
            return self._manifest
        names = (
            path.rsplit("/", 1)[1]
            for path in files.find(self.spark, self.folder, "*-level*")
        )
        return {_BatchPart(*map(int, name.split("-level"))) for name in names}

    def _newest_first(self) -> list[_BatchPart]:
        return sorted(self._parts(), reverse=True)

    def _current_parts(self) -> list[_BatchPart]:
        """Return the committed parts that have not been superseded, newest first."""
        active_parts, level = [], CHANGES
        for part in self._newest_first():
            if level < SNAPSHOT and part.level >= level and self._is_finished(part):
                active_parts.append(part)
                level = part.level
        return active_parts

    def _newest_pile(self) -> list[_BatchPart]:
        parts = self._current_parts()
        return [part for part in parts if part.level == parts[0].level]

    def _read(
        self,
        parts: list[_BatchPart],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*map(self._path, parts))
        if prefilter:
            df = prefilter(df)
        if self._merge and (len(parts) > 1 or parts[0].level == CHANGES):
            df = self._merge(df)
        return df.drop(BATCH)

    def _write(self, part: _BatchPart, df: DataFrame) -> DataFrame:
        batch_df = df.withColumn(BATCH, lit(part.number).cast("long"))
        if self._order:
            batch_df = batch_df.sortWithinPartitions(self._order)
        self._manifest = self._parts() | {part}
        if not self._is_finished(part):
            if part.number < max(self.last_batch(), 0):
                raise ValueError(
                    f"batch {part.number} is out of order for {self.folder}"
                )
            writer = batch_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self._path(part), mode="overwrite")
        self._schema = batch_df.schema
        return self.spark.read.schema(df.schema).parquet(self._path(part))


class ReversibleClaims:
    """Claims stored by batch. Reversing a claim ID excludes both its past and future rows."""

    def __init__(self, spark: SparkSession, folder: str, merge: Merge = lambda df: df):
        self._reversals = BatchTable(
            spark, f"{folder}/reversals", lambda ids: ids.select(S.CLAIM_ID).distinct()
        )
        self._claims = BatchTable(
            spark, f"{folder}/claims", lambda df: merge(self._standing(df))
        )

    def apply(self, batch_id: int, claims: DataFrame, reversed_ids: DataFrame) -> None:
        """Write a batch. Reversals are committed first, so readers never see a reversed row."""
        self._reversals.append(batch_id, reversed_ids)
        self._claims.append(batch_id, claims)

    def read(self) -> DataFrame:
        """Read the claims that have not been reversed."""
        return self._claims.read()

    def _standing(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self._reversals.read(), [S.CLAIM_ID], "left_anti")
