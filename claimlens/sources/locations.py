"""Table locations that jobs use as sources and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, octet_length
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimlens.functions.csv_lines import BYTE_ORDER_MARK
from claimlens.functions.numbers import finite_or_null
from claimlens.schema import declared_schema
from claimlens.scratch import mark_materialized
from claimlens.session import get_parquet_codec
from claimlens.sources import files

TABLE_PREFIX = "table:"

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty string as null unless nullValue is set to something else. This
# sentinel never occurs in the data, so only unquoted empty fields are null.
CSV_NULL = "\N{NULL}missing\N{NULL}"


class Location(ABC):
    """The storage location of a single table."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with lowercase column names."""

    @abstractmethod
    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table exists."""


LocationLike = Location | str


def resolve_location(spec: LocationLike) -> Location:
    """Resolve ``table:NAME`` to a catalog table, a ``.csv`` path to CSV, and others to Parquet."""
    if isinstance(spec, Location):
        return spec
    if spec.startswith(TABLE_PREFIX):
        return CatalogTable(spec.removeprefix(TABLE_PREFIX))
    return (
        CsvFiles(spec)
        if spec.rstrip("/").lower().endswith(".csv")
        else ParquetFiles(spec)
    )


def resolve_dataframe(
    spark: SparkSession, source: LocationLike | DataFrame
) -> DataFrame:
    """Read the table at ``source``, or return ``source`` if it is already a DataFrame."""
    return (
        source
        if isinstance(source, DataFrame)
        else resolve_location(source).read(spark)
    )


def truncate_if_exists(spark: SparkSession, target: LocationLike) -> None:
    """Truncate an existing output table, so that stale rows are not mistaken for new results."""
    location = resolve_location(target)
    if location.exists(spark):
        location.replace(spark.createDataFrame([], location.read(spark).schema))


def normalize_column_name(heading: str) -> str:
    """Normalize an external column name to lowercase with underscores."""
    return heading.removeprefix(BYTE_ORDER_MARK).strip('" ').lower().replace(" ", "_")


def _normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(normalize_column_name, df.columns))


@dataclass(frozen=True)
class ParquetFiles(Location):
    """A Parquet file or folder."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return mark_materialized(_normalize_column_names(spark.read.parquet(self.path)))

    def replace(self, df: DataFrame) -> DataFrame:
        files.require_safe_overwrite(self.path, df)
        codec = get_parquet_codec(df.sparkSession)
        df.write.parquet(self.path, mode="overwrite", compression=codec)
        return mark_materialized(
            df.sparkSession.read.schema(df.schema).parquet(self.path)
        )

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)


@dataclass(frozen=True)
class CsvFiles(Location):
    """A CSV file, or a folder of part files, that round-trips data losslessly.

    Types are looked up by column name and never inferred. Files are read in splits unless
    ``multi_line`` indicates embedded line breaks, since record boundaries can then only be found
    from the start of the file. If unset, it is detected by a parallel scan for unbalanced quotes.
    """

    path: str
    header: bool = True
    multi_line: bool | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.header:
            raise ValueError(
                f"{self.path} has no header, so it must be read with a schema"
            )
        return self.read_as(spark, declared_schema(self.first_record(spark)))

    def read_as(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table with an explicit schema.

        The read fails if a record does not match the schema or if headers differ between files.
        """
        reader = self._reader(spark, self._is_multi_line(spark))
        raw_names = self._headings(spark) if self.header else []
        if len(raw_names) != len(schema):
            return self._parse(reader, schema)
        raw_fields = [
            StructField(name, column.dataType)
            for name, column in zip(raw_names, schema)
        ]
        validating_reader = reader.option("enforceSchema", False)
        return self._parse(validating_reader, StructType(raw_fields)).toDF(
            *schema.names
        )

    def first_record(self, spark: SparkSession) -> list[str]:
        """Return the fields of the first record, normalized as column names."""
        return list(map(normalize_column_name, self._headings(spark)))

    def replace(self, df: DataFrame) -> DataFrame:
        files.require_safe_overwrite(self.path, df)
        writer = df.write.options(**CSV_DIALECT)
        writer.csv(self.path, mode="overwrite", header=self.header, lineSep="\n")
        reader = df.sparkSession.read.options(
            **CSV_DIALECT, multiLine=True, lineSep="\n"
        )
        return self._parse(reader, df.schema)

    def hand_over(self, df: DataFrame) -> "CsvFiles":
        """Overwrite the table and return its location with ``multi_line`` resolved.

        Embedded line breaks are observed during the write, so the reader need not scan for them.
        """
        string_columns = (df[name] for name, dtype in df.dtypes if dtype == "string")
        newline_checks = (
            column.contains(char) for column in string_columns for char in "\r\n"
        )
        n_multi_line = count_if(reduce(or_, newline_checks, lit(False)))
        metrics = Observation()
        self.replace(df.observe(metrics, n_multi_line.alias("broken_rows")))
        return CsvFiles(
            self.path, self.header, multi_line=metrics.get["broken_rows"] > 0
        )

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self.path)

    def _is_multi_line(self, spark: SparkSession) -> bool:
        if self.multi_line is not None:
            return self.multi_line
        n_quotes = octet_length("value") - octet_length(F.replace("value", lit('"')))
        return not spark.read.text(self.path).filter(n_quotes % 2 == 1).isEmpty()

    def _headings(self, spark: SparkSession) -> list[str]:
        return self._reader(spark, multi_line=True).csv(self.path, header=True).columns

    def _reader(self, spark: SparkSession, multi_line: bool) -> DataFrameReader:
        reader = spark.read.options(**CSV_DIALECT, multiLine=multi_line)
        # Without lineSep, the parser infers it from a file's first line break, even a quoted one.
        is_spark_output = multi_line and files.find(spark, self.path, "part-*")
        return reader.option("lineSep", "\n") if is_spark_output else reader

    def _parse(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        strict_reader = reader.options(nullValue=CSV_NULL, mode="FAILFAST")
        return strict_reader.csv(self.path, schema, header=self.header)


@dataclass(frozen=True)
class CatalogTable(Location):
    """A Spark catalog table: external if ``path`` is set, otherwise managed in the warehouse."""

    name: str
    path: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return _normalize_column_names(spark.table(self.name))

    def replace(self, df: DataFrame) -> DataFrame:
        writer = df.write
        if self.path:
            files.require_safe_overwrite(self.path, df)
            writer = writer.option("path", self.path)
        writer.saveAsTable(self.name, mode="overwrite")
        return df.sparkSession.table(self.name)

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)


@dataclass(frozen=True)
class DatabaseTable(Location):
    """A SQL database table, accessed over at most ``connections`` JDBC connections.

    ``split_on`` is an integer column or expression in the database's SQL dialect, for example
    ``CHECKSUM(clm_id)``. Reads are range-partitioned on it; without it, they use one connection.
    An approximate ``split_range`` skips the bounds query, and rows outside it are still read.
    ``options`` are passed to Spark's JDBC source; use them to supply credentials.
    """

    url: str = field(repr=False)
    name: str
    split_on: str | None = None
    split_range: tuple[int, int] | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.split_on is None:
            return _normalize_column_names(
                self._query(spark, f"SELECT * FROM {self.name}")
            )
        key = self.split_on
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.name}"
        )
        lower_bound, upper_bound = (
            self.split_range or self._query(spark, bounds_query).first()
        )
        df = self._query(
            spark,
            f"SELECT claims.*, {key} AS split_key FROM {self.name} claims",
            partitionColumn="split_key",
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0) + 1,
        )
        return _normalize_column_names(df).drop("split_key")

    def replace(self, df: DataFrame) -> DataFrame:
        writer = df.write.format("jdbc").options(
            **self._connection(), dbtable=self.name
        )
        writer.save(mode="overwrite")
        return self.read(df.sparkSession)

    def exists(self, spark: SparkSession) -> bool:
        try:
            self._query(spark, f"SELECT * FROM {self.name}")
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def _connection(self) -> dict[str, str | int]:
        defaults = {
            "numPartitions": self.connections,
            "fetchsize": 10_000,
            "batchsize": 10_000,
        }
        return {"url": self.url, **defaults, **self.options}

    def _query(self, spark: SparkSession, sql: str, **options: str | int) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self._connection(), **options)
        return reader.load(dbtable=f"({sql}) selection")


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header for downstream tools, overwriting previous output.

    Tools handle empty strings, NaN and infinity inconsistently, so all three are written as null.
    """
    normalized_columns = {}
    for column in df.schema:
        if isinstance(column.dataType, StringType):
            normalized_columns[column.name] = nullif(column.name, lit(""))
        elif isinstance(column.dataType, DoubleType):
            normalized_columns[column.name] = finite_or_null(col(column.name))
    CsvFiles(path).replace(df.withColumns(normalized_columns))


def read_stage_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a stage's CSV with ``schema``, defaulting to the declared types of its columns."""
    return (
        CsvFiles(path).read_as(spark, schema) if schema else CsvFiles(path).read(spark)
    )
