"""Readers for claim exports: well-formed upstream output and manually saved CSV files.

Manually saved files are loaded as a table of ``file_name``, ``line_no`` and ``line``. Each line is
parsed independently, so files of any size load in parallel and a malformed line affects no others.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

from claimlens import schema as S
from claimlens.functions.csv_lines import split_fields, strip_byte_order_mark
from claimlens.functions.text import is_blank, null_if_missing, safe_date, safe_number
from claimlens.operators.cleaning import type_claims
from claimlens.operators.joins import join_lookup
from claimlens.scratch import materialize
from claimlens.sources.locations import (
    TABLE_PREFIX,
    CsvFiles,
    ParquetFiles,
    LocationLike,
    resolve_location,
)

BLANK = "blank"
HEADER = "header"
CLAIM = "claim"
MALFORMED = "malformed"


def read_claims_csv(
    spark: SparkSession,
    path: str,
    header: bool | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read typed claims from well-formed CSV. Headerless files must have the 15 export columns.

    The standard export header is detected by content, so it is optional in each file. Other
    columns, or a different order, require the same header in every file, or the read fails.
    """
    column_names = [] if header is False else CsvFiles(path).first_record(spark)
    if (header or S.PATIENT in column_names) and tuple(
        column_names
    ) != S.EXPORT_COLUMNS:
        df = CsvFiles(path, True, multi_line).read_as(
            spark, S.string_schema(column_names)
        )
        return _cast_to_declared_types(df)
    records = CsvFiles(path, False, multi_line).read_as(
        spark, S.string_schema(S.EXPORT_COLUMNS)
    )
    return _cast_to_declared_types(records.filter(~_is_export_header()))


def _is_export_header() -> Column:
    """Flag records that start with a column name, raising unless they match the export header."""
    header_text = regexp_replace(concat_ws(",", *S.EXPORT_COLUMNS), r"[^\w,]", "")
    error = raise_error(concat(lit("a file has another header: "), header_text))
    is_expected = when(
        lower(header_text) == ",".join(S.EXPORT_COLUMNS), True
    ).otherwise(error)
    is_header = col(S.PATIENT).rlike(rf"(?i)\A\W*(?:{'|'.join(S.EXPORT_COLUMNS)})\W*\z")
    return when(is_header, is_expected).otherwise(False)


def read_headerless_export(spark: SparkSession, path: str) -> DataFrame:
    """Read typed claims from well-formed CSV that is known to have no header."""
    return read_claims_csv(spark, path, header=False)


def read_export(spark: SparkSession, source: LocationLike) -> DataFrame:
    """Read typed claims from any location, materializing them if needed for repeated scans."""
    location = resolve_location(source)
    if isinstance(location, CsvFiles):
        header = None if location.header else False
        return materialize(
            read_claims_csv(spark, location.path, header, location.multi_line)
        )
    df = location.read(spark)
    claims = _cast_to_declared_types(df)
    is_typed_parquet = isinstance(location, ParquetFiles) and claims.dtypes == df.dtypes
    return claims if is_typed_parquet else materialize(claims)


def _cast_to_declared_types(df: DataFrame) -> DataFrame:
    S.require_columns(df, S.EXPORT_COLUMNS, "the claims export")
    if isinstance(df.schema[S.PAYMENT].dataType, StringType):
        df = type_claims(df)
    casts = {
        column.name: col(column.name).try_cast(S.COLUMN_TYPES[column.name])
        for column in df.schema
        if S.COLUMN_TYPES.get(column.name, column.dataType) != column.dataType
    }
    return df.withColumns(casts)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` with per-file line numbers.

    Each task numbers the lines in its own file split, and the numbers are then offset by the line
    counts of the preceding splits.
    """
    block_keys = ["file_name", "block"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n"), F.max("place").alias("last"))
        .select(*block_keys, "n", (running_count - col("last")).alias("shift"))
    )
    return join_lookup(lines, offsets, block_keys, weight="n").select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line"
    )


def load_export_lines(spark: SparkSession, source: LocationLike) -> DataFrame:
    """Load numbered export lines from text files or from an existing table of lines.

    A ``Location``, ``table:NAME`` or a path ending in ``.parquet`` is treated as a table.
    """
    if isinstance(source, str):
        is_table = source.startswith(TABLE_PREFIX) or source.rstrip(
            "/"
        ).lower().endswith(".parquet")
        if not is_table:
            return read_export_lines(spark, source)
    lines = resolve_location(source).read(spark)
    return S.require_columns(
        lines, S.EXPORT_LINES_SCHEMA.names, "the table of export lines"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, where present, its 15 export columns as strings."""
    fields = col("fields")
    kind = (
        when(is_blank(col("text")), BLANK)
        .when(~array_size(fields).eqNullSafe(len(S.EXPORT_COLUMNS)), MALFORMED)
        .when(fields[0].rlike(rf"(?i)\A{S.PATIENT}\z"), HEADER)
        .otherwise(CLAIM)
    )
    return (
        lines.withColumn("text", strip_byte_order_mark(col("line")))
        # A generator is evaluated once, whereas a plain expression would be inlined into filters.
        .withColumn("fields", explode_outer(array(split_fields(col("text"))))).select(
            *S.POSITION_KEYS,
            "line",
            kind.alias("kind"),
            *(get(fields, i).alias(name) for i, name in enumerate(S.EXPORT_COLUMNS)),
        )
    )


def parse_claim_lines(classified: DataFrame) -> DataFrame:
    """Parse the claim lines from ``classify_lines`` into typed claims with their file positions."""
    claims = classified.filter(col("kind") == CLAIM)
    return type_claims(claims.select(*S.POSITION_KEYS, *S.EXPORT_COLUMNS))


def filter_malformed_lines(classified: DataFrame) -> DataFrame:
    """Return the malformed lines from ``classify_lines`` for manual review."""
    return classified.filter(col("kind") == MALFORMED).select(*S.POSITION_KEYS, "line")


def audit_export_files(lines: DataFrame) -> DataFrame:
    """Report per file whether it starts with a header, its line counts and its parse failures."""
    kind = col("kind")

    def count_parse_errors(
        columns: tuple[str, ...], parse: Callable[[Column], Column]
    ) -> Column:
        raw_columns = map(col, columns)
        failures = (
            null_if_missing(raw).isNotNull() & parse(raw).isNull()
            for raw in raw_columns
        )
        return sum(count_if((kind == CLAIM) & failed) for failed in failures)

    return (
        classify_lines(lines)
        .groupBy("file_name")
        .agg(
            min_by(kind == HEADER, "line_no").alias("has_header"),
            count("*").alias("n_lines"),
            count_if(kind == BLANK).alias("n_blank"),
            count_if(kind == HEADER).alias("n_headers"),
            count_if(kind == CLAIM).alias("n_loaded"),
            count_if(kind == MALFORMED).alias("n_malformed"),
            count_parse_errors(S.NUMERIC_COLUMNS, safe_number).alias("n_bad_numbers"),
            count_parse_errors(S.DATE_COLUMNS, safe_date).alias("n_bad_dates"),
        )
    )
