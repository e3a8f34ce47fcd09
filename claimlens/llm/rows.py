"""Helpers for passing input rows through an operator, regardless of their ids and schema.

Ids are integers but may be null or duplicated, so a document is keyed by its id plus a content
hash. Inside an operator, input columns are renamed by position to avoid collisions with internal
columns. An input column with the same name as a result column is replaced.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    transform,
    xxhash64,
)

from claimlens.llm.texts import null_to_empty
from claimlens.operators.joins import join_lookup

KEY_COLUMNS = ("doc_order", "doc_digest")
NULL_ID_SORT_VALUE = 2**63 - 1


def id_sort_key(doc_id: str) -> Column:
    """Return the id as a long that sorts nulls last."""
    return coalesce(col(doc_id).cast("long"), lit(NULL_ID_SORT_VALUE))


def text_key(doc_id: str, text: str) -> dict[str, Column]:
    """Return ``KEY_COLUMNS`` expressions that match for rows with the same id and text."""
    return dict(zip(KEY_COLUMNS, (id_sort_key(doc_id), xxhash64(null_to_empty(text)))))


def row_key(rows: DataFrame, doc_id: str) -> dict[str, Column]:
    """Return ``KEY_COLUMNS`` expressions that match for rows that are equal in every column."""
    return dict(zip(KEY_COLUMNS, (id_sort_key(doc_id), row_digest(rows))))


def row_digest(rows: DataFrame) -> Column:
    """Hash all columns and their null flags. Spark can only hash maps and variants as JSON."""
    hash_inputs = []
    for name, dtype in rows.dtypes:
        column = quoted_col(name)
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else to_json(struct(column)),
        ]
    return xxhash64(*hash_inputs)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def to_positional_columns(
    rows: DataFrame, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Rename the input columns by position and append ``extra_columns`` under their own names."""
    positional_names = (f"_c{i}" for i in range(len(rows.columns)))
    return rows.select("*", *extra_columns.values()).toDF(
        *positional_names, *extra_columns
    )


def get_positional_name(rows: DataFrame, name: str) -> str:
    """Return the name that ``to_positional_columns`` assigns to a column."""
    return f"_c{[column.lower() for column in rows.columns].index(name.lower())}"


def restore_column_names(
    positional_df: DataFrame, names: Sequence[str], result_names: Sequence[str]
) -> DataFrame:
    """Undo ``to_positional_columns`` and keep ``result_names``, replacing same-named columns."""
    replaced = {name.lower() for name in result_names}
    retained = (
        (i, name) for i, name in enumerate(names) if name.lower() not in replaced
    )
    return positional_df.select(
        *(col(f"_c{i}").alias(name) for i, name in retained), *result_names
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    positional_df = to_positional_columns(rows, {"record": struct_col})
    fields = positional_df.schema["record"].dataType.names
    return restore_column_names(
        positional_df.select("*", "record.*"), rows.columns, fields
    )


def with_lookup_results(
    rows: DataFrame,
    join_key: Mapping[str, Column],
    lookup_df: DataFrame,
    results: dict[str, Column],
) -> DataFrame:
    """Left join ``lookup_df``, which must have unique keys, and add the ``results`` columns."""
    joined_df = join_lookup(
        to_positional_columns(rows, join_key), lookup_df, KEY_COLUMNS
    )
    return restore_column_names(
        joined_df.withColumns(results), rows.columns, list(results)
    )


def join_selected_rows(
    rows: DataFrame, doc_id: str, selected_df: DataFrame
) -> DataFrame:
    """Join ``selected_df``, keyed by ``row_key``, to the input rows with positional column names.

    Identical rows are deduplicated before the shuffle, and the join reuses that shuffle.
    """
    distinct_df = to_positional_columns(rows, row_key(rows, doc_id)).dropDuplicates(
        list(KEY_COLUMNS)
    )
    return distinct_df.join(selected_df, list(KEY_COLUMNS))


def with_offsets(
    rows: DataFrame, group: str, order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    Rows are ordered by the ``band`` column and then by ``order``. A task sorts one band at a time,
    so this scales to any group size when a group of n rows has about sqrt(n) bands.
    """
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(group).orderBy("band").rowsBetween(*running_frame)
    band_window = (
        Window.partitionBy(group, "band").orderBy(*order).rowsBetween(*running_frame)
    )
    band_offsets_df = rows.groupBy(group, "band").agg(
        (F.sum(F.sum(amount)).over(group_window) - F.sum(amount)).alias("before")
    )
    offset = col("before") + F.sum(amount).over(band_window) - amount
    return rows.join(band_offsets_df, [group, "band"]).withColumn("before", offset)


def with_interval_index(
    rows: DataFrame, value: str, starts: str, size: int, output: str
) -> DataFrame:
    """Add the index of the last of the ``size`` ascending ``starts`` that is at most ``value``.

    Each binary search step is a projection, so the whole search runs in generated code.
    """
    rows = rows.withColumn(output, lit(0))
    for bit in reversed(range((size - 1).bit_length())):
        probe_index = f"{output} + {2**bit}"
        step_expr = (
            f"if(get({starts}, {probe_index}) <= {value}, {probe_index}, {output})"
        )
        rows = rows.withColumn(output, expr(step_expr))
    return rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]
