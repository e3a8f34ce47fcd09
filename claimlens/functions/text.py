"""Parse missing values, numbers and dates from manually entered or exported text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, length, rtrim, when

from claimlens.functions.numbers import finite_or_null
from claimlens.schema import UNKNOWN

# Spark's casts also accept values such as 'NaN', '1d' and '2009-7', so validate the format first.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DATE_PATTERN = r"\A(?!0000)(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"

# Null marker that SQL clients write in exported results.
NULL_TEXT = "NULL"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (rtrim(text) == "")


def is_known_id(identifier: Column) -> Column:
    """Check that an id is not null, empty or ``Unknown``."""
    return identifier.isNotNull() & ~identifier.isin("", UNKNOWN)


def null_if_missing(text: Column) -> Column:
    """Replace blank text and the ``NULL_TEXT`` marker with null."""
    return when((rtrim(text) != "") & (text != NULL_TEXT), text)


def safe_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or non-finite."""
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def is_negative(text: Column) -> Column:
    """Check whether the text is a negative number; never null. Only text with ``-`` is parsed."""
    return (
        text.isNotNull() & text.contains("-") & (safe_number(text) < 0).eqNullSafe(True)
    )


def safe_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd`` text as a date; return null if invalid."""
    hyphenated = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    iso_text = when(length(text) == 8, hyphenated).otherwise(text)
    return when(text.rlike(DATE_PATTERN), iso_text.try_cast("date"))
