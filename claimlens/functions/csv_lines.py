"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs stray quotes and missing fields. These expressions detect malformed
lines so that they can be quarantined instead of loaded with shifted values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers keep matching linear in the field length.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte order mark, if present."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split the line into an array of unquoted fields; return null if its quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
