"""DuckDB expressions for parsing and validating scalar values, shared by the SQL queries."""

from claimlens import schema as S

_NUMBER = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE = "[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}"


def blank(text: str) -> str:
    """Return SQL that checks whether a string is null, empty or only spaces."""
    return f"regexp_full_match(coalesce({text}, ''), ' *')"


def is_known_sql(text: str) -> str:
    """Return SQL that checks that an ID is not null, empty or ``Unknown``."""
    return f"coalesce({text}, '') NOT IN ('', 'Unknown')"


def finite_or_null_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Return SQL that parses decimal or scientific notation as a finite double, else null."""
    parsed = finite_or_null_sql(f"TRY_CAST({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN {parsed} END"


def date(text: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` or ``yyyy-MM-dd`` string as a date, else null."""
    return f"""CASE WHEN regexp_full_match({text}, '{_DATE}') AND {text} NOT LIKE '0000%'
        THEN CAST(try_strptime(replace({text}, '-', ''), '%Y%m%d') AS DATE) END"""


def null_if_missing_sql(text: str) -> str:
    """Return SQL that replaces blank strings and the string ``'NULL'`` with null."""
    return f"CASE WHEN NOT {blank(text)} AND {text} <> 'NULL' THEN {text} END"


def _cast_column_sql(column: str) -> str:
    parse = (
        number
        if column in S.NUMERIC_COLUMNS
        else date if column in S.DATE_COLUMNS else null_if_missing_sql
    )
    return f"{parse(column)} AS {column}"


EXPORT_COLUMNS = ", ".join(S.EXPORT_COLUMNS)
TYPED_EXPORT_COLUMNS = ", ".join(map(_cast_column_sql, S.EXPORT_COLUMNS))
FINITE_NUMBERS = ", ".join(
    f"{finite_or_null_sql(column)} AS {column}" for column in S.NUMERIC_COLUMNS
)
