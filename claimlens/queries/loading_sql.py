"""DuckDB SQL equivalents of ``queries.loading``."""

from claimlens import schema as S
from claimlens.queries.values_sql import (
    EXPORT_COLUMNS,
    FINITE_NUMBERS,
    TYPED_EXPORT_COLUMNS,
    blank,
    date,
    number,
    null_if_missing_sql,
)

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_RECORD = ",".join([_FIELD] * len(S.EXPORT_COLUMNS))
_UNQUOTED = ", ".join(
    f"""if(parts.{c} LIKE '"%', replace(parts.{c}[2:-2], '""', '"'), parts.{c}) AS {c}"""
    for c in S.EXPORT_COLUMNS
)

CLASSIFIED_LINES = f"""
WITH bare AS (
    SELECT *, if(starts_with(line, chr(65279)), line[2:], line) AS text FROM export_lines
), matched AS (
    SELECT *, regexp_extract(text, '^{_RECORD}$', {list(S.EXPORT_COLUMNS)}) AS parts FROM bare
)
SELECT file_name, line_no, line, {_UNQUOTED},
    CASE
        WHEN {blank("text")} THEN 'blank'
        WHEN NOT regexp_full_match(text, '{_RECORD}') THEN 'malformed'
        WHEN translate(desynpuf_id, 'desynpufi', 'DESYNPUFI') = 'DESYNPUF_ID' THEN 'header'
        ELSE 'claim'
    END AS kind
FROM matched
"""

LOADED_CLAIMS = f"""
SELECT file_name, line_no, {TYPED_EXPORT_COLUMNS} FROM ({CLASSIFIED_LINES}) WHERE kind = 'claim'
"""


def _count_unparseable_sql(columns: tuple[str, ...], parser) -> str:
    return " + ".join(
        f"count({null_if_missing_sql(c)}) FILTER (kind = 'claim' AND {parser(c)} IS NULL)"
        for c in columns
    )


EXPORT_FILES_AUDIT = f"""
SELECT file_name, arg_min(kind = 'header', line_no) AS has_header, count(*) AS n_lines,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'header') AS n_headers,
    count(*) FILTER (kind = 'claim') AS n_loaded,
    count(*) FILTER (kind = 'malformed') AS n_malformed,
    {_count_unparseable_sql(S.NUMERIC_COLUMNS, number)} AS n_bad_numbers,
    {_count_unparseable_sql(S.DATE_COLUMNS, date)} AS n_bad_dates
FROM ({CLASSIFIED_LINES})
GROUP BY file_name
"""

CURRENT_CLAIMS = f"""
SELECT feed_id, segment, {EXPORT_COLUMNS}
FROM (SELECT * REPLACE ({FINITE_NUMBERS}) FROM claim_feed WHERE clm_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY clm_id, segment ORDER BY received_at DESC, feed_id DESC) = 1
    AND count(*) FILTER (clm_pmt_amt < 0 OR nch_prmry_pyr_clm_pd_amt < 0)
        OVER (PARTITION BY clm_id) = 0
"""
