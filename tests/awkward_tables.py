"""Synthetic claim tables with edge cases: nulls, ties, duplicates and unusual text."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimlens import schema as S
from claimlens.queries import tables

EDGE_CASE_STRINGS = [
    *(
        None,
        None,
        None,
        "",
        " ",
        "   ",
        "Unknown",
        "unknown",
        "NULL",
        "null",
        "NaN",
        "\t",
    ),
    *(" 007", "007 ", "#7", '"', '""', 'a "b", c', "a,b", "a, b", "\\", '\\"'),
    *("a\nb", "a\r\nb", "\r"),
    *(
        "é",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "\N{NO-BREAK SPACE}",
        'note, "x" ' * 900,
    ),
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -0.5,
    -1.0,
    0.5,
    1000.0,
    1000.5,
]
EDGE_CASE_NUMBER_STRINGS = [
    *(
        None,
        "",
        "  ",
        "NULL",
        " 12 ",
        "+.5",
        "9.",
        "1E3",
        "1e-3",
        "-0.00",
        "-1",
        " -2e1 ",
        "-.5",
    ),
    *(
        "1e999",
        "-1e999",
        "NaN",
        "-inf",
        "1d",
        "0x10",
        "1,200",
        "1 2",
        ".",
        "-",
        "e5",
        "5\n",
        "\t5",
    ),
    *("\N{FULLWIDTH DIGIT FOUR}", "10000.5", "10001", "1_000"),
]
EDGE_CASE_DATE_STRINGS = [
    *(
        None,
        "",
        "NULL",
        "20090229",
        "20080229",
        "2009-13-01",
        "2009-1-1",
        " 20090101",
        "200907",
    ),
    *(
        "00000000",
        "00000101",
        "15821010",
        "99991231",
        "2009-0101",
        "20090101\n",
        "03/04/2009",
    ),
]
PAYMENTS = [
    0.0,
    3000.0,
    5000.0,
    5000.0,
    7250.25,
    10000.0,
    10000.5,
    15000.0,
    15000.01,
    90000.0,
]
STAY_LENGTHS = [0.0, 1.0, 2.0, 2.5, 3.0, 5.0, 6.0, 10.0, 11.0]
BASE_DATE = datetime.date(2009, 12, 20)


def _claim(draw: random.Random, size: int) -> dict:
    diagnosis = draw.randrange(6)
    attending = int(draw.triangular(0, 60, 0))
    ring = draw.randrange(8)
    in_ring = draw.random() < 0.1
    pair = (
        (100 + ring, 101 + ring)
        if in_ring
        else (attending, attending + draw.randrange(4))
    )
    start_date = BASE_DATE + datetime.timedelta(draw.randrange(25))
    payment = draw.choice(
        [*PAYMENTS, *(round(draw.uniform(1, 2e4), 2) for _ in range(8))]
    )
    return {
        S.PATIENT: f"P{draw.randrange(20):02d}",
        S.CLAIM_ID: f"{draw.randrange(size):05d}",
        S.PROVIDER: f"0{int(draw.triangular(0, 8, 0))}X",
        S.START_DATE: start_date,
        S.END_DATE: start_date + datetime.timedelta(draw.randrange(420)),
        S.PAYMENT: payment + (50000 if diagnosis == 5 else 0),
        S.PRIMARY_PAYER_AMOUNT: draw.choice([0.0, 0.0, 250.0]),
        S.ATTENDING: f"{pair[0]:04d}",
        S.OPERATING: f"{pair[1]:04d}",
        S.OTHER_PHYSICIAN: draw.choice([None, "", "Unknown", "0001"]),
        S.LENGTH_OF_STAY: draw.choice(STAY_LENGTHS),
        S.DRG: f"{diagnosis // 2 + draw.randrange(2):03d}",
        S.ADMITTING_DIAGNOSIS: f"V{draw.randrange(6)}",
        S.DIAGNOSIS: f"0{diagnosis}1",
        S.PROCEDURE: draw.choice(["Unknown", f"00{diagnosis}"]),
    }


def _corrupt_claim(
    draw: random.Random, claim: dict, numbers: list, dates: list
) -> dict:
    corrupted = dict(claim)
    for column in claim:
        if draw.random() < 0.1:
            edge_cases = (
                numbers
                if column in S.NUMERIC_COLUMNS
                else dates if column in S.DATE_COLUMNS else EDGE_CASE_STRINGS
            )
            corrupted[column] = draw.choice(edge_cases)
    if draw.random() < 0.05:
        corrupted.update(
            {role: draw.choice([None, "", " "]) for role in S.PHYSICIAN_COLUMNS}
        )
    return corrupted


def _generate_typed_claim(draw: random.Random, size: int) -> dict:
    return _corrupt_claim(draw, _claim(draw, size), EDGE_CASE_NUMBERS, [None])


def _generate_text_claim(draw: random.Random, size: int) -> dict:
    text_claim = {
        column: value and str(value) or None
        for column, value in _claim(draw, size).items()
    }
    text_claim[S.START_DATE] = text_claim[S.START_DATE].replace("-", "")
    return _corrupt_claim(
        draw, text_claim, EDGE_CASE_NUMBER_STRINGS, EDGE_CASE_DATE_STRINGS
    )


def _inject_duplicates(
    draw: random.Random, rows: list[dict], hot_row: dict
) -> list[dict]:
    """Replace about a third of the rows with ``hot_row`` and a few with a copy of a random row."""
    return [
        draw.choices([hot_row, draw.choice(rows), row], [5, 1, 9])[0] for row in rows
    ]


def _generate_raw_claims(draw: random.Random, size: int) -> list[dict]:
    segments = ["1", "1", "2", "", None]
    rows = [
        {**_generate_text_claim(draw, size), S.SEGMENT: draw.choice(segments)}
        for _ in range(size)
    ]
    return _inject_duplicates(
        draw, rows, {name: str(v) for name, v in _claim(draw, 10**6).items()}
    )


def _generate_labelled_claims(draw: random.Random, size: int) -> list[dict]:
    hot_row = {**_claim(draw, 1), S.PAYMENT: 5000.0, S.DIAGNOSIS: "001"}
    rows = _inject_duplicates(
        draw, [_generate_typed_claim(draw, size) for _ in range(size)], hot_row
    )
    patterns = ["upcoding", "physician_ring", "none", "", None]
    return [
        {
            **row,
            S.ROW_ID: row_id,
            S.LABEL: int(draw.random() < 0.1),
            S.PATTERN: draw.choice(patterns),
        }
        for row_id, row in zip(draw.sample(range(-size, 9 * size), size), rows)
    ]


def _generate_claim_feed(draw: random.Random, size: int) -> list[dict]:
    midnight = datetime.datetime(2010, 1, 25, tzinfo=datetime.timezone.utc)

    def build_message(feed_id: int, claim: dict) -> dict:
        delay = datetime.timedelta(
            days=draw.randrange(5), seconds=draw.choice([-1, 0, 43200])
        )
        envelope = {
            S.RECEIVED_AT: midnight + delay,
            S.SEGMENT: draw.choice([1, 1, 2, None]),
        }
        return {**claim, **envelope, S.FEED_ID: feed_id}

    rows = [
        build_message(feed_id, _generate_typed_claim(draw, size // 3 + 1))
        for feed_id in range(size)
    ]
    rows = _inject_duplicates(draw, rows, build_message(-1, _claim(draw, 10**6)))
    return [
        {**r, S.FEED_ID: -draw.randrange(1, 60)} if r[S.FEED_ID] < 0 else r
        for r in rows
    ]


def _generate_line(draw: random.Random, size: int) -> str:
    header = [
        draw.choice([str.upper, str.lower, str.title])(name)
        for name in S.EXPORT_COLUMNS
    ]
    fields = (
        header if draw.random() < 0.05 else _generate_text_claim(draw, size).values()
    )
    values = [(field or "").replace("\n", "\N{LINE SEPARATOR}") for field in fields]
    quote_all = draw.random() < 0.3
    line = ",".join(
        (
            '"' + value.replace('"', '""') + '"'
            if quote_all or {",", '"'} & set(value)
            else value
        )
        for value in values
    )
    bom = "\N{BYTE ORDER MARK}"
    offset = draw.randrange(len(line))
    corrupt_lines = [
        "",
        "  ",
        bom,
        bom + line,
        2 * bom + line,
        line + ",",
        line[:offset],
        "," * 14,
    ]
    corrupt_lines += [
        f'{line[:offset]}"{line[offset:]}',
        f" {line}",
        "(12 rows affected)",
    ]
    return draw.choice(corrupt_lines) if draw.random() < 0.2 else line


def _generate_export_lines(draw: random.Random, size: int) -> list[dict]:
    return [
        {
            "file_name": f"export {draw.randrange(30)}.csv",
            "line_no": n,
            "line": _generate_line(draw, size),
        }
        for n in draw.sample(range(1, size + 1), size)
    ]


def write_edge_case_tables(output_dir: Path, size: int, seed: int = 1) -> str:
    """Write the four claim tables with ``size`` rows each, and return the output directory."""
    generators = {
        tables.RAW_CLAIMS: (_generate_raw_claims, S.RAW_CLAIMS_SCHEMA),
        tables.LABELLED_CLAIMS: (_generate_labelled_claims, S.LABELLED_CLAIMS_SCHEMA),
        tables.CLAIM_FEED: (_generate_claim_feed, S.FEED_SCHEMA),
        tables.EXPORT_LINES: (_generate_export_lines, S.EXPORT_LINES_SCHEMA),
    }
    for name, (generate, schema) in generators.items():
        rows = generate(random.Random(f"{name} {seed}"), size)
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, tables.path(output_dir, name))
    return str(output_dir)
