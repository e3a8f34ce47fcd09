"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
SYLLABLES = "an ber ción é ing ment on pf sch the ü ver".split()

# Column names that collide with the operators' internal columns or need escaping.
CONFLICTING_COLUMNS = (
    *"doc_order doc_digest _c0 _salt _bucket band before cut draw host line n place".split(),
    *"partition record row size spans words a.b `q`".split(),
)

Doc = tuple[int | None, str | None, str | None]


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(seed: int, num_words: int, line_words: int = 30) -> str:
    """Generate ``num_words`` random words, ``line_words`` per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def round_to_whole_documents(num_words: int, doc_size: int) -> int:
    """Round ``num_words`` half up to the nearest multiple of ``doc_size``."""
    return doc_size and (2 * num_words + doc_size) // (2 * doc_size) * doc_size


def edge_case_documents() -> list[Doc]:
    """Return documents covering nulls, blank and very long texts, and duplicate ids and rows."""
    passage = generate_prose(1, 70)
    return [
        (5, f"{generate_prose(2, 60)} {passage}", "a"),
        (5, f"{generate_prose(2, 60)} {passage}", "a"),
        (6, generate_prose(3, 55), "a"),
        (6, generate_prose(4, 80), "b"),
        (None, f"{passage}\t{generate_prose(5, 30)}", "b"),
        (None, None, None),
        (7, None, "a"),
        (8, "", None),
        (9, " \t\r\n\x0b\x0c ", "é"),
        (10, "One", "Z"),
        (11, "  ÉTÉ Two\x1cthree  #<b>😀\x00 <|endoftext|> END\r\n", "Z"),
        (-3, "again " * 90, None),
        (2**62, generate_prose(6, 70_000) + "\n" + passage, "b"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Doc], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from the rows, repartitioned by ``doc_id``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def add_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_names``, each set to its name, plus a map column."""
    literal_columns = (
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    )
    return docs.select(
        "*", *literal_columns, create_map(lit("k"), lit(1)).alias("meta")
    )


def assert_rows_preserved(actual: Sequence, expected: Sequence[Doc]) -> None:
    """Assert that the rows match in any order and that their conflicting columns are unchanged."""
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        expected
    )
    assert all(
        row[name] == name and row.meta == {"k": 1}
        for row in actual
        for name in CONFLICTING_COLUMNS
    )
