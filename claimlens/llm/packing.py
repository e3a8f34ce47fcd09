"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows and one remainder. All
pieces in the corpus are then packed in a single run of the algorithm, so shard boundaries add no
padding and the result is independent of partitioning.
"""

import math
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
)

from claimlens.functions.numbers import uniform
from claimlens.llm.best_fit import Placement, best_fit_decreasing
from claimlens.llm.rows import (
    restore_column_names,
    to_positional_columns,
    row_digest,
    with_offsets,
)
from claimlens.llm.texts import Batches, map_text_batches, to_utf8
from claimlens.llm.tokenizing import TextEncoder, pack_ids
from claimlens.scratch import materialize
from claimlens.session import create_integer_df

WINDOW = 1024
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    eos_token_id: int = 0,
    id_bytes: int = 4,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``window`` tokens.

    The result follows ``PIECES_SCHEMA``. ``start`` is the piece's token offset in its document, and
    ``doc_tokens`` is the document's token count. ``ids`` holds unsigned little-endian integers of
    ``id_bytes`` bytes (2 or 4). Every row is a separate document regardless of its id; a null or
    empty text yields only the EOS token. The tokenizer file is read on the driver and broadcast.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        tokenizer_broadcast,
        window,
        pack_ids([eos_token_id], id_bytes),
    )
    texts = docs.select(col(doc_id_col).cast("long"), to_utf8(text_col).alias("text"))
    return map_text_batches(texts, tokenize_batches, PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within the sequence.

    Sequence ids are consecutive from 0. Only the length histogram is collected to the driver.
    Pieces of equal length are assigned in hash order, so each sequence mixes unrelated documents.
    """
    spark = pieces.sparkSession
    inputs = {"length": col("length").cast("long"), "draw": uniform(row_digest(pieces))}
    materialized = materialize(to_positional_columns(pieces, inputs))
    valid_length = when(col("length").between(1, window), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece must have a length from 1 to {window}")

    band_counts = [
        (length, math.isqrt(count)) for length, count in length_counts.items()
    ]
    bands = create_integer_df(spark, band_counts, "length long, bands long")
    plan_schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_integer_df(
        spark, best_fit_decreasing(length_counts, window), plan_schema
    )
    packed = (
        materialized.join(broadcast(bands), "length")
        .withColumn("band", floor(col("draw") * col("bands")))
        .transform(with_offsets, "length", ["draw"], lit(1))
        .join(broadcast(plan), "length")
        .withColumn("turn", col("before") - col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .withColumn("sequence_id", expr("first_window + turn DIV per_window"))
        .withColumn("offset", expr("first_offset + turn % per_window * length"))
    )
    return restore_column_names(packed, pieces.columns, ["sequence_id", "offset"])


def assemble_sequences(packed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, token count and piece metadata.

    ``doc_ids``, ``starts`` and ``lengths`` describe the pieces. ``padding`` is the number of tokens
    a data loader must add to fill the window. Sequences whose length is a power of two need no
    padding, since they can be batched as is. Full windows skip the shuffle.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    is_full = col("length") == window
    full_windows = packed.filter(is_full).select(
        "sequence_id", array(piece).alias("pieces")
    )
    grouped_pieces = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)))
    )
    return (
        full_windows.union(grouped_pieces)
        .withColumn(
            "n_tokens", expr("aggregate(pieces.length, 0L, (sum, n) -> sum + n)")
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"if(bit_count(n_tokens) = 1, 0, {window} - n_tokens) AS padding",
            "pieces.doc_id AS doc_ids",
            "pieces.start AS starts",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _tokenize_and_split_batches(
    shared: Broadcast, window: int, end: bytes, portions: Batches
) -> Batches:
    # Workers retain broadcast values across tasks, so the encoder and its cache are reused.
    worker_cache, id_bytes = shared.value, len(end)
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = TextEncoder(worker_cache["definition"], id_bytes)
    encode = worker_cache["encoder"]
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    schema = pa.schema([*int_fields, ("ids", pa.binary())])
    for batch in portions:
        pieces = []
        doc_ids, texts = (column.to_pylist() for column in batch.columns)
        for doc_id, encoded in zip(doc_ids, encode(texts)):
            ids = encoded + end
            doc_tokens = len(ids) // id_bytes
            for start in range(0, doc_tokens, window):
                piece_ids = ids[start * id_bytes : (start + window) * id_bytes]
                pieces.append(
                    (doc_id, start, len(piece_ids) // id_bytes, doc_tokens, piece_ids)
                )
        yield pa.record_batch(list(zip(*pieces)), schema=schema)
