"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths, whose size is
bounded by the capacity, and `bin_patterns` solves the packing for that histogram. Spark then numbers the pieces of
each length, and a piece's row number determines its sequence and offset. Numbering is spread over many tasks, even
under skew such as a third of the corpus having the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.batches import (
    BroadcastModel,
    BatchTransform,
    to_list_array,
    to_struct_array,
    extend,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from aeroledger.llm.bin_patterns import Pattern, plan_bins
from aeroledger.llm.bpe import BytePairCodec, make_encode_transform
from aeroledger.llm.columns import (
    column,
    long_array,
    get_shuffle_partitions,
    text_or_empty,
)
from aeroledger.operators.numbering import with_row_number_by_key
from aeroledger.workspace import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: long, length: long, ids_crc32: long, token_ids: array<int>>>"
_RUN_COLUMNS = [
    "length",
    "first_number",
    "last_number",
    "first_sequence",
    "copies",
    "first_offset",
]


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BroadcastModel[BytePairCodec],
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece, with `id_col`, `piece` (0-based), `start`, `length`, `ids_crc32` and `token_ids`.

    A document is its token ids followed by `end_id`, so a null or empty text is one token. Only documents longer than
    `capacity` are split: the first piece may be shorter, and the rest are full. `ids_crc32` is the checksum of the
    ids as little-endian 32-bit integers. Every row is treated as a document, regardless of its id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    split_transform = BatchTransform(
        "token_ids",
        {"pieces": _PIECES_SCHEMA},
        partial(_split_token_lists, capacity, end_id),
    )
    split_docs = extend(
        texts, make_encode_transform(tokenizer), split_transform, keep=["id", "pieces"]
    )
    return split_docs.select(F.col("id").alias(id_col), F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` to rows with a `length`, so no sequence exceeds `capacity`.

    Each sequence is filled contiguously from offset 0. Pieces of equal length are assigned slots in hash order of
    `key_cols`, which shuffles the corpus; each duplicate row gets its own slot. Rows whose length is null, below 1 or
    above `capacity` are not packed, and get null in both columns.
    """
    tie_breakers = [
        column(name) for name, dtype in pieces.dtypes if dtype in ("int", "bigint")
    ]
    materialized = materialize(
        pieces.select(
            F.struct(*map(column, pieces.columns)).alias("row"),
            F.when(F.col("length").between(1, capacity), F.col("length"))
            .otherwise(0)
            .cast("long")
            .alias("length"),
            F.xxhash64(*map(column, key_cols), *tie_breakers).alias("lot"),
        )
    )
    length_counts = Counter(dict(materialized.groupBy("length").count().collect()))
    patterns = plan_bins(
        {length: count for length, count in length_counts.items() if length}, capacity
    )
    runs = np.array(list(_patterns_to_runs(patterns)), np.int64).reshape(
        -1, len(_RUN_COLUMNS)
    )
    runs = pieces.sparkSession.createDataFrame(
        pa.table(list(runs.T), names=_RUN_COLUMNS)
    )

    # To avoid skew, salt each length into enough buckets to keep each one well below the average partition size.
    bucket_size = length_counts.total() // (8 * get_shuffle_partitions(pieces)) + 1
    buckets_per_length = long_array(
        length_counts[length] // bucket_size + 1 for length in range(capacity + 1)
    )
    salt = F.pmod("lot", F.get(buckets_per_length, F.col("length").cast("int")))
    numbered = with_row_number_by_key(materialized, "number", ["length"], ["lot"], salt)
    join_condition = (numbered["length"] == runs["length"]) & F.expr(
        "number BETWEEN first_number AND last_number"
    )
    placement_cols = {
        "sequence_id": F.expr("first_sequence + (number - first_number) div copies"),
        "offset": F.col("first_offset")
        + F.expr("(number - first_number) % copies") * runs["length"],
    }
    return numbered.join(F.broadcast(runs), join_condition, "left").select(
        *(
            F.col("row")[name].alias(name)
            for name in pieces.columns
            if name.lower() not in placement_cols
        ),
        *(value.alias(name) for name, value in placement_cols.items()),
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per `sequence_id`, with its `token_ids` and the `offsets` and `doc_ids` of its pieces.

    Pieces with a null `sequence_id` are dropped, and an empty input produces no rows.
    """
    piece = F.struct("offset", column(id_col).alias("id"), "token_ids")
    return (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.offset AS offsets",
            "pieces.id AS doc_ids",
        )
    )


def _patterns_to_runs(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its pieces' 1-based row number range and the first piece's position."""
    assigned: Counter[int] = Counter()
    sequence_id = 0
    for items, num_bins in patterns:
        offset = 0
        for length, copies in items:
            yield length, assigned[length] + 1, assigned[
                length
            ] + num_bins * copies, sequence_id, copies, offset
            assigned[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _split_token_lists(
    capacity: int, end_id: int, id_lists: pa.Array
) -> list[pa.Array]:
    token_ids, offsets = flatten_lists(id_lists)
    token_ids, doc_lengths = (
        np.insert(token_ids, offsets[1:], end_id).astype("<i4", copy=False),
        np.diff(offsets) + 1,
    )
    doc_piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_parent_indices(doc_piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
    lengths = np.where(
        piece_indices == 0, (doc_lengths[doc_indices] - 1) % capacity + 1, capacity
    )
    bounds = lengths_to_offsets(lengths)
    pieces = to_struct_array(
        piece=piece_indices.astype(np.int32),
        start=bounds[:-1] - bounds[doc_piece_offsets[doc_indices]],
        length=lengths,
        ids_crc32=np.array(
            [crc32(token_ids[start:end]) for start, end in zip(bounds, bounds[1:])],
            np.int64,
        ),
        token_ids=to_list_array(token_ids, bounds),
    )
    return [to_list_array(pieces, doc_piece_offsets)]
