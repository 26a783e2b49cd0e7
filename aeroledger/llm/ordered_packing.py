"""Order-preserving sequence packing that prefers to cut at document and sentence boundaries.

The corpus is range-partitioned by id into sections. Documents are sampled by hash, with probability proportional to
their size in bytes, and every eighth sample starts a section. Sections are therefore similar in size, and neither
they nor the result depend on the input partitioning.

The texts are shuffled once, by section. Each task tokenises its section as a stream, and `window_cuts` finds the
optimal cuts for one batch of whole documents at a time. Compared with the global optimum, this costs about one
partially filled sequence per batch, and a batch holds hundreds of sequences.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from aeroledger.llm.batches import (
    BroadcastModel,
    to_list_array,
    chunks,
    flatten_lists,
    concat_ranges,
)
from aeroledger.llm.bpe import BytePairCodec
from aeroledger.llm.columns import column, text_or_empty, unique_column_name
from aeroledger.llm.window_cuts import find_min_cost_cuts
from aeroledger.workspace import materialize

SECTION_BYTES = 8 << 20
SAMPLES_PER_SECTION = 8
# Caps the number of ids that are collected and broadcast. A corpus that would exceed it gets larger sections.
MAX_SAMPLES = 1_000_000
BATCH_TOKENS = 2_000_000

# Per-document token overhead when sizing a batch. Bounds the number of candidate cuts when documents are tiny.
_DOCUMENT_WEIGHT = 16
# The low bits of a sequence id hold its index within the section.
_SECTION_SHIFT = 36
_PIECES_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
# Patterns for tokens that always end a sentence, and for tokens that do so only when followed by a space.
_DEFINITE_SENTENCE_END = r"[\n。！？]$"
_POSSIBLE_SENTENCE_END = r"""[.!?…]["'”’»)\]]*$"""


@dataclass(frozen=True)
class WindowConfig:
    """Sequence settings and the penalties for cutting inside a document, measured in padding tokens.

    A sequence is padded to `capacity`, unless `unpadded_powers` is set and its length is a power of two. A cut at a
    sentence boundary costs `sentence_penalty`. A long sentence may also be cut every `longest_uncut` tokens, at a
    cost of `truncation_penalty`.
    """

    capacity: int
    end_id: int
    unpadded_powers: bool = False
    sentence_penalty: int = 32
    truncation_penalty: int = 64
    longest_uncut: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.longest_uncut) < 1
            or min(self.sentence_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "capacity and longest_uncut must be positive, and penalties must not be negative"
            )

    def cut(self, document_ends: np.ndarray, sentence_ends: np.ndarray) -> np.ndarray:
        """Return the sequence boundaries for one batch, from 0 to the last of `document_ends`."""
        natural_cuts = np.union1d(np.append(0, document_ends), sentence_ends)
        step = min(self.longest_uncut, self.capacity)
        counts = (np.diff(natural_cuts) - 1) // step
        forced_cuts = np.repeat(natural_cuts[:-1], counts) + step * concat_ranges(
            np.ones_like(counts), counts
        )
        candidates = np.sort(np.concatenate([natural_cuts, forced_cuts]))
        penalties = np.full(len(candidates), self.truncation_penalty)
        penalties[np.searchsorted(candidates, sentence_ends)] = self.sentence_penalty
        penalties[np.searchsorted(candidates, document_ends)] = 0
        unpadded_lengths = [
            1 << bit
            for bit in range(self.capacity.bit_length())
            if self.unpadded_powers
        ]
        return find_min_cost_cuts(
            candidates, penalties, self.capacity, unpadded_lengths
        )


def pack_in_order(
    docs: DataFrame,
    tokenizer: BroadcastModel[BytePairCodec],
    config: WindowConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_token_ids: bool = True,
    section_bytes: int = SECTION_BYTES,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack documents into sequences in `id_col` order and return one row per piece.

    The output columns are `id_col`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` and, if
    `with_token_ids` is set, `token_ids`. `ids_crc32` is the checksum of a piece's ids as little-endian 32-bit integers.

    A document is its token ids followed by the end id, so a null or empty text is one token, and a long text spans as
    many sequences as needed. Each token belongs to exactly one piece. Sequences are filled contiguously from offset 0,
    and concatenating them by `sequence_id` reproduces the corpus in `id_col` order. Use `number_sequences` to make the
    sequence ids consecutive.

    Every row is treated as a document: null ids sort last, ties on id are broken by a hash of the text, and duplicate
    rows are all packed. Duplicates of a row are distributed round-robin over several sections only if their total size
    exceeds one section. Other columns are ignored, and an empty input produces no pieces.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("lot", F.xxhash64("id", "text"))
    section, num_sections = _assign_sections(texts, section_bytes)
    piece_schema = StructType.fromDDL(
        _PIECES_SCHEMA + (", token_ids array<int>" if with_token_ids else "")
    )
    schema = StructType([*docs.select(column(id_col)).schema, *piece_schema])

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer.get()
        for section_id, section_batches in groupby(
            _encode_batches(batches, codec), key=itemgetter(0)
        ):
            next_sequence_id = section_id << _SECTION_SHIFT
            for batch in _rebatch_by_tokens(
                map(itemgetter(1), section_batches), batch_tokens
            ):
                pieces = _pack_batch(batch, codec, config, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield from chunks(
                    [pieces.select(range(len(schema))).rename_columns(schema.names)]
                )
        pa.default_memory_pool().release_unused()

    return (
        texts.withColumn("section", section)
        .repartitionById(num_sections, F.col("section").cast("int"))
        .sortWithinPartitions("section", F.asc_nulls_last("id"), "lot")
        .mapInArrow(pack_partition, schema)
    )


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Materialize `pack_in_order` output and number its sequences consecutively from 0.

    Broadcasts one row per section.
    """
    section_col, shift_col = (
        unique_column_name(pieces, prefix) for prefix in ("section", "shift")
    )
    materialized = materialize(
        pieces.withColumn(section_col, F.shiftright("sequence_id", _SECTION_SHIFT))
    )
    id_ranges = materialized.groupBy(section_col).agg(
        F.min("sequence_id").alias("first"), (F.max("sequence_id") + 1).alias("end")
    )
    running_total = F.sum(F.col("end") - F.col("first")).over(
        Window.orderBy(section_col)
    )
    shifts = id_ranges.select(
        section_col, (running_total - F.col("end")).alias(shift_col)
    )
    numbered = materialized.join(F.broadcast(shifts), section_col).withColumn(
        "sequence_id", F.col("sequence_id") + F.col(shift_col)
    )
    return numbered.drop(section_col, shift_col)


def _assign_sections(texts: DataFrame, section_bytes: int) -> tuple[Column, int]:
    """Return a column with each row's section id, and the total number of sections."""
    samples = (
        texts.groupBy("id", "lot")
        .agg(
            F.count("*").alias("copies"),
            F.sum(F.octet_length("text") + 1).alias("bytes"),
        )
        .withColumn(
            "draw",
            F.pmod("lot", F.lit(section_bytes // SAMPLES_PER_SECTION + 1))
            / F.col("bytes"),
        )
        .filter("draw < 1")
        .orderBy("draw", "lot")
        .limit(MAX_SAMPLES)
        .selectExpr(
            "id IS NULL", "id", "lot", f"least(copies, bytes DIV {section_bytes} + 1)"
        )
    )
    ranked_samples = enumerate(sorted(samples.collect()), start=1)
    boundaries = [
        (row[:3], row[3])
        for rank, row in ranked_samples
        if rank % SAMPLES_PER_SECTION == 0 or row[3] > 1
    ]
    last_sections = list(
        accumulate((num_splits for _, num_splits in boundaries), initial=0)
    )
    broadcast_lookup = BroadcastModel(texts.sparkSession, (boundaries, last_sections))

    @F.arrow_udf(LongType())
    def lookup_section(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        (range_bounds, last_section_ids), duplicate_counts = (
            broadcast_lookup.get(),
            Counter(),
        )
        for columns in batches:
            section_ids = []
            for doc_id, row_hash, partition_hash in zip(
                *(values.to_pylist() for values in columns)
            ):
                key = (doc_id is None, doc_id, row_hash)
                range_index = bisect_right(range_bounds, key, key=itemgetter(0))
                boundary_key, num_splits = (
                    range_bounds[range_index - 1] if range_index else (None, 1)
                )
                section_ids.append(last_section_ids[range_index])
                # Assign duplicates round-robin, so a retried task gives each section the same count in any row order.
                if key == boundary_key:
                    section_ids[-1] -= (
                        partition_hash + duplicate_counts[range_index]
                    ) % num_splits
                    duplicate_counts[range_index] += 1
            yield pa.array(section_ids, pa.int64())

    return (
        lookup_section("id", "lot", F.hash(F.spark_partition_id())),
        last_sections[-1] + 1,
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Tokenise rows and yield (section id, batch) pairs. Each batch has `id` and `tokens` for a single section."""
    for chunk in chunks(batches):
        documents = pa.record_batch(
            {"id": chunk["id"], "tokens": codec.encode(chunk["text"])}
        )
        for section_id, start, count in zip(
            *np.unique(
                chunk["section"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            yield int(section_id), documents.slice(start, count)


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents so that each batch ends with the first document that brings it to `target_tokens`."""
    buffer, token_count = [], 0
    for batch in batches:
        start = 0
        for end, length in enumerate(
            batch["tokens"].value_lengths().to_pylist(), start=1
        ):
            token_count += length + _DOCUMENT_WEIGHT
            if token_count >= target_tokens:
                yield pa.concat_batches([*buffer, batch.slice(start, end - start)])
                buffer, token_count, start = [], 0, end
        buffer.append(batch.slice(start))
    if token_count:
        yield pa.concat_batches(buffer)


def _pack_batch(
    batch: pa.RecordBatch,
    codec: BytePairCodec,
    config: WindowConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids, offsets = flatten_lists(batch["tokens"])
    token_ids = np.insert(token_ids, offsets[1:], config.end_id).astype(
        "<i4", copy=False
    )
    offsets += np.arange(len(offsets))
    cuts = config.cut(offsets[1:], _find_sentence_ends(token_ids, codec))
    bounds = np.union1d(offsets, cuts)
    doc_indices, sequence_indices = (
        np.searchsorted(edges, bounds[:-1], side="right") - 1
        for edges in (offsets, cuts)
    )
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_indices),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "ids_crc32": np.array(
                [
                    crc32(token_ids[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                np.int64,
            ),
            "doc_tokens": np.diff(offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": bounds[:-1] - cuts[sequence_indices],
            "token_ids": to_list_array(token_ids, bounds),
        }
    )


def _find_sentence_ends(token_ids: np.ndarray, codec: BytePairCodec) -> np.ndarray:
    """Return the positions just after tokens that end a sentence or line. Each distinct token is decoded once."""
    distinct_ids = np.flatnonzero(np.bincount(token_ids))
    decoded = codec.decode(
        to_list_array(distinct_ids, np.arange(len(distinct_ids) + 1))
    )

    def matches(pattern: str) -> np.ndarray:
        lookup = np.zeros(distinct_ids[-1] + 1, bool)
        lookup[distinct_ids] = pc.match_substring_regex(decoded, pattern)
        return lookup[token_ids]

    return (
        np.flatnonzero(
            matches(_DEFINITE_SENTENCE_END)[:-1]
            | matches(_POSSIBLE_SENTENCE_END)[:-1] & matches("^ ")[1:]
        )
        + 1
    )
