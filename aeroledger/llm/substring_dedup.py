"""Remove repeated passages using relative Lempel-Ziv factorisation, with the corpus as its own reference.

Factorising every document against every reference block would take quadratic time, so the reference is partitioned by
content. A window's anchor (its minimizer) is the smallest hash among its word n-grams, and consecutive windows with
the same anchor form an excerpt. Equal windows have equal anchors, so a reference block containing the excerpts for a
set of anchors contains all of their long matches. Any other block could only produce short factors for them.

1. Count the anchors and skip excerpts whose anchor occurs only once.
2. Shuffle the remaining excerpts to their blocks. Index each block and factorise its excerpts (see `lempel_ziv`).
3. Salt skewed anchors (`is_crowded`) to spread their excerpts over many blocks, each of which emits one fingerprint per
   distinct window. Repartition windows with a duplicate fingerprint by that fingerprint and factorise them in a second
   pass.
4. Join the long factors back to their documents as spans and remove them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.batches import (
    BatchTransform,
    to_list_array,
    to_struct_array,
    to_string_array,
    to_binary_array,
    chunks,
    extend,
    list_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    checkpoint_and_release_shuffles,
)
from aeroledger.llm.columns import (
    left_join_results,
    column,
    document_key,
    text_or_empty,
    unique_column_name,
)
from aeroledger.llm.lempel_ziv import ReferenceBlock
from aeroledger.llm.words import Words, chain, sliding_reduce
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize

# N-grams of this length rarely repeat by chance, and each window still has enough of them to keep anchors sparse.
ANCHOR_WORDS = 8
# An anchor with more excerpts than this is treated as skewed.
MAX_EXCERPTS_PER_ANCHOR = 200
BLOCK_BYTES = 1 << 20
# Target number of equal windows per second-pass block, large enough that salting leaves no window alone in a block.
_WINDOWS_PER_BLOCK = 2000

_SPANS_SCHEMA = "array<struct<start: long, length: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    anchor_excerpts: int = MAX_EXCERPTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every word in a window of `window_words` words that also occurs elsewhere, in the same or another row.

    Windows are matched against the original input, so all occurrences are removed. Every row is returned with its
    remaining text, its original `n_words`, `n_removed`, and `removed_spans` as zero-based (`start`, `length`) in words.
    Each word is removed along with its trailing whitespace; the rest of the text is unchanged, and null stays null. A
    duplicate row counts as another occurrence of its text. IDs are only used to join results back and may be null.
    """
    if min(window_words, anchor_excerpts) < 1:
        raise ValueError("window_words and anchor_excerpts must be positive")
    key = document_key(id_col, text_col)
    input_col = unique_column_name(docs, "job")
    texts = docs.select(key.alias("key"), text_or_empty(text_col).alias("text"))
    factors = _find_repeated_spans(texts, window_words, anchor_excerpts)
    spans = factors.groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias(input_col)
    )

    docs_with_spans = left_join_results(docs, key, spans)
    docs_with_spans = docs_with_spans.withColumn(
        input_col,
        F.struct(
            column(text_col).cast("string").alias("text"),
            F.col(input_col).alias("spans"),
        ),
    )
    removal_transform = BatchTransform(
        input_col,
        {
            text_col: "string",
            "n_words": "long",
            "n_removed": "long",
            "removed_spans": _SPANS_SCHEMA,
        },
        _remove_spans,
    )
    result_columns = docs.withColumns(
        dict.fromkeys(removal_transform.fields, F.lit(None))
    ).columns
    return extend(
        docs_with_spans.drop(column(text_col)), removal_transform, keep=result_columns
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_excerpts: int
) -> DataFrame:
    """Return possibly overlapping (`key`, `start`, `length`) spans that cover exactly the repeated windows."""
    shared_excerpts = checkpoint_and_release_shuffles(
        _find_shared_excerpts(texts, window, anchor_excerpts)
    )
    first_pass = checkpoint_and_release_shuffles(
        _factorize_excerpts(texts.join(shared_excerpts, "key"), window)
    )
    within_block_spans = first_pass.filter("fingerprint IS NULL AND words IS NULL")

    # The second pass treats each skewed excerpt as a document and its windows as the excerpts.
    windows = first_pass.filter("fingerprint IS NOT NULL")
    duplicate_fingerprints = (
        windows.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    salt = F.pmod(
        F.xxhash64("key", "start"), F.ceil(F.col("count") / _WINDOWS_PER_BLOCK)
    )
    block = F.xxhash64("fingerprint", salt).alias("block")
    excerpt = F.struct(
        F.col("skip").alias("start"), "length", block, F.lit(False).alias("is_crowded")
    )
    # Duplicate rows share a key, and two copies are enough to detect the repeat.
    capped_copies = F.array_repeat("excerpt", F.least("count", F.lit(2)).cast("int"))
    skewed_excerpts = (
        first_pass.filter("words IS NOT NULL")
        .selectExpr("struct(key, start) AS key", "words AS text")
        .distinct()
    )
    block_assignments = (
        join_aggregates(windows, duplicate_fingerprints, ["fingerprint"], "inner")
        .groupBy(F.struct("key", "start").alias("key"), excerpt.alias("excerpt"))
        .count()
        .groupBy("key")
        .agg(F.flatten(F.collect_list(capped_copies)).alias("excerpts"))
    )
    cross_block_spans = _factorize_excerpts(
        skewed_excerpts.join(block_assignments, "key"), window
    )
    return within_block_spans.selectExpr(
        "key", "start + skip AS start", "length"
    ).union(
        cross_block_spans.selectExpr("key.key", "key.start + start + skip", "length")
    )


def _factorize_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Repartition the `excerpts` of each `text` by block and return the output of `_factorize_blocks`."""
    position_schema = f"key {texts.schema['key'].dataType.simpleString()}, start long"
    return (
        texts.mapInArrow(
            _explode_excerpts,
            f"{position_schema}, block long, is_crowded boolean, words binary",
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_factorize_blocks, window),
            f"{position_schema}, skip long, length long, fingerprint long, words binary",
        )
    )


def _find_shared_excerpts(
    texts: DataFrame, window: int, anchor_excerpts: int
) -> DataFrame:
    """Collect the `excerpts` with a repeated anchor by `key`, each with its `block`. Keys with none are omitted."""
    fields = {
        "anchor": "array<long>",
        "start": "array<int>",
        "length": "array<int>",
        "uses": "array<int>",
    }
    anchored = materialize(
        extend(
            texts,
            BatchTransform("text", fields, partial(_anchors, window)),
            keep=["key", *fields],
        )
    )
    excerpts = anchored.select("key", F.inline(F.arrays_zip(*fields)))
    shared_anchors = (
        excerpts.groupBy("anchor")
        .agg(F.sum("uses").alias("count"))
        .filter(F.col("count") > 1)
    )
    num_salts = F.ceil(F.col("count") / anchor_excerpts)
    block = F.xxhash64("anchor", F.pmod(F.xxhash64("key", "start"), num_salts))
    excerpt = F.struct(
        "start", "length", block.alias("block"), (num_salts > 1).alias("is_crowded")
    )
    return (
        join_aggregates(excerpts, shared_anchors, ["anchor"], "inner")
        .groupBy("key")
        .agg(F.collect_set(excerpt).alias("excerpts"))
    )


def _window_starts(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word, and the per-text offsets into that array."""
    counts = np.maximum(words.counts - window + 1, 0)
    return concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)


def _anchors(window: int, texts: pa.Array) -> list[pa.Array]:
    """Return each excerpt's anchor, start position, word count and number of anchor occurrences (capped at 2).

    Every window belongs to exactly one excerpt.
    """
    words = Words(texts)
    ngram_size = min(ANCHOR_WORDS, window)
    starts, offsets = _window_starts(words, window)
    ngram_hashes = sliding_reduce(words.hashes(), ngram_size, chain)
    anchors = sliding_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[starts]
    is_boundary = np.append(anchors != np.roll(anchors, 1), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    # Periodic text has the same anchor throughout, so split it every `window` windows.
    excerpt_counts = -(-np.diff(boundaries) // window)
    first_windows = np.repeat(boundaries[:-1], excerpt_counts) + window * concat_ranges(
        np.zeros_like(excerpt_counts), excerpt_counts
    )
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    excerpt_offsets = np.searchsorted(first_windows, offsets)
    positions = (
        starts[first_windows]
        - words.offsets[offsets_to_parent_indices(excerpt_offsets)]
    )
    ngram_counts = lengths - ngram_size + 1
    is_anchor = ngram_hashes[
        concat_ranges(starts[first_windows], ngram_counts)
    ] == np.repeat(anchors[first_windows], ngram_counts)
    anchor_counts = np.minimum(
        np.add.reduceat(is_anchor, lengths_to_offsets(ngram_counts)[:-1]), 2
    )
    int_columns = (
        values.astype(np.int32) for values in (positions, lengths, anchor_counts)
    )
    return [
        to_list_array(values, excerpt_offsets)
        for values in (anchors[first_windows].view(np.int64), *int_columns)
    ]


def _explode_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the `excerpts` of each `text` into one row per excerpt, including its words."""
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        row_indices = offsets_to_parent_indices(list_offsets(chunk["excerpts"]))
        start, length, block, is_skewed = chunk["excerpts"].flatten().flatten()
        first_words = words.offsets[row_indices] + start.to_numpy()
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + length.to_numpy() - 1].tolist(),
        )
        data = words.data.tobytes()
        excerpt_texts = pa.array(
            [data[begin:end] for begin, end in byte_ranges], pa.binary()
        )
        columns = [
            chunk["key"].take(row_indices),
            start.cast(pa.int64()),
            block,
            is_skewed,
            excerpt_texts,
        ]
        yield pa.record_batch(
            columns, names=["key", "start", "block", "is_crowded", "words"]
        )


def _group_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group sorted excerpts into reference blocks of bounded size. Only a skewed anchor may span two blocks."""
    pending: list[pa.RecordBatch] = []
    for chunk in chunks(batches, BLOCK_BYTES):
        rows = pa.concat_batches([*pending, chunk])
        block_ids = rows["block"].to_numpy()
        end = (
            len(rows)
            if rows["is_crowded"][-1].as_py()
            else np.searchsorted(block_ids, block_ids[-1])
        )
        pending = [rows.slice(end)] if end < len(rows) else []
        if end:
            yield rows.slice(0, end)
    yield from pending


def _factorize_blocks(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's long factors, plus the `words` and per-window `fingerprint` of its skewed excerpts."""
    for block in _group_into_blocks(batches):
        codes = block["words"].dictionary_encode().indices.to_numpy()
        _, distinct_rows, counts = np.unique(
            codes, return_index=True, return_counts=True
        )

        # An excerpt that is duplicated within the block is a single factor.
        duplicate_rows = np.flatnonzero(counts[codes] > 1)
        yield _build_span_batch(
            block,
            duplicate_rows,
            0,
            Words(block["words"].take(distinct_rows)).counts[codes[duplicate_rows]],
        )

        block_ids, is_skewed = (
            block[name].to_numpy(zero_copy_only=False)[distinct_rows]
            for name in ("block", "is_crowded")
        )
        in_reference = is_skewed | np.isin(block_ids, block_ids[counts == 1])
        if in_reference.any():
            rows = distinct_rows[in_reference]
            reference = ReferenceBlock(block["words"].take(rows))
            excerpt_indices, start, length = reference.long_factors(
                np.flatnonzero(counts[in_reference] == 1), window
            )
            yield _build_span_batch(block, rows[excerpt_indices], start, length)

        rows = distinct_rows[is_skewed]
        words = Words(block["words"].take(rows))
        starts, offsets = _window_starts(words, window)
        fingerprints, window_indices = np.unique(
            sliding_reduce(words.hashes(), window, chain)[starts], return_index=True
        )
        excerpt_indices = offsets_to_parent_indices(offsets)[window_indices]
        yield _build_span_batch(
            block,
            rows[excerpt_indices],
            window_indices - offsets[excerpt_indices],
            window,
            fingerprints.view(np.int64),
        )
        yield _build_span_batch(block, rows, 0, 0, words=block["words"].take(rows))


def _build_span_batch(
    block: pa.RecordBatch,
    rows: np.ndarray,
    skip: np.ndarray | int,
    length: np.ndarray | int,
    fingerprints: np.ndarray | None = None,
    words: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a record batch of spans that start `skip` words into the excerpts at `rows`."""
    zeros = np.zeros(len(rows), np.int64)
    return pa.record_batch(
        {
            "key": block["key"].take(rows),
            "start": block["start"].take(rows),
            "skip": zeros + skip,
            "length": zeros + length,
            "fingerprint": (
                pa.nulls(len(rows), pa.int64())
                if fingerprints is None
                else fingerprints
            ),
            "words": pa.nulls(len(rows), pa.binary()) if words is None else words,
        }
    )


def _remove_spans(jobs: pa.Array) -> list[pa.Array]:
    """Return the remaining text, word count, removed word count and merged spans for each (text, spans) struct."""
    texts, spans = jobs.flatten()
    words, row_indices = Words(texts), offsets_to_parent_indices(list_offsets(spans))
    start, length = (values.to_numpy() for values in spans.flatten().flatten())

    # Pad each text with one unused position so that spans from adjacent texts cannot merge.
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    start_counts, end_counts = (
        np.bincount(
            padded_offsets[row_indices] + position, minlength=padded_offsets[-1]
        )
        for position in (start, start + length)
    )
    merged_starts, merged_ends = (
        np.flatnonzero(np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    span_offsets = np.searchsorted(merged_starts, padded_offsets)
    row_indices = offsets_to_parent_indices(span_offsets)
    merged_spans = to_list_array(
        to_struct_array(
            start=merged_starts - padded_offsets[row_indices],
            length=merged_ends - merged_starts,
        ),
        span_offsets,
    )

    byte_starts = words.starts[merged_starts - row_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[merged_ends - row_indices],
        words.byte_offsets[row_indices + 1],
    )
    remaining_data = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    remaining_texts = to_string_array(
        to_binary_array(
            remaining_data,
            words.byte_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
        )
    )
    removed_counts = np.diff(
        lengths_to_offsets(merged_ends - merged_starts)[span_offsets]
    )
    return [
        pc.if_else(texts.is_valid(), remaining_texts, None),
        pa.array(words.counts),
        pa.array(removed_counts),
        merged_spans,
    ]
