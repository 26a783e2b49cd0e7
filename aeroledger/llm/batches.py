"""Helpers for running vectorized transforms over a partition in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.columns import column
from aeroledger.workspace import materialize

# Vectorized transforms need tens of bytes of working memory per input byte.
CHUNK_BYTES = 1_500_000


class BatchTransform(NamedTuple):
    """A row-preserving transform that derives the columns in `fields` (name to type) from the `source` column."""

    source: str
    fields: Mapping[str, str]
    compute: Callable[[pa.Array], Sequence[pa.Array]]


class BroadcastModel[T]:
    """A size-bounded model that is broadcast once per executor and cached across tasks in each Python worker."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._cell = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self) -> T:
        """Return the process-local copy of the model, deserializing it on first access."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]


def extend(
    df: DataFrame,
    *transforms: BatchTransform,
    keep: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `transforms` in one Python worker and add their output columns. If `keep` is given, return only those columns."""
    schema_df = df
    for transform in transforms:
        schema_df = schema_df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in transform.fields.items()}
        )
    schema = (schema_df.select(*map(column, keep)) if keep else schema_df).schema
    input_cols, output_cols = df.columns, schema.names

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            arrays = dict(zip(input_cols, chunk.columns))
            for transform in transforms:
                arrays.update(
                    zip(transform.fields, transform.compute(arrays[transform.source]))
                )
            yield pa.record_batch(
                [arrays[name] for name in output_cols], names=output_cols
            )
        # Workers are reused across tasks and would otherwise hold on to unused Arrow memory while idle.
        pa.default_memory_pool().release_unused()

    # mapInArrow does not support column names that need quoting.
    return df.toDF(*(f"column{i}" for i in range(len(input_cols)))).mapInArrow(
        transform_batches, schema
    )


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `max_bytes` bytes or a single row, preserving row order."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            mid = batch.num_rows // 2
            yield from chunks([batch.slice(0, mid), batch.slice(mid)], max_bytes)
        elif batch.num_rows:
            yield batch


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared directory, then clean up its shuffle dependencies, which are no longer needed."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, including the final end offset. Null is treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(byte_strings: pa.Array) -> pa.Array:
    """Reinterpret byte strings as a string array without changing their bytes."""
    return byte_strings.cast(pa.binary()).view(pa.string())


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and their offsets. A null list is treated as empty."""
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous slices to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the slice that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
