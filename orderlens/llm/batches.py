"""Vectorized text helpers for Arrow batches: slicing, tokenization, hashing and array packing."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Intermediate arrays are about 30x the size of the input text, so limit the bytes per slice.
SLICE_BYTES = 1 << 21
_ROW_BYTES = 64
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

ArrowColumn = pa.Array | pa.ChunkedArray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from split_by_label(
            batch, np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // slice_bytes
        )


def split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same label."""
    for start, stop in pairwise([*np.flatnonzero(run_starts(labels)), len(batch)]):
        yield batch.slice(start, stop - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a text column with the ``output_ddl`` columns by applying ``func`` to each slice."""
    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, slice_bytes):
            passthrough = batch.drop_columns([column]).columns
            yield pa.record_batch([*passthrough, *func(batch[column])], names=names)

    return df.mapInArrow(map_batches, schema)


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


class _SelfContainedPickle(NamedTuple):
    """Unpickles as its value. A plain broadcast would need this package on the executors."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def pack(values: np.ndarray, offsets: Sequence[int]) -> pa.Array:
    """Pack each array segment into a binary value, which Spark can transfer without parsing."""
    byte_offsets = (np.asarray(offsets, np.int64) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(column: ArrowColumn, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into a flat array and its row offsets."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_text_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of all texts, each space-terminated. Nulls are empty."""
    filled = texts.cast(pa.string()).fill_null("")
    return unpack(pc.binary_join_element_wise(filled, "", " "), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """A batch of texts tokenized on ASCII whitespace (spaces, tabs, and line or page breaks)."""

    data: np.ndarray
    text_bytes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_words: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn) -> "Words":
        """Compute each word's bounds in ``data`` and each text's byte and word offsets."""
        data, byte_offsets = concat_text_bytes(texts)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word by summing the hashes of its chunks of up to 8 bytes."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix(
                mix(uint64_view[starts] << excess_bits) + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_offsets = counts_to_offsets(tail_counts)[:-1]
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(tail_offsets, tail_counts) + 1
        )
        tail_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_offsets)
        return hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` consecutive values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes
