"""Byte-level operations on Arrow string buffers in a task, avoiding a Python object per word."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

# Arrays derived from a slice use roughly 20 times its size in memory.
SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HAS_GLIBC = platform.libc_ver()[0] == "glibc"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``2 * SLICE_BYTES`` unless the session already sets a limit.

    Each batch is copied several times off-heap on its way to Python, and that memory is not
    released. The setting is not restored because DataFrames are evaluated lazily, after the
    operator has returned.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def release_free_memory() -> None:
    """Release unused memory held by the Arrow and glibc allocators to the operating system.

    Python workers are reused across tasks. Each allocator would otherwise retain its peak
    allocation, and those peaks add up over the stages of a long job.
    """
    pa.default_memory_pool().release_unused()
    if _HAS_GLIBC:
        ctypes.CDLL(None).malloc_trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in order, in slices of at most ``SLICE_BYTES`` plus one text.

    If the batch spans multiple slices, unused memory from earlier work is released first.
    """
    _, offsets = bytes_and_offsets(texts)
    split_indices = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1
    if len(split_indices):
        release_free_memory()
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span.

    Hashing is vectorised, except for the few spans over 16 bytes, which are hashed individually.
    """
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    tail = uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
    hashes = mix64((mix64(head) + lengths.astype(np.uint64)) ^ mix64(~tail))
    long_indices = np.flatnonzero(lengths > 16)
    view = memoryview(padded)
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(view[start:end]) for start, end in long_spans
    ]
    return hashes
