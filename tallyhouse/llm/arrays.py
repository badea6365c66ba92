"""Executor-side NumPy utilities: flat views of Arrow columns, index ranges and hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process texts in batches of about this size so that per-byte arrays fit in the CPU cache. A longer
# text gets its own batch, so task memory scales with the longest text, not the Arrow batch size.
BATCH_BYTES = 256 * 1024

# The odd base of the rolling hash and the two SplitMix64 finalizer multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract possibly overlapping slices of ``data`` into an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data[concat_ranges(starts, lengths)]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def with_columns(record_batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Return the record batch with the given columns added or replaced."""
    return pa.record_batch(
        dict(zip(record_batch.column_names, record_batch.columns)) | columns
    )


def batch_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> list[slice]:
    """Split items into consecutive slices, each smaller than ``limit`` excluding its last item."""
    batch_starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // limit))
    return [slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)])]


def text_batch_slices(texts: pa.Array) -> list[slice]:
    """Return :func:`batch_slices` for non-null texts based on their byte lengths."""
    return batch_slices(np.diff(flatten_bytes(texts)[1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element of :func:`concat_ranges` belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def sliding_extreme(
    ufunc: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute ``np.minimum`` or ``np.maximum`` over each sliding window of ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class RollingHash:
    """64-bit Rabin-Karp rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray):
        weighted = (symbols + np.uint64(1)) * np.cumprod(
            np.full(len(symbols), _HASH_BASE, np.uint64)
        )
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._shifts = np.cumprod(
            np.full(len(self._sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of the symbols in each ``[start, end)`` range."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` symbols."""
        return self.between(slice(None, -window_size), slice(window_size, None))
