"""Helpers for vectorised text processing on Arrow batches as flat numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def get_binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based value offsets and the data buffer of a binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``column`` data exceeds ``target_bytes`` by at most the size of the last value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, stop in zip(
            *find_run_boundaries((np.cumsum(sizes) - sizes) // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_boundaries(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of equal rows."""
    boundaries = np.append(np.flatnonzero(changes(*columns)), len(columns[0]))
    return boundaries[:-1], boundaries[1:]


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array, with each list beginning at an offset in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
