"""NumPy views of Arrow columns. A *ragged* array is a flat array of values plus row offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio constant, whose multiples are evenly distributed.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys in ascending order, returning the keys and their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # np.sort is vectorised, so packing the index into the key's spare bits is faster than argsort.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (2**index_bits - 1)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values."""
    mixed = hashes * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def to_ragged_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a ragged byte array."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column containing the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(parts.values, "")
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(np.asarray(is_word))[np.asarray(parts.offsets)],
    )
