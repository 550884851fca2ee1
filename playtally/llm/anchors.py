"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A *window* is a fixed-length byte string. Its *anchor* is the shorter substring with the smallest hash, with ties
going to the leftmost (a minimizer: Roberts et al., 2004). The anchor depends only on the window's bytes. Adjacent
windows usually share an anchor, and the bytes spanned by each such run of windows form a *segment*. Every window
belongs to exactly one segment, and no segment contains duplicate windows.
"""

from typing import NamedTuple

import numpy as np

from playtally.llm.arrays import run_starts, mix_hashes

# Number of windows processed per chunk, chosen so that their arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**17 - 1)
MAX_WINDOW = 2**16


class Segments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at each position by combining the hashes of its two halves."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        step = min(width, length - width)
        hashes = mix_hashes(hashes[:-step] + np.uint64(width)) + hashes[step:]
        width = width + step
    return mix_hashes(hashes)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of windows whose anchor differs from the previous window's, and their anchor hashes."""
    chunk_results = []
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            anchor_length,
        )
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed, window_size - anchor_length + 1)
        changes = run_starts(minimizers)
        positions = (minimizers[changes] & _POSITION_MASK).astype(np.int64)
        chunk_results.append(
            (
                chunk_start + changes,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    changes, positions, anchors = map(np.concatenate, zip(*chunk_results))
    unique_indices = run_starts(positions)
    return changes[unique_indices], anchors[unique_indices]


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Split each row of a ragged byte array into segments; ``start`` is relative to the start of the row."""
    if len(data) < window_size:
        return Segments(*np.empty((4, 0), np.int64))
    changes, anchors = _anchor_changes(data, window_size, anchor_length)
    boundaries = np.union1d(changes, offsets)
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    lengths = np.minimum(boundaries[1:] - 1 + window_size, offsets[rows + 1]) - starts
    has_full_window = lengths >= window_size
    starts = starts[has_full_window]
    rows = rows[has_full_window]
    anchor_indices = np.searchsorted(changes, starts, "right") - 1
    return Segments(
        rows, starts - offsets[rows], lengths[has_full_window], anchors[anchor_indices]
    )
