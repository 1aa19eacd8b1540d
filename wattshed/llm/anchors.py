"""Content-defined segmentation, so that identical byte windows can be shuffled to the same partition.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings. Identical windows have the
same anchor, and adjacent windows usually do. A segment is a run of consecutive windows that share an anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_POSITION_BITS = 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_RUN_LENGTH = 512


class Segments(NamedTuple):
    """Parallel arrays of each segment's row index, offset in the row, window count, anchor and repeated-anchor flag."""

    rows: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    holds_anchor_twice: np.ndarray


def split_into_segments(
    texts: pa.Array, window_size: int, anchor_length: int
) -> Segments:
    """Segment each byte string in a batch independently, covering every window exactly once."""
    binary = texts.cast(pa.large_binary())
    bounds = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    starts, anchors = _find_anchor_changes(
        np.frombuffer(binary.buffers()[2], np.uint8), bounds, window_size, anchor_length
    )
    rows = bounds.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], bounds[-1]), bounds[rows + 1] - window_size + 1
    )
    is_valid = starts < ends
    rows, offsets, window_counts, anchors = (
        arr[is_valid] for arr in (rows, starts - bounds[rows], ends - starts, anchors)
    )

    # Periodic text repeats the same anchor. Merge these runs, up to a maximum length.
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (
        (np.diff(rows) != 0)
        | (np.diff(anchors) != 0)
        | (np.diff(offsets // _MAX_RUN_LENGTH) != 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    is_merged = np.diff(run_starts, append=len(rows)) > 1
    return Segments(
        rows[run_starts],
        offsets[run_starts],
        np.add.reduceat(window_counts, run_starts),
        anchors[run_starts],
        is_merged,
    )


def _find_anchor_changes(
    data: np.ndarray, bounds: np.ndarray, window_size: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets in ``data`` where a text starts or the minimizer position changes, and the anchor at each."""
    positions = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
    position_mask = positions[-1]
    step = len(positions) - window_size
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for window_start in range(bounds[0], bounds[-1] - window_size + 1, step):
        chunk_start = max(window_start - 1, bounds[0])
        chunk = data[
            chunk_start : min(window_start + step + window_size - 1, bounds[-1])
        ]
        hashes = _rolling_reduce(
            chunk.astype(np.uint64), length, _extend_hash
        ) * np.uint64(_MULTIPLIER)
        packed_keys = hashes & ~position_mask | positions[: len(hashes)]
        minimizers = _rolling_reduce(
            packed_keys,
            window_size - length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        is_change = np.append(False, minimizers[1:] != minimizers[:-1])
        is_change[
            bounds[
                slice(
                    *bounds.searchsorted([window_start, chunk_start + len(minimizers)])
                )
            ]
            - chunk_start
        ] = True
        change_indices = np.flatnonzero(is_change)
        starts.append(change_indices + chunk_start)
        anchors.append(hashes[minimizers[change_indices] & position_mask])
    return np.concatenate(starts), np.concatenate(anchors).view(np.int64)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], covered)
        covered += shift
    return values


def _extend_hash(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(_MULTIPLIER, covered, 2**64)) + right
