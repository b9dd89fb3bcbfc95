"""NumPy helpers for runs, ragged arrays and 64-bit hashing."""

import numpy as np

# The two multipliers of the SplitMix64 finaliser.
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on high-cardinality input."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty_ids = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty_ids])
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), non_empty_sums.dtype)
    totals[non_empty_ids] = non_empty_sums
    return totals


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Text ids must be assigned in position order."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_ids = text_ids[order]
    bounds = find_run_bounds(text_ids, np.cumsum(starts > np.roll(ends, 1)))
    return starts[bounds[:-1]], ends[bounds[1:] - 1], text_ids[bounds[:-1]]


def combined(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of unsigned 64-bit values into a 64-bit hash."""
    mixed = (left ^ (left >> 30)) * FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed += right
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def assign_hash_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its high bits, so that sorted hashes yield sorted bucket ids."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def reduce_sliding_windows(
    values: np.ndarray, width: int, combine_fn=combined, covered: int = 1
) -> np.ndarray:
    """Reduce each window of ``width`` positions in log2(width) steps. Each input value spans ``covered`` positions."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine_fn(values[:-step], values[step:])
        covered += step
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
