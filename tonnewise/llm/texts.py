"""Store a task's texts in one contiguous byte array, to avoid creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonnewise.llm.arrays import (
    lengths_to_bounds,
    combined,
    read_uint64_windows,
    ranges,
    find_run_bounds,
    sum_segments,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup table of byte classes for word splitting. Class 0 marks a delimiter.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))

# Typical word size in bytes, including the trailing space. Used to estimate the number of keys in a corpus.
WORD_BYTES = 6

LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which may overlap, as a binary column."""
        return pa.array(
            [self.data[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )

    def covered_by(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes covered by the given ranges, which must be sorted and disjoint."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return a copy without the given byte ranges, which must be sorted, disjoint and each within one text."""
        cumulative_removed = lengths_to_bounds(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return type(self)(
            self.data[~self.covered_by(starts, ends)], self.bounds - cumulative_removed
        )


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of the words in ``texts``; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, class_table: bytes = WORD_BYTE_CLASSES
    ) -> Self:
        """Split the texts into runs of bytes of the same class, dropping delimiters (class 0)."""
        texts = TextBuffer.of(column)
        byte_classes = np.frombuffer(
            texts.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            texts,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, texts.bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across tasks."""
        uint64_windows = read_uint64_windows(self.texts.data)
        lengths = self.ends - self.starts
        hashes = combined(
            uint64_windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
            lengths.view(np.uint64),
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * ranges(1, tail_counts)
        tail_chunks = (
            uint64_windows[self.starts[word_indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += sum_segments(
            combined(tail_chunks, offsets.view(np.uint64) << 32),
            lengths_to_bounds(tail_counts),
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free integer ids, valid only within these texts."""
        word_data = self.texts.data[self.texts.covered_by(self.starts, self.ends)]
        return (
            TextBuffer(word_data, lengths_to_bounds(self.ends - self.starts))
            .to_arrow()
            .dictionary_encode()
            .indices.to_numpy()
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def find_window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of ``width`` elements that fits within a single segment."""
    return ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def build_span_lists(
    starts: np.ndarray, ends: np.ndarray, text_ids: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Convert sorted spans to a ``SPANS_TYPE`` column with one row per text and offsets relative to that text."""
    spans = pa.StructArray.from_arrays(
        [starts - bounds[text_ids], ends - bounds[text_ids]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(len(bounds))).astype(np.int32), spans
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(find_run_bounds(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)
