"""Remove duplicate passages using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus is partitioned into blocks, and every block serves as a reference for all documents. Parsing each document
against every full block would be quadratic, so the blocks first index their windows through the key exchange. It
tells a block which other block shares each window, and the block sends only those excerpts there. A block's
reference is then its own text plus the excerpts it received: everything in the corpus that can yield a long factor.

The blocks that own a window form a ring, and each sends only to its successor. A passage that occurs in a third of
all documents therefore costs one excerpt per block, and no block receives more windows than it contains.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.types import StructType

from tonnewise.llm.arrays import (
    merge_spans,
    bounds_to_segment_ids,
    find_run_bounds,
    reduce_sliding_windows,
    sum_segments,
)
from tonnewise.llm.blocks import BLOCK_BYTES, Blocks
from tonnewise.llm.directory import NO_RESPONSE, SharedKeyExchange, answers
from tonnewise.llm.texts import (
    SPANS_TYPE,
    WORD_BYTES,
    WordOffsets,
    build_span_lists,
    find_window_starts,
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs at another position.

    All occurrences are removed, including those within one document, and duplicates are detected on the original
    input. Words must match exactly, but the whitespace between them is ignored. Hashes only locate references and
    every factor is verified word by word, so a hash collision may miss a duplicate but never removes a word wrongly.

    Returns one row per input row: ``document`` (a struct of the other columns, to avoid name collisions), ``text``
    (the remaining text with its original whitespace), ``n_words``, ``n_removed`` and ``spans`` (the removed ranges as
    zero-based, end-exclusive word offsets). A null text stays null and has no words. Identical rows count as
    duplicates of each other. Ids are passed through and may be null. Empty input returns no rows. Texts are never
    split, so task memory grows with the longest text.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    input_df = docs.select(struct("*").dropFields("text").alias("document"), "text")
    blocks, total_bytes = Blocks.of_documents(
        input_df, xxhash64("document.doc_id", "text"), block_bytes
    )
    exchange = SharedKeyExchange(
        partial(_emit_window_keys, window=window),
        _find_first_owners,
        _respond_with_next_owners,
        np.int32,
        key_bytes=7,
    )
    requests = exchange.consult(blocks, total_bytes / WORD_BYTES)
    excerpts = blocks.each_with(
        requests, partial(_extract_excerpts, window=window), "block int, text binary"
    )
    result_fields = StructType.fromDDL(
        f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}"
    )
    schema = StructType([input_df.schema["document"], *result_fields])
    return blocks.each_with(
        excerpts, partial(_deduplicate_block, window=window), schema
    )


def _build_window_index(
    words: WordOffsets, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct window hashes, the window positions grouped by hash, and the group bounds."""
    positions = find_window_starts(words.bounds, window)
    keys = reduce_sliding_windows(hashes, window)[positions]
    order = np.argsort(keys)
    keys = keys[order]
    groups = find_run_bounds(keys)
    return keys[groups[:-1]], positions[order], groups


def _emit_window_keys(block: pa.Table, window: int) -> tuple[np.ndarray, None]:
    words = WordOffsets.of(block["text"])
    keys, _, _ = _build_window_index(words, words.hashes(), window)
    return keys, None


def _find_first_owners(holders: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(holders, groups[:-1])


def _respond_with_next_owners(
    holders: np.ndarray, groups: np.ndarray, heard: np.ndarray
) -> np.ndarray:
    """Return the successor of each owner in a shared window's ring.

    The last owner links to the first owner of the next relay, or wraps around to the first owner of this one.
    """
    group_ids = bounds_to_segment_ids(groups)
    shared = np.flatnonzero(((np.diff(groups) > 1) | (heard != NO_RESPONSE))[group_ids])
    shared = shared[np.argsort(group_ids[shared] << 32 | holders[shared])]
    ring_bounds = find_run_bounds(group_ids[shared])
    heads = shared[ring_bounds[:-1]]
    tails = shared[ring_bounds[1:] - 1]
    successors = np.full(len(holders), NO_RESPONSE)
    next_relay_owners = heard[group_ids[tails]]
    successors[shared[:-1]] = holders[shared[1:]]
    successors[tails] = np.where(
        next_relay_owners == NO_RESPONSE, holders[heads], next_relay_owners
    )
    return successors


def _extract_excerpts(block: pa.Table, requests: pa.Table, window: int) -> pa.Table:
    """Extract the excerpts of this block that other blocks need in their reference."""
    words = WordOffsets.of(block["text"])
    _, positions, groups = _build_window_index(words, words.hashes(), window)
    requested_ids, target_blocks = answers(requests)
    window_starts = np.minimum.reduceat(positions, groups[:-1])[requested_ids]
    # Offset the positions by target block, so that only windows with the same target are merged.
    offsets = target_blocks.astype(np.int64) << 32
    starts, ends, _ = merge_spans(
        offsets + window_starts,
        offsets + window_starts + window,
        offsets + words.text_of(window_starts),
    )
    first_words = starts & 0xFFFFFFFF
    last_words = (ends - 1) & 0xFFFFFFFF
    excerpts = words.texts.excerpts(words.starts[first_words], words.ends[last_words])
    return pa.table({"block": (starts >> 32).astype(np.int32), "text": excerpts})


def _deduplicate_block(block: pa.Table, excerpts: pa.Table, window: int) -> pa.Table:
    """Factorize a block's documents against its reference and remove the long factors."""
    num_docs = block.num_rows
    block_texts = block["text"].cast(pa.binary())
    words = WordOffsets.of(
        pa.chunked_array([*block_texts.chunks, *excerpts["text"].chunks], pa.binary())
    )
    bounds = words.bounds[: num_docs + 1]
    factors = np.array(
        list(find_long_factors(words, bounds[-1], window)), np.int64
    ).reshape(-1, 3)
    starts, lengths = factors[:, 0], factors[:, 2]
    starts, ends, text_ids = merge_spans(
        starts, starts + lengths, words.text_of(starts)
    )
    deduplicated = (
        words.texts.without(words.starts[starts], words.ends[ends - 1])
        .to_arrow()
        .slice(0, num_docs)
    )
    return pa.table(
        {
            "document": block["document"],
            "text": pc.if_else(
                block_texts.is_valid(), deduplicated.cast(pa.string()), None
            ),
            "n_words": np.diff(bounds),
            "n_removed": sum_segments(
                ends - starts, np.searchsorted(text_ids, np.arange(num_docs + 1))
            ),
            "spans": build_span_lists(starts, ends, text_ids, bounds),
        }
    )


def find_long_factors(
    words: WordOffsets, parsed: int, window: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily factorize the first ``parsed`` words against all of ``words``, never matching a position to itself.

    Yields the position, source and length of each factor of at least ``window`` words; the gaps are literals.
    A factor is extended for as long as its source matches. A duplicate from another source may overlap its end,
    so parsing resumes at the first window that is not fully contained in the factor.
    """
    word_ids = words.numbers()
    _, positions, groups = _build_window_index(
        words, word_ids.astype(np.uint64), window
    )
    group_ids = bounds_to_segment_ids(groups)
    first, last = (
        ufunc.reduceat(positions, groups[:-1])[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    sources = np.full(len(word_ids), -1)
    sources[positions] = np.where(
        positions != last, last, np.where(first != last, first, -1)
    )
    matches = np.flatnonzero(sources[:parsed] >= 0)
    words_left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_ids)
    )

    cursor = 0
    while cursor < len(matches):
        position = matches[cursor]
        source = sources[position]
        length = _common_prefix_length(
            word_ids[position:],
            word_ids[source:],
            min(words_left[position], words_left[source]),
        )
        if length >= window:
            yield position, source, length
        cursor = matches.searchsorted(position + max(length - window, 0), "right")


def _common_prefix_length(left: np.ndarray, right: np.ndarray, limit: int) -> int:
    """Return the length of the common prefix, capped at ``limit``, in time proportional to the result."""
    start = 0
    while start < limit:
        end = min(2 * start + 256, limit)
        mismatches = left[start:end] != right[start:end]
        first_mismatch = mismatches.argmax()
        if mismatches[first_mismatch]:
            return start + first_mismatch
        start = end
    return limit
