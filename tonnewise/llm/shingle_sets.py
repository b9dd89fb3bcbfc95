"""Build each document's set of word shingles, sorted in one global order from rarest to most frequent.

The key exchange computes each shingle's document frequency. Shingles unique to one document cannot contribute to an
overlap, so they only count towards the set size, and a set with too many of them cannot match any other.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tonnewise.llm.arrays import (
    lengths_to_bounds,
    combined,
    distinct,
    bounds_to_segment_ids,
    ranges,
    reduce_sliding_windows,
    sum_segments,
)
from tonnewise.llm.blocks import Blocks, checkpoint_and_release_shuffles
from tonnewise.llm.corpus import MEMBER_KEY_TYPE, member_key
from tonnewise.llm.directory import NO_RESPONSE, SharedKeyExchange, answers
from tonnewise.llm.texts import WORD_BYTES, WordOffsets, find_window_starts

# A token packs the bit length of a shingle's frequency above the low bits of its hash, so tokens sort rarest first.
HASH_BITS = 58

DIGEST_COLUMNS = ["low_digest", "high_digest"]


def ordered_sets(
    docs: DataFrame, shingle_size: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Return one checkpointed row per input row: its ``member`` key and its set's ``size`` and ``DIGEST_COLUMNS``.

    If at least ``threshold_percent`` percent of a set's shingles occur in other sets, the row also has those shingles
    as sorted ``tokens`` and their minimum hash as ``anchor``.
    """
    keyed_df = docs.select(member_key().alias("member"), "text")
    blocks, total_bytes = Blocks.of_documents(keyed_df, xxhash64("member"), block_bytes)
    extractor = _ShingleExtractor(shingle_size, threshold_percent)
    exchange = SharedKeyExchange(
        extractor.offer,
        _sum_partial_counts,
        _respond_with_total_counts,
        np.uint8,
        key_bytes=4,
    )
    frequencies = exchange.consult(blocks, total_bytes / WORD_BYTES)
    schema = f"member {MEMBER_KEY_TYPE}, size bigint, low_digest bigint, high_digest bigint, anchor bigint, tokens array<bigint>"
    return checkpoint_and_release_shuffles(
        blocks.each_with(frequencies, extractor.ordered_sets, schema)
    )


@dataclass(frozen=True)
class _ShingleExtractor:
    """Implements the two passes over the text: counting shingles, then building the ordered sets."""

    words: int
    percent: int

    def sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's sorted distinct shingles, each text's set as indices into them, and the set bounds."""
        words = WordOffsets.of(pc.ascii_lower(block["text"]))
        word_counts = np.diff(words.bounds)
        # Zero-pad non-empty texts that are shorter than a shingle, so they yield exactly one.
        bounds = lengths_to_bounds(
            np.where(word_counts > 0, np.maximum(word_counts, self.words), 0)
        )
        padded_hashes = np.zeros(bounds[-1], np.uint64)
        padded_hashes[ranges(bounds[:-1], word_counts)] = words.hashes()
        starts = find_window_starts(bounds, self.words)
        shingles, shingle_ids = np.unique(
            reduce_sliding_windows(padded_hashes, self.words)[starts],
            return_inverse=True,
        )
        pairs = distinct(bounds_to_segment_ids(bounds)[starts] << 32 | shingle_ids)
        return (
            shingles,
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs >> 32, np.arange(len(bounds))),
        )

    def offer(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Emit each shingle with its document frequency in this block, capped at 255."""
        shingles, shingle_ids, _ = self.sets(block)
        return shingles, np.minimum(np.bincount(shingle_ids), 255)

    def ordered_sets(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each set's size and 128-bit digest, plus sorted shared tokens and minimum hash if it could match."""
        shingles, shingle_ids, bounds = self.sets(block)
        freq_buckets = np.zeros(len(shingles), np.int64)
        shared_ids, counts = answers(responses)
        freq_buckets[shared_ids] = np.minimum(np.frexp(counts)[1], 31)
        hashes = shingles[shingle_ids]
        freq_buckets = freq_buckets[shingle_ids]
        sizes = np.diff(bounds)

        token_counts = sum_segments(freq_buckets > 0, bounds)
        token_counts[100 * token_counts < self.percent * sizes] = 0
        is_token = np.repeat(token_counts > 0, sizes) & (freq_buckets > 0)
        short_hashes = (hashes[is_token] & (1 << HASH_BITS) - 1).view(np.int64)
        tokens = freq_buckets[is_token] << HASH_BITS | short_hashes
        token_bounds = lengths_to_bounds(token_counts)
        anchors = np.zeros(len(sizes), np.int64)
        for row in np.flatnonzero(token_counts):
            tokens[token_bounds[row] : token_bounds[row + 1]].sort()
            anchors[row] = short_hashes[token_bounds[row] : token_bounds[row + 1]].min()
        return pa.table(
            {
                "member": block["member"],
                "size": sizes,
                "low_digest": sum_segments(hashes, bounds).view(np.int64),
                "high_digest": sum_segments(combined(hashes, 0), bounds).view(np.int64),
                "anchor": pa.array(anchors, mask=token_counts == 0),
                "tokens": pa.ListArray.from_arrays(
                    token_bounds.astype(np.int32), tokens
                ),
            }
        )


def _sum_partial_counts(counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.minimum(sum_segments(counts, groups), 255)


def _respond_with_total_counts(
    counts: np.ndarray, groups: np.ndarray, heard: np.ndarray
) -> np.ndarray:
    """Return the total count of each shingle found in more than one text. All of its owners get the same count."""
    totals = np.where(
        heard == NO_RESPONSE, sum_segments(counts, groups).astype(np.int64), heard
    )
    return np.repeat(np.where(totals > 1, totals, NO_RESPONSE), np.diff(groups))
