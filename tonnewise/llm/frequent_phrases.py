"""Exact counts of all frequent phrases, using Toivonen's algorithm ("Sampling Large Databases", 1996).

1. Mine a sample of the texts with a lowered support threshold to generate candidate phrases.
2. Count the candidates and their negative border in a full pass. The border is the phrases that are not candidates
   although all their subphrases are. Together these are the phrases whose subphrases are all candidates, so the
   border is never materialized and maximum-length phrases do not need to be candidates themselves.
3. A frequent border phrase is a miss: longer phrases that contain it may not have been counted. Add it to the
   candidates and run another pass that counts only the newly eligible phrases, until no misses remain.

The candidate set grows with the corpus, so it is broadcast as a fixed-size Bloom filter. A false positive only causes
extra phrases to be counted, and phrases are grouped by their text, never by their hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from tonnewise.llm.arrays import (
    lengths_to_bounds,
    assign_hash_buckets,
    combined,
    bounds_to_segment_ids,
)
from tonnewise.llm.blocks import Blocks, checkpoint_and_release_shuffles
from tonnewise.llm.corpus import uniform
from tonnewise.llm.texts import TextBuffer, WordOffsets, split_batches_by_bytes
from tonnewise.operators.frames import union_all
from tonnewise.operators.tasks import get_shuffle_partitions, ensure_parallelism

# Punctuation and line breaks that end a phrase. Spaces and tabs only separate the words within one.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
IS_PHRASE_DELIMITER = np.array([byte in PHRASE_DELIMITERS for byte in range(256)])
WORD_BYTE_CLASSES = bytes(byte not in PHRASE_DELIMITERS + b" \t" for byte in range(256))

UNKNOWN_LANGUAGE = "und"


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for candidate generation. They affect performance, never the phrases found or their counts.

    Attributes:
        share: Fraction of the texts to sample.
        slack: Factor that lowers the sample's support threshold to make misses less likely.
        filter_bytes: Size of the Bloom filter, the only data that the driver collects and broadcasts.
        seed: Random seed for sampling.
    """

    share: float = 0.1
    slack: float = 0.7
    filter_bytes: int = 16 << 20
    seed: int = 0

    def threshold(self, min_count: int) -> int:
        """Return the minimum sample count for a candidate. It is at least 2, since 1 would admit every phrase."""
        return max(int(self.slack * self.share * min_count), 2)


DEFAULT_SAMPLING = SamplingConfig()


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Find every ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times per ``lang``.

    ASCII letters are lowercased, phrases never span ``PHRASE_DELIMITERS``, and overlapping occurrences all count.
    Returns the space-joined phrase, its number of ``words``, its exact ``count`` and ``counted_in``, the 1-based full
    pass that counted it. The empty phrase holds a language's total word count. Runs at most ``max_words`` full passes.

    Null text is treated as empty, a null language as ``und``, and duplicate rows are all counted. Empty input returns
    no rows. Other columns, including ids, are ignored. Task memory grows with the longest text.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be positive")
    texts_df = ensure_parallelism(
        docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    )
    sample_df = texts_df.where(
        uniform(lit("phrases"), lit(sampling.seed), col("text")) < sampling.share
    )
    candidates_df = _run_counting_pass(
        sample_df, _CountingPass(1, max_words - 1), sampling.threshold(min_count)
    )

    sc = docs.sparkSession.sparkContext
    bloom_filter = _add_to_bloom_filter(
        np.zeros(max(sampling.filter_bytes // 8, 1), np.uint64),
        candidates_df,
        max_words,
    )
    broadcast_filters, pass_results = [], []
    for pass_number in range(1, max_words + 1):
        broadcast_filters.insert(0, sc.broadcast(bloom_filter))
        # Each pass finalizes the counts for one more phrase length.
        frequent_df = _run_counting_pass(
            texts_df,
            _CountingPass(pass_number, max_words, *broadcast_filters[:2]),
            min_count,
        )
        pass_results.append(frequent_df.withColumn("counted_in", lit(pass_number)))
        updated_filter = (
            _add_to_bloom_filter(bloom_filter, frequent_df, max_words)
            if pass_number < max_words
            else bloom_filter
        )
        if np.array_equal(updated_filter, bloom_filter):
            break
        bloom_filter = updated_filter
    for broadcast_filter in broadcast_filters:
        broadcast_filter.destroy()
    return union_all(pass_results).select(
        "lang", "phrase", "words", "count", "counted_in"
    )


@dataclass(frozen=True)
class _HashedPhrases:
    """Phrase hashes for a batch of texts. ``hashes[k][i]`` hashes the language and the k + 1 words starting at word i."""

    words: WordOffsets
    hashes: list[np.ndarray]
    runs_on: np.ndarray

    @classmethod
    def of(cls, texts: pa.RecordBatch | pa.Table, max_words: int) -> Self:
        words = WordOffsets.of(pc.ascii_lower(texts["text"]), WORD_BYTE_CLASSES)
        follows_delimiter = np.zeros(len(words.starts) + 1, bool)
        follows_delimiter[
            np.searchsorted(
                words.starts, np.flatnonzero(IS_PHRASE_DELIMITER[words.texts.data])
            )
        ] = True
        follows_delimiter[words.bounds] = True
        word_hashes = words.hashes()
        hashes = [
            combined(
                _get_language_hashes(texts)[bounds_to_segment_ids(words.bounds)],
                word_hashes,
            )
        ]
        for length in range(1, max_words):
            hashes.append(combined(hashes[-1][:-1], word_hashes[length:]))
        return cls(words, hashes, ~follows_delimiter[1:-1])

    def in_reach(self, bloom_filter: Broadcast | None) -> Iterator[np.ndarray]:
        """Yield a mask per length of the phrases whose subphrases are all in ``bloom_filter`` (None matches all)."""
        is_eligible = np.ones(len(self.words.starts), bool)
        for hashes in self.hashes:
            yield is_eligible
            if bloom_filter:
                slots, bits = _bloom_filter_bits(hashes, len(bloom_filter.value))
                is_eligible = is_eligible & (bloom_filter.value[slots] & bits == bits)
            is_eligible = (
                is_eligible[:-1]
                & is_eligible[1:]
                & self.runs_on[: max(len(is_eligible) - 1, 0)]
            )

    def spelled_words(self) -> pa.Array:
        words = self.words
        word_bytes = words.texts.data[words.texts.covered_by(words.starts, words.ends)]
        return TextBuffer(
            word_bytes, lengths_to_bounds(words.ends - words.starts)
        ).to_arrow()


@dataclass(frozen=True)
class _CountingPass:
    """Counts the phrases eligible under the current Bloom filter (``proposed``) but not the previous (``before``)."""

    shortest: int
    longest: int
    proposed: Broadcast | None = None
    before: Broadcast | None = None

    def parcels(
        self, batches: Iterator[pa.RecordBatch], blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate counts per batch, packing phrases with the same block, language and count into one row."""
        for batch in split_batches_by_bytes(batches):
            languages = batch["lang"].dictionary_encode()
            for text_indices, hashes, phrases in self._occurrences(batch):
                block_ids = assign_hash_buckets(hashes, blocks).astype(np.int32)
                occurrences = pa.table(
                    {
                        "block": block_ids,
                        "lang": languages.indices.take(text_indices),
                        "phrase": phrases,
                    }
                )
                counts = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                grouped = counts.group_by(
                    ["block", "lang", "count_all"], False
                ).aggregate([("phrase", "list")])
                packed = {
                    "block": grouped["block"],
                    "lang": languages.dictionary.take(grouped["lang"]),
                    "count": grouped["count_all"],
                    "phrases": pc.binary_join(grouped["phrase_list"], b"\n"),
                }
                yield from pa.table(packed).to_batches()
        pa.default_memory_pool().release_unused()

    def _occurrences(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """For each length, yield the text index, hash and phrase string of every occurrence to count."""
        phrases = _HashedPhrases.of(batch, self.longest)
        words = phrases.spelled_words()
        text_indices = bounds_to_segment_ids(phrases.words.bounds)
        if self.proposed and not self.before:
            yield text_indices, _get_language_hashes(batch)[text_indices], pa.repeat(
                b"", len(text_indices)
            )
        previous_masks = (
            phrases.in_reach(self.before) if self.before else repeat(np.False_)
        )
        for length, is_eligible, already_counted in zip(
            range(1, self.longest + 1), phrases.in_reach(self.proposed), previous_masks
        ):
            if length >= self.shortest:
                starts = np.flatnonzero(is_eligible & ~already_counted)
                phrase_strings = pc.binary_join_element_wise(
                    *[words.take(starts + offset) for offset in range(length)], b" "
                )
                yield text_indices[starts], phrases.hashes[length - 1][
                    starts
                ], phrase_strings


def _run_counting_pass(
    texts_df: DataFrame, counting_pass: _CountingPass, min_count: int
) -> DataFrame:
    """Run a pass and checkpoint the phrases found at least ``min_count`` times, each with its hash ``block``."""
    partial_counts_df = _with_language_hash(texts_df).mapInArrow(
        partial(counting_pass.parcels, blocks=get_shuffle_partitions(texts_df)),
        "block int, lang string, count bigint, phrases binary",
    )
    exploded_df = Blocks.addressed(partial_counts_df).rows.withColumn(
        "phrase", expr(r"explode(split(string(phrases), '\n'))")
    )
    totals_df = exploded_df.groupBy("block", "lang", "phrase").agg(
        F.sum("count").alias("count")
    )
    word_count_expr = "IF(phrase = '', 0, size(split(phrase, ' '))) AS words"
    return checkpoint_and_release_shuffles(
        totals_df.where(col("count") >= min_count).selectExpr("*", word_count_expr)
    )


def _add_to_bloom_filter(
    bloom_filter: np.ndarray, phrases_df: DataFrame, max_words: int
) -> np.ndarray:
    """Return a copy of ``bloom_filter`` that also contains the phrases short enough to be part of a longer one.

    Blocks and slots are both derived from the high bits of the hash, so each block fills its own contiguous segment.
    """
    num_slots = len(bloom_filter)

    def build_segment(block: pa.Table) -> pa.Table:
        phrases = _HashedPhrases.of(block, max_words - 1)
        lengths = block["words"].to_numpy()
        starts = phrases.words.bounds[:-1]
        phrase_hashes = [
            hashes[starts[lengths == length]]
            for length, hashes in enumerate(phrases.hashes, start=1)
        ]
        slots, bits = _bloom_filter_bits(np.concatenate(phrase_hashes), num_slots)
        segment = np.zeros(np.ptp(slots) + 1, np.uint64)
        np.bitwise_or.at(segment, slots - slots.min(), bits)
        return pa.table({"first": [slots.min()], "bits": [segment.tobytes()]})

    subphrases_df = phrases_df.where(
        col("words").between(1, max_words - 1)
    ).withColumnRenamed("phrase", "text")
    segments_df = Blocks.addressed(_with_language_hash(subphrases_df)).each(
        build_segment, "first bigint, bits binary"
    )
    updated_filter = bloom_filter.copy()
    for offset, bits in segments_df.collect():
        updated_filter[offset : offset + len(bits) // 8] |= np.frombuffer(
            bits, np.uint64
        )
    return updated_filter


def _bloom_filter_bits(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's slot index and two-bit mask in a Bloom filter of ``num_slots`` 64-bit slots."""
    return assign_hash_buckets(hashes, num_slots), 1 << (hashes & 63) | 1 << (
        hashes >> 6 & 63
    )


def _with_language_hash(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("lang_hash", xxhash64("lang"))


def _get_language_hashes(texts: pa.RecordBatch | pa.Table) -> np.ndarray:
    return texts["lang_hash"].to_numpy().view(np.uint64)
