"""Remove duplicate byte strings using a distributed suffix array (as in Lee et al., 2022).

Only suffixes that share a long prefix need to be co-located, so the array is partitioned by content and no step
shuffles one record per byte:

1. Each suffix is keyed by its *seed* (minimizer), the substring with the minimum hash in its first ``length`` bytes.
   Equal prefixes have equal seeds. The key exchange assigns each repeated seed a *group* id derived from one of its
   locations. Neighbouring suffixes therefore usually share a group and are shuffled together as one text segment.
2. Groups are partitioned into shards. Each shard's suffixes are sorted with the difference-cover algorithm, and
   adjacent ones are compared byte by byte.
3. A group too large for one shard is salted across several. Each of these forwards one suffix per distinct prefix
   to another pass, which uses the whole prefix as the seed. This repeats until no group is too large.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, pmod, xxhash64

from tonnewise.llm.arrays import (
    combined,
    read_uint64_windows,
    merge_spans,
    ranges,
    find_run_bounds,
    reduce_sliding_windows,
)
from tonnewise.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    checkpoint_and_release_shuffles,
    count_text_bytes,
)
from tonnewise.llm.difference_cover import build_suffix_array
from tonnewise.llm.directory import NO_RESPONSE, SharedKeyExchange, answers
from tonnewise.llm.texts import (
    SPANS_TYPE,
    TextBuffer,
    build_span_lists,
    find_window_starts,
)
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import join_skewed_lookup, broadcast_if_small

SHARD_BYTES = 256 << 10

# Ratio of shard size to segment size. The text range that maps to one group id is also one segment long.
SEGMENTS_PER_SHARD = 64

# A group with more segments than this is salted, however short they are.
MAX_SEGMENTS_PER_GROUP = 128

# Number of suffixes per seed selection batch, which keeps the working set in the CPU cache.
SEED_BATCH_SIZE = 1 << 15

SEGMENT_SCHEMA = "home int, position bigint, group bigint, text binary"
SHARD_RESULT_SCHEMA = "home int, position bigint, end bigint, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document. Duplicates are detected on
    the original input and never cross document boundaries. Hashes only route suffixes, so the result is exact.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as zero-based,
    end-exclusive byte offsets) and ``kept`` (the remaining bytes; binary, because a span may end mid-character).
    A null text is treated as empty. Identical rows count as duplicates of each other. Ids are passed through and may
    be null, other columns are ignored, and empty input returns no rows. A text of any length is sorted in segments,
    but is read and returned by a single task.
    """
    if length < 8 or shard_bytes < 8 * length:
        raise ValueError("length must be at least 8, and a shard at least 8 times that")
    input_df = docs.select("doc_id", "text")
    source_blocks, total_bytes = Blocks.of_documents(
        input_df, xxhash64("doc_id", "text"), block_bytes
    )

    blocks, span_dfs = source_blocks, []
    for pass_index in count():
        seed_bytes = length if pass_index else max(length // 3, 8)
        router = _SeedRouter(
            length, seed_bytes, shard_bytes // SEGMENTS_PER_SHARD, pass_index
        )
        exchange = SharedKeyExchange(
            router.offer,
            _reduce_min_location,
            _respond_with_group_ids,
            np.uint32,
            key_bytes=5,
        )
        groups = exchange.consult(blocks, 2 * total_bytes / (length - seed_bytes + 2))
        segments_df = blocks.each_with(groups, router.stretches, SEGMENT_SCHEMA)
        shards = _assign_shards(
            checkpoint_and_release_shuffles(segments_df), shard_bytes, pass_index
        )
        results_df = checkpoint_and_release_shuffles(
            shards.each(
                partial(_find_shard_repeats, length=length), SHARD_RESULT_SCHEMA
            )
        )
        span_dfs.append(
            results_df.where("text IS NULL").selectExpr(
                "home AS block", "position", "end"
            )
        )

        forwarded_df = results_df.where("text IS NOT NULL").drop("end")
        total_bytes = count_text_bytes(forwarded_df)
        if not total_bytes:
            break
        # Later passes emit one key per byte, so each block gets less text.
        blocks = Blocks.of(
            forwarded_df, xxhash64("home", "position"), 8 * total_bytes / block_bytes
        )
    schema = f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, spans {SPANS_TYPE}, kept binary"
    return source_blocks.each_with(union_all(span_dfs), _remove_spans, schema)


def _get_texts_with_locations(
    block: pa.Table,
) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    """Return a block's texts, each text's source block id, and its byte offset in that block's sorted texts."""
    if "home" in block.column_names:
        return (
            TextBuffer.of(block["text"]),
            block["home"].to_numpy(),
            block["position"].to_numpy(),
        )
    texts = TextBuffer.of(block.sort_by("text")["text"])
    return texts, block["block"].to_numpy(), texts.bounds[:-1]


@dataclass(frozen=True)
class _SeedRouter:
    """Routes suffixes to groups by their seed for a single pass."""

    length: int
    seed_bytes: int
    stretch_bytes: int
    number: int

    def seeded_runs(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start, end and seed hash of each run of suffixes that share a seed position.

        Suffixes shorter than ``length`` bytes are excluded.
        """
        uint64_windows = read_uint64_windows(texts.data)
        num_candidates = self.length - self.seed_bytes + 1
        position_mask = np.uint64(
            2 ** (SEED_BATCH_SIZE + num_candidates).bit_length() - 1
        )
        num_suffixes = max(len(texts.data) - self.length + 1, 0)
        batch_results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for start in range(0, num_suffixes, SEED_BATCH_SIZE):
            end = min(start + SEED_BATCH_SIZE, num_suffixes)
            hashes = reduce_sliding_windows(
                combined(uint64_windows[start : end + self.length - 8].copy(), 0),
                self.seed_bytes,
                covered=8,
            )
            # Pack the position into the low bits, so that ties on the minimum hash resolve to the leftmost one.
            packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
            minimizers = reduce_sliding_windows(packed, num_candidates, np.minimum)
            run_starts = find_run_bounds(minimizers)[:-1]
            seed_positions = (minimizers[run_starts] & position_mask).view(np.int64)
            batch_results.append(
                (start + run_starts, start + seed_positions, hashes[seed_positions])
            )
        run_starts, seed_positions, seeds = map(np.concatenate, zip(*batch_results))

        merged_bounds = find_run_bounds(seed_positions)
        text_ids = texts.text_at(seed_positions[merged_bounds[:-1]])
        suffix_bounds = np.append(run_starts, num_suffixes)[merged_bounds]
        run_starts = np.maximum(suffix_bounds[:-1], texts.bounds[text_ids])
        run_ends = np.minimum(
            suffix_bounds[1:], texts.bounds[text_ids + 1] - self.length + 1
        )
        is_valid = run_starts < run_ends
        return (
            text_ids[is_valid],
            run_starts[is_valid],
            run_ends[is_valid],
            combined(seeds[merged_bounds[:-1]][is_valid], 0),
        )

    def offer(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Emit each seed with its minimum location hash in this block. The lowest bit flags multiple occurrences."""
        texts, block_ids, positions = _get_texts_with_locations(block)
        text_ids, run_starts, _, seeds = self.seeded_runs(texts)
        segment_ids = (run_starts - texts.bounds[text_ids]) // self.stretch_bytes
        block_hashes = combined(block_ids.astype(np.uint64), self.number)[text_ids]
        location_hashes = (
            combined(block_hashes, (positions[text_ids] + segment_ids).view(np.uint64))
            >> 33
            << 1
        )
        order = np.argsort(seeds)
        groups = find_run_bounds(seeds[order])
        return seeds[order[groups[:-1]]], _reduce_min_location(
            location_hashes[order], groups
        )

    def stretches(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the suffixes with a repeated seed as text segments that cover their first ``length`` bytes."""
        texts, block_ids, positions = _get_texts_with_locations(block)
        text_ids, run_starts, ends, seeds = self.seeded_runs(texts)
        unique_seeds, seed_ids = np.unique(seeds, return_inverse=True)
        group_ids = np.full(len(unique_seeds), -1)
        repeated_seed_ids, assigned_group_ids = answers(responses)
        group_ids[repeated_seed_ids] = assigned_group_ids
        group_ids = group_ids[seed_ids]

        merged_bounds = find_run_bounds(text_ids, group_ids)
        has_group = group_ids[merged_bounds[:-1]] >= 0
        run_ids = merged_bounds[:-1][has_group]
        ends = ends[merged_bounds[1:] - 1][has_group]
        segment_counts = -((run_starts[run_ids] - ends) // self.stretch_bytes)
        run_ids = np.repeat(run_ids, segment_counts)
        starts = run_starts[run_ids] + ranges(0, segment_counts) * self.stretch_bytes
        ends = np.minimum(starts + self.stretch_bytes, np.repeat(ends, segment_counts))
        return pa.table(
            {
                "home": block_ids[text_ids[run_ids]],
                "position": positions[text_ids[run_ids]]
                + starts
                - texts.bounds[text_ids[run_ids]],
                "group": group_ids[run_ids],
                "text": texts.excerpts(starts, ends + self.length - 1),
            }
        )


def _reduce_min_location(places: np.ndarray, groups: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(places, groups[:-1]) | (np.diff(groups) > 1)


def _respond_with_group_ids(
    places: np.ndarray, groups: np.ndarray, heard: np.ndarray
) -> np.ndarray:
    """Return the minimum location hash of each repeated seed as its group id."""
    min_locations = _reduce_min_location(places, groups).astype(np.int64)
    group_ids = np.where(
        (heard == NO_RESPONSE) & (min_locations & 1 == 1), min_locations >> 1, heard
    )
    return np.repeat(group_ids, np.diff(groups))


def _assign_shards(segments_df: DataFrame, shard_bytes: int, pass_index: int) -> Blocks:
    """Partition segments into shards by group, spreading oversized groups over several and marking them ``salted``."""
    load_factor = greatest(
        F.sum(F.length("text")) / shard_bytes, F.count("*") / MAX_SEGMENTS_PER_GROUP
    )
    salt_counts_df = segments_df.groupBy("group").agg(ceil(load_factor).alias("parts"))
    salted_df = join_skewed_lookup(
        segments_df, broadcast_if_small(salt_counts_df.where("parts > 1")), ["group"]
    )
    salt = pmod(xxhash64("home", "position", lit(pass_index)), "parts")
    salted_df = salted_df.select(
        "home",
        "position",
        "text",
        salt.isNotNull().alias("salted"),
        xxhash64("group", salt).alias("part"),
    )
    return Blocks.of(
        salted_df, col("part"), count_text_bytes(segments_df) / shard_bytes
    )


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans (null ``text``) and the segments for the next pass (non-null ``text``)."""
    shard = shard.sort_by([("home", "ascending"), ("position", "ascending")])
    encoded = shard["text"].combine_chunks().dictionary_encode()
    texts = TextBuffer.of(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    _, first_rows, text_counts = np.unique(
        text_ids, return_index=True, return_counts=True
    )

    is_long_enough = np.zeros(len(texts.data), bool)
    is_long_enough[find_window_starts(texts.bounds, length)] = True
    suffixes = build_suffix_array(texts.data.astype(np.int64) + 1)
    suffixes = suffixes[is_long_enough[suffixes]]
    prefix_bounds = _find_equal_prefix_runs(texts.data, suffixes, length)
    repeated = suffixes[np.repeat(np.diff(prefix_bounds) > 1, np.diff(prefix_bounds))]
    representatives = np.minimum.reduceat(suffixes, prefix_bounds[:-1])
    forwarded = representatives[
        shard["salted"].to_numpy()[first_rows][texts.text_at(representatives)]
    ]

    block_ids = shard["home"].to_numpy()
    positions = shard["position"].to_numpy()

    def suffixes_to_spans(suffix_starts: np.ndarray, with_text: bool) -> pa.Table:
        suffix_starts = np.sort(suffix_starts)
        run_bounds = find_run_bounds(suffix_starts - np.arange(len(suffix_starts)))
        starts = suffix_starts[run_bounds[:-1]]
        ends = suffix_starts[run_bounds[1:] - 1] + length
        return build_span_table(
            first_rows[texts.text_at(starts)], starts, ends, with_text
        )

    def build_span_table(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, with_text: bool
    ) -> pa.Table:
        shift = positions[rows] - texts.bounds[text_ids[rows]]
        text = (
            texts.excerpts(starts, ends)
            if with_text
            else pa.nulls(len(rows), pa.binary())
        )
        return pa.table(
            {
                "home": block_ids[rows],
                "position": starts + shift,
                "end": ends + shift,
                "text": text,
            }
        )

    # Identical segments were sorted only once. All of their suffixes are duplicates, so report the full segments.
    duplicate_rows = np.flatnonzero(text_counts[text_ids] > 1)
    full_spans = build_span_table(
        duplicate_rows,
        texts.bounds[text_ids[duplicate_rows]],
        texts.bounds[text_ids[duplicate_rows] + 1],
        False,
    )
    return pa.concat_tables(
        [
            full_spans,
            suffixes_to_spans(repeated, False),
            suffixes_to_spans(forwarded, True),
        ]
    )


def _find_equal_prefix_runs(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the bounds of the runs of sorted suffixes that share their first ``length`` bytes."""
    uint64_windows = read_uint64_windows(data).copy()
    pair_ids = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    # Adjacent sorted suffixes tend to share leading bytes, so comparing back to front eliminates most pairs early.
    for offset in [*range(length - 8, 0, -8), 0]:
        is_equal = uint64_windows[offset:][left] == uint64_windows[offset:][right]
        if not is_equal.all():
            pair_ids = pair_ids[is_equal]
            left = left[is_equal]
            right = right[is_equal]
    return np.delete(np.arange(len(suffixes) + 1), pair_ids)


def _remove_spans(block: pa.Table, found: pa.Table) -> pa.Table:
    block = block.sort_by("text")
    texts = TextBuffer.of(block["text"])
    starts = found["position"].to_numpy()
    starts, ends, text_ids = merge_spans(
        starts, found["end"].to_numpy(), texts.text_at(starts)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "spans": build_span_lists(starts, ends, text_ids, texts.bounds),
            "kept": texts.without(starts, ends).to_arrow(),
        }
    )
