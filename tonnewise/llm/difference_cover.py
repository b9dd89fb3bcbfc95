"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from tonnewise.llm.arrays import bounds_to_segment_ids, find_run_bounds


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(padded.max()), size) + 2
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Allow one position past the end so that the first half of the sample ends in a unique triple.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = pairs[sample] * base + padded[sample + 2]
    order = np.argsort(triples)
    triple_bounds = find_run_bounds(triples[order])
    if len(triple_bounds) <= len(sample):
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = bounds_to_segment_ids(triple_bounds) + 1
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return _merge_non_sample_suffixes(padded, pairs, sample[sample < size], base)


def _merge_non_sample_suffixes(
    padded: np.ndarray, pairs: np.ndarray, sample: np.ndarray, base: int
) -> np.ndarray:
    """Sort the suffixes that start at multiples of three and merge them into the sorted sample.

    Advancing by one or two symbols puts both suffixes of any comparison in the sample, so their ranks break the tie.
    """
    size = len(padded) - 3
    ranks = np.zeros(size + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    symbol_rank_keys = padded[:size] * base + ranks[1:-1]
    pair_rank_keys = pairs[:size] * base + ranks[2:]

    non_sample = 3 * np.argsort(symbol_rank_keys[::3])
    is_mod1 = sample % 3 == 1
    merge_positions = np.arange(len(non_sample))
    merge_positions += np.searchsorted(
        symbol_rank_keys[sample[is_mod1]], symbol_rank_keys[non_sample]
    )
    merge_positions += np.searchsorted(
        pair_rank_keys[sample[~is_mod1]], pair_rank_keys[non_sample]
    )

    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged
