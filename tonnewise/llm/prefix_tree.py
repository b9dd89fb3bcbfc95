"""A prefix tree of sorted sets that runs a similarity search for a batch of probes in a single traversal."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Node:
    """A trie node for sorted sets ``first`` to ``end - 1``, whose common prefix of length ``depth`` ends in ``tokens``."""

    first: int
    end: int
    tokens: np.ndarray
    depth: int
    children: list["Node"]


class PrefixTree:
    """A compressed trie (radix tree) of sorted token arrays.

    ``sizes`` are the full set sizes. They may exceed the array lengths, because tokens that are unique to one set
    can be omitted from its array.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.vocabulary = np.unique(np.concatenate(sets))
        paths = [np.searchsorted(self.vocabulary, tokens) for tokens in sets]
        self.order = sorted(
            range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        paths = [paths[i] for i in self.order]
        self.sizes = sizes[self.order].tolist()
        self.lengths = [len(path) for path in paths]
        prefix_lengths = [
            _common_prefix_length(left, right) for left, right in pairwise(paths)
        ]

        self.roots: list[Node] = []
        stack = [(0, len(paths), 0, self.roots)]
        while stack:
            first, end, parent_depth, siblings = stack.pop()
            depth = min(prefix_lengths[first : end - 1], default=self.lengths[first])
            node = Node(first, end, paths[first][parent_depth:depth], depth, [])
            siblings.append(node)
            if end - first > 1:
                split_points = [
                    i for i in range(first + 1, end) if prefix_lengths[i - 1] == depth
                ]
                stack += [
                    (*child_range, depth, node.children)
                    for child_range in pairwise([first, *split_points, end])
                ]

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Return a boolean matrix (stored sets by probes) marking Jaccard similarity of at least ``threshold_percent``.

        All probes traverse the tree together. The overlap between a node's tokens and a probe is computed once for the
        whole subtree. A subtree is pruned for a probe if the threshold is unreachable even when all remaining tokens
        match, and accepted in full if the current overlap already meets the threshold for its largest set.
        """
        token_mask = np.zeros((len(self.vocabulary), len(probes)), bool)
        for probe_index, tokens in enumerate(probes):
            vocab_indexes = np.minimum(
                np.searchsorted(self.vocabulary, tokens), len(self.vocabulary) - 1
            )
            token_mask[
                vocab_indexes[self.vocabulary[vocab_indexes] == tokens], probe_index
            ] = True
        # Flatten the in-vocabulary tokens by probe, to count how many of a probe's tokens follow a given token.
        flat_tokens = np.flatnonzero(token_mask.T)
        probe_ends = np.cumsum(token_mask.sum(axis=0))

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return 100 * overlap >= threshold_percent * (size_sum - overlap)

        matches = np.zeros((len(self.order), len(probes)), bool)
        stack = [(self.roots, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            siblings, active_probes, parent_overlap = stack.pop()
            for node in siblings:
                subtree = slice(node.first, node.end)
                overlap = (
                    parent_overlap
                    + token_mask[node.tokens].sum(axis=0, dtype=np.int32)[active_probes]
                )
                accepted = meets_threshold(
                    overlap, sizes[active_probes] + max(self.sizes[subtree])
                )
                matches[subtree, active_probes[accepted]] = True
                if node.children:
                    next_token = node.tokens[-1] + 1 if len(node.tokens) else 0
                    remaining_tokens = probe_ends[active_probes] - np.searchsorted(
                        flat_tokens, active_probes * len(self.vocabulary) + next_token
                    )
                    max_overlap = overlap + np.minimum(
                        remaining_tokens, max(self.lengths[subtree]) - node.depth
                    )
                    undecided = (
                        meets_threshold(
                            max_overlap, sizes[active_probes] + min(self.sizes[subtree])
                        )
                        & ~accepted
                    )
                    if undecided.any():
                        stack.append(
                            (
                                node.children,
                                active_probes[undecided],
                                overlap[undecided],
                            )
                        )
        return matches[np.argsort(self.order)]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
