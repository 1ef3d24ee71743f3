"""Word-level sparse suffix trees: leaf selection and repeat detection within a subtree.

Each window of words is anchored at its minimizer, which depends only on the window's content. Identical
windows therefore have the same relative anchor, and adjacent windows usually share one. Only suffixes that
start at an anchor become leaves, which keeps about a tenth of them without missing any window-length repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.words import Words, find_runs

_POSITIONS = 1 << 32


class Leaves(NamedTuple):
    """Anchored suffixes. Each passage, from ``starts`` to ``ends``, spans the windows that share its anchor."""

    prefixes: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def build_leaves(words: Words, window: int, prefix_words: int) -> Leaves:
    """Anchor each window at its ``prefix_words``-gram with the smallest hash, and use that hash as the prefix."""
    window_starts = words.window_starts(window)
    hashes = words.window_hashes(prefix_words)
    rolling_min = (hashes & -_POSITIONS) | np.arange(len(hashes))
    width = 1
    n_candidates = window - prefix_words + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    window_anchors = rolling_min[window_starts] & (_POSITIONS - 1)
    run_starts, run_lengths = find_runs(window_anchors)
    anchors = window_anchors[run_starts]
    starts = window_starts[run_starts]
    return Leaves(hashes[anchors], anchors, starts, starts + run_lengths + window - 1)


class Subtree:
    """A compacted trie of paths, stored as sorted leaves and the longest common prefix (LCP) of adjacent leaves."""

    def __init__(self, paths: np.ndarray) -> None:
        self.leaves = np.argsort(
            paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel()
        )
        sorted_paths = paths[self.leaves]
        self.branch_depths = (sorted_paths[1:] != sorted_paths[:-1]).argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the ID of the shallowest node on its path that is at least ``depth`` deep."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.branch_depths < depth)
        return node_ids


def find_maximal_repeats(
    passages: pa.Array, anchors: np.ndarray, window: int, prefix_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the repeated word range in each single-spaced passage, or zeros if there is none.

    Leaves under an internal node of depth ``d`` share their next ``d`` words. If they also share a node
    in the trie of the preceding words in reverse order, the match extends left by that node's depth. It is
    a repeat if the two depths sum to at least ``window``. Words are compared by value rather than by hash.
    """
    words = pc.split_pattern(passages.cast(pa.large_binary()), b" ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    origins = offsets[:-1] + anchors
    max_left_depth = window - prefix_words
    forward_tree = Subtree(
        _build_padded_paths(symbols, origins, offsets[1:] - origins, window, step=1)
    )
    backward_tree = Subtree(
        _build_padded_paths(symbols, origins - 1, anchors, max_left_depth, step=-1)
    )

    starts, ends = np.zeros((2, len(passages)), np.int64)
    for left_depth in range(max_left_depth + 1):
        node_keys = forward_tree.nodes_at(window - left_depth) * len(
            passages
        ) + backward_tree.nodes_at(left_depth)
        _, group_ids, leaf_counts = np.unique(
            node_keys, return_inverse=True, return_counts=True
        )
        is_repeated = leaf_counts[group_ids] > 1
        starts[is_repeated] = anchors[is_repeated] - left_depth
        ends[is_repeated] = np.maximum(ends[is_repeated], starts[is_repeated] + window)
    return starts, ends


def _build_padded_paths(
    symbols: np.ndarray, origins: np.ndarray, lengths: np.ndarray, depth: int, step: int
) -> np.ndarray:
    """Build one row of symbols from each origin, padded with a terminator unique to that row."""
    positions = np.arange(depth + 1, dtype=np.int32)
    terminators = -1 - np.arange(len(origins), dtype=np.int32)
    paths = symbols.take(origins[:, None] + step * positions, mode="clip")
    return np.where(
        positions < np.minimum(lengths, depth)[:, None], paths, terminators[:, None]
    )
