"""Hamming distance self-join on binary tries, vectorized across many tries within a single task."""

from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 2**16
_MIXED = -1


@dataclass(frozen=True)
class _Tries:
    """Path-compressed binary tries. Leaves are numbered first, and each node spans the leaves `low` to `high`.

    A node's leaves share a prefix with its `key`: all bits above those set in `open_bits`.
    """

    roots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    zero: np.ndarray
    one: np.ndarray
    key: np.ndarray
    open_bits: np.ndarray


def find_hamming_components(
    keys: np.ndarray, starts: np.ndarray, budget: int
) -> np.ndarray:
    """Label each key with the lowest index in its connected component.

    Keys in the same trie are connected if their Hamming distance is at most `budget`. Each offset in `starts`
    begins a trie of distinct unsigned 64-bit keys in ascending order. Nodes are traversed in pairs. A pair is
    pruned once its prefixes differ by more than `budget` bits or all its leaves are already in one component,
    which avoids comparing all pairs in a dense cluster.
    """
    tries = _build_tries(keys, starts)
    groups = np.arange(len(keys))
    node_groups = _node_groups(tries, groups)
    stack = [(tries.roots, tries.roots)]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_BATCH:
            stack.append((a[_PAIRS_PER_BATCH:], b[_PAIRS_PER_BATCH:]))
            a, b = a[:_PAIRS_PER_BATCH], b[:_PAIRS_PER_BATCH]
        prefix_mask = ~(tries.open_bits[a] | tries.open_bits[b])
        within_budget = (
            np.bitwise_count((tries.key[a] ^ tries.key[b]) & prefix_mask) <= budget
        )
        a, b = a[within_budget], b[within_budget]
        is_unmerged = (node_groups[a] != node_groups[b]) | (node_groups[a] == _MIXED)
        a, b = a[is_unmerged], b[is_unmerged]
        is_leaf_pair = np.maximum(a, b) < len(keys)
        if is_leaf_pair.any():
            groups = _union_groups(groups, a[is_leaf_pair], b[is_leaf_pair])
            node_groups = _node_groups(tries, groups)
        if not is_leaf_pair.all():
            stack.append(_child_pairs(tries, a[~is_leaf_pair], b[~is_leaf_pair]))
    return groups


def _build_tries(keys: np.ndarray, starts: np.ndarray) -> _Tries:
    """Build the tries bottom-up from the least significant bit. Internal node n + i splits leaves i and i + 1."""
    n = len(keys)
    open_bits = keys[1:] ^ keys[:-1]
    open_bits[starts[1:] - 1] = 0
    for shift in (1, 2, 4, 8, 16, 32):
        open_bits |= open_bits >> shift
    heights = np.bitwise_count(open_bits)
    low, high, zero_child, one_child = (np.arange(2 * n - 1) % n for _ in range(4))
    subtree_by_start = np.arange(n)
    subtree_by_end = np.arange(n)
    for height in range(1, 65):
        splits = np.flatnonzero(heights == height)
        nodes = n + splits
        zero_child[nodes], one_child[nodes] = (
            subtree_by_end[splits],
            subtree_by_start[splits + 1],
        )
        low[nodes], high[nodes] = low[zero_child[nodes]], high[one_child[nodes]]
        subtree_by_start[low[nodes]] = subtree_by_end[high[nodes]] = nodes
    return _Tries(
        subtree_by_start[starts],
        low,
        high,
        zero_child,
        one_child,
        keys[low],
        np.pad(open_bits, (n, 0)),
    )


def _child_pairs(
    tries: _Tries, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand node pairs by one level. A self-pair yields three child pairs; otherwise the higher node is expanded."""
    is_self_pair = a == b
    zero_child = tries.zero[a[is_self_pair]]
    one_child = tries.one[a[is_self_pair]]
    a, b = a[~is_self_pair], b[~is_self_pair]
    higher = np.where(tries.open_bits[a] >= tries.open_bits[b], a, b)
    lower = a + b - higher
    return (
        np.r_[zero_child, one_child, zero_child, tries.zero[higher], tries.one[higher]],
        np.r_[zero_child, one_child, one_child, lower, lower],
    )


def _union_groups(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair `(a[i], b[i])` using union-find with path compression."""
    while (is_disjoint := groups[a] != groups[b]).any():
        a = groups[a[is_disjoint]]
        b = groups[b[is_disjoint]]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := groups[groups]) != groups).any():
            groups = compressed
    return groups


def _node_groups(tries: _Tries, groups: np.ndarray) -> np.ndarray:
    """Return the group shared by all leaves of each node, or `_MIXED` if they span multiple groups."""
    run_ids = np.cumsum(np.diff(groups, prepend=0) != 0)
    return np.where(
        run_ids[tries.low] == run_ids[tries.high], groups[tries.low], _MIXED
    )
