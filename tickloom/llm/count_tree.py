"""An R-tree over the count vectors of token sets, for one tile of a similarity join.

Tokens are hashed into groups, and each set is represented by its vector of per-group counts. The overlap of two sets
is at most the sum of their element-wise minima, and the upper corner of a node's bounding box bounds that sum for
every point in its subtree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_LEAF_POINTS = 16
# With about this many tokens per group, the bound separates unrelated sets from similar ones.
_TOKENS_PER_GROUP = 4
_MIN_GROUPS, _MAX_GROUPS = 8, 512


@dataclass(frozen=True)
class TokenSets:
    """Sets stored as concatenated sorted token arrays. `sizes` includes tokens omitted for being unique to one set."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def count_vectors(self) -> np.ndarray:
        num_groups = int(
            np.clip(
                len(self.tokens) // (len(self.sizes) * _TOKENS_PER_GROUP),
                _MIN_GROUPS,
                _MAX_GROUPS,
            )
        )
        flat_indices = (
            lengths_to_parent_indices(np.diff(self.offsets)).astype(np.int64)
            * num_groups
            + self.tokens % num_groups
        )
        return (
            np.bincount(flat_indices, minlength=len(self.sizes) * num_groups)
            .astype(np.int32)
            .reshape(-1, num_groups)
        )

    def overlaps(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the set at `set_index` and each candidate set."""
        set_tokens = self.tokens[self.offsets[set_index] : self.offsets[set_index + 1]]
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_tokens = self.tokens[concat_ranges(self.offsets[candidates], lengths)]
        is_shared = (
            set_tokens[
                np.minimum(
                    np.searchsorted(set_tokens, candidate_tokens), len(set_tokens) - 1
                )
            ]
            == candidate_tokens
        )
        return np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    upper_corner: np.ndarray
    smallest_size: int
    children: tuple[_Node, ...]


class CountTree:
    """Indexes the sets at positions `members` to find matches with a Jaccard similarity of at least `threshold_percent`."""

    def __init__(self, sets: TokenSets, members: np.ndarray, threshold_percent: int):
        self._sets = sets
        self._percent = threshold_percent
        self._points = sets.count_vectors()
        self._root = self._build(members)

    def spanning_links(
        self, probes: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield verified (member, probe, overlap) edges that form a spanning forest of the similarity graph.

        Sets with equal `labels` are already connected and are not compared, so a cluster of near-duplicates costs one
        comparison per set rather than one per pair.
        """
        labels = labels.copy()
        stack = [(self._root, probes)]
        while stack:
            node, probes = stack.pop()
            member_labels = labels[node.members]
            if (member_labels == member_labels[0]).all():
                probes = probes[labels[probes] != member_labels[0]]
            probes = self._within_reach(probes, node.upper_corner, node.smallest_size)
            if not len(probes):
                continue
            stack += [(child, probes) for child in node.children]
            for member in () if node.children else node.members:
                size = self._sets.sizes[member]
                candidates = self._within_reach(
                    probes[labels[probes] != labels[member]], self._points[member], size
                )
                if len(candidates):
                    overlaps = self._sets.overlaps(member, candidates)
                    matches = np.flatnonzero(
                        self._is_enough(overlaps, candidates, size)
                    )
                    matched_labels, first_indices = np.unique(
                        labels[candidates[matches]], return_index=True
                    )
                    labels[np.isin(labels, matched_labels)] = labels[member]
                    yield from (
                        (member, candidates[index], overlaps[index])
                        for index in matches[first_indices]
                    )

    def all_links(
        self, probes: np.ndarray, filter_probes: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members, each with all of its matching probes among `filter_probes(member, probes)`."""
        stack = [(self._root, probes)]
        while stack:
            node, probes = stack.pop()
            probes = self._within_reach(probes, node.upper_corner, node.smallest_size)
            if not len(probes):
                continue
            stack += [(child, probes) for child in node.children]
            for member in () if node.children else node.members:
                size = self._sets.sizes[member]
                candidates = self._within_reach(
                    filter_probes(member, probes), self._points[member], size
                )
                if len(candidates):
                    yield member, candidates[
                        self._is_enough(
                            self._sets.overlaps(member, candidates), candidates, size
                        )
                    ]

    def _build(self, members: np.ndarray) -> _Node:
        """Bulk-load the tree top-down, splitting each node at the median of its widest dimension."""
        points = self._points[members]
        children = ()
        if len(members) > _LEAF_POINTS:
            sorted_members = members[
                np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")
            ]
            children = tuple(
                self._build(half) for half in np.array_split(sorted_members, 2)
            )
        return _Node(
            members, points.max(axis=0), self._sets.sizes[members].min(), children
        )

    def _within_reach(
        self, probes: np.ndarray, upper_corner: np.ndarray, size: int
    ) -> np.ndarray:
        return probes[
            self._is_enough(
                np.minimum(self._points[probes], upper_corner).sum(axis=1), probes, size
            )
        ]

    def _is_enough(
        self, overlaps: np.ndarray, probes: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sets.sizes[probes] + size - overlaps
        )
