"""Suffix array construction by grouping, without recursion or renaming.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
Suffixes are first grouped by their longest Lyndon prefix and then sorted within each group.
Both phases are sequential within a text, so they are vectorized across texts: each array operation
advances all texts in lockstep.
"""

from __future__ import annotations

import numpy as np

from netweft.llm.arrays import concat_ranges, find_run_lengths

_OUT_OF_BOUNDS = -1


def build_suffix_arrays(content: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return concatenated suffix arrays, as `content` positions, for the texts between `offsets`."""
    sizes = np.diff(offsets)
    sizes = sizes[sizes > 0]
    # Each text follows a sentinel that sorts before any suffix. Ranks and bytes share index ranges.
    sentinel_counts = np.repeat(np.arange(1, len(sizes) + 1), sizes)
    positions = np.arange(len(content)) + sentinel_counts
    ends = np.cumsum(sizes + 1)
    groups = _SuffixGroups(
        sentinel_counts << 8 | np.frombuffer(content, np.uint8), positions
    )
    groups.refine(ends - sizes, ends)
    groups.emit(ends - sizes, ends)
    return groups.order[positions] - sentinel_counts


class _SuffixGroups:
    """Suffix groups stored in `order`. Each starts at rank `head` and has `size[head]` members."""

    def __init__(self, symbols: np.ndarray, positions: np.ndarray) -> None:
        n_positions = positions.max(initial=0) + 1
        self.order, self.rank, self.size = np.zeros((3, n_positions), np.int64)
        self.head = np.full(n_positions, _OUT_OF_BOUNDS)
        self.previous_smaller = np.arange(n_positions) - 1
        by_symbol = np.argsort(symbols, kind="stable")
        self._form_groups(positions[by_symbol], positions, symbols[by_symbol])

    def refine(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Refine first-byte groups into Lyndon-prefix groups, in descending group order.

        A finished group's prefix extends the prefixes of its members' previous-smaller suffixes.
        """
        while len(ends):
            heads = self.head[self.order[ends - 1]]
            predecessors = self._point_back(
                np.sort(self.order[concat_ranges(heads, ends - heads)])
            )
            predecessors = predecessors[self.head[predecessors] != _OUT_OF_BOUNDS]
            run_starts, extension_counts = find_run_lengths(predecessors)
            self._promote(predecessors[run_starts], extension_counts)
            unfinished = heads > starts
            starts = starts[unfinished]
            ends = heads[unfinished]

    def emit(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Induce the final suffix order within each group.

        A suffix is its Lyndon prefix followed by a smaller suffix, which determines its order in
        the group. Ranks are scanned in ascending order, and each suffix places the pointer chain
        that starts at the preceding text position.
        """
        next_free = np.arange(len(self.order))
        suffixes, ranks = ends - 1, starts
        while len(ranks):
            heads = self.head[suffixes]
            is_pending = heads != _OUT_OF_BOUNDS
            to_place = suffixes[is_pending]
            heads = heads[is_pending]
            self.order[next_free[heads]] = to_place
            next_free[heads] += 1
            self.head[to_place] = _OUT_OF_BOUNDS
            suffixes = np.where(
                is_pending, self.previous_smaller[suffixes], self.order[ranks] - 1
            )
            ranks = ranks + ~is_pending
            if not (unfinished := ranks < ends).all():
                suffixes = suffixes[unfinished]
                ranks = ranks[unfinished]
                ends = ends[unfinished]

    def _point_back(self, members: np.ndarray) -> np.ndarray:
        """Find each member's nearest preceding suffix in a lower group, using pointer jumping."""
        pointers, pending = self.previous_smaller, members
        while len(pending):
            targets = pointers[pending]
            needs_jump = self.head[targets] >= self.head[pending]
            pending = pending[needs_jump]
            pointers[pending] = pointers[targets[needs_jump]]
        return pointers[members]

    def _promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending extension count."""
        by_group = np.argsort(
            self.head[suffixes] << 32 | extension_counts, kind="stable"
        )
        suffixes = suffixes[by_group]
        extension_counts = extension_counts[by_group]
        old_heads = self.head[suffixes]
        run_starts, n_promoted = find_run_lengths(old_heads)
        self.size[old_heads[run_starts]] -= n_promoted
        boundary = old_heads + self.size[old_heads]
        ranks = concat_ranges(boundary[run_starts], n_promoted)
        displaced = self.order[ranks]
        old_ranks = self.rank[suffixes]
        self._form_groups(suffixes, ranks, old_heads, extension_counts)
        displaced = displaced[self.head[displaced] < boundary]
        old_ranks = old_ranks[old_ranks < boundary]
        self.order[old_ranks], self.rank[displaced] = displaced, old_ranks

    def _form_groups(
        self, suffixes: np.ndarray, ranks: np.ndarray, *keys: np.ndarray
    ) -> None:
        run_starts, sizes = find_run_lengths(*keys)
        self.order[ranks], self.rank[suffixes] = suffixes, ranks
        self.head[suffixes] = ranks[run_starts].repeat(sizes)
        self.size[ranks[run_starts]] = sizes
