"""Set similarity join between two bounded-size tiles using signature trees.

Each node stores the bitwise OR of its sets' token bitmaps and their size range. These bound the
intersection and union sizes of any two sets under a pair of nodes, so most node pairs are pruned.
Each token common to both tiles has a dedicated bit, which makes the bound exact at the leaves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from netweft.llm.arrays import find_sorted

_FAN_OUT = 4
_BITMAP_WORDS_PER_BATCH = 1 << 17


class Tile(NamedTuple):
    """Token sets sorted by size. `tokens` holds `lengths[i]` indices into `vocabulary` for set i.

    `sizes` also counts tokens that were omitted because they occur in no other set.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        copies: np.ndarray,
        sizes: np.ndarray,
        sets: Sequence[np.ndarray],
    ) -> Tile:
        order = np.lexsort((ids, sizes))
        sets = [sets[row] for row in order]
        vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        lengths = np.array([len(members) for members in sets])
        return cls(ids[order], copies[order], sizes[order], lengths, vocabulary, tokens)

    def to_bytes(self) -> bytes:
        """Serialize the tile, delta-encoding token indices so that similar sets compress well."""
        header = [len(self.ids), len(self.vocabulary)]
        metadata = np.concatenate([header, *self[:-1]], dtype=np.int64)
        deltas = np.diff(self.tokens, prepend=0).astype(np.int32)
        return zlib.compress(metadata.tobytes() + deltas.tobytes(), 1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Tile:
        buffer = zlib.decompress(compressed)
        n_sets, n_tokens = np.frombuffer(buffer, np.int64, 2)
        metadata = np.frombuffer(buffer, np.int64, 2 + 4 * n_sets + n_tokens)
        set_fields, vocabulary = np.split(metadata[2:], [4 * n_sets])
        deltas = np.frombuffer(buffer, np.int32, offset=metadata.nbytes)
        return cls(*set_fields.reshape(4, n_sets), vocabulary, np.cumsum(deltas))


class _Level(NamedTuple):
    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Level:
        group_starts = np.arange(0, len(self.smallest), _FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def find_similar_pairs(
    left: Tile, right: Tile, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `left` and `right` indices of all pairs with Jaccard similarity >= `threshold`.

    For a self-join (`left is right`), each pair of distinct sets is returned once.
    """
    common_tokens = left.vocabulary[find_sorted(right.vocabulary, left.vocabulary)[0]]
    leaves = _build_leaf_level(left, common_tokens)
    levels = [
        (leaves, leaves if left is right else _build_leaf_level(right, common_tokens))
    ]
    while max(len(side.smallest) for side in levels[-1]) > _FAN_OUT:
        levels.append(tuple(side.parents() for side in levels[-1]))

    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    a = b = np.zeros(1, np.int64)
    for left_level, right_level in reversed(levels):
        a = (a[:, None] * _FAN_OUT + left_child).ravel()
        b = (b[:, None] * _FAN_OUT + right_child).ravel()
        is_valid = (a < len(left_level.smallest)) & (b < len(right_level.smallest))
        if left is right:
            is_valid &= a < b if left_level is leaves else a <= b
        a, b = a[is_valid], b[is_valid]
        overlap = np.concatenate(
            [*_count_common_bits(left_level.bitmaps, a, right_level.bitmaps, b), a[:0]]
        )
        overlap = np.minimum(
            overlap, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        union = np.maximum(left_level.smallest[a], overlap) + np.maximum(
            right_level.smallest[b] - overlap, 0
        )
        is_candidate = overlap * threshold.denominator >= union * threshold.numerator
        a, b = a[is_candidate], b[is_candidate]
    return a, b


def summarize_links(
    left: Tile, right: Tile, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the id, connected component id and degree of each set that has a similar set.

    This preserves connectivity in one row per set, regardless of the number of pairs. Each edge is
    weighted by the number of copies of the neighbouring set.
    """
    a, b = find_similar_pairs(left, right, threshold)
    ids, copies = left.ids, left.copies
    if left is not right:
        ids, copies, b = (
            np.append(ids, right.ids),
            np.append(copies, right.copies),
            b + len(ids),
        )
    degrees = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots = np.arange(len(ids))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    has_edges = degrees > 0
    return ids[has_edges], ids[roots[has_edges]], degrees[has_edges].astype(np.int64)


def _build_leaf_level(tile: Tile, common_tokens: np.ndarray) -> _Level:
    is_common, positions = find_sorted(common_tokens, tile.vocabulary)
    token_to_bit = np.zeros(len(tile.vocabulary), np.int64)
    token_to_bit[is_common] = positions
    mask = is_common[tile.tokens]
    rows = np.repeat(np.arange(len(tile.ids)), tile.lengths)[mask]
    bits = token_to_bit[tile.tokens[mask]]
    width = len(common_tokens) // 64 + 1
    bitmaps = np.zeros(len(tile.ids) * width, np.uint64)
    np.add.at(
        bitmaps,
        rows * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return _Level(bitmaps.reshape(-1, width), tile.sizes, tile.sizes)


def _count_common_bits(
    left_bitmaps: np.ndarray, a: np.ndarray, right_bitmaps: np.ndarray, b: np.ndarray
) -> Iterator[np.ndarray]:
    batch_size = _BITMAP_WORDS_PER_BATCH // left_bitmaps.shape[1] + 1
    for i in range(0, len(a), batch_size):
        intersection = (
            left_bitmaps[a[i : i + batch_size]] & right_bitmaps[b[i : i + batch_size]]
        )
        yield np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
