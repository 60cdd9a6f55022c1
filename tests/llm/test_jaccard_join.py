"""Test signature trees and the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netweft.llm import jobs
from netweft.llm.jaccard_join import drop_near_duplicates, similar_groups
from netweft.llm.signature_tree import Tile, find_similar_pairs
from tests.llm.corpus import make_documents_df, prose, split_words

small_sets = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=40)


def brute_force_components(rows, shingle_size: int, threshold: Fraction) -> list[tuple]:
    """Return each document's ID, shingle count, connected component and degree."""
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )
    components, degrees = [doc_id for doc_id, _ in rows], [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        similar_size = 2 * min(len(left), len(right)) > max(len(left), len(right))
        if (
            similar_size
            and (overlap := len(left & right))
            and overlap >= threshold * len(left | right)
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return sorted(
        zip([doc_id for doc_id, _ in rows], map(len, shingle_sets), components, degrees)
    )


def make_tile(sets) -> Tile:
    ids = np.arange(len(sets))
    sizes = np.array([len(members) for members in sets])
    tile = Tile.of(
        ids, np.ones_like(ids), sizes, [np.array(sorted(members)) for members in sets]
    )
    return Tile.from_bytes(tile.to_bytes())


@given(small_sets, small_sets, st.integers(1, 10))
@settings(deadline=None)
def test_traversal_finds_exactly_the_similar_pairs(
    left_sets, right_sets, threshold_tenths
):
    threshold = Fraction(threshold_tenths, 10)
    left = make_tile(left_sets)
    for other_sets, right in ((right_sets, make_tile(right_sets)), (left_sets, left)):
        left_idx, right_idx = find_similar_pairs(left, right, threshold)
        actual = list(zip(left.ids[left_idx], right.ids[right_idx]))
        if right is left:
            actual += [pair[::-1] for pair in actual] + [(n, n) for n in left.ids]
        pairs = product(enumerate(left_sets), enumerate(other_sets))
        expected = [
            (i, j) for (i, x), (j, y) in pairs if len(x & y) >= threshold * len(x | y)
        ]
        assert sorted(actual) == expected


@pytest.mark.parametrize("count_links", [True, False])
def test_edge_case_documents_match_brute_force_across_many_tiles(spark, count_links):
    rng = Random(3)
    base_words = split_words(prose(1, 200))
    numbered_words = [f"w{n}" for n in range(200)]
    texts = [None, "", " \t", None, "Two words", "two\nWORDS", "two", "É", "é"]
    # Sets of 20, 17 and 16 shingles. The Jaccard similarity of the first two equals the threshold.
    texts += [" ".join(numbered_words[:length]) for length in (23, 20, 19)]
    texts += [
        " ".join(numbered_words[shift : shift + 100]) for shift in range(30, 100, 7)
    ]
    texts += [
        " ".join(word for word in base_words if rng.random() > 0.015) for _ in range(70)
    ]
    texts += [
        prose(2, 30_000),
        prose(2, 29_000),
        *[prose(3)] * 20,
        *map(prose, range(4, 14)),
    ]
    rows = list(enumerate(texts, -3))
    rows += [rows[-1], rows[0]]
    docs_df = make_documents_df(
        spark, [*rows, (None, prose(3))], "n_shingles", "block", "node"
    )

    actual = similar_groups(
        docs_df, 4, 0.85, count_links=count_links, tile_places=8
    ).collect()

    n_columns = 3 + count_links
    expected = [
        row[:n_columns] for row in brute_force_components(rows, 4, Fraction(85, 100))
    ]
    assert sorted(tuple(row) for row in actual if row.doc_id is not None) == expected
    assert [tuple(row) for row in actual if row.doc_id is None] == [
        (None, 77, None, 0)[:n_columns]
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    actual = sorted(map(tuple, jobs.near_duplicate_groups(spark, sample_dir).collect()))
    assert actual == brute_force_components(
        list(sample_texts.items()), 4, Fraction(85, 100)
    )
