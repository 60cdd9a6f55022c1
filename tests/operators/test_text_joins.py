"""Test substring and edit-distance joins against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from netweft.operators.fuzzy import fuzzy_join
from netweft.operators.substrings import extract_candidate_names
from tests.support import assert_same_rows, make_df

# A small alphabet makes accidental matches common. It includes LIKE metacharacters and
# multi-byte characters.
LETTERS = "aaabb_%\\é😀"


def random_word(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(LETTERS, k=length))


def column(spark, name, values):
    return make_df(spark, f"{name} string", [(value,) for value in [*values, None]])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def test_finds_all_substring_matches(spark):
    rng = random.Random(1)
    names = {
        random_word(rng, length)
        for length in [*range(20), 31, 32, 33, 300]
        for _ in range(3)
    }
    # Long texts are searched in chunks, so place names across the chunk boundaries.
    texts = {
        "." * offset + name + rng.choice(["", "."])
        for name in sorted(names)
        for offset in (0, 250, 255, 256, 511, 3000)
    } | {random_word(rng, 40) for _ in range(30)}
    names_df = column(spark, "name", names)
    texts_df = column(spark, "text", texts).selectExpr("text AS original", "text")
    matches_df = (
        extract_candidate_names(texts_df, "text", names_df, "name")
        .join(names_df, "name")
        .distinct()
    )
    expected = [
        (name, text) for name in names for text in texts if name and name in text
    ]
    assert_same_rows(matches_df.collect(), expected)


def test_common_name_prefix_does_not_inflate_candidates(spark):
    names_df = column(spark, "name", [f"access-sw-{index:04}" for index in range(5000)])
    texts_df = column(spark, "text", ["uplink of access-sw-0042 is down"])
    assert extract_candidate_names(texts_df, "text", names_df, "name").collect() == [
        ("access-sw-0042",)
    ]


@pytest.mark.parametrize("max_distance", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_distance):
    rng = random.Random(2)
    names = sorted(
        {random_word(rng, length) for length in (1, 2, 3, 5, 8, 47, 48, 49, 50, 90) * 2}
    )

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + random_word(rng, rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return text

    texts = {add_typos(name) for name in names for _ in range(25)} | {""}
    distances = [
        (text, name, edit_distance(text, name))
        for text in texts
        for name in names
        if abs(len(text) - len(name)) <= max_distance
    ]
    pairs_df = fuzzy_join(
        column(spark, "text", texts),
        "text",
        column(spark, "name", names),
        "name",
        max_distance,
    )
    expected = [pair for pair in distances if pair[2] <= max_distance]
    assert_same_rows(pairs_df.distinct().collect(), expected)
