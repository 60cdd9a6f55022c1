"""Test connected components and nearest-origin search on graphs with known results."""

from __future__ import annotations

from collections import defaultdict

from netweft.operators.graphs import connected_components, find_nearest_origins
from tests.support import collect_by_key, make_df


def test_components_span_long_chains_cycles_and_stars(spark):
    chain = [(f"chain{i}", f"chain{i + 1}") for i in range(500)]
    cycle = [(f"cycle{i}", f"cycle{(i + 1) % 7}") for i in range(7)]
    star = [(f"star{leaf}", "star") for leaf in range(200)]
    degenerate = [
        ("self", "self"),
        ("dangling", None),
        ("pair1", "pair2"),
        ("pair2", "pair1"),
    ]
    components_df = connected_components(
        make_df(spark, "a string, b string", chain + cycle + star + degenerate)
    )

    members = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        members[component].add(node)
    expected = [
        {vertex for edge in edges for vertex in edge}
        for edges in (degenerate[2:], cycle, star, chain)
    ]
    assert sorted(members.values(), key=len) == expected


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a string, b string", [])).isEmpty()


def test_selects_nearest_origin_and_breaks_ties_by_lowest_id(spark):
    groups = {
        "g1": "Aab",
        "g2": "Bb",
        "g3": "Bc",
        "g4": "cdd",
        "g5": "de",
        "g6": "ae",
        "g7": "xy",
    }
    rows = [(node, group) for group, nodes in groups.items() for node in nodes]
    nearest_df = find_nearest_origins(
        make_df(spark, "node string, group string", rows),
        make_df(spark, "node string", "ABC"),
    )
    assert collect_by_key(nearest_df, "node", "hops", "origin") == {
        **{origin: (0, origin) for origin in "ABC"},
        **{"a": (1, "A"), "b": (1, "A"), "c": (1, "B"), "d": (2, "B"), "e": (2, "A")},
    }


def test_traverses_long_chain_from_both_ends(spark):
    rows = [(node, edge) for edge in range(12) for node in (edge, edge + 1)]
    nearest_df = find_nearest_origins(
        make_df(spark, "node int, group int", rows),
        make_df(spark, "node int", [(0,), (12,)]),
    )
    expected = {node: min((node, 0), (12 - node, 12)) for node in range(13)}
    assert collect_by_key(nearest_df, "node", "hops", "origin") == expected
