"""Check connected components and hop distances against a reference breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from kitwatch.operators.graphs import clique_components, connected_components
from kitwatch.plans import roster, sql
from kitwatch.schemas import INT, build_schema
from tests.support import open_duckdb, create_df, rows


def search(edges, nodes=()) -> dict:
    """Map each node to (root, component members, hops from root), rooted at the smallest node."""
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = {}
    for root in sorted(neighbours):
        frontier, hops, members = {root} - visited.keys(), 0, []
        while frontier:
            members += frontier
            visited.update({node: (root, members, hops) for node in frontier})
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - visited.keys()
            hops += 1
    return visited


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    chain = list(pairwise(rng.sample(range(1000, 1300), 300)))
    hub = [(2500, leaf) for leaf in range(2000, 2400)]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges = chain + hub + random_edges * 2

    labels = connected_components(
        create_df(spark, build_schema(a=INT, b=INT), [*edges, (1, None)])
    )
    expected = [
        (node, root) for node, (root, *_) in search(edges).items() if node != root
    ]
    assert rows(labels) == sorted(expected)


def test_hop_distances_on_cycle_large_clique_and_long_chain(spark):
    cliques = [
        [1, 9],
        [9, 3, 4],
        [4, 2],
        [2, 7, 8],
        [3, 8],
        [20, 21],
        list(range(30, 330)),
    ]
    cliques += pairwise([400, *range(435, 400, -1)])
    memberships = [
        (node, clique_id) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    components = search((a, b) for clique in cliques for a in clique for b in clique)

    actual = clique_components(
        create_df(spark, build_schema(node=INT, clique=INT), memberships)
    )
    expected = [
        (node, root, len(members), hops)
        for node, (root, members, hops) in components.items()
    ]
    assert rows(actual) == sorted(expected)


@pytest.mark.parametrize("study", ["panel", "awkward"])
def test_identity_groups(spark, folders, study):
    edges_sql = """
        SELECT 'link:' || nullif(link_id, ''), 'token:' || nullif(token, '') FROM wearable_accounts
        UNION ALL
        SELECT 'link:' || nullif(link_id, ''), 'participant:' || nullif(participant_id, '')
        FROM account_links"""
    edges = open_duckdb(folders[study]).sql(edges_sql).fetchall()
    nodes = {node for edge in edges for node in edge if node}
    expected = []
    for node, (root, members, _) in search(filter(all, edges), nodes).items():
        node_types = [member.partition(":")[0] for member in members]
        participants = node_types.count("participant")
        tokens = node_types.count("token")
        expected.append(
            (
                *node.split(":", 1),
                root,
                participants,
                tokens,
                tokens > 0 and participants > 1,
            )
        )

    assert rows(roster.identity_groups(spark, folders[study])) == sorted(expected)


@pytest.mark.parametrize("study", ["panel", "awkward"])
def test_loan_conflict_groups(spark, folders, study):
    overlaps = (
        open_duckdb(folders[study])
        .sql(sql.build_statement("overlapping_loans"))
        .fetchall()
    )
    components = search((overlap[2:4], overlap[4:6]) for overlap in overlaps)
    expected = [
        (*kit, *root, len(members), hops)
        for kit, (root, members, hops) in components.items()
    ]

    assert expected
    assert rows(roster.loan_conflict_groups(spark, folders[study])) == sorted(expected)
