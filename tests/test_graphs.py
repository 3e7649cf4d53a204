import random
from collections.abc import Iterator
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rowtide.plans.checkpoints import materialize
from rowtide.plans.graphs import chain_ends, connected_components, traverse_links
from tests.support import to_multiset, frame, settings


def reference_components(edges: list[tuple]) -> list[tuple]:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return list(labels.items())


def test_connected_components_handles_chain_star_and_cycles_across_partitions(spark):
    nodes = random.Random(3).sample(range(-(2**62), 2**62, 2**40), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    cycle = nodes[390:399]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        (nodes[-1], nodes[-1]),
    ]
    edges_df = frame(spark, [*edges, *edges[:20], (None, 1)], "a bigint, b bigint")
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with settings(spark, many_partitions_conf):
        assert to_multiset(
            connected_components(edges_df, "a", "b", chunk_edges=50)
        ) == to_multiset(reference_components(edges))


def test_connected_components_returns_empty_for_no_edges(spark):
    assert (
        connected_components(frame(spark, [], "a bigint, b bigint"), "a", "b").count()
        == 0
    )


def test_traversal_stops_at_null_dangling_and_visited_links(spark):
    links_df = frame(
        spark, [(1, 2), (2, 3), (3, 2), (4, 99), (5, None), (6, 1)], "id int, next int"
    )
    reachable_df = traverse_links(
        links_df, F.col("id").isin(1, 4, 5), "id", "next"
    ).select("root_id", "id", "depth")
    assert to_multiset(reachable_df) == to_multiset(
        [(1, 1, 0), (1, 2, 1), (1, 3, 2), (4, 4, 0), (5, 5, 0)]
    )


def reference_traversal(links: dict, roots) -> Iterator[tuple]:
    for root in roots:
        visited, node = {}, root
        while node in links and node not in visited:
            visited[node], node = len(visited), links[node]
        yield from ((root, *node_and_depth) for node_and_depth in visited.items())


def test_traversal_of_long_chain_and_cycle_takes_ten_rounds(spark, monkeypatch):
    links = {node: node + 1 for node in range(1000)} | {
        -node: -(node % 700 + 1) for node in range(1, 701)
    }
    links |= {5000: 5001, 5001: -350, 6000: 6000}
    roots = [0, 488, -1, 5000, 6000]
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr("rowtide.plans.graphs.materialize", materialize_spy)
    reachable_df = traverse_links(
        frame(spark, links.items(), "id int, next int"),
        F.col("id").isin(roots),
        "id",
        "next",
    )
    assert to_multiset(reachable_df.select("root_id", "id", "depth")) == to_multiset(
        reference_traversal(links, roots)
    )
    assert materialize_spy.call_count == 2 * 10


@pytest.mark.usefixtures("split_groups")
def test_traversal_handles_skew_from_single_hub_node(spark, monkeypatch):
    monkeypatch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
    links = dict.fromkeys(range(300), 0) | {0: 1}
    reachable_df = traverse_links(
        frame(spark, links.items(), "id int, next int"), F.lit(True), "id", "next"
    )
    assert to_multiset(reachable_df.select("root_id", "id", "depth")) == to_multiset(
        reference_traversal(links, links)
    )


def test_chain_ends_returns_root_and_distance_for_each_linked_node(spark):
    links_df = frame(
        spark,
        [(1, None), (2, 1), (3, 2), (4, 2), (5, 4), (6, 5), (7, 99)],
        "id int, link int",
    )
    assert to_multiset(chain_ends(links_df)) == to_multiset(
        [(2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 1, 3), (6, 1, 4), (7, 99, 1)]
    )
