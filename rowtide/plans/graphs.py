"""Graph traversal and connected components over linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.joins import join_lookup, salted_join, join_aggregate
from rowtide.table import union_all

# Approximate upper bound on the number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 2_000_000


def traverse_links(
    rows: DataFrame, is_root: Column, id_column: str, link_column: str
) -> DataFrame:
    """Traverse the chain from each root, where `link_column` references the unique `id_column` of the next row.

    Returns every reachable row, including the root, with `root_id` and `depth`. A chain ends at a null link,
    an unknown id, or an already visited row.

    Uses pointer jumping: each iteration advances every row of a path by the path's length and then doubles the
    pointers, so n links take O(log n) iterations. A revisited row keeps its minimum depth. A path that gains no row
    at the maximum possible depth has therefore ended or hit a cycle, and is excluded from later iterations.
    """
    nodes = rows.select(
        F.col(id_column).alias("id"),
        F.col(link_column).alias("link"),
        is_root.alias("is_root"),
    )
    pointers = materialize(
        join_aggregate(
            nodes.drop("is_root"), nodes.selectExpr("id AS link"), ["link"], "left_semi"
        )
    )
    active_paths = nodes.where("is_root").selectExpr(
        "id AS root_id", "id", "0 AS depth"
    )
    path_length = 1
    finished_paths = []
    while True:
        next_nodes = join_lookup(active_paths, pointers, ["id"], "inner").select(
            "root_id", "link", F.col("depth") + path_length
        )
        visited = materialize(
            active_paths.union(next_nodes)
            .groupBy("root_id", "id")
            .agg(F.min("depth").alias("depth"))
        )
        path_length *= 2
        active_roots = visited.where(F.col("depth") == path_length - 1).select(
            "root_id"
        )
        if active_roots.isEmpty():
            break
        finished_paths.append(
            join_lookup(visited, active_roots, ["root_id"], "left_anti")
        )
        active_paths = join_lookup(visited, active_roots, ["root_id"], "left_semi")
        doubled_pointers = join_lookup(
            pointers,
            pointers.selectExpr("id AS link", "link AS onward"),
            ["link"],
            "inner",
        )
        pointers = materialize(doubled_pointers.selectExpr("id", "onward AS link"))
    return salted_join(
        union_all([*finished_paths, visited]).withColumnRenamed("id", id_column),
        rows,
        [id_column],
        "inner",
    )


def chain_ends(links: DataFrame) -> DataFrame:
    """For each unique `id` with a `link`, return the terminal node of its chain (`end`) and the `distance` to it.

    The links must be acyclic. Uses pointer jumping, so n links take O(log n) iterations.
    """
    pointers = links.dropna(subset="link").selectExpr(
        "id", "link AS end", "1L AS distance"
    )
    max_distance = 1
    while not pointers.where(F.col("distance") == max_distance).isEmpty():
        next_hops = pointers.selectExpr(
            "id AS end", "end AS onward", "distance AS further"
        )
        doubled_pointers = join_lookup(pointers, next_hops, ["end"]).selectExpr(
            "id",
            "coalesce(onward, end) AS end",
            "distance + coalesce(further, 0) AS distance",
        )
        pointers = materialize(doubled_pointers)
        max_distance = 2 * max_distance
    return pointers


def connected_components(
    edges: DataFrame, source: str, target: str, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one row per integer `node`, with the smallest node connected to it as its `component`.

    Each pass co-locates adjacent edges and contracts every partition's local components to their smallest
    nodes. Nodes that appear in several partitions connect those results, leaving a smaller graph for the
    next pass. Any partitioning of the edges is valid, so a high-degree node's edges can span many tasks.
    """
    edges = edges.select(
        F.col(source).cast("bigint").alias("a"), F.col(target).cast("bigint").alias("b")
    ).dropna()
    labels_by_pass: list[DataFrame] = []
    edge_count = None
    while edge_count != 0:
        salt = F.lit(len(labels_by_pass))
        partition_key = F.least(F.xxhash64("a", salt), F.xxhash64("b", salt))
        partitioned_edges = (
            edges.withColumn("anchor", partition_key)
            .hint("rebalance", "anchor")
            .select("a", "b")
        )
        local_roots = materialize(
            partitioned_edges.mapInArrow(
                _make_edge_contractor(chunk_edges), "node bigint, root bigint"
            )
        )
        labels_by_pass.append(
            materialize(
                local_roots.groupBy("node").agg(F.min("root").alias("component"))
            )
        )
        cross_edges = local_roots.join(labels_by_pass[-1], "node").where(
            F.col("root") != F.col("component")
        )
        edges, edge_count = materialize_with_count(
            cross_edges.selectExpr("root AS a", "component AS b").distinct()
        )

    labels = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        component_mapping = labels.selectExpr("node AS component", "component AS final")
        relabelled = join_lookup(pass_labels, component_mapping, ["component"])
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _make_edge_contractor(
    chunk_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function. Closures are pickled by value, so executors do not need rowtide installed."""

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in chunk]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= chunk_edges:
                yield find_roots(chunk)
                chunk, edge_count = [], 0
        if chunk:
            yield find_roots(chunk)

    return contract_edges
