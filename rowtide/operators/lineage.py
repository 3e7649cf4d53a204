"""Track lineage across key changes, linking the versions stored under old and new keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.plans.graphs import connected_components
from rowtide.plans.joins import join_lookup, join_aggregate

LINEAGE_ID = "lineage_id"


def compute_key_lineages(
    changes: DataFrame, old_key: str, new_key: str, position: str
) -> DataFrame:
    """Group integer keys into connected components, treating each key change as an undirected edge.

    Each key in a change gets its `lineage_id` (the smallest key in the component), the component's `key_count`
    and `move_count`, and its `latest_key`, which is the new key of the change with the highest `position`.
    """
    edges = changes.select(position, old_key, new_key).dropna()
    components = connected_components(edges, old_key, new_key).toDF(new_key, LINEAGE_ID)
    labelled_changes = join_lookup(
        edges.select(position, new_key), components, [new_key], "inner"
    ).distinct()
    lineages = (
        components.unionByName(labelled_changes, allowMissingColumns=True)
        .groupBy(LINEAGE_ID)
        .agg(
            F.count_if(F.col(position).isNull()).alias("key_count"),
            F.count(position).alias("move_count"),
            F.max_by(new_key, position).alias("latest_key"),
        )
    )
    return join_aggregate(components, lineages, [LINEAGE_ID], "inner").select(
        new_key, *lineages.columns
    )


def add_lineage_id(
    rows: DataFrame, changes: DataFrame, old_key: str, new_key: str
) -> DataFrame:
    """Prepend a `lineage_id` column, looked up by `new_key`. A key that never changed is its own lineage ID."""
    components = connected_components(changes, old_key, new_key).toDF(
        new_key, LINEAGE_ID
    )
    labelled = join_lookup(rows, components, [new_key])
    return labelled.select(
        F.coalesce(LINEAGE_ID, new_key).alias(LINEAGE_ID), *rows.columns
    )
