"""Collapse heavily duplicated rows to avoid redundant work and shuffle skew.

Hash partitioning cannot spread rows with the same id and text, such as rows where both are null. They are
collapsed into rows with a count before the shuffle, and the results are expanded again across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_lookup
from rowtide.plans.skew import get_shuffle_partitions


def collapse_duplicates(df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Collapse duplicate (`doc_id`, `text_hash`, `text`) rows, adding `copies`: the input rows each one represents.

    `hot_keys_df` lists the keys to collapse, with their `copies`. Two rows are retained per key, so that it is
    still detected as a duplicate.
    """
    key = F.struct("doc_id", "text_hash").alias("key")
    keyed_df = df.select("*", key)
    hot_keys_df = materialize(hot_keys_df.select(key, "copies"))
    unmatched_df = join_lookup(keyed_df, hot_keys_df, ["key"], "left_anti").withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    collapsed_df = materialize(
        join_lookup(keyed_df, hot_keys_df, ["key"], "inner").distinct()
    )
    return unmatched_df.unionByName(
        collapsed_df.withColumn("copies", F.explode(F.expr("array(1, copies - 1)")))
    ).drop("key")


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, in chunks spread across tasks. Requires a `doc_id` column."""
    df, copies = materialize(df), F.col("copies")
    chunk_size = F.ceil(F.sqrt(copies))
    expanded_df = (
        df.where(copies > 1)
        .withColumn("first", F.explode(F.sequence(F.lit(1), copies, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), "doc_id", "first")
        .withColumn(
            "number",
            F.explode(
                F.sequence("first", F.least(F.col("first") + chunk_size - 1, copies))
            ),
        )
    )
    return (
        df.where(copies == 1).union(expanded_df.drop("first", "number")).drop("copies")
    )
