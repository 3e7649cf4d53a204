"""Label cleaning and bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.documents import text_bytes
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.joins import broadcast_if_small


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `doc_id` and integer `label` per document whose labels agree, ignoring null ids and labels."""
    non_null_df = labels.select(
        "doc_id", F.col(column).cast("int").alias("label")
    ).dropna()
    min_max_df = non_null_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return min_max_df.where(F.col("label") == F.col("highest")).drop("highest")


def sample_texts(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Return a materialized sample of at most `limit` distinct rows: binary `text` and the non-id columns of `ids`.

    Rows of `ids` are selected by a hash of `doc_id`, so the sample is deterministic. Each id contributes one text.
    """
    sampled_ids = broadcast_if_small(
        *materialize_with_count(
            ids.orderBy(F.xxhash64("doc_id")).limit(limit).distinct()
        )
    )
    joined_df = docs.select("doc_id", text_bytes().alias("text")).join(
        sampled_ids, "doc_id"
    )
    return materialize(
        joined_df.groupBy(ids.columns)
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
