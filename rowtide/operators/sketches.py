"""Approximate history profiling. Each task builds fixed-size sketches, which avoids shuffling keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.instants import month_number, format_month, seconds_between
from rowtide.operators.profile import HISTORY_ROWS
from rowtide.operators.scans import is_visible
from rowtide.table import VersionedTable

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The error in a frequent key's count is at most about 4 / MAX_TRACKED_KEYS of the total row count.
MAX_TRACKED_KEYS = 4_096


def estimate_changed_keys(table: VersionedTable) -> DataFrame:
    """Return the history row count and approximate number of changed keys per `span`: a month, a year, or 'all'."""
    spec = table.spec
    monthly_sketches_df = table.history.groupBy(
        month_number(spec.end).alias("month")
    ).agg(
        F.count("*").alias(HISTORY_ROWS),
        F.hll_sketch_agg(F.xxhash64(*spec.keys), HLL_REGISTER_BITS).alias("sketch"),
    )
    spans = F.array(
        format_month("month"), F.substring(format_month("month"), 1, 4), F.lit("all")
    )
    return (
        monthly_sketches_df.withColumn("span", F.explode(spans))
        .groupBy("span")
        .agg(
            F.sum(HISTORY_ROWS).alias(HISTORY_ROWS),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
        )
    )


def estimate_version_lifetimes(
    table: VersionedTable, where: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of the matching history versions' lifetimes, in seconds, per `end_month`."""
    spec = table.spec
    lifetime_seconds = seconds_between(*spec.period)
    grouped_by_month = table.history.where(is_visible(spec) & where).groupBy(
        month_number(spec.end).alias("month")
    )
    summary_df = grouped_by_month.agg(
        F.count("*").alias("version_count"),
        F.percentile_approx(
            lifetime_seconds, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max(lifetime_seconds).alias("max_seconds"),
    )
    quantile_columns = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summary_df.select(
        format_month("month").alias("end_month"),
        "version_count",
        *quantile_columns,
        "max_seconds",
    )


def find_hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys estimated to account for at least `min_share` of the rows with a non-null key."""
    if not 8 / MAX_TRACKED_KEYS <= min_share <= 1:
        raise ValueError(f"min_share must lie between {8 / MAX_TRACKED_KEYS:.4f} and 1")
    max_candidates = int(1 / min_share) + 1
    top_k = F.call_function(
        "approx_top_k", F.col(key), F.lit(max_candidates), F.lit(MAX_TRACKED_KEYS)
    )
    summary_df = df.dropna(subset=key).agg(
        top_k.alias("top"), F.count("*").alias("total_rows")
    )
    candidates_df = summary_df.select(
        F.inline("top").alias("hot_key", "approx_rows"), "total_rows"
    )
    return candidates_df.where(F.col("approx_rows") >= F.col("total_rows") * min_share)
