"""Exact Jaccard similarity self-join of documents, computed as a blocked product of the shingle incidence matrix.

The matrix has one row per distinct shingle set and one column per shingle, so multiplying it by its transpose
gives the overlap of every pair. Set sizes determine the minimum overlap for a match, which allows almost all
of the product to be pruned:

- Columns with a single entry add to no overlap, and rows with too few shared columns cannot match anything.
- Prefix filtering: with columns sorted from rare to common, matching rows must share several of their leading
  columns. Only those entries are multiplied, so common passages add no cost.
- Columns with many entries are multiplied in square blocks to distribute the work across the cluster.

Overlaps are summed per pair, pairs below the bound are dropped, and the rest are verified against the full rows.
Shingles are compared by 64-bit hashes with a random seed per join, so texts cannot be crafted to collide.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from secrets import randbits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from rowtide.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    group_sums,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
)
from rowtide.llm.blocks import KeyLookupResult, DocumentBlocks, truncate_keys
from rowtide.llm.documents import row_key, temp_column_name
from rowtide.llm.words import Words, hash_windows
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.graphs import connected_components
from rowtide.plans.joins import (
    broadcast_if_small,
    join_lookup,
    salted_join,
    join_aggregate,
)

BLOCK_BYTES = 2**22
# The product for a column with many entries is split into blocks of about BLOCK_ROWS x BLOCK_ROWS.
BLOCK_ROWS = 1024

# In columns with more entries than this, rows are compared with the most central row before computing the product.
_NARROW_COLUMN_THRESHOLD = 8
_CENTRES_PER_ROW = 2
# Extend the minimal prefix by the required overlap divided by this value. The extra overlap must occur in the prefix.
_PREFIX_SLACK = 32
# Never extend a prefix into columns with at least this document frequency, since they are the most expensive.
_COMMON_COLUMN_THRESHOLD = 32
_DOCUMENTS_SCHEMA = """doc_id bigint, text_hash bigint, n_shingles bigint, signature string, n_common int,
    columns array<bigint>"""


@dataclass(frozen=True)
class IncidenceMatrix:
    """Materialized shingle incidence matrix for finding pairs with at least `percent` similarity.

    Attributes:
        documents: `doc_id`, `text_hash` and `n_shingles` for every input row. Rows with identical shingle sets have
            the same `signature`, which is null for rows with too few shared shingles to match anything.
        rows: One row per signature, with a numeric `node` id, `n_shingles`, and the shared `columns` sorted from
            rare to common. The last `n_common` columns have a high document frequency.
    """

    documents: DataFrame
    rows: DataFrame
    percent: int
    block_rows: int


def incidence(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    *,
    block_bytes: int = BLOCK_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> IncidenceMatrix:
    """Build the incidence matrix from each document's distinct `width`-word shingles.

    Words are split on whitespace, with A-Z lowercased. A document shorter than `width` words is a single shingle.
    Null, empty and blank documents have no shingles and match nothing. Two shingle sets match if their
    intersection is at least `percent` per cent of their union.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(f"cannot join on {width} words at {percent} per cent")
    blocks = DocumentBlocks.deal(docs, block_bytes)
    # Collisions between truncated keys only overestimate shingle frequency, so no matches are lost.
    key_bytes = blocks.short_key_bytes
    seed = randbits(63)
    frequency_buckets = blocks.count_together(
        lambda texts: truncate_keys(_shingle_sets(texts, width, seed)[0], key_bytes),
        _frequency_bucket,
        key_bytes,
    )
    build_rows = partial(
        _build_matrix_rows, width=width, seed=seed, percent=percent, key_bytes=key_bytes
    )
    documents = blocks.finish_documents(
        frequency_buckets, build_rows, _DOCUMENTS_SCHEMA
    )
    documents = materialize(
        documents.withColumn("node", F.monotonically_increasing_id())
    )

    representatives = (
        documents.where(F.col("signature").isNotNull())
        .groupBy("signature")
        .agg(F.min("node").alias("node"))
    )
    rows = documents.join(
        broadcast_if_small(*materialize_with_count(representatives.select("node"))),
        "node",
        "left_semi",
    )
    rows = materialize(
        rows.select("node", "signature", "n_shingles", "n_common", "columns")
    )
    return IncidenceMatrix(
        documents.drop("node", "n_common", "columns"), rows, percent, block_rows
    )


def find_similar_pairs(matrix: IncidenceMatrix) -> DataFrame:
    """Return every matching pair of distinct shingle sets as `signature_a`, `signature_b` and `jaccard`.

    `matrix.documents` maps signatures to documents. The number of pairs is quadratic in the size of a
    near-duplicate cluster; `find_components` avoids enumerating them.
    """
    entries = _prefix_entries(matrix).withColumn("group", F.col("node"))
    return _confirmed(matrix, _candidate_pairs(matrix, entries)).select(
        "signature_a", "signature_b", "jaccard"
    )


def find_components(matrix: IncidenceMatrix) -> DataFrame:
    """Assign each input row to a connected component of the similarity graph.

    Returns one row per input row, with only `doc_id`, `text_hash`, `n_shingles` and these columns:

    - `component_id`: the smallest document id in the component. Null only if all of its ids are null.
    - `component_size`: the number of rows in the component. Duplicate rows match each other.
    - `is_first`: whether the row has that smallest id. Ties between different texts are broken by hash.

    Rows in high-frequency columns are first clustered around central rows, and the product then skips pairs
    within a cluster. This preserves connectivity and keeps the cost linear for large near-duplicate clusters.
    """
    entries = _prefix_entries(matrix)
    centre_edges = materialize(
        _confirmed(matrix, _pairs_with_centres(entries)).select("a", "b")
    )
    candidates = _candidate_pairs(
        matrix, materialize(_with_component_ids(entries, centre_edges))
    )
    edges = centre_edges.union(_confirmed(matrix, candidates).select("a", "b"))
    groups = materialize(
        _with_component_ids(matrix.rows.select("node", "signature"), edges).drop("node")
    )

    has_signature = F.col("signature").isNotNull()
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash"
    )
    members = materialize(
        join_lookup(matrix.documents.where(has_signature), groups, ["signature"])
    )
    component_stats = members.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    singletons = matrix.documents.where(~has_signature).withColumns(
        {"first": sort_key, "component_size": F.lit(1)}
    )
    return (
        join_aggregate(members, component_stats, ["group"])
        .unionByName(singletons, allowMissingColumns=True)
        .withColumns(
            {
                "component_id": F.col("first.doc_id"),
                "is_first": F.col("first") == sort_key,
            }
        )
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            "component_id",
            "component_size",
            "is_first",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row per component, the first, with all its columns. Rows with no words are always kept."""
    matrix = incidence(docs, width, percent)
    key_col = temp_column_name()
    doc_key = F.struct("doc_id", "text_hash").alias(key_col)
    key_counts = (
        find_components(matrix)
        .where(F.col("component_size") > 1)
        .groupBy(doc_key, "is_first")
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where(~F.col("is_first") | (F.col("count") > 1))
    )

    keyed_docs = docs.withColumn(key_col, row_key())
    all_keys = matrix.documents.select(doc_key)
    unaffected_docs = join_lookup(
        keyed_docs,
        duplicate_keys.select(key_col),
        [key_col],
        "left_anti",
        like=all_keys,
    )
    duplicated_first_docs = join_lookup(
        keyed_docs,
        duplicate_keys.where("is_first").select(key_col),
        [key_col],
        "left_semi",
        like=all_keys,
    )
    return unaffected_docs.union(duplicated_first_docs.dropDuplicates([key_col])).drop(
        key_col
    )


def _shingle_sets(
    texts: list[bytes], width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the shingle count per text."""
    words = Words.split(texts, lower=True)
    # Zero-pad between texts so that a text shorter than `width` words still yields one shingle.
    offsets = group_offsets(words.counts + width - 1)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes(seed=seed)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return distinct_in_groups(
        mix64(
            hash_windows(padded_hashes, width)[concat_ranges(offsets[:-1], sizes)]
        ).view(np.int64),
        sizes,
    )


def _frequency_bucket(documents: np.ndarray | int) -> np.ndarray:
    """Map a shingle's document frequency to a log-scale bucket. A frequency of 1 maps to 0."""
    return np.rint(8 * np.log2(documents)).astype(np.int16)


def _build_matrix_rows(
    block: pa.Table, told: pa.Table, width: int, seed: int, percent: int, key_bytes: int
) -> list:
    shingles, sizes = _shingle_sets(block["text"].to_pylist(), width, seed)
    frequency_buckets = KeyLookupResult.of(told)[truncate_keys(shingles, key_bytes)]
    doc_indices = group_indices(sizes)
    offsets = group_offsets(sizes)
    shared_counts = group_sums(frequency_buckets > 0, sizes)
    can_match = (sizes > 0) & (100 * shared_counts >= percent * sizes)
    signatures = [
        xxh3_128_hexdigest(shingles[start:end]) if is_candidate else None
        for is_candidate, start, end in zip(can_match, offsets, offsets[1:])
    ]
    shared_indices = np.flatnonzero((frequency_buckets > 0) & can_match[doc_indices])
    columns = to_list_array(
        shingles[
            shared_indices[
                np.lexsort(
                    (frequency_buckets[shared_indices], doc_indices[shared_indices])
                )
            ]
        ],
        shared_counts * can_match,
    )
    common_counts = group_sums(
        frequency_buckets >= _frequency_bucket(_COMMON_COLUMN_THRESHOLD), sizes
    )
    return [
        block["doc_id"].combine_chunks(),
        block["text_hash"].combine_chunks(),
        sizes,
        signatures,
        common_counts,
        columns,
    ]


def _required_overlap(first_size: Column, second_size: Column, percent: int) -> Column:
    return F.ceil(percent * (first_size + second_size) / (100 + percent))


def _prefix_slack(overlap: Column, n_common: Column) -> Column:
    """Return the number of extra columns to include in a prefix. Any slack s yields the same matches.

    Two rows with this overlap share more than s columns at positions where both rows have at least
    overlap - s columns remaining.
    """
    return F.greatest(
        F.lit(0), F.least(F.floor(overlap / _PREFIX_SLACK), overlap - n_common - 1)
    )


def _prefix_entries(matrix: IncidenceMatrix) -> DataFrame:
    """Explode each row's prefix, sized for its smallest possible match. `remaining` counts columns from the entry on."""
    overlap = F.ceil(matrix.percent * F.col("n_shingles") / 100)
    n_shared = F.size("columns")
    prefix = F.slice(
        "columns",
        1,
        (n_shared - overlap + _prefix_slack(overlap, F.col("n_common")) + 1).cast(
            "int"
        ),
    )
    entries = matrix.rows.select(
        "node", "n_shingles", "n_common", n_shared.alias("shared"), F.posexplode(prefix)
    )
    return entries.selectExpr(
        "col AS column", "node", "n_shingles", "n_common", "shared - pos AS remaining"
    )


def _pairs_with_centres(entries: DataFrame) -> DataFrame:
    """Pair each row with the centres that occur most often among its high-frequency columns.

    A column's centre is the row with the smallest fraction of rarer columns.
    """
    centrality = F.struct(F.col("remaining") / F.col("n_shingles"), "node")
    centres = entries.groupBy("column").agg(
        F.count("*").alias("height"), F.max(centrality)["node"].alias("b")
    )
    votes = join_aggregate(
        entries,
        centres.where(F.col("height") > _NARROW_COLUMN_THRESHOLD),
        ["column"],
        "inner",
    )
    votes = (
        votes.where(F.col("node") != F.col("b"))
        .groupBy(F.col("node").alias("a"), "b")
        .count()
    )
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("count"), "b"))
    return (
        votes.withColumn("place", rank)
        .where(F.col("place") <= _CENTRES_PER_ROW)
        .select("a", "b")
    )


def _with_component_ids(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `group` column with the smallest node id in the connected component of each row's `node`."""
    labelled = join_lookup(rows, connected_components(edges, "a", "b"), ["node"])
    return labelled.withColumn("group", F.coalesce("component", "node")).drop(
        "component"
    )


def _candidate_pairs(matrix: IncidenceMatrix, entries: DataFrame) -> DataFrame:
    """Return the node pairs (`a`, `b`) from different groups that pass the prefix filter."""
    size = F.col("n_shingles")
    group_stats = entries.groupBy("column", "group").agg(
        F.count("*").alias("members"), F.min(size).alias("smallest")
    )
    column_stats = group_stats.groupBy("column").agg(
        F.max(F.struct("members", "group"))["group"].alias("main_group"),
        F.min("smallest").alias("smallest"),
        F.ceil((F.sum("members") - F.max("members")) / matrix.block_rows).alias(
            "blocks_down"
        ),
        F.ceil(F.sum("members") / matrix.block_rows).alias("blocks_across"),
    )
    entries = join_aggregate(
        entries, column_stats.where(F.col("blocks_down") > 0), ["column"], "inner"
    )
    min_overlap = _required_overlap(size, F.col("smallest"), matrix.percent)
    entries = materialize(
        entries.where(
            F.col("remaining")
            >= min_overlap - _prefix_slack(min_overlap, F.col("n_common"))
        )
    )

    def assign_blocks(
        rows: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        block_index = F.pmod(F.xxhash64("node"), F.col(f"blocks_{hash_axis}"))
        return rows.withColumns(
            {
                hash_axis: block_index,
                replicate_axis: F.explode(
                    F.sequence(F.lit(0), F.col(f"blocks_{replicate_axis}") - 1)
                ),
            }
        )

    # Every cross-group pair has a member outside the column's largest group, so the left side can skip that group.
    left = assign_blocks(
        entries.where(F.col("group") != F.col("main_group")), "down", "across"
    ).alias("left")
    right = assign_blocks(entries, "across", "down").alias("right")
    overlap = _required_overlap(
        F.col("left.n_shingles"), F.col("right.n_shingles"), matrix.percent
    )
    slack = _prefix_slack(overlap, F.greatest("left.n_common", "right.n_common"))
    prefix_matches = left.join(right, ["column", "down", "across"]).where(
        (
            (F.col("left.group") < F.col("right.group"))
            | (F.col("right.group") == F.col("right.main_group"))
        )
        & (F.least("left.n_shingles", "right.n_shingles") >= overlap)
        & (F.least("left.remaining", "right.remaining") >= overlap - slack)
    )
    node_cols = ("left.node", "right.node")
    grouped_by_pair = prefix_matches.groupBy(
        F.least(*node_cols).alias("a"),
        F.greatest(*node_cols).alias("b"),
        slack.alias("slack"),
    )
    return (
        grouped_by_pair.count().where(F.col("count") > F.col("slack")).select("a", "b")
    )


def _confirmed(matrix: IncidenceMatrix, pairs: DataFrame) -> DataFrame:
    """Verify candidate pairs against the full rows and return the matches with their signatures and similarity."""
    pairs, n_pairs = materialize_with_count(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    rows = matrix.rows.join(broadcast_if_small(nodes, 2 * n_pairs), "node", "left_semi")
    joined = pairs
    for side in "ab":
        rename_map = {name: f"{name}_{side}" for name in rows.columns} | {"node": side}
        joined = salted_join(
            joined, rows.withColumnsRenamed(rename_map), [side], "inner", like=pairs
        )
    overlap = F.size(F.array_intersect("columns_a", "columns_b"))
    sizes = F.col("n_shingles_a"), F.col("n_shingles_b")
    matches = joined.where(overlap >= _required_overlap(*sizes, matrix.percent))
    return matches.withColumn("jaccard", overlap / (sizes[0] + sizes[1] - overlap))
