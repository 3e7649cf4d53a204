"""Merkle manifests for datasets: one root hash that covers every row, and a short inclusion proof per row.

Each group of rows, such as a language, has its own tree, and a top-level tree combines their subroots. Trees are
built level by level. Each node computes its siblings' positions, a self-join fetches them, and the first node in
each sibling set emits the parent. The join keys are unique positions, so large groups cause no hot keys. Every
level is materialized, so losing an executor only reruns its tasks for that level.

Digests are SHA-256. They are hashed and returned as lower-case hex strings, but shuffled as binary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, column, first_matching_label, quoted
from rowtide.plans.checkpoints import materialize, materialize_with_count
from rowtide.plans.joins import join_lookup, salted_join
from rowtide.plans.ordered import OrderedGroups, running_sum
from rowtide.table import union_all

_PROOF_TYPE = "array<struct<before: binary, after: binary>>"
# Datasets have few groups, so all but the smallest are split into slices for row numbering.
_MAX_UNSPLIT_GROUP_ROWS = 1_000


def leaf_hash(*fields: ColumnOrName) -> Column:
    """Hash the fields, encoding each as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    texts = [column(field).cast("string") for field in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the leaf was at that position."""
    return F.aggregate(
        proof,
        column(leaf),
        lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256),
    )


@dataclass(frozen=True)
class MerkleForest:
    """The materialized levels of a set of Merkle trees, from the leaves up to the last level with more than one node.

    Each node has its `tree`, its `index` among the `width` nodes of its level, its `digest`, and the digests of
    the siblings `before` and `after` it.
    """

    levels: tuple[DataFrame, ...]
    arity: int

    @classmethod
    def grow(cls, leaves: DataFrame, max_width: int, arity: int) -> MerkleForest:
        """Build trees of at most `max_width` leaves each. Extra leaf columns are kept in the lowest level."""
        levels = [materialize(_with_siblings(leaves, arity))]
        while arity ** len(levels) < max_width:
            levels.append(
                materialize(_with_siblings(_parent_level(levels[-1], arity), arity))
            )
        return cls(tuple(levels), arity)

    def roots(self) -> DataFrame:
        """Return the root `digest` of each `tree`."""
        levels = (*self.levels, _parent_level(self.levels[-1], self.arity))
        return union_all(
            level.where(F.col("width") == 1).select("tree", "digest")
            for level in levels
        )

    def proofs(self) -> DataFrame:
        """Return each leaf with its inclusion `proof` up to the root of its tree."""
        proof_step = F.when(
            F.col("width") > 1, F.array(F.struct("before", "after"))
        ).otherwise(_empty_proof())
        return self._chained(
            [level.withColumn("proof", proof_step) for level in self.levels]
        )

    def _chained(self, levels: Sequence[DataFrame]) -> DataFrame:
        """Concatenate proofs across levels. The long upper part is joined last, so the large lower levels never shuffle it."""
        if len(levels) == 1:
            return levels[0]
        split = max(1, len(levels) // 4)
        lower = self._chained(levels[:split]).withColumn(
            "ancestor", F.expr(f"index DIV {self.arity**split}")
        )
        upper = self._chained(levels[split:]).selectExpr(
            "tree", "index AS ancestor", "proof AS rest"
        )
        proof = F.concat("proof", F.coalesce("rest", _empty_proof()))
        return (
            lower.join(upper, ["tree", "ancestor"], "left")
            .withColumn("proof", proof)
            .drop("ancestor", "rest")
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset.

    Attributes:
        root: The root digest of the whole dataset, or None if it is empty.
        groups: One materialized row per `group`, with its `tree` index, `leaf_count` and `subroot`.
    """

    root: str | None
    groups: DataFrame
    group_trees: MerkleForest
    top_tree: MerkleForest

    def proofs(self) -> DataFrame:
        """Return every row with its `position` in its group, its `subroot`, the `root`, and its inclusion `proof`.

        A proof has one step per level on the path to the root, holding the siblings `before` and `after` the node.
        """
        top_proofs = self.top_tree.proofs().select(
            F.col("index").alias("tree"),
            _to_hex("digest").alias("subroot"),
            F.col("proof").alias("rest"),
        )
        joined = salted_join(
            self.group_trees.proofs(),
            materialize(top_proofs),
            ["tree"],
            like=self.group_trees.levels[0],
        )
        output_columns = {
            "position": F.col("index"),
            "subroot": F.col("subroot"),
            "root": F.lit(self.root).cast("string"),
            "proof": F.transform(
                F.concat("proof", "rest"),
                lambda step: F.struct(
                    *(_to_hex(step[side]).alias(side) for side in ("before", "after"))
                ),
            ),
        }
        row = F.col("given").withField("leaf", _to_hex("digest"))
        for name, value in output_columns.items():
            row = row.withField(name, value)
        return joined.select(F.inline(F.array(row)))


def build_manifest(
    df: DataFrame,
    leaf: Column,
    *,
    group: str = "lang",
    key: str = "doc_id",
    arity: int = 2,
) -> Manifest:
    """Build a manifest using `leaf`, such as a `leaf_hash` of the columns, as the digest of each row.

    Groups are sorted by `group` and their leaves by `key`, ascending with nulls first. Ties are broken by digest,
    and each duplicate row gets its own leaf. While a level has multiple nodes, every `arity` consecutive nodes
    (possibly fewer at the end) are hashed into a parent. A single leaf is therefore its own subroot, and a single
    subroot is the root. All columns except `text` are kept for `Manifest.proofs`, which adds the digest as `leaf`.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    leaves, leaf_count = materialize_with_count(
        df.select(
            F.struct(F.col(quoted(group)).alias("value")).alias("group"),
            F.col(quoted(key)).alias("key"),
            F.unhex(leaf).alias("digest"),
            F.struct(*map(quoted, df.drop("text").columns)).alias("given"),
        )
    )
    group_sizes, group_count = materialize_with_count(
        leaves.groupBy("group").agg(F.count("*").alias("width"))
    )
    trees = materialize(
        _with_group_index(group_sizes, [], ["group"], group_count).withColumnRenamed(
            "index", "tree"
        )
    )
    indexed_leaves = join_lookup(
        _with_group_index(leaves, ["group"], ["key", "digest"], leaf_count),
        trees,
        ["group"],
        like=leaves,
    )
    (max_width,) = group_sizes.agg(F.max("width")).first()
    group_trees = MerkleForest.grow(
        materialize(indexed_leaves.drop("group", "key")), max_width or 0, arity
    )

    groups = materialize(trees.join(group_trees.roots(), "tree"))
    subroots = groups.selectExpr(
        "0L AS tree", "tree AS index", f"{group_count}L AS width", "digest"
    )
    top_tree = MerkleForest.grow(subroots, group_count, arity)
    (root,) = top_tree.roots().agg(F.max(_to_hex("digest"))).first()
    group_summary = groups.select("group.value", "tree", "width", _to_hex("digest"))
    return Manifest(
        root,
        group_summary.toDF("group", "tree", "leaf_count", "subroot"),
        group_trees,
        top_tree,
    )


def verify_dataset(
    df: DataFrame,
    leaf: Column,
    proofs: DataFrame,
    root: str | None,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Verify a copy of a dataset against the saved `Manifest.proofs` of the original and a trusted `root`.

    Returns each key from either side with its `status`: 'verified', 'altered' if a row differs, 'missing' if the
    copy has fewer rows for the key, or 'unlisted' if it has more. Proofs that do not match the root are ignored.
    """
    expected = proofs.where(root_from_proof("leaf", "proof") == F.lit(root)).select(
        quoted(key), "leaf", F.lit(-1).alias("surplus")
    )
    combined = expected.union(df.select(quoted(key), leaf, F.lit(1)))
    by_leaf = combined.groupBy(quoted(key), "leaf").agg(
        F.sum("surplus").alias("surplus")
    )
    has_missing = F.min("surplus") < 0
    has_extra = F.max("surplus") > 0
    status = first_matching_label(
        [
            (has_missing & has_extra, "altered"),
            (has_missing, "missing"),
            (has_extra, "unlisted"),
        ]
    )
    return by_leaf.groupBy(quoted(key)).agg(
        F.coalesce(status, F.lit("verified")).alias("status")
    )


def _with_group_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Add each row's zero-based `index` within its group. Heavily duplicated rows are collapsed and numbered as a range."""
    groups = OrderedGroups.of(
        df,
        keys,
        order_by,
        row_count=row_count,
        whole_group_rows=_MAX_UNSPLIT_GROUP_ROWS,
    )
    counted = groups.thinned("copies").scan(end=running_sum("copies")).rows
    return counted.withColumn(
        "index", F.explode(F.expr("sequence(end - copies, end - 1)"))
    ).drop("copies", "end")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests `before` and `after` each node, using one self-join per sibling offset."""
    index = F.col("index")
    slot = F.col("index") % arity
    joined, before, after = nodes, [], []
    for offset in range(1, arity):
        sibling_col = f"sibling_{offset}"
        sibling_index = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + (slot + offset) % arity
        )
        siblings = nodes.selectExpr(
            "tree", "index AS place", f"digest AS {sibling_col}"
        )
        joined = joined.withColumn("place", sibling_index).join(
            siblings, ["tree", "place"], "left"
        )
        has_wrapped = slot + offset >= arity
        before.append(F.coalesce(F.when(has_wrapped, F.col(sibling_col)), F.lit(b"")))
        after.append(F.coalesce(F.when(~has_wrapped, F.col(sibling_col)), F.lit(b"")))
    return joined.select(
        *nodes.columns,
        F.concat(*before).alias("before"),
        F.concat(*after).alias("after"),
    )


def _parent_level(level: DataFrame, arity: int) -> DataFrame:
    return level.where((F.col("index") % arity == 0) & (F.col("width") > 1)).select(
        "tree",
        F.expr(f"index DIV {arity}").alias("index"),
        F.expr(f"(width + {arity - 1}) DIV {arity}").alias("width"),
        F.unhex(F.sha2(_to_hex(F.concat("digest", "after")), 256)).alias("digest"),
    )


def _to_hex(digests: ColumnOrName) -> Column:
    return F.lower(F.hex(digests))


def _empty_proof() -> Column:
    return F.array().cast(_PROOF_TYPE)
