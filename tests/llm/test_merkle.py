from collections import defaultdict
from hashlib import sha256
from itertools import batched
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from rowtide.llm import merkle, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    COLLIDING_COLUMN_NAMES,
    documents,
    read_parquet_rows,
)
from tests.support import to_multiset, frame

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(*fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_tree(nodes, arity):
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            parent_index, child_index = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(sibling_groups[parent_index][:child_index]),
                    "".join(sibling_groups[parent_index][child_index + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Yield (key, leaf, position, subroot, root, proof) for each (key, group, leaf) input row."""
    groups = defaultdict(list)
    for key, group, leaf in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[2])
    ):
        groups[group].append((key, leaf))
    grouped_leaves = [
        groups[group]
        for group in sorted(groups, key=lambda group: (group is not None, group))
    ]
    subtrees = [
        reference_tree([leaf for _, leaf in leaves], arity) for leaves in grouped_leaves
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    for leaves, (subroot, proofs), subroot_proof in zip(
        grouped_leaves, subtrees, subroot_proofs
    ):
        for position, ((key, leaf), proof) in enumerate(zip(leaves, proofs)):
            yield key, leaf, position, subroot, root, tuple(proof + subroot_proof)


def reference_report(rows):
    rows_by_id = {row[0]: row for row in rows}
    for doc_id, leaf, _, subroot, root, proof in reference_manifest(
        (row[0], row[2], reference_leaf_hash(*row)) for row in rows
    ):
        *leading_fields, n_chars, text = rows_by_id[doc_id]
        is_tampered = crc32(str(doc_id).encode()) % 7 == 0 and n_chars is not None
        node = (
            reference_leaf_hash(*leading_fields, n_chars + 1, text)
            if is_tampered
            else leaf
        )
        for left_siblings, right_siblings in proof:
            node = digest(left_siblings, node, right_siblings)
        yield doc_id, leaf, subroot, root, digest(
            *map("".join, proof)
        ), node, node == root


def proofs_to_multiset(proofs):
    return to_multiset(
        (row.doc_id, row.leaf, row.position, row.subroot, row.root, tuple(row.proof))
        for row in proofs
    )


@pytest.mark.parametrize("arity", [2, 3, 4])
def test_edge_case_proofs_match_reference(spark, arity):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit(name) for name in ("index", "digest", "root")}
    )
    docs = docs.withColumn(
        "lang",
        F.expr(
            "CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN '' WHEN 8 THEN 'é' ELSE 'z' END"
        ),
    )
    manifest = merkle.build_manifest(
        docs, merkle.leaf_hash("doc_id", "text"), arity=arity
    )
    proofs = (
        manifest.proofs()
        .withColumn("folded", merkle.root_from_proof("leaf", "proof"))
        .collect()
    )

    leaves = [
        (row.doc_id, row.lang, reference_leaf_hash(row.doc_id, row.text))
        for row in docs.collect()
    ]
    assert proofs_to_multiset(proofs) == to_multiset(reference_manifest(leaves, arity))
    assert {row.folded for row in proofs} == {manifest.root}
    assert all(
        row[name] == name
        for row in proofs
        for name in [*COLLIDING_COLUMN_NAMES, "a.b", "index", "digest"]
    )
    assert to_multiset(manifest.groups.drop("subroot")) == to_multiset(
        [(None, 0, 1), ("", 1, 1), ("z", 2, 13), ("é", 3, 2)]
    )


@pytest.mark.usefixtures("split_groups")
def test_handles_skewed_group_many_groups_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
    rows = [
        (doc_id, "hot" if doc_id % 3 else f"g{doc_id}") for doc_id in range(240)
    ] + [(50, "hot")] * 90
    docs = frame(spark, rows, "doc_id bigint, source string")
    proofs = (
        merkle.build_manifest(docs, merkle.leaf_hash("doc_id"), group="source", arity=4)
        .proofs()
        .collect()
    )
    assert proofs_to_multiset(proofs) == to_multiset(
        reference_manifest(((*row, reference_leaf_hash(row[0])) for row in rows), 4)
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    row = (1, None, "en", 2, "hé")
    single, empty = (
        merkle.build_manifest(frame(spark, rows, COLUMNS), merkle.leaf_hash(*FIELDS))
        for rows in ([row], [])
    )
    assert (
        single.root == digest("1:1-2:en1:23:hé") and single.proofs().first().proof == []
    )
    assert empty.root is None and not empty.proofs().collect()


def test_corpus_report_matches_reference_and_detects_tampering(
    spark, data_dir, tmp_path
):
    rows = read_parquet_rows(data_dir, columns=FIELDS)
    rows += [
        (-doc_id, None, None, None if doc_id % 2 else 2**63 - 1, None)
        for doc_id in range(1, 40)
    ]
    frame(spark, rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.merkle_manifest(spark, str(tmp_path)).collect()
    assert to_multiset(report) == to_multiset(reference_report(rows))
    assert 0.1 < sum(not row.verified for row in report) / len(report) < 0.2


def test_verify_dataset_reports_altered_missing_and_unlisted_rows(spark):
    leaf_hash = merkle.leaf_hash("doc_id", "text")
    base_rows = [(None, None), (1, ""), (2, "twice"), (2, "twice"), (6, "f")]
    manifest = merkle.build_manifest(
        documents(spark, [*base_rows, (3, "c"), (4, "d")]),
        leaf_hash,
        group="label",
        arity=8,
    )
    tampered_docs = documents(
        spark, [*base_rows[:-1], (3, "C"), (5, "e"), (6, "forged")]
    )
    # Deliberately forge the manifest entry for document 6 so that it matches the tampered row.
    forged_leaf = F.when(
        F.col("doc_id") == 6, reference_leaf_hash(6, "forged")
    ).otherwise(F.col("leaf"))
    statuses = merkle.verify_dataset(
        tampered_docs,
        leaf_hash,
        manifest.proofs().withColumn("leaf", forged_leaf),
        manifest.root,
    )
    verified = [(doc_id, "verified") for doc_id in (None, 1, 2)]
    assert to_multiset(statuses) == to_multiset(
        [*verified, (3, "altered"), (4, "missing"), (5, "unlisted"), (6, "unlisted")]
    )
