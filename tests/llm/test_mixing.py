import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from rowtide.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    COLLIDING_COLUMN_NAMES,
    documents,
    read_parquet_rows,
)
from tests.support import to_multiset, get_final_plan, frame

SIZED_DOC_COLUMNS = "doc_id bigint, source string, size bigint"


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets in exact fractions, capping each at max_epochs and redistributing the excess."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    while uncapped:
        remaining_budget = budget - sum(
            target for source, target in targets.items() if source not in uncapped
        )
        total_weight = sum(Fraction(weights[source]) for source in uncapped)
        targets |= {
            source: remaining_budget * Fraction(weights[source]) / total_weight
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def assert_mix_matches_targets(rows, weights, budget=None, max_epochs=3):
    sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for row in rows:
        sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
        doc_sizes[row.source][row.doc_id, row.size] += row.size or 0
    targets = reference_targets(
        sizes, weights, sum(sizes.values()) if budget is None else budget, max_epochs
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.copies * (row.size or 0) and row.copies <= max_epochs
        assert abs(row.copies - row.target / (row.source_size or 1)) < 1
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(doc_sizes[source].values()) / 2 + 1e-6
        for source in sizes
    )


def plan_mix(spark, docs, weights, **options):
    return mixing.plan_mixture(
        docs, frame(spark, weights.items(), "source string, weight double"), **options
    )


def generate_skewed_rows(count):
    rng = random.Random(count)
    sources = rng.choices(
        ["hot", "b", "é", None, "tiny", "rare"], [60, 20, 10, 6, 3, 1], k=count
    )
    return [
        (doc_id, source, int(rng.paretovariate(1.2)))
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(None, 3), (500, 1), (0, 3), (10**9, 2)]
)
def test_targets_are_water_filled_and_met_within_half_a_document(
    spark, budget, max_epochs
):
    weights = {
        "hot": 1,
        "b": 2,
        "é": 6,
        None: 9,
        "tiny": 30,
        "wordless": 50,
        "absent": 4,
    }
    docs = frame(
        spark,
        [*generate_skewed_rows(2000), (-1, "wordless", 0), (-2, "wordless", None)],
        SIZED_DOC_COLUMNS,
    )
    mixture = plan_mix(spark, docs, weights, budget=budget, max_epochs=max_epochs)
    assert_mix_matches_targets(
        mixing.allocate_copies(docs, mixture).collect(), weights, budget, max_epochs
    )


@pytest.mark.usefixtures("split_groups")
def test_allocation_depends_on_seed_not_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs = frame(spark, generate_skewed_rows(600), SIZED_DOC_COLUMNS)
    weights = {"hot": 1, "b": 1, None: 1}
    seed_1_rows, seed_2_rows = (
        to_multiset(
            mixing.allocate_copies(docs, plan_mix(spark, docs, weights, seed=seed))
        )
        for seed in (1, 2)
    )
    monkeypatch.setattr("rowtide.plans.joins.MAX_BROADCAST_ROWS", 0)
    assert (
        to_multiset(
            mixing.allocate_copies(
                docs, plan_mix(spark, docs.repartition(5), weights, seed=1)
            )
        )
        == seed_1_rows
        != seed_2_rows
    )


@pytest.mark.usefixtures("split_groups")
def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources = [
        *sorted(["", "Z", "a", "é", "￮", "🙂", *(f"host{i}" for i in range(200))]),
        None,
    ]
    weights = mixing.assign_cyclic_weights(
        frame(spark, zip(sources * 2), "source string"), (5, 2, 1)
    )
    assert to_multiset(weights) == to_multiset(
        (source, (5.0, 2.0, 1.0)[rank % 3]) for rank, source in enumerate(sources)
    )


def test_mixing_handles_edge_case_rows_and_preserves_columns(spark):
    docs = mixing.add_word_counts(
        documents(spark, EDGE_CASE_ROWS).selectExpr(
            "*", "string(doc_id % 2) AS source", "'x' AS taken"
        )
    )
    weights = {"0": 1, "1": 5, None: 1}
    mixture = plan_mix(spark, docs, weights)
    rows = mixing.allocate_copies(docs, mixture).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert all(row.size == len((row.text or "").encode().split()) for row in rows)
    assert all(
        row[name] == name for row in rows for name in [*COLLIDING_COLUMN_NAMES, "a.b"]
    )
    assert_mix_matches_targets(rows, weights)
    expected = [
        (row.doc_id, row.text, epoch + 1) for row in rows for epoch in range(row.copies)
    ]
    assert to_multiset(
        mixing.apply_mixture(docs, mixture).select("doc_id", "text", "epoch")
    ) == to_multiset(expected)


def test_duplicate_rows_are_sampled_together_and_ties_round_up(spark):
    docs = frame(spark, [(1, "a", 5), (1, "a", 5)], SIZED_DOC_COLUMNS)
    for budget, copies in ((4, 0), (5, 1)):
        allocated_df = mixing.allocate_copies(
            docs, plan_mix(spark, docs, {"a": 1}, budget=budget)
        )
        assert [row.copies for row in allocated_df.collect()] == [copies] * 2


def test_empty_input_unknown_source_and_invalid_max_epochs(spark):
    empty_df = frame(spark, [], SIZED_DOC_COLUMNS)
    mixture = mixing.plan_mixture(
        empty_df, mixing.assign_cyclic_weights(empty_df, (1,))
    )
    assert not mixing.apply_mixture(empty_df, mixture).collect()
    assert to_multiset(
        mixing.allocate_copies(
            frame(spark, [(1, "new", 5)], SIZED_DOC_COLUMNS), mixture
        )
    ) == to_multiset([(1, "new", 5, 0, 0.0, 0, 0)])
    with pytest.raises(ValueError, match="max_epochs"):
        plan_mix(spark, empty_df, {}, max_epochs=1.5)


def test_source_mix_meets_targets_without_python_udfs_or_shuffles(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    corpus = read_parquet_rows(data_dir, columns=("doc_id", "source", "text"))
    rows = mix_df.collect()
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(
        (i, len(text.encode().split())) for i, _, text in corpus
    )
    assert_mix_matches_targets(
        rows,
        {
            source: (5, 2, 1)[rank % 3]
            for rank, source in enumerate(sorted({row[1] for row in corpus}))
        },
    )
    assert not re.search(r"Python|Arrow|Pandas|RDD|\bExchange", get_final_plan(mix_df))
