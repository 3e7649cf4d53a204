import random

import pytest
from pyspark.sql import functions as F

from rowtide import open_table
from rowtide.jobs import feeds
from rowtide.operators import corrections, writes
from tests.support import (
    END,
    to_multiset,
    collect_in_ticks,
    collect_versions,
    tick,
    make_versioned_table,
)
from tests.test_feeds import FEED, log, reference_merge

ROWS = [(key, "live", -9, END) for key in range(6)]


def reference_restatements(changes, hours):
    """Yield the differences between each snapshot as published and the same snapshot after merging the full feed."""

    def build_snapshot(applied_count, hour):
        versions, _ = reference_merge(ROWS, changes[:applied_count])
        return {
            key: name
            for key, name, start, end in versions
            if start <= hour and (end is END or hour < end)
        }

    rejected = {position for position, _ in reference_merge(ROWS, changes)[1]}
    for hour in hours:
        later_positions = [
            position
            for position, change in enumerate(changes)
            if change[1] > hour and position not in rejected
        ]
        published, final = build_snapshot(
            min(later_positions, default=None), hour
        ), build_snapshot(None, hour)
        for key in {key for key, _ in published.items() ^ final.items()}:
            kind = (
                "appeared"
                if key not in published
                else "changed" if key in final else "vanished"
            )
            yield hour, key, kind, published.get(key), final.get(key)


@pytest.mark.usefixtures("split_groups")
def test_restatements_match_feed_replay_up_to_each_publication(spark):
    rng = random.Random(4)
    hours = [*range(0, 60, 3), 1_000]
    keys = [0] * 20 + [*range(40), None]
    ops = ["put", "put", "delete"]
    changes = [
        (rng.choice(keys), i // 5 - rng.choice([0, 0, 2, 9]), rng.choice(ops))
        for i in range(300)
    ]
    restatements_df = corrections.find_restatements(
        make_versioned_table(spark, ROWS),
        log(spark, changes),
        FEED,
        list(map(tick, hours)),
    )
    expected = to_multiset(reference_restatements(changes, hours))
    assert (
        collect_in_ticks(
            restatements_df.select(
                "instant", "id", "kind", "published.name", "final.name"
            )
        )
        == expected
    )
    assert {row[2] for row in expected} == {"appeared", "vanished", "changed"}


def test_undo_reverts_updates_inserts_and_deletes_but_preserves_other_writes(spark):
    changes = [
        *((0, 1, "put"), (0, 2, "faulty"), (0, 3, "faulty")),
        *((1, 1, "delete"), (10, 1, "faulty"), (11, 1, "faulty"), (11, 2, "delete")),
        *((2, 1, "faulty"), (2, 2, "put"), (2, 3, "faulty")),
        *((3, -10, "faulty"), (4, 5, "faulty"), (4, 4, "put"), (5, 1, "faulty")),
    ]
    before = make_versioned_table(spark, ROWS)
    log_df = log(spark, changes)
    merged = make_versioned_table(spark, reference_merge(ROWS, changes)[0].elements())
    merged = writes.update(merged, {"name": "by hand"}, F.col("id") == 5, at=tick(6))
    table, outcomes = corrections.undo_changes(
        merged, before, log_df, FEED, F.col("op") != "put", at=tick(7)
    )

    undone = [(key, "undone") for key in (0, 1, 10, 4)]
    assert to_multiset(outcomes) == to_multiset(
        [*undone, (11, "unchanged"), (2, "conflict"), (5, "conflict")]
    )
    restored = [(0, "0", 7, END), (1, "live", 7, END), (4, "live", 7, END)]
    assert collect_in_ticks(table.current) == to_multiset(
        [*restored, (2, "9", 3, END), (3, "live", -9, END), (5, "by hand", 6, END)]
    )
    assert collect_in_ticks(table.history) - collect_in_ticks(
        merged.history
    ) == to_multiset([(0, "2", 3, 7), (10, "4", 1, 7), (4, "11", 5, 7)])


def test_undo_login_changes_is_idempotent(spark, data_dir, tmp_path):
    first = to_multiset(
        feeds.undo_login_changes(spark, data_dir, output=str(tmp_path)).select(
            "outcome"
        )
    )
    versions = collect_versions(open_table(spark, str(tmp_path)))
    second = to_multiset(
        feeds.undo_login_changes(spark, data_dir, output=str(tmp_path)).select(
            "outcome"
        )
    )
    assert (
        first["undone",]
        and not second["undone",]
        and first["conflict",] == second["conflict",]
    )
    assert collect_versions(open_table(spark, str(tmp_path))) == versions
