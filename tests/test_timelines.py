"""Many versions sharing a key and boundary timestamp must be distributed across tasks without changing results."""

import pytest

from rowtide.operators import timelines
from rowtide.plans.checkpoints import materialize
from tests.support import (
    END,
    to_multiset,
    get_final_plan,
    collect_in_ticks,
    make_versioned_table,
)

pytestmark = pytest.mark.usefixtures("split_groups")


def make_overlapping_versions(spark, num_ending, num_starting):
    """Build a table where key 1 has `num_ending` distinct versions ending at tick 5 and `num_starting` starting there."""
    rows = [
        *((1, f"old {n}", 0, 5) for n in range(num_ending)),
        *((1, f"new {n}", 5, 7) for n in range(num_starting)),
    ]
    return make_versioned_table(
        spark, [*rows, rows[0], (2, "a", 0, 3), (2, None, 3, END)]
    ).rewritten(materialize)


@pytest.mark.parametrize(("ending", "starting"), [(1, 200), (60, 60)])
def test_column_changes_pair_all_versions_at_skewed_timestamp(spark, ending, starting):
    changes_df = timelines.find_column_changes(
        make_overlapping_versions(spark, ending, starting)
    )
    expected_pairs = [
        (1, 5, "name", f"old {old}", f"new {new}")
        for old in range(ending)
        for new in range(starting)
    ]
    assert collect_in_ticks(changes_df) == to_multiset(
        [*expected_pairs, (2, 3, "name", "a", None)]
    ) and "second_salt" in get_final_plan(changes_df)


def test_change_feed_is_correct_when_skewed_timestamp_spans_slices(spark):
    changes_df = timelines.build_change_feed(make_overlapping_versions(spark, 200, 1))
    other_changes = [
        (1, 5, "update", "new 0"),
        (1, 7, "delete", None),
        (2, 0, "insert", "a"),
        (2, 3, "update", None),
    ]
    assert collect_in_ticks(changes_df) == to_multiset(
        [*((1, 0, "insert", f"old {n}") for n in range(200)), *other_changes]
    )
    assert "_slice" in get_final_plan(changes_df)
