"""Compare the event reports with a pure-Python reference that parses the same documents independently."""

from collections import defaultdict
from operator import attrgetter

import pytest
from rowtide.jobs import streams
from rowtide.streaming.lock_events import COLUMNS
from tests import plain_events
from tests.plain_events import parse_integer
from tests.support import to_multiset, connect_duckdb, frame


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def locks(folder):
    return plain_events.read_session_events(folder, "monitor_locks")


@pytest.fixture
def splits(folder):
    return [
        event
        for event in plain_events.read_session_events(folder, "monitor_page_splits")
        if event.event_name == "page_split"
    ]


@pytest.fixture
def locate(folder):
    """Return a function that resolves an event to its object ID, schema name, object name, index ID and index name."""
    connection = connect_duckdb(folder)
    objects = connection.execute(
        "SELECT object_id, schema_name, object_name, indexes FROM db_objects"
    ).fetchall()
    object_names = {row[0]: row[1:3] for row in objects}
    index_names = {
        (row[0], index["index_id"]): index["name"]
        for row in objects
        for index in row[3] or []
    }
    index_keys_by_hobt = {
        row[0]: row[1:]
        for row in connection.execute(
            "SELECT hobt_id, object_id, index_id FROM db_partitions"
        ).fetchall()
    }

    def resolve_location(event):
        index_key = index_keys_by_hobt.get(
            parse_integer(event.associated_object_id, 64)
        )
        parent_object_id, index_id = (
            index_key if index_key in index_names else (None, None)
        )
        object_id = event.object_id or parent_object_id
        return (
            object_id,
            *object_names.get(object_id, (None, None)),
            index_id,
            index_names.get(index_key),
        )

    return resolve_location


def deduplicate_events(events):
    return list({tuple(vars(event).values()): event for event in events}.values())


def group_events(events, key):
    groups = defaultdict(list)
    for event in events:
        groups[key(event)].append(event)
    return groups.items()


def filter_by_name(events, name):
    return [event for event in events if event.event_name == name]


def page_id_delta(event):
    return (
        None
        if None in (event.page_id, event.new_page_id)
        else event.new_page_id - event.page_id
    )


def number(event):
    return parse_integer((event.activity_id or "")[37:], 64)


def test_stream_ingest_deduplicates_lock_events(spark, folder, locks):
    expected = {
        attrgetter(*COLUMNS)(event)
        for event in filter_by_name(locks, "lock_acquired")
        + filter_by_name(locks, "lock_released")
    }
    assert to_multiset(streams.stream_lock_event_ingest(spark, folder)) == to_multiset(
        expected
    )
