"""Reference parser for event captures, built on ElementTree, that provides expected results for the tests."""

import re
from datetime import datetime
from types import SimpleNamespace
from xml.etree import ElementTree

from tests.support import connect_duckdb


def parse_integer(text: str | None, bits: int = 32) -> int | None:
    is_valid = (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    )
    return int(text) if is_valid else None


def parse_events(document: str) -> list[SimpleNamespace] | None:
    """Return the events in an XML document, or None if it is malformed."""
    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return None
    return (
        [_parse_event(element) for element in root.findall("event")]
        if root.tag == "RingBufferTarget"
        else []
    )


def read_captures(data_dir: str) -> list[tuple[int, str, str]]:
    """Return the ID, session name and XML document of each ring-buffer capture with a non-null document."""
    query = "SELECT capture_id, session_name, target_data FROM event_captures WHERE target_name = 'ring_buffer'"
    return [
        row
        for row in connect_duckdb(data_dir).execute(query).fetchall()
        if row[2] is not None
    ]


def read_session_events(data_dir: str, session: str) -> list[SimpleNamespace]:
    return [
        event
        for _, name, document in read_captures(data_dir)
        if name == session
        for event in parse_events(document) or []
    ]


def load_report(data_dir: str) -> list[tuple]:
    report = []
    for capture_id, session, document in read_captures(data_dir):
        events = parse_events(document)
        event_times = [event.event_time for event in events or [] if event.event_time]
        status = "quarantined" if events is None else "loaded"
        report.append(
            (
                capture_id,
                session,
                status,
                len(events or []),
                min(event_times, default=None),
                max(event_times, default=None),
            )
        )
    return report


def _parse_event(element: ElementTree.Element) -> SimpleNamespace:
    def get_field(name: str, child_tag: str = "value", tag: str = "data") -> str | None:
        field_element = element.find(f"{tag}[@name='{name}']")
        return None if field_element is None else field_element.findtext(child_tag)

    try:
        event_time = datetime.strptime(
            element.get("timestamp", ""), "%Y-%m-%dT%H:%M:%S.%fZ"
        )
    except ValueError:
        event_time = None
    return SimpleNamespace(
        event_time=event_time,
        event_name=element.get("name"),
        activity_id=get_field("attach_activity_id", tag="action"),
        resource_type=get_field("resource_type", "text"),
        lock_mode=get_field("mode", "text"),
        split_operation=get_field("splitOperation", "text"),
        new_page_id=parse_integer(get_field("new_page_page_id")),
        **{
            name: get_field(name)
            for name in (
                "batch_text",
                "resource_0",
                "resource_1",
                "resource_2",
                "associated_object_id",
            )
        },
        **{
            name: parse_integer(get_field(name))
            for name in ("object_id", "database_id", "file_id", "page_id")
        },
    )
