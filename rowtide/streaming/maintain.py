"""Keeping a stored versioned table up to date from a stream of changes."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.feeds import Feed
from rowtide.sources.ingest import ingest
from rowtide.streaming.runner import start


def start_merge_stream(
    stream: DataFrame,
    path: str,
    feed: Feed,
    *,
    fail_on: Collection[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges a feed into the table stored at `path`.

    Each micro-batch atomically commits the live rows, the versions it closed and its rejects. If the log
    arrives in order, the result equals a single merge of the whole log. If a change is rejected for a
    reason in `fail_on`, the query fails and that batch writes nothing.
    """
    return start(
        stream, path, partial(ingest, feed=feed, fail_on=fail_on), interval=interval
    )
