"""Collecting lock events from a stream of overlapping buffer captures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.events import ParsedCaptures, session_documents
from rowtide.operators.locks import ACQUIRED, LOCK_COLUMNS, RELEASED
from rowtide.plans.joins import null_safe_join
from rowtide.sources.event_logs import EVENT_DATE, EVENTS, QUARANTINE, by_event_date
from rowtide.sources.store import Store

COLUMNS = (
    "activity_id",
    "event_time",
    "event_name",
    *LOCK_COLUMNS,
    "object_id",
    "associated_object_id",
)


@dataclass(frozen=True)
class LockEventCollector:
    """Deduplicates and stores a session's lock events, no matter how far apart the duplicates arrive.

    Duplicates share an event date, so a batch is compared only with the stored date partitions in which it has events.
    Malformed documents go to 'quarantine'.
    """

    session: str

    def __call__(self, store: Store, captures: DataFrame) -> Store:
        parsed = ParsedCaptures(
            session_documents(captures, self.session), ["capture_id"]
        )
        incoming_df = parsed.events.where(
            F.col("event_name").isin(ACQUIRED, RELEASED)
        ).select(*COLUMNS)
        events_df = incoming_df.distinct()
        malformed_df = parsed.ill_formed
        if EVENTS in store:
            (event_dates,) = incoming_df.agg(
                F.collect_set(F.col("event_time").cast("date").cast("string"))
            ).first()
            existing_df = store.read(EVENTS).where(
                F.col(EVENT_DATE).isin(event_dates) | F.col(EVENT_DATE).isNull()
            )
            events_df = null_safe_join(events_df, existing_df, COLUMNS, "left_anti")
            malformed_df = malformed_df.join(
                store.read(QUARANTINE), "capture_id", "left_anti"
            )
        return store.commit(
            append={EVENTS: by_event_date(events_df), QUARANTINE: malformed_df}
        )

    def read(self, store: Store) -> DataFrame:
        return store.read(EVENTS).select(*COLUMNS)
