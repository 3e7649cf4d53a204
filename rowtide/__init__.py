"""System-versioned tables on Spark, with full row history and point-in-time queries."""

from rowtide.operators.feeds import ChangeFeed, StepFeed
from rowtide.sources.ingest import ingest
from rowtide.sources.store import Store
from rowtide.sources.tables import open_table, read_table, save_table
from rowtide.table import Mask, TableSpec, VersionedTable

__all__ = [
    "ChangeFeed",
    "Mask",
    "StepFeed",
    "Store",
    "TableSpec",
    "VersionedTable",
    "ingest",
    "open_table",
    "read_table",
    "save_table",
]
