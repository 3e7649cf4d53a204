"""Schemas, keys, periods and business rules for the jobs' input datasets.

Each input is stored in the data directory as `NAME.parquet`. Timestamps are UTC values of type `timestamp_ntz`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory
from rowtide.operators.feeds import ChangeFeed, StepFeed
from rowtide.operators.security import RowAccessPolicy
from rowtide.parts import SavedPart
from rowtide.sources.store import Store
from rowtide.sources.tables import has_table, read_table
from rowtide.table import BY_KEY, Mask, TableLineage, TableSpec, VersionedTable

# The tables' export time, which jobs use as the default for "now", and the default write time.
EXPORT_TIME = "2026-11-01 00:00:00"
WRITE_TIME = "2026-11-01 06:00:00"
FEED_END = "2026-11-08 00:00:00"

_CUSTOMER_VALUES_DDL = """c_mktsegment string, c_nationkey int, c_name string, c_address string, c_phone string,
    c_email string, c_acctbal decimal(19,4), c_comment string"""
_CUSTOMER_DDL = f"c_custkey bigint, {_CUSTOMER_VALUES_DDL}, c_role string, c_valid_from timestamp_ntz, c_valid_to timestamp_ntz"
_PERIOD_DDL = "valid_from timestamp_ntz, valid_to timestamp_ntz"
_PRODUCTION_DDL = f"""production_id bigint, production_date date, production_station_id bigint,
    production_employee_id bigint, production_status_id int, {_PERIOD_DDL}"""
_LEGACY_DDL = "id bigint, name string, street string, zip string, city string, phone string, email string"
LEGACY_HISTORY_DDL = f"import_row bigint, {_LEGACY_DDL}"

SCHEMAS = {
    "customer_current": _CUSTOMER_DDL,
    "customer_history": _CUSTOMER_DDL,
    "customer_feed": f"""change_id bigint, txn_id bigint, txn_begin timestamp_ntz, login_name string, op string,
        c_custkey bigint, prev_custkey bigint, {_CUSTOMER_VALUES_DDL}, c_role string""",
    "production_line": _PRODUCTION_DDL,
    "production_history": _PRODUCTION_DDL,
    "production_steps": "step_id bigint, production_id bigint, stepped_at timestamp_ntz, worker int",
    "legacy_customers": f"{_LEGACY_DDL}, {_PERIOD_DDL}",
    "legacy_history": f"{LEGACY_HISTORY_DDL}, {_PERIOD_DDL}",
    "event_captures": """capture_id bigint, session_name string, target_name string, captured_at timestamp_ntz,
        target_data string""",
    "db_objects": """object_id bigint, schema_name string, object_name string, temporal_type int,
        history_table_id bigint, indexes array<struct<index_id: int, name: string>>""",
    "db_partitions": "hobt_id bigint, object_id bigint, index_id int",
    "role_members": "login_name string, role_name string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

# Customers are mostly queried by key, and the production line by time.
CUSTOMERS = TableSpec(
    keys=("c_custkey",),
    start="c_valid_from",
    end="c_valid_to",
    required=("c_nationkey",),
    cluster_by=BY_KEY,
)
PRODUCTION = TableSpec(keys=("production_id",), required=("production_status_id",))
LEGACY = TableSpec(keys=("id",), versioning=False)
SUPPLIERS = TableSpec(keys=("s_suppkey",), start="s_starttime", end="s_endtime")

# Maximum lengths of the customer string columns, as declared in the source system.
CUSTOMER_TEXT_LENGTHS = {
    "c_mktsegment": 10,
    "c_name": 100,
    "c_address": 40,
    "c_phone": 15,
    "c_email": 255,
    "c_comment": 118,
    "c_role": 3,
}
CONTACT_COLUMNS = ("c_name", "c_address", "c_phone", "c_email")

# A newly created customers table has no role column and a shorter maximum name length.
NEW_CUSTOMER_DDL = f"c_custkey bigint, {_CUSTOMER_VALUES_DDL}"
CUSTOMER_DDL = f"{NEW_CUSTOMER_DDL}, c_role string"
NEW_CUSTOMERS = replace(
    CUSTOMERS, max_lengths={**CUSTOMER_TEXT_LENGTHS, "c_name": 25}
).without("c_role")

# The audit column that records who wrote a customer version, and the default restricted login for jobs.
ACTOR_COLUMN = "c_update_user"
CLERK = "clerk_01"

# Mask applied to phone numbers for restricted readers.
PHONE_MASK = Mask(prefix=2, padding="xxx", suffix=5)
# Exclusive upper bound of each role's customer name range; all remaining names go to the last role.
ROLE_BOUNDS = {"A-H": "I", "I-P": "Q"}
LAST_ROLE = "Q-Z"

# Production item statuses, and the number of stations at which an item can start.
STATUS_COLUMN = "production_status_id"
PENDING = 0
FINISHED = 701
ENTRY_STATIONS = 350

LOCK_SESSION = "monitor_locks"
PAGE_SPLIT_SESSION = "monitor_page_splits"
# The catalog's `temporal_type` value for the current side of a versioned table.
CURRENT_TABLE_TYPE = 2


def advance_item(steps: Column | int) -> Mapping[str, Column]:
    """Build the column updates for `steps` steps. Each increments the status, and the station if the new status is odd."""
    status = F.col(STATUS_COLUMN).cast("bigint")
    odd_statuses_reached = F.shiftright(status + steps + 1, 1) - F.shiftright(
        status + 1, 1
    )
    return {
        STATUS_COLUMN: status + steps,
        "production_station_id": F.col("production_station_id") + odd_statuses_reached,
    }


def is_in_progress() -> Column:
    return (F.col(STATUS_COLUMN) > PENDING) & (F.col(STATUS_COLUMN) < FINISHED)


def is_overdrawn() -> Column:
    return F.col("c_acctbal") < 0


CUSTOMER_FEED = ChangeFeed(position="change_id", time="txn_begin", op="op")
STEP_FEED = StepFeed(position="step_id", time="stepped_at", advance=advance_item)


def read_input(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read an input with its declared schema, from `path` if given or otherwise from the data directory."""
    return input_part(spark, data_dir, name, path).rows


def input_part(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> SavedPart:
    location = HadoopDirectory(spark, path or f"{data_dir}/{name}.parquet").location
    return SavedPart(spark, StructType.fromDDL(SCHEMAS[name]), (location,))


def customers(spark: SparkSession, data_dir: str) -> VersionedTable:
    return _load_versioned_table(
        spark, data_dir, "customers", CUSTOMERS, "customer_current", "customer_history"
    )


def production(spark: SparkSession, data_dir: str) -> VersionedTable:
    return _load_versioned_table(
        spark,
        data_dir,
        "production",
        PRODUCTION,
        "production_line",
        "production_history",
    )


def legacy(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Load the legacy customers, whose key and period constraints were never enforced. Versioning is disabled."""
    return _load_versioned_table(
        spark, data_dir, "legacy", LEGACY, "legacy_customers", "legacy_history"
    )


def role_policy(spark: SparkSession, data_dir: str) -> RowAccessPolicy:
    return RowAccessPolicy(
        read_input(spark, data_dir, "role_members"), role_column="c_role"
    )


def _load_versioned_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spec: TableSpec,
    current_name: str,
    history_name: str,
) -> VersionedTable:
    """Load the table saved under `name` in the data directory, falling back to its current and history exports."""
    store = Store.open(spark, f"{data_dir}/{name}")
    if has_table(store):
        return read_table(store)
    exported_table = VersionedTable.of(
        spec,
        input_part(spark, data_dir, current_name),
        input_part(spark, data_dir, history_name),
    )
    return replace(exported_table, origin=TableLineage(store.path, store.version))
