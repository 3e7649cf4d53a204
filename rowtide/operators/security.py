"""Column masking and row-level filtering for current and history rows.

These functions compute what a reader should see, but do not enforce access control: anyone with access to
the table's files can read all data. Masks and filters are applied at read time and never change stored data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.errors import SchemaError
from rowtide.functions.columns import as_predicate
from rowtide.functions.instants import Instant
from rowtide.functions.text import alphabetic_range_label, partial_mask
from rowtide.operators import scans, writes
from rowtide.operators.schema import backfill
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_lookup
from rowtide.table import (
    BOTH,
    CURRENT,
    HISTORY,
    SIDE,
    Mask,
    Sides,
    TableSpec,
    VersionedTable,
)

LOGIN = "login_name"
ROLE = "role_name"
AUDIENCE = "audience"

# Up to this many roles per login are inlined as a literal IN list, which is pushed down to the Parquet scan.
MAX_INLINED_ROLES = 1_000


@dataclass(frozen=True)
class RowAccessPolicy:
    """A row is visible to logins that have the row's role or the owner role. Names must match exactly.

    Attributes:
        members: Role memberships, with one row per `login_name` and `role_name` pair.
        role_column: The table column containing each row's role. Rows with a null role are visible only to owners.
    """

    members: DataFrame
    role_column: str
    owner_role: str = "db_owner"

    def visible_to(self, login: str) -> Column:
        roles_df = self.members.where(F.col(LOGIN) == login).select(ROLE)
        roles = [row[ROLE] for row in roles_df.limit(MAX_INLINED_ROLES + 1).collect()]
        if self.owner_role in roles:
            return F.lit(True)
        if len(roles) <= MAX_INLINED_ROLES:
            return F.col(self.role_column).isin(roles)
        return (
            F.col(self.role_column).isin(roles_df)
            | roles_df.where(F.col(ROLE) == self.owner_role).exists()
        )

    def flag_foreign_roles(
        self, rows: DataFrame, login_column: str, name: str
    ) -> DataFrame:
        """Add a boolean column `name` that is true when the row has a role its login is not authorized to see."""
        grants_df = materialize(self.members.select(LOGIN, ROLE).distinct()).toDF(
            login_column, self.role_column
        )
        role = F.col(self.role_column)
        owners_df = grants_df.where(role == self.owner_role).select(
            login_column, F.lit(True).alias("_owner")
        )
        joined_df = join_lookup(
            rows,
            grants_df.withColumn("_held", F.lit(True)),
            [login_column, self.role_column],
        )
        is_unauthorized = (
            role.isNotNull() & F.col("_held").isNull() & F.col("_owner").isNull()
        )
        return join_lookup(joined_df, owners_df, [login_column], like=rows).select(
            *rows.columns, is_unauthorized.alias(name)
        )


def add_mask(table: VersionedTable, column: str, mask: Mask) -> VersionedTable:
    """Define the mask applied to a string column for restricted readers. Stored values are unchanged."""
    column = table.column(column)
    if (
        column not in table.value_columns
        or dict(table.current.dtypes)[column] != "string"
    ):
        raise SchemaError(f"only text values can be masked, and {column} is none")
    return table.with_spec(table.spec.masking(column, mask))


def drop_mask(table: VersionedTable, column: str) -> VersionedTable:
    return table.with_spec(table.spec.masking(table.column(column), None))


def masked(table: VersionedTable) -> VersionedTable:
    """Return a read-only view with the table's masks applied to every version."""
    return replace(
        table.rewritten(
            lambda rows: rows.withColumns(_build_mask_expressions(table.spec))
        ),
        read_only=True,
    )


def apply_row_policy(
    table: VersionedTable, policy: RowAccessPolicy, login: str, sides: Sides = BOTH
) -> VersionedTable:
    """Return a read-only view of the rows visible to a login, filtering each version by its own role.

    Filtering only 'current' leaves all history exposed; use `build_leak_report` to measure the exposure.
    """
    is_authorized = policy.visible_to(login)
    return replace(
        table.rewritten(lambda rows: rows.where(is_authorized), sides), read_only=True
    )


def update_as_login(
    table: VersionedTable,
    policy: RowAccessPolicy,
    login: str,
    assignments: writes.Assignments,
    where: Column | None = None,
    *,
    at: Instant,
) -> VersionedTable:
    """Update only the rows currently visible to the login. The updated rows may no longer be visible to it."""
    return writes.update(
        table, assignments, policy.visible_to(login) & as_predicate(where), at=at
    )


def assign_roles(
    table: VersionedTable,
    role_column: str,
    name_column: str,
    upper_bounds: Mapping[str, str],
    last_role: str,
) -> VersionedTable:
    """Backfill null roles in current rows by the alphabetic range of `name_column`. Requires versioning to be off."""
    role = alphabetic_range_label(name_column, upper_bounds, last_role)
    return backfill(table, {role_column: role}, F.col(role_column).isNull(), CURRENT)


def build_audience_snapshots(
    table: VersionedTable, policy: RowAccessPolicy, instant: Instant
) -> DataFrame:
    """Return a snapshot per `audience`, without period columns. Roles get their rows masked; owners get all rows unmasked."""
    snapshot_df = scans.lookup(table, instant)
    role = F.col(policy.role_column)
    is_owner_role = F.col(ROLE) == policy.owner_role
    active_roles_df = policy.members.where(~is_owner_role).select(
        F.col(ROLE).alias(AUDIENCE)
    )
    role_snapshots_df = snapshot_df.withColumn(AUDIENCE, role).join(
        active_roles_df, AUDIENCE, "left_semi"
    )
    has_owners = policy.members.where(is_owner_role).exists()
    owner_snapshot_df = snapshot_df.where(has_owners).withColumn(
        AUDIENCE, F.lit(policy.owner_role)
    )
    return role_snapshots_df.withColumns(
        _build_mask_expressions(table.spec)
    ).unionByName(owner_snapshot_df)


def build_leak_report(table: VersionedTable, policy: RowAccessPolicy) -> DataFrame:
    """Count, per login, the visible rows it may access and the versions and keys that unfiltered history would leak.

    The table is pre-aggregated by role and by role set before it is joined to the logins.
    A key counts as leaked unless the login has every role in the key's history.
    """
    role_counts_df = materialize(_count_by_role_set(table, policy))
    grants_df = policy.members.select(LOGIN, ROLE).distinct()
    metrics = ("live_rows", "history_rows", "history_keys")
    allowed_counts_df = (
        role_counts_df.withColumn(ROLE, F.explode("roles"))
        .join(grants_df, ROLE)
        .groupBy(LOGIN, "roles", *metrics)
        .count()
        .where(F.col("count") == F.size("roles"))
        .groupBy(LOGIN)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    totals = role_counts_df.agg(
        F.struct(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
    ).scalar()
    logins_df = grants_df.groupBy(LOGIN).agg(
        F.max(F.col(ROLE) == policy.owner_role).alias("is_owner")
    )

    def get_allowed_count(name: str) -> Column:
        return F.when(F.col("is_owner"), F.col("overall")[name]).otherwise(
            F.coalesce(name, F.lit(0))
        )

    return (
        logins_df.join(allowed_counts_df, LOGIN, "left")
        .withColumn("overall", totals)
        .select(
            LOGIN,
            get_allowed_count("live_rows").alias("live_allowed"),
            get_allowed_count("history_rows").alias("history_allowed"),
            (F.col("overall.history_rows") - get_allowed_count("history_rows")).alias(
                "history_leaked"
            ),
            (F.col("overall.history_keys") - get_allowed_count("history_keys")).alias(
                "keys_leaked"
            ),
        )
    )


def _count_by_role_set(table: VersionedTable, policy: RowAccessPolicy) -> DataFrame:
    """Count rows and keys by the set of `roles` required to see them. A null set means owner-only access."""
    spec, role = table.spec, F.col(policy.role_column)
    versions_df = scans.get_stored_rows(table).where(scans.is_visible(spec))
    row_counts_df = versions_df.groupBy(role).agg(
        F.count_if(F.col(SIDE) == CURRENT).alias("live_rows"),
        F.count_if(F.col(SIDE) == HISTORY).alias("history_rows"),
    )
    key_roles_df = (
        table.history.where(scans.is_visible(spec))
        .select(*spec.keys, role)
        .distinct()
        .groupBy(*spec.keys)
        .agg(
            F.when(~F.max(role.isNull()), F.sort_array(F.collect_list(role))).alias(
                "roles"
            )
        )
        .select("roles", F.lit(1).alias("history_keys"))
    )
    row_counts_df = row_counts_df.select(
        F.when(role.isNotNull(), F.array(role)).alias("roles"),
        "live_rows",
        "history_rows",
    )
    combined_df = row_counts_df.unionByName(
        key_roles_df, allowMissingColumns=True
    ).fillna(0)
    return combined_df.groupBy("roles").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns[1:])
    )


def _build_mask_expressions(spec: TableSpec) -> dict[str, Column]:
    return {
        name: partial_mask(name, mask.prefix, mask.padding, mask.suffix)
        for name, mask in spec.masks.items()
    }
