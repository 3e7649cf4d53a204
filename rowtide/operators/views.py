"""SQL views and table-valued functions for querying a versioned table."""

from __future__ import annotations

from rowtide.errors import SchemaError
from rowtide.functions.columns import quoted
from rowtide.operators import scans
from rowtide.plans.layout import overlap_predicate, with_layout_columns
from rowtide.table import VersionedTable, union_all


def register_live_view(table: VersionedTable, name: str) -> None:
    """Create the temporary view `name` over the current rows."""
    scans.current(table).createOrReplaceTempView(name)


def register_views(table: VersionedTable, name: str) -> None:
    """Register session-scoped views and table-valued functions for the temporal scans.

    Views: `name` (current rows), `name_history` (stored history rows) and `name_all` (visible versions).
    Table functions: `name_as_of(instant)`, plus `name_from_to`, `name_between` and `name_contained_in`,
    which take two timestamps. Hidden period columns appear only in `name_history` and `name_all`. The functions
    prune history in the same way as the scans, using an additional view, `name_laid_out`.
    """
    if not name.isidentifier():
        raise SchemaError(f"{name!r} is not a plain SQL name")
    register_live_view(table, name)
    scans.history(table, *table.columns).createOrReplaceTempView(f"{name}_history")
    scans.all_versions(table, *table.columns).createOrReplaceTempView(f"{name}_all")
    stored_df = union_all(
        map(with_layout_columns, [table.current, *(part.rows for part in table.past)])
    )
    stored_df.where(scans.is_visible(table.spec)).createOrReplaceTempView(
        f"{name}_laid_out"
    )

    start, end = map(quoted, table.spec.period)
    select_list = ", ".join(
        map(quoted, table.data_columns if table.spec.period_hidden else table.columns)
    )
    instant_params = "_instant TIMESTAMP_NTZ"
    range_params = "_first TIMESTAMP_NTZ, _last TIMESTAMP_NTZ"
    table_functions = {
        "as_of": (instant_params, f"{start} <= _instant AND {end} > _instant"),
        "from_to": (range_params, f"{start} < _last AND {end} > _first"),
        "between": (range_params, f"{start} <= _last AND {end} > _first"),
        "contained_in": (range_params, f"{start} >= _first AND {end} <= _last"),
    }
    for scan_name, (params, condition) in table_functions.items():
        pruning_predicate = (
            overlap_predicate("_instant", "_instant")
            if params == instant_params
            else overlap_predicate("_first", "_last")
        )
        table.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_{scan_name}({params}) RETURNS TABLE "
            f"RETURN SELECT {select_list} FROM {name}_laid_out WHERE {pruning_predicate} AND {condition}"
        )
