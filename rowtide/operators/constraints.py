"""Row-level write constraints and their rejection reason codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.columns import first_matching_label
from rowtide.table import TableSpec

REASON = "reason"

NULL_KEY = "null_key"
MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
BAD_VALUE = "bad_value"
DUPLICATE_KEY = "repeated_key"
KEY_IS_LIVE = "key_is_live"
NOT_LIVE = "not_live"
LATE = "late"


def any_null(*names: str) -> Column:
    condition = F.lit(False)
    for name in names:
        condition |= F.col(name).isNull()
    return condition


def violation_reason(
    spec: TableSpec, get_value: Callable[[str], Column] = F.col
) -> Column:
    """Return the reason code for the first constraint a row violates, or null if the row is valid."""
    constrained_columns = dict.fromkeys([*spec.keys, *spec.required, *spec.max_lengths])
    return first_matching_label(
        case
        for name in constrained_columns
        for case in _iter_violation_conditions(spec, name, get_value(name))
    )


def enforce_constraints(spec: TableSpec, name: str, value: Column) -> Column:
    """Wrap `value` in the checks for column `name`. A violation fails the job at runtime and nothing is committed."""
    checked_value = value
    for is_violation, reason in _iter_violation_conditions(spec, name, value):
        checked_value = F.when(
            is_violation, F.raise_error(f"cannot write column {name}: {reason}")
        ).otherwise(checked_value)
    return checked_value


def _iter_violation_conditions(
    spec: TableSpec, name: str, value: Column
) -> Iterator[tuple[Column, str]]:
    if name in spec.keys:
        yield value.isNull(), NULL_KEY
    elif name in spec.required:
        yield value.isNull(), MISSING_VALUE
    if name in spec.max_lengths:
        yield F.length(value) > spec.max_lengths[name], TOO_LONG
