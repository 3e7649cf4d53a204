"""Helpers for building predicates, literals and hash inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

ColumnOrName = Column | str

# The default JSON timestamp formats truncate to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_predicate(condition: Column | None) -> Column:
    """Apply WHERE clause semantics to a condition: null is false, and an omitted condition matches every row."""
    return F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if there is none."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in cases),
        F.lit(None).cast("string"),
    )


def all_matching_labels(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return an array with the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for condition, label in cases))
    )


def to_constant_json(value: Column) -> Column:
    """Serialise a value of any type to JSON that is independent of session settings and safe to store or collect."""
    return F.to_json(F.struct(value.alias("value")), LOSSLESS_JSON_OPTIONS)


def constant_from_json(json_text: str, data_type: DataType) -> Column:
    """Deserialise the output of `to_constant_json` into an expression that Spark constant-folds to a literal."""
    return F.from_json(
        F.lit(json_text), StructType().add("value", data_type), LOSSLESS_JSON_OPTIONS
    )["value"]


def get_hash_types(schema: StructType, column_names: Iterable[str]) -> tuple[str, ...]:
    """Return the types used to hash the columns. Equal values have equal hashes when these types match."""
    types_by_name = {field.name.lower(): field.dataType for field in schema}
    column_types = (types_by_name[name.lower()] for name in column_names)
    return tuple(
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in column_types
    )


def hashable(name: str, hashed_type: str) -> Column:
    """Return the hash input for a column. Hashes ignore collations, so collated strings are replaced by a constant."""
    if " collate " in hashed_type:
        return F.lit(0)
    return (
        F.col(quoted(name)).cast("bigint")
        if hashed_type == "bigint"
        else F.col(quoted(name))
    )
