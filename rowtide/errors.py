"""Exceptions raised by rowtide."""


class RowtideError(Exception):
    """Base class for all rowtide errors."""


class SchemaError(RowtideError):
    """A column is missing, already exists, is protected, or differs between the current and history tables."""


class ConstraintError(RowtideError):
    """The data violates a key, column type or period constraint."""


class VersioningError(RowtideError):
    """The operation requires versioning to be enabled but it is disabled, or vice versa."""


class RejectedChangesError(RowtideError):
    """A feed contains changes that cannot be applied, and the caller asked to fail on rejected changes."""


class CommitConflictError(RowtideError):
    """Another writer committed to the same store first."""
