"""Exceptions that stop a job before it exposes incorrect or partial data."""


class LakeError(Exception):
    """Base class for data errors raised by this library."""


class SchemaMismatchError(LakeError):
    """A declared column is missing from a table or has a different data type."""


class IncompleteOutputError(LakeError):
    """The requested table has not been fully written."""


class AuditError(LakeError):
    """Row counts or monetary totals do not reconcile between a stage's input and output."""
