"""Library exceptions and the stable error messages that callers match on."""

UNKNOWN_USER = "User does not exist"
REVERSED_RANGE = "Start date must be before end date"
INVALID_CHOICE = "Invalid choice"
MISSING_ARGUMENT = "Missing argument"
SELF_PARENT = "A category cannot be its own parent"
TYPE_MISMATCH = "Transaction type must match category type"


class LedgerError(Exception):
    """Base class for all library errors."""

    # Standard SQLSTATE for an exception raised by application code.
    sqlstate = "45000"


class ArgumentError(LedgerError):
    """A report or job was called with invalid arguments."""


class SchemaError(LedgerError):
    """A declared column is missing from a table or has the wrong data type."""


class RuleViolationError(LedgerError):
    """An entire write was rejected because a row violates a ledger rule."""


class StorageError(LedgerError):
    """A directory is not in the state required for a read or commit."""
