"""Exceptions for actionable job failures, each with a process exit status."""


class JobError(Exception):
    """Base class for errors that abort a job."""

    exit_status = 3


class MissingInputError(JobError):
    """A required table, folder or roster is missing."""

    exit_status = 1


class MissingColumnError(JobError, ValueError):
    """An input is missing a required column."""


class MissingKeyError(MissingColumnError):
    """An input is missing the customer ID column."""

    exit_status = 2


class RowCountError(JobError):
    """A table failed a row count check."""


class ConfigurationError(JobError, ValueError):
    """A setting is missing or invalid."""
