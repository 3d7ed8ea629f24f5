"""Exceptions that jobs raise for expected failures, each with an actionable message."""


class FraudsieveError(Exception):
    """Base class for fraudsieve exceptions."""


class InputError(FraudsieveError, ValueError):
    """The job's input is invalid, e.g. a missing column, a class with too few rows or an incompatible model."""


class StorageError(FraudsieveError):
    """A required directory is not configured or contains no completed output."""
