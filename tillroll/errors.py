"""Failures that an operator can act on, as opposed to bugs."""


class TillrollError(Exception):
    """Base of the errors that the library raises on purpose."""


class MissingInputError(TillrollError, FileNotFoundError):
    """A folder or table that a job reads does not exist."""


class OutputInUseError(TillrollError, FileExistsError):
    """An output location holds files that no earlier run of a job left there."""


class SchemaError(TillrollError, ValueError):
    """An input lacks columns that a job needs."""


class ConfigurationError(TillrollError):
    """The session lacks a setting that a job needs."""


class DatabaseError(TillrollError):
    """An external database does not answer."""


class VerificationError(TillrollError):
    """A table read back after a load does not hold what was written."""


class ConcurrentWriteError(TillrollError):
    """Another job changed a stored table first. Nothing was changed, so the job can be rerun."""
