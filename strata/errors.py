"""Exceptions that abort a job. A job that raises one leaves its target unchanged."""


class StrataError(Exception):
    """Base class for all errors raised by the library."""


class ConfigurationError(StrataError):
    """A setting or table configuration is invalid."""


class SchemaError(StrataError):
    """Columns do not match the declared or stored schema."""


class DuplicateKeyError(StrataError):
    """A batch has multiple rows for a key where only one can be applied."""


class MissingTableError(StrataError):
    """A table was never written, or was dropped."""


class ConcurrentWriteError(StrataError):
    """Another writer modified the table concurrently."""


class QualityError(StrataError):
    """Data-quality thresholds were violated."""
