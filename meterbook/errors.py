"""Errors that callers are expected to handle."""


class MeterbookError(Exception):
    """Base class of this library's errors."""


class MissingStoreError(MeterbookError):
    """A report was requested from a location with no imported data."""


class ConcurrentWriteError(MeterbookError):
    """Another job committed a version of the table first; it is safe to retry."""


class ImportRefusedError(MeterbookError):
    """A strict import encountered an invalid download and stored nothing."""


class MigrationError(MeterbookError):
    """A migration aborted before making any changes."""


class CsvLayoutError(MeterbookError):
    """A bulk CSV file does not have the expected header."""
