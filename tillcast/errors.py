"""Exceptions raised when a job cannot produce a reliable result."""


class TillcastError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class MissingInputError(TillcastError):
    """Raised when a required table or model is missing or only partially written."""


class DataCheckError(TillcastError):
    """Raised when data fails a validation check that the job depends on."""
