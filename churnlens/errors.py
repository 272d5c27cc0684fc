"""Library exceptions that callers can handle separately from Spark errors."""


class ChurnLensError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingDataError(ChurnLensError, ValueError):
    """Rows, a date, a table or a model required by a job could not be found."""


class InvalidInputError(ChurnLensError, ValueError):
    """A file, manifest or parameter is invalid."""


class SizeLimitError(ChurnLensError, ValueError):
    """An object that every task must load, such as a model, exceeds its size limit."""


class PublicationError(ChurnLensError, RuntimeError):
    """A result could not be published; previously published data is unchanged."""
