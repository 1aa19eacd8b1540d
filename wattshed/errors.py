"""User-facing exceptions raised by jobs."""


class WattshedError(Exception):
    """Base class for errors with an actionable message."""


class MissingInputError(WattshedError):
    """A required file, table, column or setting is missing."""


class TableWriteError(WattshedError):
    """A write was rejected; the table's contents are unchanged."""


class StreamFailedError(WattshedError):
    """A streaming query terminated with an error."""


class NotConvergedError(WattshedError):
    """Model fitting reached the iteration limit before converging."""
