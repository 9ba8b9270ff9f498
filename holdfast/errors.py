"""Exceptions that jobs raise for expected failures."""


class HoldfastError(Exception):
    """Base class for all Holdfast errors."""


class DataError(HoldfastError):
    """The input data violates a constraint that the job relies on."""


class IntegrityError(HoldfastError):
    """A stored artifact no longer matches its recorded metadata."""


class ProtocolError(HoldfastError):
    """The call would violate the evaluation protocol, for example by reusing the held-out test set."""


class ResultTooLargeError(HoldfastError):
    """A result that must be small, such as a report, exceeds its size limit."""
