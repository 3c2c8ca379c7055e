"""Exceptions raised by assaymill jobs."""


class AssaymillError(Exception):
    """Base class for all errors raised by this package."""


class UsageError(AssaymillError, ValueError):
    """A job received an invalid option, name or script."""


class MissingInputError(AssaymillError, FileNotFoundError):
    """A required table, zone or stage is missing or incomplete."""


class OutputConflictError(AssaymillError, FileExistsError):
    """An output directory contains files that were not written by a previous run."""


class VerificationError(AssaymillError):
    """Data failed post-write validation."""
