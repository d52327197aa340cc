"""Exceptions raised when a job's input cannot produce a meaningful result."""


class JobError(ValueError):
    """Base class for this library's exceptions."""


class SchemaError(JobError):
    """A table is missing a required column or has duplicate column names."""


class IncompleteDataError(JobError):
    """Training or evaluation data contains a missing or non-finite value."""


class NotEnoughHistoryError(JobError):
    """A split would produce an empty training or test set."""


class ModelNotFoundError(JobError):
    """There is no model to load, evaluate or promote."""
