"""Exceptions raised by jobs."""


class JobError(Exception):
    """Raised when a job cannot continue. The message explains what to fix."""


class InputError(JobError):
    """Raised when an input table, file or argument does not meet the job's requirements."""


class ModelError(JobError):
    """Raised when a saved model is missing or its features do not match the input."""
