"""Custom exceptions raised by the jobs."""


class InvalidInput(ValueError):
    """Raised when the input can't be processed, before the job modifies any data table."""
