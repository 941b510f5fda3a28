"""Custom exceptions raised by jobs."""


class BadInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined. Nothing was written."""


class JobStopped(RuntimeError):
    """Raised from a job's progress callback to stop it at that point; the job can be resumed."""
