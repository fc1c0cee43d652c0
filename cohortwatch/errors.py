"""Exceptions shared across jobs."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit. The last estimate is discarded because it has not converged."""
