"""Newton's method for fitting a term's logistic dose-response curve. This runs inside Spark tasks.

The predictor is centred on the mean ``x`` of the subjects with the term, which keeps the two
parameters nearly uncorrelated: ``logit P(term) = level + slope * (x - centre)``.
"""

import math
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-10
_MAX_BATCH_CELLS = 1_000_000

SEARCHING, CONVERGED, SEPARATED = 0.0, 1.0, 2.0


class Term(NamedTuple):
    """Summary statistics for subjects with a term: count, mean x, and minimum and maximum x with the count at each."""

    n: float
    centre: float
    lowest: float
    n_lowest: float
    highest: float
    n_highest: float


class Fit(NamedTuple):
    """Solver state: the candidate parameters, the last update, and the log-likelihood before that update."""

    level: float
    slope: float = 0.0
    d_level: float = 0.0
    d_slope: float = 0.0
    best: float = -math.inf
    state: float = SEARCHING


class LikelihoodSums(NamedTuple):
    """Sums over subjects, which are additive across blocks.

    With p the fitted risk and u = x - centre, the fields are the log normaliser, the moments in u of
    p and of p (1 - p), and the counts of subjects below the term's maximum x and above its minimum x.
    """

    log_norm: float
    p0: float
    p1: float
    w0: float
    w1: float
    w2: float
    below: float
    above: float


def compute_sums(term: Term, fit: Fit, x: np.ndarray, n: np.ndarray) -> LikelihoodSums:
    """Compute the likelihood sums over a full or partial histogram with ``n`` subjects at each ``x``.

    The fields of ``term`` and ``fit`` may be column vectors, to compute the sums for many terms at once.
    """
    u = x - term.centre
    log_odds = fit.level + fit.slope * u
    log_norm = np.logaddexp(0, log_odds)
    p = n * np.exp(log_odds - log_norm)
    w = p * np.exp(-log_norm)
    summands = (
        n * log_norm,
        p,
        p * u,
        w,
        w * u,
        w * u * u,
        n * (x < term.highest),
        n * (x > term.lowest),
    )
    return LikelihoodSums(*(summand.sum(axis=-1) for summand in summands))


def compute_batch_sums(
    terms: np.ndarray, fits: np.ndarray, x: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Apply :func:`compute_sums` to each row of ``terms`` and ``fits``, in batches to bound memory use."""
    n_batches = math.ceil(len(terms) * len(x) / _MAX_BATCH_CELLS)
    batches = zip(np.array_split(terms, n_batches), np.array_split(fits, n_batches))
    return np.hstack(
        [
            compute_sums(Term(*term.T[..., None]), Fit(*fit.T[..., None]), x, n)
            for term, fit in batches
        ]
    ).T


def step(term: Term, fit: Fit, sums: LikelihoodSums) -> Fit:
    """Take one Newton step from ``fit``, or halve the previous step if it lowered the likelihood."""
    if sums.below == term.n - term.n_highest or sums.above == term.n - term.n_lowest:
        return fit._replace(state=SEPARATED)
    log_likelihood = term.n * fit.level - sums.log_norm
    hessian_det = sums.w0 * sums.w2 - sums.w1 * sums.w1
    if log_likelihood < fit.best * (1 + _TOLERANCE) or hessian_det <= 0:
        d_level = fit.d_level / 2
        d_slope = fit.d_slope / 2
        return Fit(fit.level - d_level, fit.slope - d_slope, d_level, d_slope, fit.best)
    residual = term.n - sums.p0
    d_level = (sums.w2 * residual + sums.w1 * sums.p1) / hessian_det
    d_slope = -(sums.w0 * sums.p1 + sums.w1 * residual) / hessian_det
    has_converged = abs(d_level) + abs(d_slope) < _TOLERANCE * (
        1 + abs(fit.level) + abs(fit.slope)
    )
    state = CONVERGED if has_converged else SEARCHING
    return Fit(
        fit.level + d_level,
        fit.slope + d_slope,
        d_level,
        d_slope,
        log_likelihood,
        state,
    )


def solve(term: Term, fit: Fit, x: np.ndarray, n: np.ndarray, max_steps: int) -> Fit:
    """Run Newton's method on the full histogram. The state remains ``SEARCHING`` if ``max_steps`` is not enough."""
    for _ in range(max_steps):
        fit = step(term, fit, compute_sums(term, fit, x, n))
        if fit.state != SEARCHING:
            break
    return fit
