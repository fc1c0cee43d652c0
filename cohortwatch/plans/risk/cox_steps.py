"""Newton steps and score tests computed from a proportional-hazards model's totals. Runs inside Spark tasks."""

import math

import numpy as np

SEARCHING = "searching"
CONVERGED = "converged"
NO_MAXIMUM = "no maximum"

# Convergence threshold on the step size, relative to a covariate's scale. The next step would be about its square.
_TOLERANCE = 1e-8

# Information below this fraction of the covariates' second moments is indistinguishable from rounding error.
_SINGULARITY_TOLERANCE = 1e-11

# A time trend is lost in rounding error if adjusting for constant effects leaves under this fraction of its information.
_TREND_VARIANCE_TOLERANCE = 1e-9

_ROUNDING_TOLERANCE = 1e-12
_NEGLIGIBLE_GAIN = 1e-4


def step(fit: dict, totals: dict) -> dict:
    """Take one Newton step from ``fit``, or halve the previous step if it overshot.

    The log-likelihood is concave. It has no unique finite maximum if it is flat in some direction from the start, or
    flattens as it approaches an asymptote (monotone likelihood).
    """
    beta = np.array(fit["beta"])
    last_step = np.array(fit["step"])
    n_failed = totals["n_failed"]
    moments = np.array(totals["moments"])
    is_first_step = fit["best"] is None
    moment_floor = (
        np.minimum(moments, n_failed) if is_first_step else np.array(fit["floor"])
    )
    scale = np.sqrt(np.maximum(moments + moment_floor, np.finfo(float).tiny))
    information = (
        np.reshape(totals["information"], (len(beta), -1)) / scale / scale[:, None]
    )
    min_eigenvalue = np.linalg.eigvalsh(information)[0]
    is_singular = min_eigenvalue < _SINGULARITY_TOLERANCE
    rounding_error = _ROUNDING_TOLERANCE * (
        abs(totals["likelihood"]) + n_failed + np.sqrt(n_failed) * np.abs(beta) @ scale
    )
    gain = 0.0 if is_first_step else totals["likelihood"] - fit["best"]

    if gain < -rounding_error or (
        is_singular and gain > _NEGLIGIBLE_GAIN + rounding_error
    ):
        return fit | {"beta": beta - last_step / 2, "step": last_step / 2}
    if is_singular:
        return fit | {"state": NO_MAXIMUM}
    covariance = np.linalg.inv(information) / scale / scale[:, None]
    newton_step = covariance @ totals["gradient"]
    # Relax the tolerance at low curvature, where rounding error has a larger effect on the step.
    has_converged = np.abs(newton_step) @ scale < max(
        _TOLERANCE, _ROUNDING_TOLERANCE / 100 / min_eigenvalue
    ) * np.sqrt(n_failed)
    return {
        "beta": beta + newton_step,
        "step": newton_step,
        "floor": moment_floor,
        "errors": np.sqrt(np.diag(covariance)),
        "best": totals["likelihood"],
        "state": CONVERGED if has_converged else SEARCHING,
    }


def drifts(totals: dict) -> list[dict | None]:
    """Run a score test of each covariate's interaction with time, adjusting for the estimated coefficients.

    ``information`` holds three matrices, with the risk sets weighted by 1, time and time squared.
    """
    n_covariates = len(totals["score"])
    constant_info, cross_info, trend_info = np.reshape(
        totals["information"], (3, n_covariates, n_covariates)
    )
    variances = np.diag(
        trend_info - cross_info @ np.linalg.solve(constant_info, cross_info)
    )
    return [
        (
            _score_test(score, variance)
            if variance > _TREND_VARIANCE_TOLERANCE * abs(unadjusted_variance)
            else None
        )
        for score, variance, unadjusted_variance in zip(
            totals["score"], variances, np.diag(trend_info)
        )
    ]


def _score_test(score: float, variance: float) -> dict:
    chi_square = score**2 / variance
    return {
        "drift": score / variance,
        "chi_square": chi_square,
        "p_value": math.erfc(math.sqrt(chi_square / 2)),
    }
