"""Maximum-likelihood fit of a Student t distribution to a small weighted sample."""

import math

import numpy as np

MIN_SCALE = 1e-6

# Adjacent grid values differ by less than 0.001 in their maximum mean log-likelihood.
_DOFS = np.geomspace(2.0, 100.0, 24)[:, np.newaxis]
_LOG_NORMALIZERS = np.array(
    [
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
        for dof in _DOFS.flat
    ]
)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3


def fit_student_t(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the best-fit (location, scale, dof, log density at the location) over 2 to 100 degrees of freedom.

    For fixed degrees of freedom the likelihood has a unique maximum (Kent and Tyler, 1991), so all candidates are
    optimized simultaneously, using iterative reweighting for the location and Newton steps for the log scale.
    """
    weights = counts / counts.sum()
    order = np.argsort(values)
    median = values[order][np.searchsorted(np.cumsum(weights[order]), 0.5)]
    location = np.full_like(_DOFS, median)
    scale = np.full_like(_DOFS, max(np.abs(values - median) @ weights, MIN_SCALE))

    def weighted_mean(terms: np.ndarray) -> np.ndarray:
        return (terms @ weights)[:, np.newaxis]

    for _ in range(_MAX_ITERATIONS):
        residuals = (values - location) / scale
        robust_weights = _DOFS / (_DOFS + residuals * residuals)
        mean_robust_weight = weighted_mean(robust_weights)
        location_step = weighted_mean(robust_weights * residuals) / mean_robust_weight
        gradient = (_DOFS + 1) * (1 - mean_robust_weight) - 1
        curvature = (
            2 * (_DOFS + 1) * weighted_mean(robust_weights * (1 - robust_weights))
        )
        scale_factor = np.exp(
            np.clip(gradient / np.maximum(curvature, 1e-12), -0.5, 0.5)
        )
        location = location + location_step * scale
        old_scale = scale
        scale = np.maximum(scale * scale_factor, MIN_SCALE)
        if (
            max(np.abs(location_step).max(), np.abs(scale / old_scale - 1).max())
            < _TOLERANCE
        ):
            break

    log_peak = _LOG_NORMALIZERS[:, np.newaxis] - np.log(scale)
    log_likelihood = log_peak - (_DOFS + 1) / 2 * weighted_mean(
        np.log1p(((values - location) / scale) ** 2 / _DOFS)
    )
    best_index = np.argmax(log_likelihood)
    return (
        location[best_index, 0],
        scale[best_index, 0],
        _DOFS[best_index, 0],
        log_peak[best_index, 0],
    )
