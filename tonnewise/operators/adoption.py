"""Least-squares logistic curve fitting for a large number of short percentage series.

The problem is non-convex, so each series starts with a grid search over fixed curves. The best candidate from each
steepness band is then refined with damped Gauss-Newton steps. Both stages are vectorized over Arrow batches and
need no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

from tonnewise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STEEPNESS_BANDS = 4
STEEPNESSES_PER_BAND = 6
MIDPOINTS_PER_YEAR = 2
REFINEMENT_ITERATIONS = 30
SERIES_PER_BATCH = 500


@dataclass(frozen=True)
class CurveBounds:
    """Bounds on the fitted parameters. The lower bound on steepness is always 0."""

    max_steepness: float
    first_midpoint: float
    last_midpoint: float


def logistic_fit(share_cols_by_year: Mapping[int, str], bounds: CurveBounds) -> Column:
    """Fit a logistic curve to one percentage per year and return a ``steepness, midpoint_year, rmse`` struct.

    The curve is ``100 / (1 + exp(-steepness * (year - midpoint_year)))``. Missing years are skipped.
    """
    years = np.array(list(share_cols_by_year), float)

    @arrow_udf("steepness double, midpoint_year double, rmse double")
    def fit(series: pa.Array) -> pa.Array:
        values = (
            series.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(series), len(years))
        )
        batches = [
            values[start : start + SERIES_PER_BATCH]
            for start in range(0, len(values), SERIES_PER_BATCH)
        ]
        fits = np.hstack([fit_curves(years, batch, bounds) for batch in batches])
        return pa.StructArray.from_arrays(
            list(fits), ["steepness", "midpoint_year", "rmse"]
        )

    return fit(array(*share_cols_by_year.values()))


def fit_curves(
    years: np.ndarray, values: np.ndarray, bounds: CurveBounds
) -> np.ndarray:
    """Fit a matrix of series, with NaN for missing values, and return rows of steepness, midpoint and RMSE."""
    is_observed = np.isfinite(values)
    values = np.where(is_observed, values, 0.0)
    steepnesses = (
        bounds.max_steepness
        * np.linspace(0.04, 1, STEEPNESS_BANDS * STEEPNESSES_PER_BAND) ** 2
    )
    midpoint_count = (
        int(MIDPOINTS_PER_YEAR * (bounds.last_midpoint - bounds.first_midpoint)) + 1
    )
    midpoints = np.linspace(bounds.first_midpoint, bounds.last_midpoint, midpoint_count)
    initial_guesses = []
    for band in np.split(steepnesses, STEEPNESS_BANDS):
        grid = np.stack(np.meshgrid(band, midpoints)).reshape(2, -1)
        curves = _evaluate_logistic_curve(grid, years)
        errors = (
            np.hstack([is_observed, values]) @ np.hstack([curves**2, -2 * curves]).T
        )
        initial_guesses.append(grid[:, errors.argmin(axis=1)])
    parameters, errors = _refine_parameters(
        np.stack(initial_guesses, axis=1), years, values, is_observed, bounds
    )
    best = (errors.argmin(axis=0), np.arange(len(values)))
    return np.vstack(
        [
            parameters[0][best],
            parameters[1][best],
            np.sqrt(errors[best] / is_observed.sum(axis=1)),
        ]
    )


def _evaluate_logistic_curve(parameters: np.ndarray, years: np.ndarray) -> np.ndarray:
    steepness, midpoint = parameters[..., None]
    return 50 + 50 * np.tanh(steepness * (years - midpoint) / 2)


def _refine_parameters(
    parameters: np.ndarray,
    years: np.ndarray,
    values: np.ndarray,
    is_observed: np.ndarray,
    bounds: CurveBounds,
) -> tuple[np.ndarray, np.ndarray]:
    def squared_error(candidate: np.ndarray) -> np.ndarray:
        return np.square(
            (values - _evaluate_logistic_curve(candidate, years)) * is_observed
        ).sum(axis=-1)

    lower = np.array([0.0, bounds.first_midpoint])[:, None, None]
    upper = np.array([bounds.max_steepness, bounds.last_midpoint])[:, None, None]
    errors = squared_error(parameters)
    damping = np.full_like(errors, 1e-3)
    for _ in range(REFINEMENT_ITERATIONS):
        steepness, midpoint = parameters[..., None]
        curve = _evaluate_logistic_curve(parameters, years)
        derivative = curve * (1 - curve / 100) * is_observed
        jacobian = np.stack([derivative * (years - midpoint), -derivative * steepness])
        neg_gradient = (jacobian * (values - curve)).sum(axis=-1)
        # Hold a parameter fixed while its bound constraint is active, and update only the other one.
        is_free = ~(
            ((parameters <= lower) & (neg_gradient < 0))
            | ((parameters >= upper) & (neg_gradient > 0))
        )
        neg_gradient *= is_free
        diag = np.square(jacobian).sum(axis=-1) * (1 + damping) + 1e-12
        off_diag = (jacobian[0] * jacobian[1]).sum(axis=-1) * is_free.all(axis=0)
        step = (diag[::-1] * neg_gradient - off_diag * neg_gradient[::-1]) / (
            diag.prod(axis=0) - off_diag**2
        )
        trial = np.clip(parameters + step, lower, upper)
        trial_errors = squared_error(trial)
        improved = trial_errors < errors
        parameters = np.where(improved, trial, parameters)
        errors = np.where(improved, trial_errors, errors)
        damping = np.where(improved, np.maximum(damping / 5, 1e-9), damping * 8)
    return parameters, errors
