"""Least absolute deviations regression for series of any length, by weighted-median descent (Wesolowsky, 1981).

The slope of the best line through a point is the median of the slopes to the other points, weighted by their distance
in years. That line passes through a second point, which becomes the next *pivot*. The loss is convex, so the best line
is optimal once no point on it yields a better one. Pivoting on the points of every equally good line finds all ties.

Each pivot costs one sort, and a series converges in a few pivots. This also holds when most points are collinear, as
in a sector with years of zero emissions: a point is skipped if any rotation of the line around it increases the loss.
Each step is vectorized over all series of the same length in a batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tonnewise.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A line ties with the best one if its loss is greater by at most this relative tolerance.
TIE_TOLERANCE = 1e-9

POINTS_PER_BATCH = 1 << 18


def find_optimal_slopes(points: Column, allow_gaps: bool = True) -> Column:
    """Return the minimum and maximum slope, ``lo`` and ``hi``, of the optimal lines through two of the ``points``.

    ``points`` is an array of structs with a distinct ``year`` and a ``value``. Both slopes are null if there are fewer
    than two values, or if any value is missing and ``allow_gaps`` is false.
    """

    def fit(series: pa.Array) -> pa.Array:
        flat_points = series.flatten()
        series_ids = series.value_parent_indices().to_numpy()
        years, values = (
            flat_points.field(name).to_numpy(zero_copy_only=False).astype(float)
            for name in ("year", "value")
        )
        is_valid = ~np.isnan(values)
        years = years[is_valid]
        values = values[is_valid]
        lengths = np.bincount(series_ids[is_valid], minlength=len(series))
        offsets = np.cumsum(lengths) - lengths
        if not allow_gaps:
            lengths[series_ids[~is_valid]] = 0
        slopes = np.full((2, len(series)), np.nan)
        for length in np.unique(lengths[lengths > 1]):
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows, len(same_length_rows) * length // POINTS_PER_BATCH + 1
            ):
                indices = offsets[rows, None] + np.arange(length)
                with np.errstate(all="ignore"):
                    slopes[:, rows] = _solve_slope_bounds(
                        years[indices], values[indices]
                    )
        return pa.StructArray.from_arrays(
            [pa.array(bound + 0.0, from_pandas=True) for bound in slopes], ["lo", "hi"]
        )

    return arrow_udf(fit, "lo double, hi double")(points)


def _solve_slope_bounds(
    years: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum optimal slope of each row."""
    num_series, length = values.shape
    year_order = np.argsort(years, axis=1, kind="stable")
    years = np.take_along_axis(years, year_order, 1)
    values = np.take_along_axis(values, year_order, 1)
    best_loss = np.full(num_series, np.inf)
    min_slope = np.full(num_series, np.nan)
    max_slope = np.full(num_series, np.nan)
    best_point_loss = np.full(values.shape, np.inf)
    is_visited = np.zeros(values.shape, bool)
    rows = np.arange(num_series)
    pivots = np.full(num_series, length // 2)
    while len(rows):
        other_indices, slopes, losses = _lines_through(
            years[rows], values[rows], pivots
        )
        # Ties are relative to the minimum loss, so finding a better line restarts the search for ties.
        improved = rows[losses.min(axis=1) < best_loss[rows]]
        min_slope[improved], max_slope[improved], is_visited[improved] = (
            np.nan,
            np.nan,
            False,
        )
        min_loss = best_loss[rows] = np.fmin(best_loss[rows], losses.min(axis=1))
        tolerance = TIE_TOLERANCE * np.maximum(min_loss, 1)

        tied_slopes = np.where(
            losses - min_loss[:, None] <= tolerance[:, None], slopes, np.nan
        )
        min_slope[rows] = np.fmin(min_slope[rows], np.fmin.reduce(tied_slopes, axis=1))
        max_slope[rows] = np.fmax(max_slope[rows], np.fmax.reduce(tied_slopes, axis=1))

        is_visited[rows, pivots] = True
        slope_deltas = slopes - np.take_along_axis(
            slopes, losses.argmin(axis=1, keepdims=True), 1
        )
        is_visited[rows] |= _is_line_anchor(
            years[rows],
            _compute_residuals(years[rows], pivots, other_indices, slope_deltas),
            tolerance,
        )
        best_point_loss[rows[:, None], other_indices] = np.fmin(
            best_point_loss[rows[:, None], other_indices], losses
        )
        candidate_losses = np.where(is_visited[rows], np.inf, best_point_loss[rows])
        is_active = candidate_losses.min(axis=1) - min_loss <= tolerance
        rows = rows[is_active]
        pivots = candidate_losses[is_active].argmin(axis=1)
    return min_slope, max_slope


def _compute_residuals(
    years: np.ndarray,
    pivots: np.ndarray,
    other_indices: np.ndarray,
    slope_deltas: np.ndarray,
) -> np.ndarray:
    """Compute each point's residual from a line through the pivot, given the ``slope_deltas`` to the other points."""
    deltas_by_point = np.zeros(years.shape)
    np.put_along_axis(deltas_by_point, other_indices, slope_deltas, 1)
    return deltas_by_point * (years - np.take_along_axis(years, pivots[:, None], 1))


def _is_line_anchor(
    years: np.ndarray, residuals: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Flag points on the line whose line to any off-line point has a loss higher by over twice the tie ``tolerance``.

    ``years`` must be ascending. Per unit of slope, rotating around a point adds its distances in years to the other
    points on the line to the loss, and subtracts at most the magnitude of the off-line points' gradient. Reaching an
    off-line point takes a slope change of at least the smallest absolute residual divided by the full span of years.
    The tolerance is doubled so that rounding error here cannot decide a tie.
    """
    signs = np.sign(residuals)
    on_line = residuals == 0
    cum_count = np.cumsum(on_line, axis=1)
    cum_years = np.cumsum(on_line * years, axis=1)
    cost = (
        years * (2 * cum_count - cum_count[:, -1:]) + cum_years[:, -1:] - 2 * cum_years
    )
    neg_gradient = (signs * years).sum(axis=1, keepdims=True) - signs.sum(
        axis=1, keepdims=True
    ) * years
    min_slope_delta = np.where(on_line, np.inf, np.abs(residuals)).min(axis=1) / (
        years[:, -1] - years[:, 0]
    )
    return on_line & (
        (cost - np.abs(neg_gradient)) * min_slope_delta[:, None]
        > 2 * tolerance[:, None]
    )


def _lines_through(
    years: np.ndarray, values: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, per row, the other points' indices sorted by slope from the pivot, those slopes and each line's loss."""
    rows = np.arange(len(values))[:, None]
    pivots = pivots[:, None]
    other_indices = (pivots + np.arange(1, values.shape[1])) % values.shape[1]
    distances = years[rows, other_indices] - years[rows, pivots]
    slopes = (values[rows, other_indices] - values[rows, pivots]) / distances
    order = np.argsort(slopes, axis=1)
    slopes = slopes[rows, order]
    cum_weights = np.cumsum(np.abs(distances[rows, order]), axis=1)
    # Each slope step is weighted by the points on one side of it. Summing only non-negative terms avoids cancellation.
    steps = np.diff(slopes, axis=1)
    losses = np.zeros(slopes.shape)
    losses[:, 1:] = np.cumsum(cum_weights[:, :-1] * steps, axis=1)
    losses[:, :-1] += np.cumsum(
        ((cum_weights[:, -1:] - cum_weights[:, :-1]) * steps)[:, ::-1], axis=1
    )[:, ::-1]
    return other_indices[rows, order], slopes, losses
