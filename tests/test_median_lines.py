"""Test that the median regression solver finds all tied slopes and needs few sorts when many points are collinear."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.test_trends import compute_exact_slopes
from tonnewise.operators import median_lines

YEARS = np.arange(1025.0, 2025)
NOISE = np.random.default_rng(0).random(len(YEARS))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(2000, 2015),
        st.sampled_from([0, 0, 0, 1, 2, -1]),
        min_size=2,
        max_size=12,
    )
)
def test_slope_bounds_match_exact_arithmetic_for_low_cardinality_values(points):
    years, values = np.array(list(points.items()), float).T
    low, high = median_lines._solve_slope_bounds(years[None], values[None])
    assert (low[0], high[0]) == pytest.approx(
        compute_exact_slopes(points)[:2], abs=1e-12
    )


@pytest.mark.parametrize(
    ("values", "slope"),
    [
        (0 * YEARS, 0),
        (NOISE * (NOISE > 0.8), 0),
        (9000 - 3 * YEARS + 50 * (NOISE > 0.9), -3),
    ],
    ids=["nothing", "mostly nothing", "steady fall with outliers"],
)
def test_collinear_points_do_not_trigger_a_sort_per_point(monkeypatch, values, slope):
    def spy_lines_through(*args):
        sort_calls.append(args)
        return original_lines_through(*args)

    sort_calls = []
    original_lines_through = median_lines._lines_through
    monkeypatch.setattr(median_lines, "_lines_through", spy_lines_through)
    low, high = median_lines._solve_slope_bounds(YEARS[None], values[None])
    assert low[0] == high[0] == slope and len(sort_calls) <= 5
