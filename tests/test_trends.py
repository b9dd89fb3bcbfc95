import random
from datetime import date
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    make_cube_row,
    get_executed_plan,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)
from tonnewise import SWEDISH_NAMING, Horizon
from tonnewise.functions import projection
from tonnewise.functions.projection import TrendLine
from tonnewise.operators.series import max_year, unpivot_years, filter_year_range
from tonnewise.operators.trends import (
    fit_trends_by_cutoff,
    fit_median_trend,
    least_squares_slope,
    project_trend,
    compute_series_outlook,
    with_median_slope,
)
from tonnewise.plans.outlook.budgets import implied_reduction_rate
from tonnewise.plans.outlook.territories import VERDICT_COLUMNS, municipal_outlook

# Published totals of two municipalities for 2010, 2015 and 2020-2024, and their expected outlooks.
YEARS = [2010, 2015, 2020, 2021, 2022, 2023, 2024]
TOTALS = {
    "Ale": [
        163714.141261533,
        158968.3923072,
        152060.795300923,
        158601.140801765,
        143330.665747717,
        136727.37178638,
        147474.355486,
    ],
    "Aneby": [
        48942.817642463,
        47966.5818395879,
        43131.0304818875,
        42531.9953237409,
        40880.6685106883,
        42033.4493728939,
        44919.2078539399,
    ],
}
MEASURES = [*VERDICT_COLUMNS, "net_zero_date", "round(cagr_percent, 6)"]
EXPECTED_OUTLOOKS = [
    (
        "Ale",
        -1381.519401,
        144711.316683,
        3203327.096708,
        1180019.84663,
        False,
        date(2130, 9, 30),
        -0.830434,
    ),
    (
        "Aneby",
        -905.7644187,
        43107.6790165,
        805962.6498045,
        351513.05335,
        False,
        date(2073, 8, 5),
        -0.72667,
    ),
]
LONG_FORMAT_SCHEMA = "name string, year int, value double"


def compute_exact_slopes(points: dict[int, float]) -> tuple:
    """Return the min, max and midpoint of the optimal least absolute deviations slopes, using exact arithmetic."""
    exact_points = {
        year: Fraction(value) for year, value in points.items() if value is not None
    }
    candidates = []
    for (x0, y0), (x1, y1) in combinations(exact_points.items(), 2):
        slope = (y1 - y0) / (x1 - x0)
        candidates.append(
            (
                sum(abs(y - y0 - slope * (x - x0)) for x, y in exact_points.items()),
                slope,
            )
        )
    min_loss, _ = min(candidates, default=(0, 0))
    best_slopes = [
        slope
        for loss, slope in candidates
        if loss - min_loss <= Fraction(1, 10**9) * max(min_loss, 1)
    ]
    return (
        (
            float(min(best_slopes)),
            float(max(best_slopes)),
            float(min(best_slopes) + max(best_slopes)) / 2,
        )
        if best_slopes
        else (None, None, None)
    )


def test_known_outlooks_from_source_tables(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        territory_codes=[
            (1, "14", "Västra Götalands län"),
            (2, "1440", "Ale"),
            (3, "0604", "Aneby"),
        ],
        emission_cube=[
            make_cube_row(n, name, values)
            for n, (name, values) in enumerate(TOTALS.items())
        ],
    )
    outlook_df = municipal_outlook(spark, data_dir, naming=SWEDISH_NAMING)
    assert_same_rows(
        outlook_df.selectExpr("municipality", *MEASURES),
        EXPECTED_OUTLOOKS,
        tolerance=1e-8,
    )
    assert to_sorted_tuples(outlook_df.select("code", "region")) == [
        ("0604", None),
        ("1440", "Västra Götalands län"),
    ]


def test_known_outlooks_from_long_format_series(frame):
    series_df = frame(
        LONG_FORMAT_SCHEMA,
        [
            (name, *point)
            for name, values in TOTALS.items()
            for point in zip(YEARS, values)
        ],
    )
    assert_same_rows(
        compute_series_outlook(series_df, ["name"], Horizon()).selectExpr(
            "name", *MEASURES
        ),
        EXPECTED_OUTLOOKS,
        1e-8,
    )


@pytest.mark.parametrize("allow_gaps", [True, False])
def test_wide_and_long_format_fits_match_exact_slopes_with_ties_and_gaps(
    frame, allow_gaps
):
    rng, years = random.Random(1), YEARS[1:]
    series = {
        str(n): {
            year: None if rng.random() < n / 400 else float(rng.randint(-3, 9))
            for year in years
        }
        for n in range(400)
    }
    series["tie"] = dict(zip(years, [None, 10.0, 30.0, 20.0, 40.0, 25.0]))
    assert compute_exact_slopes(series["tie"]) == (2.5, 5.0, 3.75)
    expected = [
        (
            name,
            *compute_exact_slopes(
                points if allow_gaps or None not in points.values() else {}
            ),
        )
        for name, points in series.items()
    ]
    wide_df = frame(
        "name string, " + ", ".join(f"v{year} double" for year in years),
        [(name, *points.values()) for name, points in series.items()],
    )
    for fitted_df in (
        with_median_slope(wide_df, {year: f"v{year}" for year in years}, allow_gaps),
        fit_median_trend(
            unpivot_years(wide_df, "v").repartition(5), ["name"], allow_gaps=allow_gaps
        ),
    ):
        assert_same_rows(
            fitted_df.select("name", "slope_lo", "slope_hi", "slope"), expected
        )


@pytest.mark.parametrize("allow_gaps", [True, False])
def test_descent_solver_matches_exact_slopes_with_collinear_points(frame, allow_gaps):
    rng = random.Random(3)
    years = [1990, 1995, *range(2000, 2012)]
    value_generators = [
        lambda year: rng.randint(0, 2),
        lambda year: 3 * year + rng.choice([0, 0, 0, 5, -40]),
        lambda year: 1e7 * rng.randint(4, 7) + rng.choice([0, 0.003]),
        lambda year: rng.gauss(4e7, 1e6),
        lambda year: 7,
    ]
    series = [
        [
            None if rng.random() < n % 3 / 4 else float(value_generators[n % 5](year))
            for year in years
        ]
        for n in range(300)
    ]
    expected = [
        (
            n,
            *compute_exact_slopes(
                dict(zip(years, values)) if allow_gaps or None not in values else {}
            ),
        )
        for n, values in enumerate(series)
    ]
    assert sum(low != high for _, low, high, _ in expected) > 3
    columns = {year: f"v{year}" for year in years}
    wide_df = frame(
        f"n int, {' double, '.join(columns.values())} double",
        [(n, *row) for n, row in enumerate(series)],
    )
    assert_same_rows(
        with_median_slope(wide_df, columns, allow_gaps).drop(*columns.values()),
        expected,
    )


def test_fits_series_with_1000_points(frame):
    years = np.arange(1000, 2000)
    noise = np.random.default_rng(5).standard_cauchy(1000)
    series = {
        "noisy": 0.3 * years + noise,
        "straight": 5 - 2.0 * years,
        "zigzag": years % 2 * 1.0,
    }
    rows = [
        (name, *point)
        for name, values in series.items()
        for point in zip(years.tolist(), values.tolist())
    ]
    fits = {
        row.name: row
        for row in fit_median_trend(frame(LONG_FORMAT_SCHEMA, rows), ["name"]).collect()
    }

    def l1_loss(name: str, slope: float) -> float:
        residuals = series[name] - slope * years
        return np.abs(residuals - np.median(residuals)).sum()

    for name, fit in fits.items():
        assert l1_loss(name, fit.slope_lo) == pytest.approx(
            l1_loss(name, fit.slope_hi), rel=1e-9
        )
        assert (
            l1_loss(name, fit.slope_lo - 1e-7)
            > l1_loss(name, fit.slope)
            < l1_loss(name, fit.slope_hi + 1e-7)
        )
    assert fits["straight"].slope == -2 and fits["noisy"].slope == pytest.approx(
        0.3, abs=0.001
    )


def test_plan_for_many_years_is_smaller_than_for_six_and_evaluates_udf_once(
    spark, configure
):
    def get_plan(num_years: int) -> str:
        value_exprs = {year: f"double(id * {year})" for year in range(num_years)}
        return get_executed_plan(
            with_median_slope(spark.range(5), value_exprs).where("slope > 0")
        )

    configure({"spark.sql.debug.maxToStringFields": "1000"})
    assert (
        len(get_plan(36)) < len(get_plan(6))
        and get_plan(36).count("ArrowEvalPython") == 1
    )


def test_each_cutoff_fits_only_points_on_or_after_cutoff_year(frame):
    points = {2000: 100.0, 2010: None, 2020: 10.0, 2021: 30.0, 2022: 20.0}
    series_df = frame(
        LONG_FORMAT_SCHEMA,
        [*[("a", *point) for point in points.items()], ("one point", 2020, 1.0)],
    )
    assert_same_rows(
        fit_trends_by_cutoff(series_df, ["name"]).select(
            "name", "cutoff_year", "points", "anchor_year", "slope"
        ),
        [
            ("a", 2000, 4, 2022, -80 / 22),
            ("a", 2020, 3, 2022, 5.0),
            ("a", 2021, 2, 2022, -10.0),
        ],
    )


def test_trend_ignores_years_before_cutoff_and_passes_through_last_point(frame):
    values = [1000.0, 100.0, 150.0, 120.0, 130.0, 140.0, 160.0, 170.0, 180.0]
    series_df = frame(
        LONG_FORMAT_SCHEMA,
        [("a", year, value) for year, value in enumerate(values, start=2017)],
    )
    fitted_df = fit_median_trend(filter_year_range(series_df, 2018), ["name"])
    year_ranges = {
        "approximated": ("anchor_year", 2029),
        "trend": (2029, 2035),
        "reversed": (2027, 2025),
    }
    projected = {
        (row.kind, row.year): round(row.tonnes, 4)
        for row in project_trend(fitted_df, TrendLine(), year_ranges).collect()
    }
    assert len(projected) == 5 + 7
    assert projected["approximated", 2025] == 180
    assert projected["approximated", 2029] == projected["trend", 2029] == 225.7143
    assert projected["trend", 2034] == 282.8571
    assert to_sorted_tuples(series_df.where(col("year") == max_year(series_df))) == [
        ("a", 2025, 180.0)
    ]


@pytest.mark.parametrize(
    ("current_year", "baseline", "budget"), [(2025, 5.0, 40.7349), (2021, 1.0, 8.7842)]
)
def test_budget_baseline_uses_nowcast_or_observed_value(
    frame, current_year, baseline, budget
):
    horizon = Horizon(
        cutoff_year=2021, current_year=current_year, end_year=2040, reduction_rate=0.1
    )
    outlook = compute_series_outlook(
        frame(LONG_FORMAT_SCHEMA, [("a", 2021, 1.0), ("a", 2022, 2.0)]),
        ["name"],
        horizon,
    ).first()
    assert (outlook.baseline, round(outlook.budget_total, 4)) == (baseline, budget)


def test_latest_year_anchors_trend_and_missing_years_count_as_gaps(frame):
    falling_series = [("a", year, 100.0) for year in YEARS] + [("a", 2025, 10.0)]
    short_series = [("b", 2020, 100.0), ("b", 2021, 90.0)]
    for rows, expected in [
        (falling_series + short_series, [("a", 2025, 10.0), ("b", 2025, None)]),
        (short_series, [("b", 2021, None)]),
    ]:
        outlook_df = compute_series_outlook(
            frame(LONG_FORMAT_SCHEMA, rows), ["name"], Horizon()
        )
        assert (
            to_sorted_tuples(outlook_df.select("name", "last_year", "baseline"))
            == expected
        )


def test_series_with_duplicate_year_is_rejected(frame):
    with pytest.raises(Exception, match="one value per year"):
        fit_median_trend(
            frame(LONG_FORMAT_SCHEMA, [("a", 2021, 1.0), ("a", 2021, 2.0)]), ["name"]
        ).select("slope").collect()


def test_totals_equal_year_by_year_sums(frame):
    rng = random.Random(2)
    cases = [
        (rng.uniform(-50, 200), rng.uniform(-20, 20), rng.random()) for _ in range(300)
    ]
    cases += [
        (v, s, r)
        for v in (0.0, -10.0, 10.0, 1e300)
        for s in (0.0, 1.0, -1.0, -1e-300)
        for r in (0.0, 1.0)
    ]
    trend_line = TrendLine(2024, "v", "s")
    totals_df = frame("v double, s double, r double", cases).select(
        trend_line.total(2026, 2050),
        trend_line.total(2030, 2020),
        projection.budget_total("v", "r", 2026, 2050),
    )
    for (v, s, r), row in zip(cases, totals_df.collect(), strict=True):
        *_, expected_trend = accumulate(
            max(0.0, v + s * (year - 2024)) for year in range(2026, 2051)
        )
        expected_budget = sum(max(v, 0) * (1 - r) ** k for k in range(25))
        assert tuple(row) == (
            expected_trend,
            0,
            pytest.approx(expected_budget, rel=1e-12),
        )


def test_net_zero_dates(frame):
    cases = {
        (1.0, 1.0): None,
        (1.0, 0.0): None,
        (2.0, -1.0): date(2026, 1, 1),
        (15.0, -5.0): date(2027, 1, 1),
        (1.0, -2.0): date(2024, 7, 1),
        (-1.0, -2.0): date(2023, 7, 2),
        (1e6, -1.0): None,
        (-1e6, -1.0): None,
        (None, -1.0): None,
    }
    rows = (
        frame("v double, s double", cases)
        .select(TrendLine(2024, "v", "s").net_zero_date())
        .collect()
    )
    assert [row[0] for row in rows] == list(cases.values())


def test_budget_checks_growth_rate_and_floor_at_zero(frame):
    cases = {
        (100.0, 110.0): (True, True, 1.6, 100.0),
        (120.0, 110.0): (False, False, -1.44, 120.0),
        (100.0, 100.0): (True, False, 0.0, 100.0),
        (1.0, 7.0): (True, True, 38.31, 1.0),
        (0.0, 0.0): (True, False, None, 0.0),
        (5.0, 0.0): (False, False, -100.0, 5.0),
        (-1.0, 7.0): (True, True, None, 0.0),
        (None, 0.0): (None, None, None, None),
    }
    result_df = frame("a double, b double", cases).select(
        projection.within_budget("a", "b"),
        projection.is_strictly_within_budget("a", "b"),
        F.round(projection.growth_rate_percent("a", "b", 6), 2),
        projection.floor_at_zero("a"),
    )
    assert [tuple(row) for row in result_df.collect()] == list(cases.values())


def test_least_squares_slope_matches_numpy(frame):
    years = [2015, 2020, 2021, 2023]
    df = frame(
        "a double, b double, c double, d double",
        [(3.0, 9.5, 7.0, 20.0), (0.1,) * 4, (1.0, None, 2.0, 3.0)],
    )
    slopes = [
        row[0]
        for row in df.select(least_squares_slope(dict(zip(years, "abcd")))).collect()
    ]
    assert slopes == [
        pytest.approx(np.polyfit(years, [3, 9.5, 7, 20], 1)[0]),
        0.0,
        None,
    ]


def test_implied_rates_reproduce_trend_totals(spark, odd_data):
    by_name = {
        row.name: row for row in implied_reduction_rate(spark, odd_data).collect()
    }
    assert len(by_name) == run_reference_sql(odd_data, "territory_totals").num_rows
    for row in by_name.values():
        if not row.baseline:
            assert row.yearly_factor is None and row.implied_rate_percent is None
            continue
        factors = (max(row.yearly_factor - 1e-9, 0), row.yearly_factor + 1e-9)
        lower_bound, upper_bound = (
            sum(row.baseline * factor**k for k in range(25)) for factor in factors
        )
        assert lower_bound <= row.trend_total <= upper_bound
        assert row.implied_rate_percent == pytest.approx(100 * (1 - row.yearly_factor))
    assert (by_name["Flatby"].yearly_factor, by_name["Brantby"].yearly_factor) == (1, 0)
    assert by_name["Åre|Bo"].yearly_factor > 1


def test_invalid_parameters_are_rejected(spark, odd_data):
    with pytest.raises(ValueError, match="reduction_rate"):
        Horizon(reduction_rate=11.72)
    with pytest.raises(ValueError, match="no column for 2019"):
        municipal_outlook(spark, odd_data, Horizon(cutoff_year=2005, last_year=2019))
