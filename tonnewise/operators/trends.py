"""Fit trend lines to large numbers of annual time series.

The robust trend is the least-absolute-deviations line. At least one optimal line passes through two
observations (Koenker and Bassett, "Regression Quantiles", 1978), so each series is fitted within a single row by
searching the lines through its own points. If several lines tie, the midpoint of their slopes is used, which is
also optimal because the loss is convex.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from tonnewise.functions.projection import (
    TrendLine,
    Year,
    budget_baseline,
    budget_total,
    growth_rate_percent,
    within_budget,
    years_between,
)
from tonnewise.operators.frames import with_pushdown_barrier, labels
from tonnewise.operators.median_lines import TIE_TOLERANCE, find_optimal_slopes
from tonnewise.operators.series import filter_year_range
from tonnewise.operators.tasks import repartition_by_keys
from tonnewise.settings import Horizon

# Up to this many years, a brute-force search in generated code is cheaper than iterative descent outside the JVM.
MAX_CODEGEN_YEARS = 7


def with_median_slope(
    wide_df: DataFrame, year_columns: Mapping[int, str], allow_gaps: bool = False
) -> DataFrame:
    """Add ``slope_lo``, ``slope_hi`` and their midpoint ``slope`` to wide-format series of any length.

    Args:
        wide_df: one row per series.
        year_columns: mapping from each fitted year to the column or SQL expression with its value.
        allow_gaps: fit any series with at least two values; by default a missing value gives null slopes.
    """
    if len(year_columns) <= MAX_CODEGEN_YEARS:
        return _with_brute_force_slopes(wide_df, year_columns, allow_gaps)
    year_map_sql = f"map_from_arrays(array({', '.join(map(str, year_columns))}), array({', '.join(year_columns.values())}))"
    points = expr(
        f"CAST(map_entries({year_map_sql}) AS ARRAY<STRUCT<year: INT, value: DOUBLE>>)"
    )
    return with_median_slope_from_points(wide_df, points, allow_gaps)


def with_median_slope_from_points(
    df: DataFrame, points: Column, allow_gaps: bool = True
) -> DataFrame:
    """Add the slopes of ``with_median_slope`` from an array of ``year`` and ``value`` structs with distinct years."""
    return with_pushdown_barrier(
        df, "_best", find_optimal_slopes(points, allow_gaps)
    ).selectExpr(
        "* EXCEPT (_best)",
        "_best.lo AS slope_lo",
        "_best.hi AS slope_hi",
        "(_best.lo + _best.hi) * 0.5D AS slope",
    )


def _with_brute_force_slopes(
    wide_df: DataFrame, year_columns: Mapping[int, str], allow_gaps: bool
) -> DataFrame:
    year_pairs = list(combinations(sorted(year_columns), 2))
    if not year_pairs:
        return wide_df.selectExpr(
            "*",
            *[f"double(NULL) AS {name}" for name in ("slope_lo", "slope_hi", "slope")],
        )
    slope_columns = {pair: "_slope_{}_{}".format(*pair) for pair in year_pairs}

    def build_loss_sql(first_year: int, second_year: int) -> str:
        # A point's residual is its distance in years from first_year times the difference between the two slopes.
        residuals = [
            f"abs({slope_columns[min(first_year, year), max(first_year, year)]} - {slope_columns[first_year, second_year]}) * {abs(year - first_year)}D"
            for year in year_columns
            if year not in (first_year, second_year)
        ]
        terms = (
            [f"coalesce({residual}, 0D)" for residual in residuals]
            if allow_gaps
            else residuals
        )
        return f"IF({slope_columns[first_year, second_year]} IS NULL, NULL, {' + '.join(terms) or '0D'})"

    losses_sql = ", ".join(build_loss_sql(*pair) for pair in year_pairs)
    slopes_df = wide_df.selectExpr(
        "*",
        *[
            f"({year_columns[b]} - {year_columns[a]}) / {b - a}D AS {name}"
            for (a, b), name in slope_columns.items()
        ],
    )
    # Repeating the loss expressions makes Spark compile each into its own method, small enough for the JIT.
    scored_df = slopes_df.selectExpr(
        "*",
        f"array({', '.join(slope_columns.values())}) AS _slopes",
        f"array({losses_sql}) AS _losses",
        f"least({losses_sql}, NULL) AS _least_loss",
    )
    optimal_slopes_sql = f"filter(_slopes, (s, i) -> _losses[i] - _least_loss <= {TIE_TOLERANCE}D * greatest(_least_loss, 1D))"
    return with_pushdown_barrier(
        scored_df.drop(*slope_columns.values()), "_best", expr(optimal_slopes_sql)
    ).selectExpr(
        "* EXCEPT (_slopes, _losses, _least_loss, _best)",
        "array_min(_best) AS slope_lo",
        "array_max(_best) AS slope_hi",
        "(array_min(_best) + array_max(_best)) * 0.5D AS slope",
    )


def collect_series_points(value_col: str) -> Column:
    """Aggregate a series into a sorted array of distinct ``year`` and ``value`` structs, skipping nulls and NaNs."""
    value_sql = f"nanvl(double({value_col}), NULL)"
    return expr(
        f"sort_array(collect_set(struct(year, {value_sql} AS value)) FILTER (WHERE {value_sql} IS NOT NULL))"
    )


def fit_median_trend(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    allow_gaps: bool = False,
    required_years: Collection[int] = (),
) -> DataFrame:
    """Fit a trend to long-format series (one row per key and year) covering any years.

    Returns one row per key with the slopes of ``with_median_slope``, the latest point as ``anchor_year`` and
    ``anchor_value``, all points as the map ``observed``, and the latest expected year as ``last_year``. The expected
    years are ``required_years`` plus those the series has a row for; without ``allow_gaps`` each needs a value.
    The job fails if a series has two different values for one year.
    """
    grouped_df = series_df.groupBy(*keys).agg(
        collect_series_points(value_col).alias("_points"),
        expr(
            f"array_union(collect_set(year), array({', '.join(map(str, required_years))})) AS _due"
        ),
    )
    validated_df = grouped_df.selectExpr(
        *keys,
        "map_from_entries(_points) AS observed",
        "try_element_at(_points, -1).year AS anchor_year",
        "try_element_at(_points, -1).value AS anchor_value",
        "array_max(_due) AS last_year",
        f"""CASE WHEN size(_points) > size(array_distinct(_points.year))
                 THEN raise_error('A series must have one value per year')
                 WHEN size(_points) = size(_due) OR {allow_gaps} THEN _points END AS _points""",
    )
    return with_median_slope_from_points(validated_df, col("_points")).drop("_points")


def fit_trends_by_cutoff(
    series_df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Fit a trend starting at each point but the last of every long-format series. Gaps are allowed.

    Returns a row per key and ``cutoff_year`` with the number of ``points`` fitted, ``anchor_year``, ``anchor_value``
    and the slopes of ``with_median_slope``. Each series is shuffled once rather than once per cutoff.
    """
    grouped_df = (
        repartition_by_keys(series_df, *keys)
        .groupBy(*keys)
        .agg(collect_series_points(value_col).alias("_points"))
    )
    cutoffs_df = grouped_df.selectExpr(
        "*", "posexplode(_points.year) AS (_skipped, cutoff_year)"
    ).selectExpr(
        "*",
        "size(_points) - _skipped AS points",
        "element_at(_points, -1).year AS anchor_year",
        "element_at(_points, -1).value AS anchor_value",
    )
    fitted_df = with_median_slope_from_points(
        cutoffs_df.where("points > 1"), expr("slice(_points, _skipped + 1, points)")
    )
    return fitted_df.drop("_points", "_skipped")


def with_anchor(wide_df: DataFrame, year_columns: Mapping[int, str]) -> DataFrame:
    """Add ``anchor_year`` and ``anchor_value`` from each row's latest non-null value."""
    years_desc = sorted(year_columns, reverse=True)
    years_sql = ", ".join(
        f"nvl2({year_columns[year]}, {year}, NULL)" for year in years_desc
    )
    values_sql = ", ".join(year_columns[year] for year in years_desc)
    return wide_df.selectExpr(
        "*",
        f"coalesce({years_sql}) AS anchor_year",
        f"coalesce({values_sql}) AS anchor_value",
    )


def least_squares_slope(year_columns: Mapping[int, str]) -> Column:
    """The ordinary least-squares slope of one value per year; null if any of them is missing."""
    mean_year = sum(year_columns) / len(year_columns)
    sum_of_squares = sum((year - mean_year) ** 2 for year in year_columns)
    # Subtracting the first value keeps the slope of a constant series at exactly 0.
    first_year, *other_years = year_columns
    terms = [
        f"({year_columns[year]} - {year_columns[first_year]}) * {year - mean_year}D"
        for year in other_years
    ]
    return expr(f"({' + '.join(terms)}) / {sum_of_squares}D")


def with_least_squares_slope(
    wide_df: DataFrame, year_columns: Mapping[int, str], slope_col: str, count_col: str
) -> DataFrame:
    """Add each row's count of non-null yearly values as ``count_col`` and their least-squares slope as ``slope_col``."""

    def build_sum_sql(template: str) -> str:
        terms = [
            f"nvl2({y}, {template.format(x=year - min(year_columns), y=y)}, 0L)"
            for year, y in year_columns.items()
        ]
        return " + ".join(terms)

    sum_templates = {
        count_col: "1",
        "_x": "{x}",
        "_xx": "{x} * {x}",
        "_y": "{y} - _first",
        "_xy": "{x} * ({y} - _first)",
    }
    first_value_df = wide_df.selectExpr(
        "*", f"coalesce({', '.join(year_columns.values())}) AS _first"
    )
    sums_df = first_value_df.selectExpr(
        "*",
        *[
            f"{build_sum_sql(template)} AS {name}"
            for name, template in sum_templates.items()
        ],
    )
    slope_sql = f"try_divide({count_col} * _xy - _x * _y, {count_col} * _xx - _x * _x) AS {slope_col}"
    return sums_df.selectExpr("* EXCEPT (_first, _x, _xx, _y, _xy)", slope_sql)


def with_budget_verdict(
    fitted_df: DataFrame,
    line: TrendLine,
    horizon: Horizon,
    current_value_sql: str | None = None,
) -> DataFrame:
    """Add ``baseline``, ``trend_total``, ``net_zero_date``, ``budget_total`` and ``meets_budget``.

    ``current_value_sql`` is the expression for the value observed in the current year, if the data covers that year.
    """
    year_range = (horizon.current_year, horizon.end_year)
    projected_df = fitted_df.withColumns(
        {
            "baseline": budget_baseline(line, horizon.current_year, current_value_sql),
            "trend_total": line.total(*year_range),
            "net_zero_date": line.net_zero_date(),
        }
    )
    budget_df = projected_df.withColumn(
        "budget_total", budget_total("baseline", horizon.reduction_rate, *year_range)
    )
    return budget_df.withColumn(
        "meets_budget", within_budget("trend_total", "budget_total")
    )


def compute_series_outlook(
    series_df: DataFrame,
    keys: Sequence[str],
    horizon: Horizon,
    value_col: str = "value",
    allow_gaps: bool = False,
    required_years: Collection[int] | None = None,
) -> DataFrame:
    """Compute the trend, budget verdict, net-zero date and ``cagr_percent`` of long-format series.

    A series missing one of the ``required_years`` within the horizon gets no trend unless gaps are allowed. These
    default to all years in the table, which must go back to the cutoff year. Only the fitted years are read, so
    ``cagr_percent`` requires the base year to be among them.
    """
    first_year = horizon.cutoff_year
    last_year = horizon.last_year
    if required_years is None:
        available_years = labels(series_df.dropna(subset="year"), "year")
        required_years = {*available_years, min([first_year, *available_years])}
    expected_years = {
        year for year in required_years if first_year <= year <= (last_year or year)
    } | ({last_year} if last_year else set())
    fitted_df = fit_median_trend(
        filter_year_range(series_df, first_year, last_year),
        keys,
        value_col,
        allow_gaps,
        expected_years,
    )
    outlook_df = with_budget_verdict(
        fitted_df, TrendLine(), horizon, f"observed[{horizon.current_year}]"
    )
    base_year = horizon.base_year
    cagr = growth_rate_percent(
        f"observed[{base_year}]", "observed[last_year]", f"last_year - {base_year}"
    )
    return outlook_df.withColumn("cagr_percent", cagr).drop("observed")


def project_trend(
    fitted_df: DataFrame, line: TrendLine, year_ranges: Mapping[str, tuple[Year, Year]]
) -> DataFrame:
    """Return the projected ``tonnes`` per series, ``kind`` and ``year``. ``year_ranges`` gives each kind's years."""
    kind_structs = [
        struct(lit(kind).alias("kind"), years_between(*year_range).alias("_years"))
        for kind, year_range in year_ranges.items()
    ]
    exploded_df = fitted_df.select("*", inline(array(*kind_structs))).withColumn(
        "year", explode("_years")
    )
    return exploded_df.withColumn("tonnes", line.at("year")).drop("_years")
