"""Column expressions for trend line projections and carbon budgets.

Multi-year sums are computed within a row, so a projection needs neither a row per future year nor a second
aggregation. Every ``Term`` and ``Year`` is a number, a column name or a SQL expression, so the years
and the rate can be constant for a job or vary by row.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

Term = str | int | float
Year = str | int


def _to_sql(term: Term) -> str:
    return f"({term})" if isinstance(term, str) else f"({term}D)"


def _floor_at_zero_sql(value: str) -> str:
    return f"IF({value} < 0D, 0D, {value})"


def _years(first_year: Year, last_year: Year) -> str:
    return (
        f"IF({first_year} <= {last_year}, sequence({first_year}, {last_year}), array())"
    )


def floor_at_zero(value: Term) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return expr(_floor_at_zero_sql(_to_sql(value)))


def years_between(first_year: Year, last_year: Year) -> Column:
    """Return the years in an inclusive range. A reversed range is empty, whereas ``sequence`` would count down."""
    return expr(_years(first_year, last_year))


@dataclass(frozen=True)
class TrendLine:
    """A linear trend anchored at the last observation and floored at zero."""

    anchor_year: Term = "anchor_year"
    anchor_value: Term = "anchor_value"
    slope: Term = "slope"

    def _value(self, year: str) -> str:
        return _floor_at_zero_sql(
            f"{_to_sql(self.anchor_value)} + {_to_sql(self.slope)} * ({year} - {_to_sql(self.anchor_year)})"
        )

    def at(self, year: Term) -> Column:
        """Return the trend value for the given year."""
        return expr(self._value(_to_sql(year)))

    def by_year(self, first_year: int, last_year: int) -> Column:
        """Return a map from each year in the range, as a string, to its trend value."""
        entry_lambda = f"_year -> struct(string(_year), {self._value('_year')})"
        return expr(
            f"map_from_entries(transform({_years(first_year, last_year)}, {entry_lambda}))"
        )

    def total(self, first_year: Year, last_year: Year) -> Column:
        """Sum the yearly trend values over an inclusive range.

        The sum is accumulated year by year. A closed form can differ in the last bit, which changes how ties round.
        """
        initial_value = f"IF({_to_sql(self.slope)} IS NULL, NULL, 0D)"
        merge_lambda = f"(_sum, _year) -> _sum + {self._value('_year')}"
        return expr(
            f"aggregate({_years(first_year, last_year)}, {initial_value}, {merge_lambda})"
        )

    def first_year_above(
        self, limit: Term, first_year: Year, last_year: Year
    ) -> Column:
        """Return the first year in which the cumulative total since ``first_year`` exceeds ``limit``, or null."""
        return expr(f"""aggregate(
                {_years(first_year, last_year)},
                struct(0D AS total, int(NULL) AS year),
                (_so_far, _year) -> IF(_so_far.total > {_to_sql(limit)}, _so_far,
                                       struct(_so_far.total + {self._value("_year")} AS total, _year AS year)),
                _so_far -> IF(_so_far.total > {_to_sql(limit)}, _so_far.year, NULL))""")

    def net_zero_date(self) -> Column:
        """Return the date on which a declining trend reaches zero, assuming 365-day years.

        The result is null if the slope is not negative or the date is outside the years 1 to 9999.
        """
        zero_crossing = f"({_to_sql(self.anchor_year)} - try_divide({_to_sql(self.anchor_value)}, {_to_sql(self.slope)}))"
        return expr(
            f"""CASE WHEN {_to_sql(self.slope)} < 0D AND {zero_crossing} >= 1D AND {zero_crossing} < 10000D
                THEN date_add(make_date(int({zero_crossing}), 1, 1), int(365D * ({zero_crossing} % 1D))) END"""
        )


def budget_baseline(
    trend: TrendLine, current_year: int, observed: str | None = None
) -> Column:
    """Return the budget baseline: the current year's nowcast, falling back to that year's observed value."""
    nowcast = when(
        expr(f"{_to_sql(trend.anchor_year)} <= {current_year}"), trend.at(current_year)
    )
    return coalesce(nowcast, expr(observed)) if observed else nowcast


def budget_allowance(
    baseline: Term, rate: Term, first_year: Term, year: Term
) -> Column:
    """Return the allowance for ``year``: the full baseline in ``first_year``, then reduced annually by ``rate``."""
    return floor_at_zero(
        f"{_to_sql(baseline)} * pow(1D - {_to_sql(rate)}, {_to_sql(year)} - {_to_sql(first_year)})"
    )


def budget_total(
    baseline: Term, rate: Term, first_year: Term, last_year: Term
) -> Column:
    """Sum the yearly allowances over an inclusive range."""
    num_years = f"greatest({_to_sql(last_year)} - {_to_sql(first_year)} + 1D, 0D)"
    factor = f"coalesce(try_divide(1D - pow(1D - {_to_sql(rate)}, {num_years}), 1D - (1D - {_to_sql(rate)})), {num_years})"
    return expr(f"{_floor_at_zero_sql(_to_sql(baseline))} * {factor}")


def within_budget(trend_total: Term, budget: Term) -> Column:
    """Check whether the projected total is at most the budget. Equal totals pass."""
    return expr(f"{_to_sql(trend_total)} <= {_to_sql(budget)}")


def is_strictly_within_budget(trend_total: Term, budget: Term) -> Column:
    """Apply the strict budget check used for published results. Equal totals and a zero budget both fail."""
    trend_total = _to_sql(trend_total)
    budget = _to_sql(budget)
    return expr(
        f"IF({budget} = 0D AND {trend_total} IS NOT NULL, false, try_divide({trend_total}, {budget}) < 1D)"
    )


def growth_rate_percent(start_value: Term, end_value: Term, num_years: Term) -> Column:
    """Return the compound annual growth rate (CAGR) in percent, or null for a zero start value or a sign change."""
    ratio = f"try_divide({_to_sql(end_value)}, {_to_sql(start_value)})"
    return expr(
        f"IF({ratio} >= 0D, 100D * (pow({ratio}, try_divide(1D, {_to_sql(num_years)})) - 1D), NULL)"
    )


def solve_geometric_factor(target_sum: str, num_years: int) -> Column:
    """Solve for q >= 0 such that ``1 + q + ... + q^(num_years - 1)`` equals the column ``target_sum``.

    The sum increases with q and is at least as large as its last term, which brackets q for bisection.
    """
    if num_years < 2:
        raise ValueError("a yearly factor needs at least two years")
    # Track only the lower bound of the bracket; iteration k tries to raise it by width / 2^k.
    midpoint = f"(_low + pow({target_sum}, {1 / (num_years - 1)}D) * _fraction)"
    series_sum = f"coalesce(try_divide(expm1({num_years}D * ln({midpoint})), {midpoint} - 1D), {num_years}D)"
    return expr(
        f"""CASE WHEN {target_sum} <= 1D THEN 0D
                 WHEN {target_sum} = {num_years}D THEN 1D
                 WHEN {target_sum} > 1D THEN aggregate(
                     transform(sequence(1, 52), _step -> pow(0.5D, _step)), 0D,
                     (_low, _fraction) -> IF({series_sum} <= {target_sum}, {midpoint}, _low)) END"""
    )
