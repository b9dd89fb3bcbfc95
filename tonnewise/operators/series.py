"""Reshape annual time series between wide format, long format and year-keyed maps."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    grouping,
    lead,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tonnewise.functions.numbers import number
from tonnewise.functions.text import quoted


def get_year_columns(wide_df: DataFrame, prefix: str = "") -> dict[int, str]:
    """Return the columns named ``prefix`` plus exactly four digits, keyed by year in ascending order."""
    names = [
        name
        for name in wide_df.columns
        if re.fullmatch(re.escape(prefix) + "[0-9]{4}", name)
    ]
    return {int(name[-4:]): name for name in sorted(names)}


def unpivot_years(
    wide_df: DataFrame, prefix: str = "", value: str = "value"
) -> DataFrame:
    """Unpivot the year columns into rows with ``year`` and ``value``. Non-numeric strings become null."""
    year_columns = get_year_columns(wide_df, prefix)
    if not year_columns:
        raise ValueError(f"no column is named {prefix}<year>")
    string_columns = [
        name
        for name, data_type in wide_df.dtypes
        if data_type == "string" and name in year_columns.values()
    ]
    typed_df = (
        wide_df.withColumns({name: number(name) for name in string_columns})
        if string_columns
        else wide_df
    )
    id_columns = [
        quoted(name) for name in wide_df.columns if name not in year_columns.values()
    ]
    stack_args = ", ".join(
        f"{year}, double({quoted(name)})" for year, name in year_columns.items()
    )
    return typed_df.selectExpr(
        *id_columns, f"stack({len(year_columns)}, {stack_args}) AS (year, {value})"
    )


def filter_year_range(
    series_df: DataFrame, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Keep rows from ``first_year`` through the optional ``last_year``, inclusive."""
    filtered_df = series_df.where(f"year >= {first_year}")
    return (
        filtered_df if last_year is None else filtered_df.where(f"year <= {last_year}")
    )


def max_year(series_df: DataFrame) -> Column:
    """Return the table's maximum year as a scalar subquery."""
    return series_df.select(F.max("year")).scalar()


def collect_year_map(value: Column, where: Column | None = None) -> Column:
    """Aggregate a series into a map from year (as a string) to ``value``, sorted by year and keeping null values."""
    entry = struct("year", value.alias("value"))
    entries = sort_array(collect_list(entry if where is None else when(where, entry)))
    return map_from_entries(entries).cast("map<string, double>")


def explode_year_maps(
    df: DataFrame, keys: Sequence[str], map_columns: Sequence[str]
) -> DataFrame:
    """Explode the year-keyed ``map_columns`` into one row per entry: ``keys, series_name, year, tonnes``."""
    unpivoted_df = df.unpivot(list(keys), list(map_columns), "series_name", "entries")
    exploded_df = unpivoted_df.selectExpr(
        *keys, "series_name", "explode(entries) AS (year, tonnes)"
    )
    return exploded_df.withColumn("year", expr("int(year)"))


def with_yearly_total(
    series_df: DataFrame, keys: Sequence[str], label_col: str, value: str
) -> DataFrame:
    """Keep the labelled series and add one labelled ``total`` per key, in which nulls count as 0."""
    grouping_sets = [[*keys, label_col, "year"], [*keys, "year"]]
    sums_df = series_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum(value).alias(value), grouping(label_col).alias("_total")
    )
    return sums_df.selectExpr(
        *keys,
        f"IF(_total = 1, 'total', {label_col}) AS {label_col}",
        "year",
        f"IF(_total = 1, coalesce({value}, 0D), {value}) AS {value}",
    )


def interpolate_years(
    series_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Linearly interpolate the missing years within each series. ``observed`` flags the original points.

    Each series has one row per year, so the window partitions stay small.
    """
    next_point = lead(struct("year", value)).over(
        Window.partitionBy(*keys).orderBy("year")
    )
    intervals_df = series_df.where(f"{value} IS NOT NULL").withColumn(
        "_next", next_point
    )
    exploded_df = intervals_df.withColumn(
        "_step", expr("explode(sequence(0, coalesce(_next.year - year - 1, 0)))")
    )
    interpolated_sql = (
        f"{value} + (_next.{value} - {value}) * _step / (_next.year - year)"
    )
    return exploded_df.withColumns(
        {
            "year": expr("year + _step"),
            value: expr(f"IF(_step = 0, {value}, {interpolated_sql})"),
            "observed": expr("_step = 0"),
        }
    ).drop("_next", "_step")
