"""Rechargeable share of new car registrations and its growth rate."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide, when

from tonnewise.functions.numbers import finite_or_null, number
from tonnewise.functions.text import trim
from tonnewise.operators.adoption import CurveBounds, logistic_fit
from tonnewise.operators.joins import merge_by_key, join_by_name
from tonnewise.operators.picking import first_row_struct, deduplicate_by_name
from tonnewise.operators.series import unpivot_years
from tonnewise.operators.tasks import ensure_parallelism
from tonnewise.operators.trends import least_squares_slope, with_least_squares_slope
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import NAMING, TRANSPORT, Naming, Transport
from tonnewise.sources.tables import read_table, year_cells

MIN_CURVE_YEARS = 6
CURVE_BOUNDS = CurveBounds(
    max_steepness=3.0, first_midpoint=2000.0, last_midpoint=2060.0
)


def get_share_columns(transport: Transport) -> dict[int, str]:
    """Map each year to its share column name, up to and including the registration year."""
    return {
        year: f"share_{year}"
        for year in range(transport.first_car_year, transport.registration_year + 1)
    }


def normalise_registrations(registrations: DataFrame) -> DataFrame:
    """Add the ``name`` join key to the registration statistics."""
    return registrations.withColumn("name", trim("place"))


def _share_scale(transport: Transport) -> float:
    return 100.0 if transport.as_percent else 1.0


def _share_unit(transport: Transport) -> str:
    return "share_percent" if transport.as_percent else "share_fraction"


def _select_historical_shares(history: DataFrame, transport: Transport) -> DataFrame:
    """Select ``row_id, name`` and the shares before the registration year. Years without a column are null."""
    raw_columns = year_cells(history)
    shares = [
        (
            (finite_or_null(raw_columns[year]) if year in raw_columns else lit(None))
            * _share_scale(transport)
        ).alias(column)
        for year, column in get_share_columns(transport).items()
        if year < transport.registration_year
    ]
    return history.select("row_id", expr("place AS name"), *shares)


def _compute_release_shares(
    registrations: DataFrame, transport: Transport
) -> DataFrame:
    """Return ``row_id, name, new_cars`` and the share for the registration year.

    An unparseable electric or plug-in count is treated as 0. An unparseable total gives a null share.
    """
    rechargeable = number("electric", on_junk="zero") + number(
        "plug_in", on_junk="zero"
    )
    total = number("total_cars")
    share = (try_divide(rechargeable, total) * _share_scale(transport)).alias(
        f"share_{transport.registration_year}"
    )
    return normalise_registrations(registrations).select(
        "row_id", "name", total.alias("new_cars"), share
    )


def append_release(
    history: DataFrame,
    registrations: DataFrame,
    transport: Transport = TRANSPORT,
    first_only: bool = False,
) -> DataFrame:
    """Append the latest release's share to each historical series, returning ``row_id, name`` and the share columns.

    Only places in ``history`` are returned. ``first_only`` keeps one row per name and drops ``row_id``.
    """
    release = deduplicate_by_name(
        _compute_release_shares(registrations, transport).drop("new_cars")
    )
    return join_by_name(
        _select_historical_shares(history, transport), release, first_only
    )


def read_shares(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = TRANSPORT,
    first_only: bool = False,
) -> DataFrame:
    """Read the historical shares and registrations from ``data_dir`` and combine them with ``append_release``."""
    history, registrations = (
        read_table(spark, data_dir, name) for name in ("ev_shares", "car_registrations")
    )
    return append_release(history, registrations, transport, first_only)


def share_entries(
    spark: SparkSession, data_dir: str, transport: Transport
) -> tuple[list[DataFrame], dict[int, str]]:
    """Return the ``history`` and ``release`` inputs for ``merge_by_key`` and the share expressions by year.

    The expressions are SQL to be evaluated on the merged rows.
    """
    *history_columns, (last_year, last_column) = get_share_columns(transport).items()
    history = _select_historical_shares(
        read_table(spark, data_dir, "ev_shares"), transport
    )
    release = _compute_release_shares(
        read_table(spark, data_dir, "car_registrations"), transport
    )
    sources = [
        history.select(
            "name",
            first_row_struct(*[column for _, column in history_columns]).alias(
                "history"
            ),
        ),
        release.select(
            "name", first_row_struct("new_cars", last_column).alias("release")
        ),
    ]
    share_exprs = {year: f"history.{column}" for year, column in history_columns}
    return sources, share_exprs | {
        last_year: f"nvl2(history, release.{last_column}, NULL)"
    }


def rechargeable_share(
    spark: SparkSession, data_dir: str, transport: Transport = TRANSPORT
) -> DataFrame:
    """Return the rechargeable share of new cars per place and year, as a percentage or a fraction."""
    yearly_shares = unpivot_years(
        read_shares(spark, data_dir, transport), "share_", _share_unit(transport)
    )
    return yearly_shares.select("row_id", "name", "year", _share_unit(transport))


def ev_change_rate(
    spark: SparkSession, data_dir: str, transport: Transport = TRANSPORT
) -> DataFrame:
    """Compute the annual change in each place's share as a least-squares slope.

    ``change_rate`` requires a value for every year, while ``rate_with_gaps`` requires at least two.
    """
    share_columns = get_share_columns(transport)
    fitted = with_least_squares_slope(
        read_shares(spark, data_dir, transport),
        share_columns,
        "rate_with_gaps",
        "years_present",
    )
    change_rate_sql = (
        f"IF(years_present = {len(share_columns)}, rate_with_gaps, NULL) AS change_rate"
    )
    return fitted.selectExpr(
        "row_id", "name", "years_present", change_rate_sql, "rate_with_gaps"
    )


def regional_rechargeable_share(
    spark: SparkSession,
    data_dir: str,
    transport: Transport = TRANSPORT,
    naming: Naming = NAMING,
) -> DataFrame:
    """Compute each region's yearly share, as the mean of municipal shares weighted by new cars, and its growth rate.

    A municipality is included only in years where it has a non-null share and a positive new car count.
    """
    sources, share_exprs = share_entries(spark, data_dir, transport)
    *history_years, last_year = share_exprs
    totals = read_table(spark, data_dir, "new_car_totals").select(
        expr("place AS name"),
        *[
            when(col("year") == year, first_row_struct("new_cars")).alias(
                f"total_{year}"
            )
            for year in history_years
        ],
    )
    weight_exprs = {
        year: f"double(total_{year}.new_cars)" for year in history_years
    } | {last_year: "release.new_cars"}
    merged = merge_by_key(
        [Registry.read(spark, data_dir, naming).entries, totals, *sources], "name"
    )

    def build_year_agg_sql(year: int) -> str:
        share = share_exprs[year]
        weight = weight_exprs[year]
        filter_sql = f"FILTER (WHERE {share} IS NOT NULL AND {weight} > 0)"
        return f"""struct({year} AS year, count(*) {filter_sql} AS municipalities,
                          coalesce(sum({weight}) {filter_sql}, 0D) AS new_cars,
                          sum({share} * {weight}) {filter_sql} / sum({weight}) {filter_sql} AS {_share_unit(transport)})"""

    by_region = merged.where("line.region IS NOT NULL").groupBy("line.region")
    aggregated = by_region.agg(
        expr(f"array({', '.join(map(build_year_agg_sql, share_exprs))}) AS years")
    )
    slope = least_squares_slope(
        {
            year: f"years[{i}].{_share_unit(transport)}"
            for i, year in enumerate(share_exprs)
        }
    )
    return aggregated.withColumn("change_rate", slope).selectExpr(
        "region", "inline(years)", "change_rate"
    )


def ev_adoption_curve(
    spark: SparkSession,
    data_dir: str,
    forecast_year: int = 2030,
    transport: Transport = TRANSPORT,
) -> DataFrame:
    """Forecast each place's share with a logistic curve, since a linear trend would exceed 100 percent."""
    share_columns = get_share_columns(transport)
    non_null_count_sql = " + ".join(
        f"nvl2({column}, 1L, 0L)" for column in share_columns.values()
    )
    percent_shares = read_shares(spark, data_dir, replace(transport, as_percent=True))
    series = percent_shares.selectExpr("*", f"{non_null_count_sql} AS years_present")
    fitted = ensure_parallelism(
        series.where(f"years_present >= {MIN_CURVE_YEARS}")
    ).select(
        "row_id",
        "name",
        "years_present",
        logistic_fit(share_columns, CURVE_BOUNDS).alias("curve"),
    )
    return fitted.selectExpr(
        "* EXCEPT (curve)",
        "curve.*",
        f"100 / (1 + exp(-curve.steepness * ({forecast_year} - curve.midpoint_year))) AS share_{forecast_year}",
    )
