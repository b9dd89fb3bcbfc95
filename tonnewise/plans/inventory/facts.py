"""Typed, long-format fact tables built from the current inventory."""

from pyspark.sql import DataFrame, SparkSession

from tonnewise.operators.series import interpolate_years
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    HAS_LEVEL,
    IS_SECTOR,
    IS_TOTAL,
    LEVEL_SQL,
    PLACE_KEYS,
    SERIES_KEYS,
    TERRITORY_NAME_SQL,
    current_rows,
    read_inventory,
    unpivot_tonnes,
)
from tonnewise.settings import COUNTRY_IN_ENGLISH, NATIONAL
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import resolve_output_folder


def inventory_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per series and year, using the latest row of each series, and return the written table."""
    facts = unpivot_tonnes(
        current_rows(read_inventory(spark, data_dir)), *SERIES_KEYS, "edition"
    )
    output_dir = resolve_output_folder(spark, output, "inventory_facts")
    return write_table(
        facts.selectExpr(*SERIES_KEYS, "year", "tonnes", "edition"), output_dir
    )


def level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored yearly totals at municipal, regional and national level."""
    totals = current_rows(
        read_inventory(spark, data_dir).where(f"{IS_TOTAL} AND {HAS_LEVEL}"), PLACE_KEYS
    )
    english_name_sql = (
        f"IF({LEVEL_FILTERS[NATIONAL]}, '{COUNTRY_IN_ENGLISH}', NULL) AS english_name"
    )
    return unpivot_tonnes(
        totals, LEVEL_SQL, *PLACE_KEYS, TERRITORY_NAME_SQL, english_name_sql
    )


def sector_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored yearly subtotals per main sector and territory, without rounding."""
    subtotals = read_inventory(spark, data_dir).where(f"{IS_SECTOR} AND {HAS_LEVEL}")
    return unpivot_tonnes(
        current_rows(subtotals, ("sector", *PLACE_KEYS)),
        LEVEL_SQL,
        *PLACE_KEYS,
        TERRITORY_NAME_SQL,
        "sector",
    )


def annual_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each territory's yearly total between its first and last observation, and add a cumulative sum."""
    interpolated = interpolate_years(
        level_totals(spark, data_dir), PLACE_KEYS[::-1], "tonnes"
    )
    return interpolated.selectExpr(
        "level",
        *PLACE_KEYS,
        "year",
        "tonnes",
        "observed",
        "sum(tonnes) OVER (PARTITION BY municipality, region ORDER BY year) AS cumulative_tonnes",
    )
