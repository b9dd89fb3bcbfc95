"""The sector reports: one nested map per territory, of year -> main sector -> stored tonnes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, map_from_arrays, transform

from tonnewise.functions.numbers import round_exactly
from tonnewise.functions.text import string_array_literal
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_SECTOR,
    TERRITORY_NAME_SQL,
    InventoryYears,
    collect_latest_by_sector,
    collect_main_sectors,
    read_inventory,
)
from tonnewise.settings import MUNICIPAL, NATIONAL, REGIONAL
from tonnewise.sources.datasets import write_documents
from tonnewise.sources.folders import resolve_output_folder

DECIMALS = 2


def sector_documents(
    inventory: DataFrame, level: str, sectors: Column, decimals: int = DECIMALS
) -> DataFrame:
    """Build one document per territory name at ``level``, with all years and ``sectors``; missing values are null."""

    def build_sector_map(_year: Column, year_index: Column) -> Column:
        year_values = transform("by_sector", lambda series: series[year_index])
        return map_from_arrays(
            "sectors",
            transform(year_values, lambda tonnes: round_exactly(tonnes, decimals)),
        )

    sector_rows = inventory.where(f"{IS_SECTOR} AND {LEVEL_FILTERS[level]}").selectExpr(
        "*", TERRITORY_NAME_SQL
    )
    year_columns = InventoryYears.of(sector_rows).columns
    years = string_array_literal(map(str, year_columns))
    territories = collect_latest_by_sector(
        sector_rows, ["name"], sectors, array(*year_columns.values())
    )
    return territories.select(
        "name",
        map_from_arrays(years, transform(years, build_sector_map)).alias("sectors"),
    )


def _publish(
    spark: SparkSession, data_dir: str, level: str, output: str | None, decimals: int
) -> DataFrame:
    inventory = read_inventory(spark, data_dir)
    documents = sector_documents(
        inventory, level, collect_main_sectors(inventory).scalar(), decimals
    )
    written = write_documents(
        documents, resolve_output_folder(spark, output, f"{level}_sector_report")
    )
    yearly_rows = written.selectExpr("name", "explode(sectors) AS (year, figures)")
    return yearly_rows.selectExpr(
        "name", "int(year) AS year", "explode(figures) AS (sector, tonnes)"
    )


def municipal_sector_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Publish the municipal sector report and return the written values in long format."""
    return _publish(spark, data_dir, MUNICIPAL, output, decimals)


def regional_sector_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Publish the regional sector report and return the written values in long format."""
    return _publish(spark, data_dir, REGIONAL, output, decimals)


def national_sector_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Publish the national sector report and return the written values in long format."""
    return _publish(spark, data_dir, NATIONAL, output, decimals)
