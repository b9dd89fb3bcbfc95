"""Shared readers, filters and transformations for the emissions inventory.

A *series* is one combination of sector, subsector, region and municipality. Subtotals are stored as separate
series, marked ``Alla``, so jobs select them instead of aggregating child rows. Series stay in wide format, with
one column per year, until the last step, which reduces the rows in every shuffle by a factor of ten.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tonnewise.functions.numbers import number
from tonnewise.functions.projection import TrendLine
from tonnewise.operators.frames import collect_distinct_values
from tonnewise.operators.picking import last_per_key
from tonnewise.operators.series import unpivot_years, get_year_columns
from tonnewise.settings import (
    ALL,
    COUNTRY,
    HORIZON,
    MUNICIPAL,
    NATIONAL,
    REGIONAL,
    Horizon,
)
from tonnewise.sources.tables import read_table, year_cells

PLACE_KEYS = ("region", "municipality")
SERIES_KEYS = ("sector", "subsector", *PLACE_KEYS)

# Within a series, the row with the highest version takes precedence, regardless of arrival order.
VERSION_COLUMNS = ("published_at", "row_id")
VERSION_SQL = f"struct({', '.join(VERSION_COLUMNS)})"

IS_SUBTOTAL = f"subsector = '{ALL}'"
IS_TOTAL = f"sector = '{ALL}' AND {IS_SUBTOTAL}"
IS_SECTOR = f"sector != '{ALL}' AND {IS_SUBTOTAL}"
LEVEL_FILTERS = {
    MUNICIPAL: f"region != '{ALL}' AND municipality != '{ALL}'",
    REGIONAL: f"region != '{ALL}' AND municipality = '{ALL}'",
    NATIONAL: f"region = '{ALL}' AND municipality = '{ALL}'",
}
HAS_LEVEL = f"(region != '{ALL}' OR municipality = '{ALL}')"
LEVEL_SQL = (
    "CASE "
    + " ".join(
        f"WHEN {condition} THEN '{level}'" for level, condition in LEVEL_FILTERS.items()
    )
    + " END AS level"
)
TERRITORY_NAME_SQL = f"coalesce(nullif(municipality, '{ALL}'), nullif(region, '{ALL}'), '{COUNTRY}') AS name"


@dataclass(frozen=True)
class InventoryYears:
    """The inventory's tonnes ``columns`` by year, and the ``first`` and ``last`` year used for trend fitting."""

    columns: dict[int, str]
    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, horizon: Horizon = HORIZON) -> Self:
        """Infer the years from the schema. ``last`` is the latest year unless the horizon specifies one."""
        columns = get_year_columns(df, "v")
        return cls(columns, horizon.cutoff_year, horizon.last_year or max(columns))

    def tonnes(self, year: int | None = None) -> str:
        """Return the tonnes column name for ``year``, which defaults to ``last``."""
        year = year or self.last
        if year not in self.columns:
            raise ValueError(
                f"the inventory has no column for {year}; its years are {list(self.columns)}"
            )
        return self.columns[year]

    def between(self, first: int, last: int) -> dict[int, str]:
        """Return the columns for the years from ``first`` to ``last``, inclusive."""
        return {
            year: column
            for year, column in self.columns.items()
            if first <= year <= last
        }

    @property
    def fitted(self) -> dict[int, str]:
        """The columns used for trend fitting."""
        return self.between(self.first, self.last)

    @property
    def line(self) -> TrendLine:
        """The trend line anchored at the last year. Rows must have a ``slope`` column."""
        return TrendLine(self.last, self.tonnes())


def tonnes_column(year: int) -> str:
    """Return the tonnes column name for ``year``."""
    return f"v{year:04d}"


def get_tonnes_columns(df: DataFrame) -> list[str]:
    """Return the tonnes column names in ascending year order."""
    return list(get_year_columns(df, "v").values())


def with_tonnes(cube: DataFrame) -> DataFrame:
    """Parse each raw year column into a numeric ``v<year>`` column. Spark prunes those that a job does not use."""
    return cube.withColumns(
        {
            tonnes_column(year): number(raw_column)
            for year, raw_column in year_cells(cube).items()
        }
    )


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of all editions and add the parsed tonnes columns."""
    return with_tonnes(read_table(spark, data_dir, "emission_cube"))


def current_rows(inventory: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest row for each key. Its nulls are never filled from older rows."""
    # Keys are listed from coarse to fine, and sorting is fastest with the highest-cardinality key first.
    return last_per_key(inventory, keys[::-1], *VERSION_COLUMNS)


def unpivot_tonnes(series: DataFrame, *columns: str) -> DataFrame:
    """Unpivot to one row per series and year: the SQL expressions in ``columns``, then ``year`` and ``tonnes``."""
    return unpivot_years(
        series.selectExpr(*columns, *get_tonnes_columns(series)),
        prefix="v",
        value="tonnes",
    )


def collect_main_sectors(inventory: DataFrame) -> DataFrame:
    """Return a single row with the inventory's distinct main sectors, sorted by code point."""
    return collect_distinct_values(inventory.where(f"sector != '{ALL}'"), "sector")


def collect_latest_by_sector(
    inventory: DataFrame, keys: Sequence[str], sectors: Column, value: Column
) -> DataFrame:
    """Return one row per key with the sorted ``sectors`` and each sector's latest ``value`` in ``by_sector``."""
    latest = current_rows(inventory, ("sector", *keys)).withColumn("value", value)
    collected = latest.groupBy(*keys[::-1]).agg(
        expr("collect_list(struct(sector, value)) AS listed")
    )
    missing_sectors_sql = "transform(array_except(sectors, listed.sector), name -> struct(name AS sector, NULL AS value))"
    by_sector_sql = f"sort_array(listed || {missing_sectors_sql}).value AS by_sector"
    return collected.withColumn("sectors", sectors).selectExpr(
        *keys, "sectors", by_sector_sql
    )


def collect_region_members(inventory: DataFrame) -> DataFrame:
    """Return, per ``region``, the sorted array of ``municipalities`` that have a total there in any edition.

    Names are deduplicated, range partitioned and sorted in parallel, so the final task for a region only has to
    concatenate the sorted slices.
    """
    members = (
        inventory.where(f"{IS_TOTAL} AND {LEVEL_FILTERS[MUNICIPAL]}")
        .select(*PLACE_KEYS)
        .distinct()
    )
    partitioned = members.repartitionByRange(*PLACE_KEYS).withColumn(
        "slice", spark_partition_id()
    )
    slices = partitioned.groupBy("region", "slice").agg(
        expr("sort_array(collect_list(municipality)) AS names")
    )
    return slices.groupBy("region").agg(
        expr("flatten(sort_array(collect_list(names))) AS municipalities")
    )
