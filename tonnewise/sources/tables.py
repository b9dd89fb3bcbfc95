"""Schemas and readers for the raw source tables.

Each table is stored in the data directory as ``<name>.parquet``: a file, a folder of files, or the parts written by
an import. Year columns are inferred from the files, so adding a year requires no code change here.
"""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonnewise.operators.series import get_year_columns
from tonnewise.settings import CAR_SHARE_YEARS, INVENTORY_YEARS
from tonnewise.sources.folders import is_file
from tonnewise.sources.parts import ManifestTable

CAR_COUNT_COLUMNS = ("petrol", "diesel", "electric", "plug_in", "total_cars")
LANE_LENGTH_COLUMNS = ("private_m", "municipal_m", "state_m")
PARTY_COLUMNS = (*[f"party_{position}" for position in range(1, 9)], "other_parties")

# Default years and column data types for the tables that have one column per year.
DEFAULT_YEARS = {"emission_cube": INVENTORY_YEARS, "ev_shares": CAR_SHARE_YEARS}
YEAR_COLUMN_TYPES = {"emission_cube": "string", "ev_shares": "double"}


def year_cell(year: int) -> str:
    """Return the column name for ``year``."""
    return f"y{year:04d}"


def year_cells(df: DataFrame) -> dict[int, str]:
    """Map each year in a source DataFrame to its column name, in ascending order."""
    return get_year_columns(df, "y")


def _build_fields_ddl(names: Iterable[str], data_type: str = "string") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


def _build_year_fields_ddl(table_name: str, years: Iterable[int] = ()) -> str:
    return _build_fields_ddl(
        map(year_cell, sorted(years) or DEFAULT_YEARS[table_name]),
        YEAR_COLUMN_TYPES[table_name],
    )


SCHEMAS = {
    "emission_cube": (
        "row_id bigint, sector string, subsector string, region string, municipality string, "
        f"{_build_year_fields_ddl('emission_cube')}, edition int, published_at timestamp, received_at timestamp"
    ),
    "territory_codes": "row_id bigint, code string, place string",
    "territory_lists": "row_id bigint, list_name string, place string, cell string",
    "ev_shares": f"row_id bigint, place string, {_build_year_fields_ddl('ev_shares')}",
    "car_registrations": f"row_id bigint, place string, {_build_fields_ddl(CAR_COUNT_COLUMNS)}",
    "new_car_totals": "row_id bigint, place string, year int, new_cars bigint",
    "bicycle_lanes": f"row_id bigint, sheet_row int, place string, {_build_fields_ddl(LANE_LENGTH_COLUMNS)}",
    "climate_plans": "row_id bigint, place string, plan_link string, adopted_year string, plan_comment string",
    "council_rule": f"row_id bigint, place string, chair_party string, {_build_fields_ddl(PARTY_COLUMNS)}",
    "charger_files": "file_id bigint, tier string, snapshot_date date, csv_text string",
    "entity_responses": (
        "response_id bigint, kind string, request string, fetched_at timestamp, http_status int, body string"
    ),
    "sheet_cells": "book_id bigint, sheet string, row_no int, col_no int, cell string",
    "workbooks": "file_id bigint, file_path string, fetched_at timestamp, xlsx binary",
    "original_files": (
        "file_id bigint, source_name string, file_path string, as_of_date date, fetched_at timestamp, content binary"
    ),
}


def build_schema_with_years(table_name: str, years: Iterable[int]) -> str:
    """Return a table's DDL schema with columns for ``years``, or for the default years if ``years`` is empty."""
    if table_name not in DEFAULT_YEARS:
        return SCHEMAS[table_name]
    return SCHEMAS[table_name].replace(
        _build_year_fields_ddl(table_name), _build_year_fields_ddl(table_name, years)
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *extra_columns: str
) -> DataFrame:
    """Read a source table with its declared schema and a column for every year found in any of its files."""
    table = ManifestTable.open(spark, f"{data_dir}/{table_name}.parquet")
    return table.read(
        ", ".join([_get_stored_schema(table, table_name), *extra_columns])
    )


def _get_stored_schema(table: ManifestTable, table_name: str) -> str:
    if table_name not in DEFAULT_YEARS or "years" in table.notes:
        return build_schema_with_years(table_name, table.notes.get("years", []))
    return build_schema_with_years(
        table_name, _get_stored_years(table.spark, table.path)
    )


def _get_stored_years(spark: SparkSession, path: str) -> list[int]:
    try:
        stored_df = spark.read.parquet(path, mergeSchema=True)
    except AnalysisException as error:
        # A stream may be started on a folder that has no files yet.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        raise
    return list(year_cells(stored_df))


def read_territory_list(
    spark: SparkSession, data_dir: str, list_name: str
) -> DataFrame:
    """Read one of the two-column sheets stored in ``territory_lists`` as ``row_id, place, cell``."""
    lists_df = read_table(spark, data_dir, "territory_lists")
    return lists_df.where(col("list_name") == list_name).drop("list_name")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream.

    For tables written by this library, a run reads the snapshot that is current when it starts, never uncommitted or
    superseded writes. A later run from the same checkpoint reads only the data added since.
    """
    table = ManifestTable.open(spark, f"{data_dir}/{table_name}.parquet")
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    schema = _get_stored_schema(table, table_name)
    if is_file(spark, table.folder):
        # The file stream source rejects a path to a single file but accepts a glob pattern that matches it.
        return reader.schema(schema).parquet(f"{data_dir}/{{{table_name}}}.parquet")
    return table.read(schema, reader)
