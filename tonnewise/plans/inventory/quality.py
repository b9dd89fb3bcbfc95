"""Data quality checks to run before the figures are used downstream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from tonnewise.functions.numbers import number
from tonnewise.functions.text import string_array_literal, trim
from tonnewise.operators.frames import (
    build_parameter_grid,
    union_all,
    collect_distinct_values,
)
from tonnewise.plans.inventory.cube import (
    LEVEL_FILTERS,
    IS_TOTAL,
    SERIES_KEYS,
    InventoryYears,
    current_rows,
    read_inventory,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import ALL, EDITION_LAG, MUNICIPAL, NAMING, Naming
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import (
    CAR_COUNT_COLUMNS,
    LANE_LENGTH_COLUMNS,
    read_table,
    year_cell,
    year_cells,
)

FINDINGS = ("no_row", "null_cells", "junk_cells", "not_positive", "positive")

# For each dimension that has subtotals, the filter selecting the rows to reconcile.
SUBTOTAL_SCOPES = {
    "subsector": f"sector != '{ALL}'",
    "sector": f"subsector = '{ALL}'",
    "municipality": f"region != '{ALL}'",
    "region": f"municipality = '{ALL}'",
}

# Tables that store numbers as strings, mapped to their numeric columns other than the year columns.
NUMERIC_TEXT_COLUMNS = {
    "emission_cube": (),
    "car_registrations": CAR_COUNT_COLUMNS,
    "bicycle_lanes": LANE_LENGTH_COLUMNS,
}
CELL_CLASSES = {
    name: code
    for code, name in enumerate(["null", "blank", "number", "spaced", "dash", "junk"])
}


def _finding_sql(year: int, tonnes_col: str) -> str:
    return f"""CASE WHEN row_id IS NULL THEN 'no_row'
                    WHEN {year_cell(year)} IS NULL THEN 'null_cells'
                    WHEN {tonnes_col} IS NULL THEN 'junk_cells'
                    WHEN {tonnes_col} <= 0 THEN 'not_positive'
                    ELSE 'positive' END"""


def inventory_release_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
) -> DataFrame:
    """Validate the totals of all registered municipalities per edition and year.

    A total must be positive in the years an edition is expected to cover, and absent in other years.
    Failing municipalities are written to ``output`` with the edition, year and reason.
    """
    inventory = read_inventory(spark, data_dir)
    year_columns = InventoryYears.of(inventory).columns
    editions = checkpointed(collect_distinct_values(inventory, "edition")).scalar()

    def explode_editions(df: DataFrame) -> DataFrame:
        return df.withColumn("edition", editions).withColumn(
            "edition", explode("edition")
        )

    expected_keys = explode_editions(
        Registry.read(spark, data_dir, naming).municipality_names.toDF("municipality")
    )
    totals = current_rows(
        inventory.where(f"{IS_TOTAL} AND {LEVEL_FILTERS[MUNICIPAL]}"),
        ("edition", "municipality"),
    )
    map_entries_sql = ", ".join(
        f"{year}, {_finding_sql(year, column)}" for year, column in year_columns.items()
    )
    classified = expected_keys.join(
        totals, ["municipality", "edition"], "left"
    ).selectExpr("municipality", "edition", f"map({map_entries_sql}) AS findings")
    findings = checkpointed(classified).selectExpr(
        "municipality", "edition", "explode(findings) AS (year, finding)"
    )

    is_expected_sql = f"year + {EDITION_LAG} <= edition"
    failure_reasons = findings.selectExpr(
        "municipality",
        "edition",
        "year",
        f"""CASE WHEN {is_expected_sql} THEN nullif(finding, 'positive')
                 WHEN finding IN ('positive', 'not_positive') THEN 'unexpected_number' END AS reason""",
    )
    write_table(
        failure_reasons.where("reason IS NOT NULL"),
        resolve_output_folder(spark, output, "release_failures"),
    )

    counts = findings.groupBy("edition", "year").agg(
        *[expr(f"count_if(finding = '{finding}') AS {finding}") for finding in FINDINGS]
    )
    edition_year_grid = explode_editions(
        build_parameter_grid(spark, year=list(year_columns))
    )
    return (
        edition_year_grid.join(counts, ["edition", "year"], "left")
        .fillna(0)
        .selectExpr(
            "edition",
            "year",
            f"{is_expected_sql} AS expected",
            *FINDINGS,
            f"IF({is_expected_sql}, no_row + null_cells + junk_cells, positive) + not_positive = 0 AS passed",
        )
    )


def _subtotal_role(check: str) -> Column:
    """Build a struct with a row's subtotal key for ``check`` and its ``is_parent`` and ``applies`` flags."""
    parent_key_sql = ", ".join(
        f"'{ALL}' AS {key}" if key == check else key for key in SERIES_KEYS
    )
    return expr(
        f"""struct('{check}' AS check_name, {parent_key_sql},
                   {check} = '{ALL}' AS is_parent, {SUBTOTAL_SCOPES[check]} AS applies)"""
    )


def subtotal_reconciliation(
    spark: SparkSession,
    data_dir: str,
    tolerance_tonnes: float = 1.0,
    tolerance_share: float = 0.001,
) -> DataFrame:
    """Return stored subtotals that differ from the sum of their children in the sector or geographic hierarchy.

    A single aggregation covers parents and children for all four checks. Children are partially aggregated before
    the shuffle, so large regions do not cause skew.
    """
    series = current_rows(read_inventory(spark, data_dir))
    year_columns = InventoryYears.of(series).columns
    check_rows = series.select(
        inline(array(*map(_subtotal_role, SUBTOTAL_SCOPES))), *year_columns.values()
    ).where("applies")
    year_aggs_sql = ", ".join(
        f"""struct({year} AS year,
                   max(IF(is_parent, {column}, NULL)) AS stored,
                   sum(IF(is_parent, 0D, {column})) AS summed,
                   count_if(NOT is_parent AND {column} IS NULL) AS null_children)"""
        for year, column in year_columns.items()
    )
    subtotals = check_rows.groupBy("check_name", *SERIES_KEYS).agg(
        expr("count_if(NOT is_parent) AS children"),
        expr(f"array({year_aggs_sql}) AS years"),
    )
    return (
        subtotals.selectExpr("*", "inline(years)")
        .where(
            f"abs(stored - summed) > {tolerance_tonnes}D + {tolerance_share}D * abs(stored)"
        )
        .selectExpr(
            "check_name",
            *SERIES_KEYS,
            "year",
            "stored",
            "summed",
            "stored - summed AS gap",
            "children",
            "null_children",
        )
    )


def _profile_cells(df: DataFrame, table: str) -> DataFrame:
    columns = [*year_cells(df).values(), *NUMERIC_TEXT_COLUMNS[table]]
    stack_args = ", ".join(
        f"{position}, {column}" for position, column in enumerate(columns)
    )
    cells = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (position, cell)")
    parsed = cells.withColumn("plain", number("cell")).withColumn(
        "lenient", coalesce("plain", number("cell", ignore_spaces=True))
    )
    cell_class = (
        when(isnull("cell"), CELL_CLASSES["null"])
        .when(isnotnull("plain"), CELL_CLASSES["number"])
        .when(isnotnull("lenient"), CELL_CLASSES["spaced"])
        .when(trim("cell") == "", CELL_CLASSES["blank"])
        .when(col("cell").isin("-", "–"), CELL_CLASSES["dash"])
        .otherwise(CELL_CLASSES["junk"])
    )
    profile = (
        parsed.withColumn("cell_class", cell_class)
        .groupBy("position")
        .agg(
            *[
                expr(f"count_if(cell_class = {code}) AS {name}_cells")
                for name, code in CELL_CLASSES.items()
            ],
            expr("sum(plain) AS number_sum"),
            expr("sum(lenient) AS lenient_sum"),
        )
    )
    column_grid = build_parameter_grid(df.sparkSession, table_name=[table]).select(
        "*", posexplode(string_array_literal(columns)).alias("position", "column_name")
    )
    return column_grid.join(profile, "position", "left").drop("position").fillna(0)


def numeric_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw strings in each numeric column to show what a cleaning policy would keep or reject."""
    return union_all(
        _profile_cells(read_table(spark, data_dir, table), table)
        for table in NUMERIC_TEXT_COLUMNS
    )
