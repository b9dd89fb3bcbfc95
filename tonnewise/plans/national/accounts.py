"""National emissions by category, parsed from two sheets of each country's workbook."""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tonnewise.functions.numbers import number
from tonnewise.functions.projection import TrendLine
from tonnewise.functions.text import recode
from tonnewise.operators.frames import collect_distinct_values
from tonnewise.operators.series import with_yearly_total, filter_year_range
from tonnewise.operators.sheets import extract_sheet_records, find_year_headers
from tonnewise.operators.tasks import run_concurrently, repartition_by_keys
from tonnewise.operators.trends import (
    fit_trends_by_cutoff,
    fit_median_trend,
    project_trend,
)
from tonnewise.settings import (
    ALL_NATIONAL_YEARS,
    HORIZON,
    NATIONAL_YEARS,
    Horizon,
    NationalYears,
)
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's name and the row that contains its year headers."""

    name: str
    header_row: int


ACCOUNTS_SHEET = SheetLayout("Alla", header_row=5)
E_COMMERCE_SHEET = SheetLayout("E-handel", header_row=6)
SHEETS = (ACCOUNTS_SHEET, E_COMMERCE_SHEET)
SHEET_KEYS = ["book_id", "sheet"]
SERIES_KEYS = ["book_id", "country", "category"]

# Maps each variable in the accounts sheet to its emission category.
VARIABLE_CATEGORIES = {
    "Terr_CO2e_foss": "fossil",
    "Terr_CO2e_bio": "biogenic",
    "Kons_utlandet": "consumption",
    "Export av oljeprodukter": "export_of_oil_products",
}
E_COMMERCE_CATEGORY = "e_commerce"


def _year_range_filter(years: NationalYears) -> str:
    return f"""IF(sheet = '{ACCOUNTS_SHEET.name}', year BETWEEN {years.first_account_year} AND {years.last_account_year},
                  year BETWEEN {years.first_e_commerce_year} AND {years.last_e_commerce_year})"""


def _find_year_columns(cells: DataFrame, years: NationalYears) -> DataFrame:
    is_header = " OR ".join(
        f"(sheet = '{sheet.name}' AND row_no = {sheet.header_row})" for sheet in SHEETS
    )
    return find_year_headers(
        cells.where(f"col_no > 1 AND ({is_header})"), SHEET_KEYS
    ).where(_year_range_filter(years))


def _find_category_rows(cells: DataFrame) -> DataFrame:
    """Find the first row of each category per workbook, taking the country from the e-commerce row's label."""
    is_e_commerce = f"sheet = '{E_COMMERCE_SHEET.name}' AND row_no = {E_COMMERCE_SHEET.header_row + 1}"
    is_variable = (
        f"sheet = '{ACCOUNTS_SHEET.name}' AND row_no > {ACCOUNTS_SHEET.header_row}"
    )
    category = when(expr(is_e_commerce), E_COMMERCE_CATEGORY).otherwise(
        recode("cell", VARIABLE_CATEGORIES)
    )
    labels = cells.where(
        f"col_no = 1 AND ({is_variable} OR {is_e_commerce})"
    ).withColumn("category", category)
    category_rows = (
        labels.where("category IS NOT NULL")
        .groupBy(*SHEET_KEYS, "category")
        .agg(
            expr("min(row_no) AS row_no"),
            expr(f"max(cell) FILTER (WHERE {is_e_commerce}) AS country"),
        )
    )
    # After aggregation, each workbook's window partition has at most five rows.
    return repartition_by_keys(category_rows, "book_id").withColumn(
        "country", expr("max(country) OVER (PARTITION BY book_id)")
    )


def extract_category_figures(
    cells: DataFrame, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """Return one row per workbook, category and year column: cell position, raw text, ``tonnes`` and ``invalid``."""
    positions = _find_category_rows(cells).join(
        _find_year_columns(cells, years), SHEET_KEYS
    )
    figures = positions.join(cells, [*SHEET_KEYS, "row_no", "col_no"], "left")
    parsed = figures.withColumn("tonnes", number("cell", ignore_spaces=True))
    return parsed.selectExpr("*", "cell IS NOT NULL AND tonnes IS NULL AS invalid")


def validate_category_figures(
    cells: DataFrame, quarantine_dir: str, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """Write non-numeric cells to ``quarantine_dir`` and return the result of ``extract_category_figures``.

    Logs a warning listing any years that have data but fall outside ``years``.
    """
    all_figures = checkpointed(extract_category_figures(cells, ALL_NATIONAL_YEARS))
    figures = all_figures.where(_year_range_filter(years))
    invalid_cells = figures.where("invalid").selectExpr(
        *SHEET_KEYS, "row_no", "col_no", "category", "year", "cell"
    )
    excluded_years_df = collect_distinct_values(
        all_figures.where(f"tonnes IS NOT NULL AND NOT {_year_range_filter(years)}"),
        "year",
    )
    actions = [
        lambda: excluded_years_df.first()[0],
        lambda: write_table(invalid_cells, quarantine_dir),
    ]
    excluded_years, _ = run_concurrently(
        cells.sparkSession, lambda action: action(), actions
    )
    if excluded_years:
        log.warning(
            "national figures of %s lie outside the chosen years",
            ", ".join(map(str, excluded_years)),
        )
    return figures


def national_category_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: NationalYears = NATIONAL_YEARS,
) -> DataFrame:
    """Return the five category series of every country and write non-numeric cells to ``output``."""
    cells = read_table(spark, data_dir, "sheet_cells")
    figures = validate_category_figures(
        cells, resolve_output_folder(spark, output, "national_invalid_cells"), years
    )
    return figures.select("book_id", "country", "category", "year", "tonnes", "invalid")


def national_years_left_out(
    spark: SparkSession, data_dir: str, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """For each category and year outside the published range, count workbooks with that column and with a value."""
    figures = extract_category_figures(
        read_table(spark, data_dir, "sheet_cells"), ALL_NATIONAL_YEARS
    )
    out_of_range = figures.where(f"NOT {_year_range_filter(years)}").groupBy(
        "category", "year"
    )
    return out_of_range.agg(expr("count(*) AS books"), expr("count(tonnes) AS figures"))


def national_category_totals(
    spark: SparkSession, data_dir: str, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """Return each country's category series with a yearly ``total`` that treats missing values as 0."""
    figures = extract_category_figures(
        read_table(spark, data_dir, "sheet_cells"), years
    )
    return with_yearly_total(figures, ["book_id", "country"], "category", "tonnes")


def national_category_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    years: NationalYears = NATIONAL_YEARS,
) -> DataFrame:
    """Project each category's robust trend to the end year, anchored at the category's latest value."""
    recent = filter_year_range(
        extract_category_figures(read_table(spark, data_dir, "sheet_cells"), years),
        horizon.cutoff_year,
    )
    fitted = fit_median_trend(recent, SERIES_KEYS, "tonnes", allow_gaps=True).where(
        "slope IS NOT NULL"
    )
    forecast = project_trend(
        fitted, TrendLine(), {"trend": (horizon.current_year, horizon.end_year)}
    )
    return forecast.select(*SERIES_KEYS, "anchor_year", "slope", "year", "tonnes")


def national_trend_by_cutoff(
    spark: SparkSession,
    data_dir: str,
    years: NationalYears = ALL_NATIONAL_YEARS,
    current_year: int = HORIZON.current_year,
    end_year: int = HORIZON.end_year,
) -> DataFrame:
    """Compute the sensitivity of each category's robust trend and forecast total to the first year of the fit.

    Returns one row per year with a value, except the latest, which anchors all trend lines of the series.
    """
    figures = extract_category_figures(
        read_table(spark, data_dir, "sheet_cells"), years
    )
    total = TrendLine().total(current_year, end_year).alias("trend_total")
    return fit_trends_by_cutoff(figures, SERIES_KEYS, "tonnes").select(
        *SERIES_KEYS,
        "cutoff_year",
        "anchor_year",
        "points",
        "slope_lo",
        "slope_hi",
        "slope",
        total,
    )


def national_workbook_check(
    spark: SparkSession, data_dir: str, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """Check that each workbook has all variables, covers the full year range and contains no unparseable values.

    The latest year of the accounts sheet is allowed to be missing.
    """
    cells = read_table(spark, data_dir, "sheet_cells")
    accounts_filter = f"FILTER (WHERE category != '{E_COMMERCE_CATEGORY}')"
    metrics = (
        extract_category_figures(cells, years)
        .groupBy("book_id")
        .agg(
            expr(f"bigint(size(collect_set(category) {accounts_filter})) AS variables"),
            expr(f"min(year) {accounts_filter} AS first_year"),
            expr(f"max(year) {accounts_filter} AS last_year"),
            expr(
                f"count(tonnes) FILTER (WHERE category = '{E_COMMERCE_CATEGORY}') AS e_commerce_years"
            ),
            expr("count_if(invalid) AS invalid_cells"),
            expr("count_if(cell IS NULL) AS empty_cells"),
        )
    )
    workbooks = cells.select("book_id").distinct().join(metrics, "book_id", "left")
    return workbooks.fillna(
        0, ["variables", "e_commerce_years", "invalid_cells", "empty_cells"]
    ).selectExpr(
        "*",
        f"""variables = {len(VARIABLE_CATEGORIES)}
            AND first_year = {years.first_account_year}
            AND last_year >= {years.last_account_year - 1}
            AND e_commerce_years = {years.last_e_commerce_year - years.first_e_commerce_year + 1}
            AND invalid_cells = 0 AS passed""",
    )


def promote_header(
    spark: SparkSession, data_dir: str, years: NationalYears = NATIONAL_YEARS
) -> DataFrame:
    """Pivot the data rows of both sheets into records with one string column per year, matched by header."""
    sheet_names = [sheet.name for sheet in SHEETS]
    return extract_sheet_records(
        read_table(spark, data_dir, "sheet_cells").where(
            col("sheet").isin(sheet_names)
        ),
        SHEET_KEYS,
        header_row=recode("sheet", {sheet.name: sheet.header_row for sheet in SHEETS}),
        by_header={
            str(year): f"y{year}"
            for year in range(min(astuple(years)), max(astuple(years)) + 1)
        },
        by_position={1: "row_label"},
    )
