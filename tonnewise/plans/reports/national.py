"""The national report: five historical series and an emblem per country, with no totals or projections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonnewise.functions.numbers import round_scaled
from tonnewise.operators.joins import filter_by_keys, join_skewed_lookup
from tonnewise.operators.series import explode_year_maps, collect_year_map
from tonnewise.plans.emblems.resolution import (
    BASE_URL,
    CLAIMS_KIND,
    SEARCH_KIND,
    select_best_emblems,
    explode_search_hits,
    get_latest_responses,
    parse_claims,
    parse_searches,
)
from tonnewise.plans.national.accounts import validate_category_figures
from tonnewise.settings import NATIONAL_YEARS, NationalYears
from tonnewise.sources.datasets import write_documents
from tonnewise.sources.folders import resolve_output_folder
from tonnewise.sources.tables import read_table

DECIMALS = 2

# Maps each category to the field name of its published series.
SERIES_NAMES = {
    "fossil": "territorialFossilEmissions",
    "biogenic": "biogenicEmissions",
    "consumption": "consumptionAbroadEmissions",
    "export_of_oil_products": "exportOfOilProductsEmissions",
    "e_commerce": "eCommerceEmissions",
}


def _resolve_country_emblems(
    countries: DataFrame, responses: DataFrame, base_url: str
) -> DataFrame:
    """Resolve the emblem URL for each country.

    Countries are a small fraction of all search terms, so responses are filtered before being shuffled and parsed.
    """
    searches = parse_searches(
        get_latest_responses(
            filter_by_keys(responses, countries.toDF("request")), SEARCH_KIND
        )
    )
    entity_ids = explode_search_hits(searches).selectExpr("entity_id AS request")
    images = parse_claims(
        get_latest_responses(filter_by_keys(responses, entity_ids), CLAIMS_KIND)
    )
    return select_best_emblems(searches, images, base_url).selectExpr(
        "term AS country", "url AS logoUrl"
    )


def national_documents(
    cells: DataFrame,
    responses: DataFrame,
    folder: str,
    decimals: int = DECIMALS,
    base_url: str = BASE_URL,
    years: NationalYears = NATIONAL_YEARS,
) -> DataFrame:
    """Build one document per workbook. Non-numeric cells are written to ``<folder>/invalid_cells`` first."""
    figures = validate_category_figures(cells, f"{folder}/invalid_cells", years)
    tonnes = round_scaled(col("tonnes"), decimals)
    category = col("category")
    workbooks = figures.groupBy("book_id", "country").agg(
        *[
            collect_year_map(tonnes, where=category == name).alias(series)
            for name, series in SERIES_NAMES.items()
        ]
    )
    emblems = _resolve_country_emblems(figures.select("country"), responses, base_url)
    return join_skewed_lookup(workbooks, emblems, ["country"]).select(
        "book_id", "country", "logoUrl", *SERIES_NAMES.values()
    )


def national_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decimals: int = DECIMALS,
    base_url: str = BASE_URL,
    years: NationalYears = NATIONAL_YEARS,
) -> DataFrame:
    """Publish the national report and return the written values in long format."""
    folder = resolve_output_folder(spark, output, "national_report")
    cells, responses = (
        read_table(spark, data_dir, name)
        for name in ("sheet_cells", "entity_responses")
    )
    written = write_documents(
        national_documents(cells, responses, folder, decimals, base_url, years), folder
    )
    return explode_year_maps(
        written, ["book_id", "country", "logoUrl"], list(SERIES_NAMES.values())
    )
