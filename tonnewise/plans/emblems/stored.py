"""Stored emblem lookup tables, which let reports avoid resolving emblems on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tonnewise.functions.names import strip_final_suffix
from tonnewise.functions.text import blank_to_null
from tonnewise.operators.frames import union_all
from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.plans.emblems.resolution import (
    BASE_URL,
    ParsedResponses,
    select_best_emblems,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import ALL, MUNICIPAL, NAMING, REGIONAL, Naming
from tonnewise.sources.datasets import write_csv
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import read_territory_list, read_table

# Maps column names to CSV headers for the two lookup files.
FILE_HEADERS = {
    MUNICIPAL: {"name": "Kommun", "code": "Kod", "region": "Län", "url": "coatOfArms"},
    REGIONAL: {"name": "Län", "url": "coatOfArms"},
}


def read_stored_emblems(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Read the first stored ``url`` for each ``name`` at the given level. Blank URLs become null."""
    raw_emblems = read_territory_list(spark, data_dir, f"emblem_{level}")
    return deduplicate_by_name(
        raw_emblems.select(
            "row_id", expr("place AS name"), blank_to_null("cell").alias("url")
        )
    )


def with_emblem(
    places: DataFrame, stored_emblems: DataFrame, retry_without_suffix: bool
) -> DataFrame:
    """Add ``matched_by`` and ``url`` columns to ``places``, which must have distinct names.

    The suffix fallback only applies to names missing from the lookup: a name stored with a blank URL has no emblem.
    """
    lookup = stored_emblems.selectExpr("name", "struct(url) AS entry")
    joined = places.join(lookup.withColumnRenamed("entry", "exact"), "name", "left")
    if retry_without_suffix:
        with_short_name = joined.withColumn("short_name", strip_final_suffix("name"))
        joined = join_skewed_lookup(
            with_short_name, lookup.toDF("short_name", "fallback"), ["short_name"]
        )
    else:
        joined = joined.selectExpr("*", "exact AS fallback")
    return joined.selectExpr(
        *places.columns,
        "nvl2(exact, 'exact', nvl2(fallback, 'fallback', 'none')) AS matched_by",
        "coalesce(exact, fallback).url AS url",
    )


def emblem_lookup(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Look up the stored emblem of every municipality (by registered and official name) and every inventory region."""
    official_names = (
        read_table(spark, data_dir, "climate_plans")
        .selectExpr("place AS name")
        .dropna()
    )
    regions = read_table(spark, data_dir, "emission_cube").where(f"region != '{ALL}'")
    names_by_level = {
        MUNICIPAL: Registry.read(spark, data_dir, naming).municipality_names.union(
            official_names
        ),
        REGIONAL: regions.selectExpr("region AS name"),
    }
    return union_all(
        with_emblem(
            names.distinct().selectExpr(f"'{level}' AS level", "name"),
            read_stored_emblems(spark, data_dir, level),
            retry_without_suffix=level == MUNICIPAL,
        )
        for level, names in names_by_level.items()
    )


def build_search_terms(registry: Registry) -> DataFrame:
    """Return every municipality and region (``level, name, code, region``) with its search ``term``."""
    municipal = registry.with_clean_name(
        registry.municipalities, "municipality", "term"
    ).selectExpr(
        f"'{MUNICIPAL}' AS level", "municipality AS name", "code", "region", "term"
    )
    regional = registry.region_names.selectExpr(
        f"'{REGIONAL}' AS level", "name", "name AS region", "name AS term"
    )
    return municipal.unionByName(regional, allowMissingColumns=True)


def resolve_territory_emblems(
    terms: DataFrame, parsed: ParsedResponses, base_url: str
) -> DataFrame:
    """Resolve the emblem ``url`` of each territory from ``build_search_terms`` using the parsed responses."""
    return join_skewed_lookup(
        terms, select_best_emblems(*parsed, base_url).select("term", "url"), ["term"]
    ).drop("term")


def _read_refreshed_emblems(
    spark: SparkSession, data_dir: str, naming: Naming, base_url: str
) -> DataFrame:
    parsed = ParsedResponses.of(read_table(spark, data_dir, "entity_responses"))
    return resolve_territory_emblems(
        build_search_terms(Registry.read(spark, data_dir, naming)), parsed, base_url
    )


def build_lookup_files(emblems: DataFrame) -> dict[str, DataFrame]:
    """Split refreshed emblems into one DataFrame per level, using the lookup file's headers as column names."""
    return {
        level: emblems.where(f"level = '{level}'")
        .select(*headers)
        .toDF(*headers.values())
        for level, headers in FILE_HEADERS.items()
    }


def count_emblem_coverage(emblems: DataFrame) -> DataFrame:
    """Count the territories with and without an emblem at each level."""
    return emblems.groupBy("level").agg(
        expr("count(url) AS level_found"),
        expr("count_if(url IS NULL) AS level_missing"),
    )


def emblem_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Recompute all emblems, write them as CSV to ``<output>/<level>`` and return them with coverage counts."""
    folder = resolve_output_folder(spark, output, "emblems")
    emblems = checkpointed(_read_refreshed_emblems(spark, data_dir, naming, base_url))
    for level, df in build_lookup_files(emblems).items():
        write_csv(df, f"{folder}/{level}")
    # Safe to broadcast: the counts have only two rows, one per level.
    return emblems.join(broadcast(count_emblem_coverage(emblems)), "level")


def merge_emblems(store: KeyedTable, refreshed: DataFrame) -> DataFrame:
    """Sync ``store`` with ``refreshed``, upserting or deleting only the changed rows, and return the change log."""
    old = store.read().selectExpr(
        "level", "name", "url AS old_url", "true AS was_stored"
    )
    new = refreshed.selectExpr(
        "level", "name", "url AS new_url", "true AS is_refreshed"
    )
    diff = old.join(new, ["level", "name"], "full").selectExpr(
        "level",
        "name",
        "old_url",
        "new_url",
        """CASE WHEN was_stored IS NULL THEN 'inserted'
                WHEN is_refreshed IS NULL THEN 'deleted'
                WHEN old_url <=> new_url THEN 'unchanged'
                WHEN new_url IS NULL THEN 'cleared'
                ELSE 'updated' END AS change""",
    )
    change_log = checkpointed(diff)
    changes = change_log.where("change != 'unchanged'").selectExpr(
        "level", "name", "new_url AS url", "change = 'deleted' AS gone"
    )
    store.upsert(changes, deleted="gone")
    return change_log


def emblem_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Merge refreshed emblems into a stored copy of the emblem lists and return the change log for each name."""
    store = KeyedTable(
        spark, resolve_output_folder(spark, output, "emblem_store"), ["name", "level"]
    )
    if not store.exists():
        store.upsert(
            union_all(
                read_stored_emblems(spark, data_dir, level).selectExpr(
                    f"'{level}' AS level", "*"
                )
                for level in FILE_HEADERS
            )
        )
    return merge_emblems(
        store, _read_refreshed_emblems(spark, data_dir, naming, base_url)
    )
