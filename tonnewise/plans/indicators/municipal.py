"""Combine all sources into one wide row per municipality.

Each source is scanned once and keyed by its join name. A single aggregation then deduplicates and merges all
sources, which avoids a shuffle and a join per source.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    struct,
    when,
)

from tonnewise.functions.names import strip_code_prefix
from tonnewise.functions.numbers import number
from tonnewise.functions.text import blank_to_null
from tonnewise.operators.joins import merge_by_key, join_skewed_lookup
from tonnewise.operators.picking import get_struct_row_id, first_row_struct
from tonnewise.operators.tasks import run_concurrently
from tonnewise.operators.trends import least_squares_slope
from tonnewise.plans.indicators.chargers import (
    PRECEDENCE_COLUMNS,
    parse_snapshot_records,
)
from tonnewise.plans.indicators.per_capita import (
    KILOGRAMS_PER_TONNE,
    compute_lane_lengths,
)
from tonnewise.plans.indicators.policy import PROCUREMENT_SCORE, read_coalitions
from tonnewise.plans.indicators.vehicles import get_share_columns, share_entries
from tonnewise.plans.inventory.cube import VERSION_COLUMNS, get_tonnes_columns
from tonnewise.plans.outlook.territories import select_municipal_totals
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import MUNICIPAL, TRANSPORT, Transport
from tonnewise.sources.tables import read_table

NUMERIC_LISTS = ("population", "consumption_municipal", "procurement_survey")
EVIDENCE = "procurement_evidence"
EMBLEMS = "emblem_municipal"
POLITICS_COLUMNS = (
    "plan.plan_link",
    "plan.adopted_year",
    "comment.plan_comment",
    "rule.parties",
    "rule.chair_party",
)


def municipal_facts(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    transport: Transport = TRANSPORT,
    with_politics: bool = True,
) -> DataFrame:
    """Return one row per registered ``name`` with its code, region, total tonnes and indicators (null if missing).

    Column names and deduplication rules match each indicator's standalone job. Climate plans and councils are only
    read if ``with_politics`` is true.
    """
    merged, share_exprs = _merge_sources(
        spark, data_dir, inventory, registry, transport, with_politics
    )
    facts = merged.selectExpr(
        "name",
        "line.code",
        "line.region",
        *[f"total.{column}" for column in get_tonnes_columns(inventory)],
        *[
            f"{share_exprs[year]} AS {column}"
            for year, column in get_share_columns(transport).items()
        ],
        "try_divide(chargers.vehicles, chargers.charge_points) AS vehicles_per_point",
        "population.figure AS inhabitants",
        "try_divide(lanes.metres, population.figure) AS metres_per_capita",
        "consumption_municipal IS NOT NULL AS has_consumption",
        f"consumption_municipal.figure / {KILOGRAMS_PER_TONNE} AS tonnes_per_capita",
        f"{EVIDENCE}.text AS link",
        f"nvl2({EVIDENCE}, procurement_survey.figure, NULL) AS outcome",
        f"nvl2({EVIDENCE}, {PROCUREMENT_SCORE}, NULL) AS score",
        "emblem.entry.text AS url",
        *(POLITICS_COLUMNS if with_politics else ()),
    )
    return facts.withColumn(
        "change_rate", least_squares_slope(get_share_columns(transport))
    )


def get_source_row_ids(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    transport: Transport,
) -> DataFrame:
    """For each ``name`` that gets a document, return the ``row_id`` used from each table or list that has row ids.

    A row that only supplements another source counts as unused if that source has no row for the name.
    """
    entry_exprs = {
        "territory_codes": "line",
        "ev_shares": "history",
        "car_registrations": "nvl2(history, release, NULL)",
        "bicycle_lanes": "lanes",
        "population": "nvl2(lanes, population, NULL)",
        "consumption_municipal": "consumption_municipal",
        "climate_plans": "plan",
        EVIDENCE: EVIDENCE,
        "procurement_survey": f"nvl2({EVIDENCE}, procurement_survey, NULL)",
        "council_rule": "rule",
        EMBLEMS: "emblem.entry",
    }
    merged, _ = _merge_sources(
        spark, data_dir, inventory, registry, transport, with_politics=True
    )
    row_id_columns = [
        get_struct_row_id(expr(entry_expr)).alias(source)
        for source, entry_expr in entry_exprs.items()
    ]
    reported = merged.where("consumption_municipal IS NOT NULL")
    return reported.select(
        "name", expr("total.row_id AS emission_cube"), *row_id_columns
    )


def _merge_sources(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    transport: Transport,
    with_politics: bool,
) -> tuple[DataFrame, dict[int, str]]:
    """Return all sources merged by registered name, and the SQL expression for each year's rechargeable car share."""
    # Name cleaning triggers a small Spark job on the registry, so run it while the other sources are listed and planned.
    readers = [
        partial(_read_official_name_entries, spark, data_dir, registry, with_politics),
        partial(
            _read_plain_name_entries, spark, data_dir, inventory, registry, transport
        ),
        partial(share_entries, spark, data_dir, transport),
    ]
    official_dfs, plain_dfs, (vehicle_dfs, share_exprs) = run_concurrently(
        spark, lambda reader: reader(), readers
    )
    return (
        merge_by_key([*plain_dfs, *vehicle_dfs, *official_dfs], "name").where(
            "line IS NOT NULL"
        ),
        share_exprs,
    )


def _read_plain_name_entries(
    spark: SparkSession,
    data_dir: str,
    inventory: DataFrame,
    registry: Registry,
    transport: Transport,
) -> list[DataFrame]:
    """Read the entries for the registry, emission totals, chargers and bicycle lanes."""
    total_struct = struct(*VERSION_COLUMNS, *get_tonnes_columns(inventory)).alias(
        "total"
    )
    chargers = parse_snapshot_records(
        read_table(spark, data_dir, "charger_files"),
        [MUNICIPAL],
        transport.charger_snapshot,
    )
    lanes = compute_lane_lengths(
        read_table(spark, data_dir, "bicycle_lanes"), registry.naming
    )
    return [
        registry.entries,
        select_municipal_totals(inventory).select(
            expr("municipality AS name"), total_struct
        ),
        chargers.select("name", struct(*PRECEDENCE_COLUMNS).alias("chargers")),
        lanes.select("name", first_row_struct("metres").alias("lanes")),
    ]


def _read_official_name_entries(
    spark: SparkSession, data_dir: str, registry: Registry, with_politics: bool
) -> list[DataFrame]:
    """Read the entries for the sources that use official names."""
    list_entries = _build_list_entries(
        read_table(spark, data_dir, "territory_lists"), registry
    )
    if not with_politics:
        return [list_entries]
    # The long comment gets its own struct so that column pruning can skip it in jobs that do not use it.
    plan_columns = [
        first_row_struct("plan_link", "adopted_year").alias("plan"),
        first_row_struct("plan_comment").alias("comment"),
    ]
    return [
        list_entries,
        registry.with_clean_name(read_table(spark, data_dir, "climate_plans")).select(
            "name", *plan_columns
        ),
        read_coalitions(spark, data_dir, registry).select(
            "name", first_row_struct("parties", "chair_party").alias("rule")
        ),
    ]


def _build_list_entries(territory_lists: DataFrame, registry: Registry) -> DataFrame:
    """Build entries for the five municipal lists in one pass, applying each list's name normalization rule.

    An emblem row is also a fallback for registered names that only add a suffix; exact matches take precedence.
    """
    list_name = col("list_name")
    df = territory_lists.where(list_name.isin(*NUMERIC_LISTS, EVIDENCE, EMBLEMS))
    df = df.withColumn(
        "official", when(list_name == "procurement_survey", col("place"))
    )
    df = registry.with_clean_name(df, "official", "surveyed")
    df = join_skewed_lookup(
        df, registry.suffixed_names.withColumnRenamed("short_name", "place"), ["place"]
    )

    population_name = when(
        list_name == "population",
        strip_code_prefix("place", registry.naming.municipality_code_width),
    )
    join_keys = array(
        coalesce("surveyed", population_name, "place"),
        when(list_name == EMBLEMS, col("registered_name")),
    )
    candidates = df.withColumn("name", explode(array_compact(join_keys)))
    emblem_struct = struct(
        expr("name = place AS is_exact"), first_row_struct("text").alias("entry")
    )
    return candidates.withColumns(
        {"figure": number("cell"), "text": blank_to_null("cell")}
    ).select(
        "name",
        *[
            when(list_name == name, first_row_struct("figure")).alias(name)
            for name in NUMERIC_LISTS
        ],
        when(list_name == EVIDENCE, first_row_struct("text")).alias(EVIDENCE),
        when(list_name == EMBLEMS, emblem_struct).alias("emblem"),
    )
