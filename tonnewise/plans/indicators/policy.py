"""Local policy indicators: climate plans, procurement requirements and governing coalitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonnewise.functions.numbers import number
from tonnewise.functions.text import blank_to_null, split_comma_separated, null_to_blank
from tonnewise.operators.joins import join_by_name
from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import NAMING, Naming
from tonnewise.sources.tables import PARTY_COLUMNS, read_territory_list, read_table

PLAN_COLUMNS = ("plan_link", "adopted_year", "plan_comment")
PROCUREMENT_SCORE = (
    "CASE WHEN link IS NOT NULL THEN 2 WHEN outcome > 0 THEN 1 ELSE 0 END"
)


def read_plans(
    spark: SparkSession,
    data_dir: str,
    registry: Registry,
    columns: Sequence[str] = PLAN_COLUMNS,
) -> DataFrame:
    """Return one row per cleaned ``name`` with its ``plan_rows`` count and the raw ``columns`` of its first row."""
    plans = registry.with_clean_name(read_table(spark, data_dir, "climate_plans"))
    first_plans = plans.groupBy("name").agg(
        expr("count(*) AS plan_rows"),
        expr(f"min_by(struct({', '.join(columns)}), row_id) AS plan"),
    )
    return first_plans.select("name", "plan_rows", "plan.*")


def read_procurement(
    spark: SparkSession, data_dir: str, registry: Registry, first_only: bool = False
) -> DataFrame:
    """Read the procurement evidence and add the survey ``outcome`` and the ``score``.

    With ``first_only``, keep only the first row per name.
    """
    survey = registry.with_clean_name(
        read_territory_list(spark, data_dir, "procurement_survey")
    )
    outcomes = deduplicate_by_name(
        survey.select("row_id", "name", number("cell").alias("outcome"))
    )
    evidence = read_territory_list(spark, data_dir, "procurement_evidence").select(
        "row_id", expr("place AS name"), blank_to_null("cell").alias("link")
    )
    return join_by_name(evidence, outcomes, first_only).selectExpr(
        "*", f"{PROCUREMENT_SCORE} AS score"
    )


def read_coalitions(
    spark: SparkSession, data_dir: str, registry: Registry
) -> DataFrame:
    """Read councils as ``row_id, name, parties, chair_party``, with ``parties`` as an array in source order."""
    return registry.with_genitive_name(
        read_table(spark, data_dir, "council_rule")
    ).select(
        "row_id",
        "name",
        split_comma_separated(*PARTY_COLUMNS).alias("parties"),
        null_to_blank("chair_party").alias("chair_party"),
    )


def climate_plan_attach(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Left join climate plans to the registered municipalities on their official name."""
    registry = Registry.read(spark, data_dir, naming)
    joined = registry.municipality_names.join(
        read_plans(spark, data_dir, registry), "name", "left"
    )
    return joined.selectExpr(
        "name AS municipality", "coalesce(plan_rows, 0) AS plan_rows", *PLAN_COLUMNS
    )


def procurement_score(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Score climate requirements in procurement: 2 with an evidence link, 1 if only self-reported, otherwise 0."""
    scored = read_procurement(spark, data_dir, Registry.read(spark, data_dir, naming))
    return scored.select("row_id", "name", "link", "outcome", "score")


def governing_coalition(
    spark: SparkSession, data_dir: str, naming: Naming = NAMING
) -> DataFrame:
    """Return each municipality's governing parties, in source order, and the party of its chair."""
    return read_coalitions(
        spark, data_dir, Registry.read(spark, data_dir, naming)
    ).selectExpr(
        "row_id",
        "name",
        "array_join(parties, ',') AS parties",
        "size(parties) AS party_count",
        "chair_party",
    )
