"""Compare municipalities on the published indicators. All ranks and medians are exact."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tonnewise.operators.frames import build_parameter_grid
from tonnewise.operators.joins import left_join_all, join_skewed_lookup
from tonnewise.operators.ordered import (
    SlicedGroups,
    compute_exact_medians,
    compute_value_ranks,
)
from tonnewise.operators.picking import deduplicate_by_name
from tonnewise.plans.indicators.municipal import municipal_facts
from tonnewise.plans.indicators.policy import (
    read_coalitions,
    read_plans,
    read_procurement,
)
from tonnewise.plans.inventory.cube import read_inventory
from tonnewise.plans.outlook.territories import (
    get_latest_municipal_totals,
    with_growth_rate,
    with_outlook,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.plans.reports.territories import (
    DECIMALS,
    MUNICIPAL_FIELDS,
    round_columns,
)
from tonnewise.settings import HORIZON, MUNICIPAL, NAMING, Horizon, Naming
from tonnewise.sources.folders import checkpointed

LOWER_IS_BETTER = (
    "historicalEmissionChangePercent",
    "totalConsumptionEmission",
    "electricVehiclePerChargePoints",
)
HIGHER_IS_BETTER = (
    "electricCarChangePercent",
    "bicycleMetrePerCapita",
    "procurementScore",
)
INDICATORS = sorted(LOWER_IS_BETTER + HIGHER_IS_BETTER)


def build_published_indicators(
    spark: SparkSession, data_dir: str, horizon: Horizon, naming: Naming
) -> DataFrame:
    """Compute and checkpoint ``name``, ``region`` and the rounded ``INDICATORS`` for each reported municipality."""
    registry = Registry.read(spark, data_dir, naming)
    facts = municipal_facts(
        spark, data_dir, read_inventory(spark, data_dir), registry, with_politics=False
    )
    reported = facts.where("has_consumption")
    values = with_growth_rate(reported, horizon).selectExpr(
        "name",
        "region",
        *[
            f"double({MUNICIPAL_FIELDS[indicator]}) AS {indicator}"
            for indicator in INDICATORS
        ],
    )
    return checkpointed(round_columns(values, INDICATORS, DECIMALS[MUNICIPAL]))


def _unpivot_indicators(indicators: DataFrame, *id_columns: str) -> DataFrame:
    stack_args = ", ".join(f"'{indicator}', {indicator}" for indicator in INDICATORS)
    values = indicators.selectExpr(
        *id_columns,
        f"stack({len(INDICATORS)}, {stack_args}) AS (indicator, indicator_value)",
    )
    return values.where("indicator_value IS NOT NULL")


def indicator_rankings(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Rank municipalities on each indicator, nationally and within each region. Ties share a rank."""
    values = _unpivot_indicators(
        build_published_indicators(spark, data_dir, horizon, naming), "name", "region"
    )
    # Rank each value in two groups, national and regional. The prefix prevents a region name colliding with 'country'.
    exploded = values.selectExpr(
        "*", "explode(array('country', 'region ' || region)) AS league"
    ).dropna(subset="league")
    group_keys = ["league", "indicator"]
    value_ranks = compute_value_ranks(exploded, group_keys, "indicator_value")
    ranked = join_skewed_lookup(
        exploded, value_ranks, [*group_keys, "indicator_value"]
    ).selectExpr(
        "*",
        f"IF(indicator IN {LOWER_IS_BETTER}, below, above) AS better",
        f"IF(indicator IN {LOWER_IS_BETTER}, above, below) AS worse",
        "below + equal + above AS entrants",
        "league = 'country' AS nationwide",
    )
    return ranked.groupBy("indicator", "name", "region", "indicator_value").agg(
        expr("max(better + 1) FILTER (WHERE nationwide) AS country_rank"),
        expr("max(better + 1) FILTER (WHERE NOT nationwide) AS region_rank"),
        expr("max(entrants) FILTER (WHERE nationwide) AS ranked"),
        expr(
            "max(100 * worse / entrants) FILTER (WHERE nationwide) AS better_than_percent"
        ),
    )


def _with_pairwise_ranks(indicators: DataFrame) -> DataFrame:
    """Return one row per municipality with a ``value, ranks`` struct for each indicator.

    ``ranks[i]`` is the mid-rank among the municipalities where indicator ``i`` is also non-null. The ranks for all
    pairs are computed from a single sort of each indicator's distinct values.
    """
    indices = range(len(INDICATORS))
    not_null_sql = ", ".join(f"{indicator} IS NOT NULL" for indicator in INDICATORS)
    values = _unpivot_indicators(indicators, "name", f"array({not_null_sql}) AS has")
    counts = values.groupBy("indicator", "indicator_value").agg(
        *[expr(f"count_if(has[{i}]) AS equal_{i}") for i in indices]
    )
    running_counts = SlicedGroups.of(
        counts, ["indicator"], ["indicator_value"]
    ).with_running_sums(**{f"through_{i}": f"equal_{i}" for i in indices})
    mid_ranks_sql = ", ".join(f"through_{i} - (equal_{i} - 1) / 2" for i in indices)
    ranks = running_counts.rows.selectExpr(
        "indicator", "indicator_value", f"array({mid_ranks_sql}) AS ranks"
    )
    ranked = join_skewed_lookup(
        values, ranks, ["indicator", "indicator_value"]
    ).selectExpr(
        "name", "indicator", "struct(indicator_value AS value, ranks) AS entry"
    )
    return ranked.groupBy("name").agg(
        *[
            expr(
                f"first(entry) FILTER (WHERE indicator = '{indicator}') AS {indicator}"
            )
            for indicator in INDICATORS
        ]
    )


def _correlation_sql(x: str, y: str) -> str:
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def indicator_correlations(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each indicator pair, over municipalities that have both values."""
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}.value, {b}.value, {a}.ranks[{j}], {b}.ranks[{i}]"
        for (i, a), (j, b) in combinations(enumerate(INDICATORS), 2)
    )
    pair_count = len(INDICATORS) * (len(INDICATORS) - 1) // 2
    correlations = (
        _with_pairwise_ranks(
            build_published_indicators(spark, data_dir, horizon, naming)
        )
        .selectExpr(
            f"stack({pair_count}, {stack_args}) AS (indicator_a, indicator_b, a, b, rank_a, rank_b)"
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("indicator_a", "indicator_b")
        .agg(
            expr("count(*) AS municipalities"),
            expr(f"{_correlation_sql('a', 'b')} AS pearson"),
            expr(f"{_correlation_sql('rank_a', 'rank_b')} AS spearman"),
        )
    )
    all_pairs = build_parameter_grid(
        spark, indicator_a=INDICATORS, indicator_b=INDICATORS
    ).where("indicator_a < indicator_b")
    return all_pairs.join(correlations, all_pairs.columns, "left").fillna(
        0, ["municipalities"]
    )


def policy_outcomes(
    spark: SparkSession,
    data_dir: str,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Aggregate budget verdicts and median emissions change by governing party, chair, procurement score and plan."""
    registry = Registry.read(spark, data_dir, naming)
    totals = get_latest_municipal_totals(read_inventory(spark, data_dir), registry)
    outlooks = with_outlook(totals, horizon).selectExpr(
        "municipality AS name", "meets_budget", "cagr_percent"
    )
    policy_sources = [
        deduplicate_by_name(read_coalitions(spark, data_dir, registry)),
        read_procurement(spark, data_dir, registry, first_only=True),
        read_plans(spark, data_dir, registry, ["plan_link"]),
    ]
    groups = left_join_all(outlooks, "name", policy_sources).selectExpr(
        "meets_budget",
        "cagr_percent",
        """map('party', array_distinct(parties),
               'chair', array(nullif(chair_party, '')),
               'procurement', array(string(score)),
               'plan', array(IF(startswith(plan_link, 'http'), 'yes', 'no'))) AS groups""",
    )
    group_keys = ["factor", "group_name"]
    members = (
        checkpointed(groups)
        .selectExpr("*", "explode(groups) AS (factor, names)")
        .selectExpr("*", "explode(names) AS group_name")
        .where("group_name IS NOT NULL")
    )
    counts = members.groupBy(*group_keys).agg(
        expr("count(*) AS municipalities"),
        expr("count(meets_budget) AS judged"),
        expr("count_if(meets_budget) AS within_budget"),
    )
    return counts.join(
        compute_exact_medians(
            members, group_keys, "cagr_percent", "median_cagr_percent"
        ),
        group_keys,
        "left",
    )
