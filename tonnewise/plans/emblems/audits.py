"""Audits for likely incorrect emblems, and the backlog of pending requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tonnewise.operators.components import find_connected_components
from tonnewise.operators.joins import filter_by_keys, join_skewed_lookup
from tonnewise.plans.emblems.resolution import (
    CLAIMS_KIND,
    EXACT_MUNICIPAL,
    EXACT_OTHER,
    OTHER_MUNICIPAL,
    SEARCH_KIND,
    ParsedResponses,
    explode_search_hits,
    rank_candidates,
    resolve_emblem,
)
from tonnewise.plans.emblems.stored import build_search_terms
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import NAMING, Naming
from tonnewise.sources.datasets import write_table
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.tables import read_table


def shared_emblem_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names whose emblem is shared or comes from an inexact match, along with the emblem's likely owner."""
    resolved = resolve_emblem(spark, data_dir).where("entity_id IS NOT NULL")
    is_inexact = f"match_class NOT IN ({EXACT_MUNICIPAL}, {EXACT_OTHER})"
    matches = checkpointed(
        resolved.selectExpr(
            "term", "entity_id", "match_class", f"{is_inexact} AS inexact"
        )
    )
    entity_stats = matches.groupBy("entity_id").agg(
        expr("count(*) AS sharing_terms"),
        expr(
            "min_by(term, struct(match_class, term)) FILTER (WHERE NOT inexact) AS likely_owner"
        ),
    )
    return (
        join_skewed_lookup(matches, entity_stats, ["entity_id"], "inner")
        .where("inexact OR sharing_terms > 1")
        .select("term", "entity_id", "sharing_terms", "inexact", "likely_owner")
    )


def confusable_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names whose searches return the same municipalities, directly or transitively."""
    hits = rank_candidates(spark, data_dir).where(
        f"match_class IN ({EXACT_MUNICIPAL}, {OTHER_MUNICIPAL})"
    )
    components = find_connected_components(hits, "term", "entity_id")
    group_sizes = components.groupBy(col("leader").alias("group_name")).agg(
        expr("count(*) + 1 AS group_size")
    )
    searches = read_table(spark, data_dir, "entity_responses").where(
        f"kind = '{SEARCH_KIND}'"
    )
    terms = (
        searches.selectExpr("request AS term")
        .distinct()
        .join(components, "term", "left")
    )
    term_groups = terms.selectExpr("term", "coalesce(leader, term) AS group_name")
    with_sizes = join_skewed_lookup(term_groups, group_sizes, ["group_name"])
    return with_sizes.selectExpr(
        "term", "group_name", "coalesce(group_size, 1) AS group_size"
    )


def frequent_search_entities(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return entities that account for at least ``min_share`` of all search hits.

    Partial aggregation before the shuffle makes counting cheap, so ``estimated_hits`` is an exact count.
    """
    hits = rank_candidates(spark, data_dir)
    hit_counts = checkpointed(
        hits.groupBy("entity_id").agg(expr("count(*) AS estimated_hits"))
    )
    total_hits = hit_counts.select(F.sum("estimated_hits")).scalar()
    return hit_counts.withColumn("total_hits", total_hits).where(
        f"estimated_hits >= {min_share}BD * total_hits"
    )


def fetch_backlog(
    terms: DataFrame, parsed: ParsedResponses, responses: DataFrame
) -> DataFrame:
    """Return pending search and claims requests for the ``terms`` from ``build_search_terms``, each with a ``reason``.

    A hit's claims are only needed if no higher-ranked hit of the same search has an image.
    """
    is_pending = "state IS DISTINCT FROM 'done'"
    searches = terms.select("term").distinct().join(parsed.searches, "term", "left")
    hits = join_skewed_lookup(
        explode_search_hits(searches).where("hit_rank IS NOT NULL"),
        parsed.images,
        ["entity_id"],
    )
    # All hits for a term come from one response, which bounds the size of each window partition.
    running_counts = hits.where(f"file_name IS NOT NULL OR {is_pending}").selectExpr(
        "entity_id",
        "state",
        "count(file_name) OVER (PARTITION BY term ORDER BY hit_rank) AS images",
    )
    pending_claims = (
        running_counts.where("images = 0")
        .selectExpr("entity_id AS request", f"'{CLAIMS_KIND}' AS kind", "state")
        .distinct()
    )
    pending_searches = searches.where(is_pending).selectExpr(
        "term AS request", f"'{SEARCH_KIND}' AS kind", "state"
    )
    pending = checkpointed(pending_searches.union(pending_claims))
    prior_responses = filter_by_keys(
        responses, pending.where("state IS NOT NULL").select("request", "kind")
    )
    attempt_counts = prior_responses.groupBy("request", "kind").agg(
        expr("count(DISTINCT response_id) AS attempts")
    )
    return join_skewed_lookup(pending, attempt_counts, ["request", "kind"]).selectExpr(
        "kind",
        "request",
        "coalesce(state, 'never') AS reason",
        "coalesce(attempts, 0) AS attempts",
    )


def entity_fetch_backlog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
) -> DataFrame:
    """Write and return the search and claims requests that an emblem refresh still needs."""
    responses = read_table(spark, data_dir, "entity_responses")
    backlog = fetch_backlog(
        build_search_terms(Registry.read(spark, data_dir, naming)),
        ParsedResponses.of(responses),
        responses,
    )
    return write_table(backlog, resolve_output_folder(spark, output, "fetch_backlog"))
