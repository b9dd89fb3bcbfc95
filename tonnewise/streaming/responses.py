"""Streaming jobs for knowledge base responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tonnewise.functions.instants import MICROS_PER_MINUTE, time_slot
from tonnewise.operators.picking import last_per_key
from tonnewise.plans.emblems.resolution import (
    BASE_URL,
    CLAIMS_KIND,
    RESPONSE_ORDER,
    SEARCH_KIND,
    select_best_emblems,
    explode_search_hits,
    parse_claims,
    parse_searches,
)
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import stream_table
from tonnewise.streaming.runner import (
    FILES_PER_BATCH,
    filter_new_or_newer_rows,
    deduplicate_stream,
    run_available_batches,
    create_rocksdb_session,
)

REQUEST_KEY = ("request", "kind")


def stream_emblem_resolution(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Maintain the emblem for each search term as search and claims responses arrive in any order.

    Parsed searches and claims are also stored, along with an entity-to-term index. Each micro-batch re-resolves
    only the terms that have a newer search or an entity with newer claims, and upserts the results that changed.
    """
    folder = resolve_output_folder(spark, output, "current_emblems")
    searches_table = KeyedTable(spark, f"{folder}/searches", ["term"])
    images_table = KeyedTable(spark, f"{folder}/images", ["entity_id"])
    entity_terms_table = KeyedTable(spark, f"{folder}/listings", ["entity_id", "term"])
    emblems_table = KeyedTable(spark, f"{folder}/table", ["term"])

    def upsert_emblems(responses_df: DataFrame, label: str) -> None:
        for kind, table, parse in [
            (SEARCH_KIND, searches_table, parse_searches),
            (CLAIMS_KIND, images_table, parse_claims),
        ]:
            updates_df = responses_df.where(col("kind") == kind).withColumn(
                table.keys[0], col("request")
            )
            table.upsert(
                parse(
                    filter_new_or_newer_rows(updates_df, table, RESPONSE_ORDER),
                    *RESPONSE_ORDER,
                ),
                label,
            )
        # Read this batch's changes back from the tables: on replay, already stored updates would be filtered out.
        affected_searches_df = searches_table.read(only=[label])
        changed_images_df = images_table.read(only=[label])
        entity_terms_table.upsert(
            explode_search_hits(affected_searches_df)
            .select(*entity_terms_table.keys)
            .dropna()
            .distinct(),
            label,
        )
        if not emblems_table.exists():
            emblems_table.upsert(
                select_best_emblems(affected_searches_df, changed_images_df, base_url),
                label,
            )
            return
        linked_terms_df = entity_terms_table.read(
            matching=changed_images_df.select("entity_id")
        ).select("term")
        affected_searches_df = checkpointed(
            searches_table.read(
                matching=linked_terms_df.union(affected_searches_df.select("term"))
            )
        )
        resolved_df = select_best_emblems(
            affected_searches_df,
            images_table.read(
                matching=explode_search_hits(affected_searches_df).select("entity_id")
            ),
            base_url,
        )
        emblems_table.upsert(
            resolved_df.exceptAll(
                emblems_table.read(matching=affected_searches_df.select("term"))
            ),
            label,
        )

    responses_df = stream_table(
        spark, data_dir, "entity_responses", files_per_batch
    ).drop("http_status")
    run_available_batches(
        responses_df,
        folder,
        upsert_emblems,
        lambda batch_df: last_per_key(batch_df, REQUEST_KEY, *RESPONSE_ORDER),
    )
    return emblems_table.read().select("term", "entity_id", "file_name", "url")


def _merge_spans(spans_df: DataFrame, group_col: str) -> DataFrame:
    """Aggregate time spans into one span per request and ``group_col`` value."""
    return (
        spans_df.groupBy(*REQUEST_KEY, group_col)
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last) AS last"),
            expr("sum(attempts) AS attempts"),
            expr("sum(failures) AS failures"),
        )
        .drop(group_col)
    )


def compute_session_changes(
    responses_df: DataFrame, stored_df: DataFrame | None, gap_minutes: int
) -> DataFrame:
    """Merge new responses into the stored sessions, returning upserts plus deletes flagged as ``absorbed``.

    Responses in the same gap-sized time bucket always share a session, so they are pre-aggregated. This bounds
    the size of a request's window partition by its time range, regardless of how many responses it has.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    response_spans_df = responses_df.withColumn(
        "slot", time_slot("fetched_at", gap_micros)
    ).selectExpr(
        "*",
        "fetched_at AS first_at",
        "struct(fetched_at, response_id, succeeded) AS last",
        "1 AS attempts",
        "int(NOT succeeded) AS failures",
    )
    spans_df = _merge_spans(response_spans_df, "slot").selectExpr(
        "*", "false AS is_stored"
    )
    if stored_df is not None:
        spans_df = spans_df.unionByName(stored_df.selectExpr("*", "true AS is_stored"))

    window_sql = "PARTITION BY request, kind ORDER BY first_at, is_stored ROWS"
    idle_time_sql = f"""unix_micros(first_at) - max(unix_micros(last.fetched_at))
                  OVER ({window_sql} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    sessionized_df = spans_df.selectExpr(
        "*", f"IF({idle_time_sql} <= {gap_micros}, NULL, first_at) AS opens_at"
    ).selectExpr(
        "*", f"max(opens_at) OVER ({window_sql} UNBOUNDED PRECEDING) AS session"
    )
    tombstones_df = sessionized_df.where("is_stored AND first_at > session").selectExpr(
        *REQUEST_KEY, "first_at", "true AS absorbed"
    )
    sessions_df = _merge_spans(sessionized_df, "session").selectExpr(
        "*", "false AS absorbed"
    )
    return (
        sessions_df
        if stored_df is None
        else sessions_df.unionByName(tombstones_df, allowMissingColumns=True)
    )


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each request's attempts into retry sessions to identify abandoned requests.

    A session ends after more than ``gap_minutes`` of inactivity. A late-arriving response may merge two sessions.
    """
    spark = create_rocksdb_session(spark)
    folder = resolve_output_folder(spark, output, "fetch_sessions")
    table = KeyedTable(spark, f"{folder}/table", [*REQUEST_KEY, "first_at"])

    def upsert_sessions(responses_df: DataFrame, label: str) -> None:
        stored_df = (
            table.read(matching=responses_df.select(*REQUEST_KEY))
            if table.exists()
            else None
        )
        table.upsert(
            compute_session_changes(responses_df, stored_df, gap_minutes),
            label,
            deleted="absorbed",
        )

    attempts_df = stream_table(
        spark, data_dir, "entity_responses", files_per_batch
    ).selectExpr(
        "response_id", *REQUEST_KEY, "fetched_at", "http_status <=> 200 AS succeeded"
    )
    run_available_batches(
        deduplicate_stream(attempts_df, "response_id"), folder, upsert_sessions
    )
    return table.read().selectExpr(
        "kind",
        "request",
        "first_at",
        "last.fetched_at AS last_at",
        "attempts",
        "failures",
        "last.succeeded",
    )
