"""Incrementally ingest fetched responses, retaining the full history, and refresh the emblems after each delivery.

A delivery only needs to contain new responses, such as those for the previous backlog: stored searches are joined with
claims that arrive later. The latest response to a request takes precedence, so a delivery can also remove an emblem.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from tonnewise.operators.frames import content_label, union_all
from tonnewise.operators.picking import first_per_key
from tonnewise.operators.tasks import run_concurrently, ensure_parallelism
from tonnewise.plans.emblems.audits import fetch_backlog
from tonnewise.plans.emblems.resolution import (
    BASE_URL,
    ParsedResponses,
    parse_responses,
)
from tonnewise.plans.emblems.stored import (
    build_lookup_files,
    resolve_territory_emblems,
    build_search_terms,
)
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import NAMING, Naming
from tonnewise.sources.datasets import (
    csv_writer,
    get_current_label,
    publishing,
    read_current_table,
    write_table,
)
from tonnewise.sources.folders import checkpointed, resolve_output_folder
from tonnewise.sources.parts import MAX_PARTS, ManifestTable
from tonnewise.sources.tables import SCHEMAS, read_table

DELIVERY_CUTOFFS = (datetime(2026, 3, 9, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC))

RESPONSES_TABLE = "entity_responses"
PARSED_FOLDER = "_parsed"
BACKLOG = "backlog"


def read_delivery(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read responses from JSON Lines files, failing on any malformed line."""
    return spark.read.json(paths, schema=SCHEMAS[RESPONSES_TABLE], mode="FAILFAST")


def append_new_responses(delivery: DataFrame, data_dir: str) -> DataFrame:
    """Append new responses to the ``entity_responses`` table in ``data_dir`` and return the full table.

    Only new rows are added, and the write is atomic. Responses are deduplicated by id, kind, request and fetch time,
    so no data is lost if a fetcher restarts its ids at 1 for every delivery.
    """
    spark = delivery.sparkSession
    table = ManifestTable.open(spark, f"{data_dir}/{RESPONSES_TABLE}.parquet")
    key_struct = struct("response_id", "kind", "request", "fetched_at")
    # A leading hash lets sorts distinguish two responses without comparing the struct fields.
    dedup_keys = {"digest": xxhash64(key_struct), "identity": key_struct}
    new_rows = first_per_key(
        delivery.withColumns(dedup_keys), list(dedup_keys), "http_status"
    )
    if not table.parts:
        table.extend(new_rows.drop(*dedup_keys))
        return read_table(spark, data_dir, RESPONSES_TABLE)
    existing = read_table(spark, data_dir, RESPONSES_TABLE)
    new_rows = checkpointed(
        new_rows.join(
            existing.withColumns(dedup_keys), list(dedup_keys), "left_anti"
        ).drop(*dedup_keys)
    )
    if new_rows.isEmpty():
        return existing
    if len(table.parts) < MAX_PARTS:
        table.extend(new_rows)
    else:
        table.rewrite(existing.unionByName(new_rows))
    return read_table(spark, data_dir, RESPONSES_TABLE)


def load_parsed_responses(table: ManifestTable) -> ParsedResponses:
    """Load the parsed responses of a table written by ``append_new_responses``, parsing only unprocessed parts.

    Parsed rows are cached inside the table's folder along with the list of parts they cover, so the cache catches up
    after an interrupted run or an import. It is rebuilt if the table has been rewritten.
    """
    spark = table.spark
    cache = ManifestTable.open(spark, f"{table.folder}/{PARSED_FOLDER}")
    cached_parts = cache.notes.get("parts", [])
    reusable_parts = (
        cached_parts if cached_parts == table.parts[: len(cached_parts)] else []
    )
    if pending_parts := table.parts[len(reusable_parts) :]:
        save = cache.extend if reusable_parts else cache.rewrite
        save(
            parse_responses(
                ensure_parallelism(
                    replace(table, parts=pending_parts).read(SCHEMAS[RESPONSES_TABLE])
                )
            ),
            parts=table.parts,
        )
    return ParsedResponses.of_parsed(
        spark.read.parquet(ManifestTable.open(spark, cache.folder).path)
    )


def apply_delivery(
    delivery: DataFrame,
    data_dir: str,
    output: str,
    registry: Registry,
    base_url: str = BASE_URL,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Append a delivery to the responses in ``data_dir`` and publish the results of all responses to ``output``.

    The results are the ``municipal`` and ``regional`` lookup files and the ``backlog`` table of pending requests. They
    are replaced together, and the write is skipped if nothing changed. Returns ``level, name, url`` for every territory,
    with the counts of ``stored_responses`` and ``backlog`` requests. When applying several deliveries, callers can run
    ``build_search_terms`` once and pass the result as ``terms``.
    """
    spark = delivery.sparkSession
    responses = append_new_responses(delivery, data_dir)
    terms = checkpointed(build_search_terms(registry)) if terms is None else terms
    table = ManifestTable.open(spark, f"{data_dir}/{RESPONSES_TABLE}.parquet")
    parsed = ParsedResponses(
        *run_concurrently(spark, checkpointed, load_parsed_responses(table))
    )
    results = [
        resolve_territory_emblems(terms, parsed, base_url),
        fetch_backlog(terms, parsed, responses),
    ]
    emblems, backlog = run_concurrently(spark, checkpointed, results)

    label = "-".join(run_concurrently(spark, content_label, [emblems, backlog]))
    writers = {
        f"{output}/{level}": csv_writer(df)
        for level, df in build_lookup_files(emblems).items()
    }
    writers[f"{output}/{BACKLOG}"] = backlog.write.format("parquet")
    if any(get_current_label(spark, folder) != label for folder in writers):
        with publishing(spark, output, writers, label) as save:
            run_concurrently(
                spark, lambda folder: save(writers[folder], folder), writers
            )
    count_exprs = [
        f"{responses.count()}L AS stored_responses",
        f"{backlog.count()}L AS backlog",
    ]
    return emblems.selectExpr("level", "name", "url", *count_exprs)


def emblem_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
    naming: Naming = NAMING,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Replay the responses as deliveries, starting a new one at each of the ``cutoffs``, and log each emblem's changes.

    The ``change`` since the previous delivery is ``missing``, ``found``, ``lost``, ``kept`` or ``changed``. The responses,
    the published files and the log are written to ``output``, and an interrupted run resumes at the next delivery.
    """
    folder = resolve_output_folder(spark, output, "emblem_deliveries")
    registry = Registry.read(spark, data_dir, naming)
    responses = read_table(spark, data_dir, RESPONSES_TABLE)
    terms = checkpointed(build_search_terms(registry))
    delivery_number = sum(
        ((col("fetched_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )

    def process_delivery(number: int) -> DataFrame:
        log_path = f"{folder}/log/delivery_{number}"
        label = content_label(
            responses.where(delivery_number <= number).select("response_id")
        )
        if get_current_label(spark, log_path) == label:
            return read_current_table(spark, log_path)
        emblems = apply_delivery(
            responses.where(delivery_number == number),
            folder,
            folder,
            registry,
            base_url,
            terms,
        )
        return write_table(
            emblems.selectExpr(f"{number} AS delivery", "*"), log_path, label=label
        )

    history = union_all(
        [process_delivery(number) for number in range(1, len(cutoffs) + 2)]
    )
    return history.selectExpr(
        "*", "lag(url) OVER (PARTITION BY name, level ORDER BY delivery) AS old"
    ).selectExpr(
        "delivery",
        "level",
        "name",
        "url",
        "nvl2(url, nvl2(old, IF(url = old, 'kept', 'changed'), 'found'), nvl2(old, 'lost', 'missing')) AS change",
        "stored_responses",
        "backlog",
    )
