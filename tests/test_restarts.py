"""Tests that stored tables reach the same state regardless of arrival order, batching and restarts."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.jobs import JOBS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_cube_row,
    run_reference_sql,
    to_sorted_tuples,
    write_tables,
)
from tonnewise.plans.emblems.stored import emblem_store_upsert
from tonnewise.plans.inventory.releases import (
    inventory_release_upsert,
    inventory_version_history,
)
from tonnewise.plans.outlook.revisions import outlook_incremental_refresh
from tonnewise.sources.datasets import list_complete_versions, read_current_table
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import SCHEMAS
from tonnewise.streaming.runner import deduplicate_within_arrow_batches

STREAM_SOURCES = {
    "stream_inventory_current": "emission_cube",
    "stream_municipal_outlook": "emission_cube",
    "stream_arrival_quality": "emission_cube",
    "stream_emblem_resolution": "entity_responses",
    "stream_fetch_sessions": "entity_responses",
    "stream_charger_snapshots": "charger_files",
}


def run_with_a_stop(spark, job: str, odd_data: str, folder: Path):
    """Run a streaming job on randomly ordered rows in three files, forcing a replay of the second micro-batch."""
    source_dir = folder / "data" / f"{STREAM_SOURCES[job]}.parquet"
    source_dir.mkdir(parents=True)
    shutil.copy(Path(odd_data, "territory_codes.parquet"), source_dir.parent)
    table = pq.read_table(Path(odd_data, source_dir.name))
    first, second, third = np.array_split(
        np.random.default_rng(12).permutation(table.num_rows), 3
    )
    for name, indices in {"1": first, "2": second}.items():
        pq.write_table(table.take(indices), source_dir / f"{name}.parquet")
    JOBS[job](spark, str(source_dir.parent), str(folder / "out"), files_per_batch=1)
    # Simulate a crash after the tables were written but before Spark committed the batch to the checkpoint.
    for commit_file in (folder / "out/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    pq.write_table(
        table.take(np.concatenate([third, first[: len(first) // 2]])),
        source_dir / "3.parquet",
    )
    return JOBS[job](
        spark, str(source_dir.parent), str(folder / "out"), files_per_batch=1
    ).toArrow()


@pytest.fixture(scope="module")
def stream_results(spark, odd_data, tmp_path_factory):
    with ThreadPoolExecutor(len(STREAM_SOURCES)) as pool:
        yield {
            job: pool.submit(
                run_with_a_stop, spark, job, odd_data, tmp_path_factory.mktemp(job)
            )
            for job in STREAM_SOURCES
        }


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_stream_handles_out_of_order_rows_duplicates_and_batch_replay(
    job, stream_results, odd_data
):
    assert_same_rows(stream_results[job].result(), run_reference_sql(odd_data, job))


def test_release_upsert_resumes_after_failure_and_is_idempotent(
    spark, odd_data, tmp_path
):
    output_dir = str(tmp_path)
    inventory_release_upsert(spark, odd_data, output_dir, before="2026Q3")
    # Simulate a crash while the last delivery was being written.
    (tmp_path / list_complete_versions(spark, output_dir)[-1] / "_SUCCESS").unlink()
    inventory_release_upsert(spark, odd_data, output_dir)
    versions = list_complete_versions(spark, output_dir)
    deliveries = [version.split("-")[1] for version in versions]
    assert deliveries == sorted(set(deliveries)) and "2026Q2" in deliveries

    assert_same_rows(
        inventory_release_upsert(spark, odd_data, output_dir),
        run_reference_sql(odd_data, "inventory_release_upsert"),
    )
    assert list_complete_versions(spark, output_dir) == versions


def test_release_upsert_reprocesses_delivery_with_new_rows_and_rejects_missing_rows(
    spark, tmp_path
):
    publish_dates = [
        "2026-04-01",
        "2026-07-01",
        "2026-08-01",
        "2026-05-01",
        "2026-09-01",
    ]
    rows = [
        make_cube_row(i, "Ale", [i], published=publish_date)
        for i, publish_date in enumerate(publish_dates)
    ]
    rows.insert(2, make_cube_row(9, "Bo", [9], published="2026-07-02"))

    def run_upsert(input_rows: list[tuple], dir_name: str) -> list[tuple]:
        data_dir = write_tables(tmp_path / dir_name, emission_cube=input_rows)
        result_df = inventory_release_upsert(spark, data_dir, str(tmp_path / "out"))
        return to_sorted_tuples(
            result_df.select(
                "municipality", "tonnes_2024", "replacements", "stale_offers"
            )
        )

    for row_count, tonnes in [(3, 1), (4, 2), (5, 2), (6, 4)]:
        assert run_upsert(rows[:row_count], f"first {row_count}") == [
            ("Ale", tonnes, 1, 0),
            ("Bo", 9, 0, 0),
        ]
    with pytest.raises(ValueError, match="2026Q3 cannot be merged anew"):
        run_upsert(rows[-1:], "last only")


def count_rows_written_per_batch(
    spark, job: str, folder: Path, *batches: list[tuple]
) -> list[int]:
    data_dir = Path(
        write_tables(
            folder / "data",
            territory_codes=[(1, "000001000001", "Ale"), (2, "000001000002", "Bo")],
        )
    )
    source_dir = folder / "arriving" / f"{STREAM_SOURCES[job]}.parquet"
    source_dir.mkdir(parents=True)
    shutil.copy(data_dir / "territory_codes.parquet", source_dir.parent)
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(SCHEMAS[STREAM_SOURCES[job]], rows),
            source_dir / f"{batch_id}.parquet",
        )
        JOBS[job](spark, str(source_dir.parent), str(folder / "out"))
    return [
        pq.read_table(version).num_rows
        for version in sorted((folder / "out/table").glob("v*"))
    ]


def test_stale_batch_writes_no_outlook_rows(spark, tmp_path):
    initial = [make_cube_row(1, "Ale", [5] * 6), make_cube_row(2, "Bo", [5] * 6)]
    stale = [initial[0], make_cube_row(3, "Bo", [1] * 6, published="2025-01-01")]
    newer = [make_cube_row(4, "Bo", [2] * 6)]
    assert count_rows_written_per_batch(
        spark, "stream_municipal_outlook", tmp_path, initial, stale, newer
    ) == [2, 0, 1]


def test_new_claims_rewrite_only_changed_emblems(spark, tmp_path):
    def make_response(response_id: int, kind: str, request: str, body: dict) -> tuple:
        return (response_id, kind, request, at("2026-05-01"), 200, json.dumps(body))

    def make_claims_response(response_id: int, entity_id: str, file_name: str) -> tuple:
        statement = {"mainsnak": {"datavalue": {"value": file_name}}}
        return make_response(
            response_id,
            "claims",
            entity_id,
            {"entities": {entity_id: {"claims": {"P94": [statement]}}}},
        )

    searches = [
        make_response(n, "search", term, {"search": [{"id": f"Q{n}"}]})
        for n, term in enumerate(["Ale", "Bo"])
    ]
    batches = [
        [*searches, make_claims_response(5, "Q0", "a.svg")],
        [make_claims_response(6, "Q0", "a.svg"), searches[1]],
        [make_claims_response(7, "Q1", "b.svg")],
    ]
    assert count_rows_written_per_batch(
        spark, "stream_emblem_resolution", tmp_path, *batches
    ) == [2, 0, 1]


def test_deduplication_state_uses_rocksdb_regardless_of_session_config(
    spark, odd_data, tmp_path
):
    JOBS["stream_arrival_quality"](spark, odd_data, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hot_key_is_deduplicated_per_arrow_batch_before_shuffle(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    skewed_df = spark.range(0, 60_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, -1, id) AS row_id"
    )
    deduplicated_df = deduplicate_within_arrow_batches(skewed_df, "row_id")
    assert to_sorted_tuples(
        deduplicated_df.selectExpr("count_if(row_id < 0)", "count(DISTINCT row_id)")
    ) == [(6, 40_001)]


def test_version_history_and_stored_values_are_correct_when_series_span_partitions(
    spark, odd_data, tmp_path, many_slices
):
    history_df = inventory_version_history(
        spark, odd_data, str(tmp_path), rows_per_task=4
    )
    assert_same_rows(
        history_df, run_reference_sql(odd_data, "inventory_version_history")
    )
    stored_df = read_current_table(spark, str(tmp_path)).where(
        "municipality = 'Luckby'"
    )
    assert to_sorted_tuples(stored_df.select("version_no", "v2020")) == [
        (1, 2),
        (2, 8),
        (3, 4),
        (4, 8),
        (5, 8),
    ]


def test_incremental_refresh_writes_only_refitted_outlooks_and_is_idempotent(
    spark, odd_data, tmp_path
):
    outlook_incremental_refresh(spark, odd_data, str(tmp_path))
    rerun_result = outlook_incremental_refresh(spark, odd_data, str(tmp_path)).toArrow()
    assert_same_rows(
        rerun_result, run_reference_sql(odd_data, "outlook_incremental_refresh")
    )
    row_counts = [
        pq.read_table(tmp_path / version).num_rows
        for version in list_complete_versions(spark, str(tmp_path))
    ]
    assert row_counts == [
        rerun_result.num_rows,
        sum(rerun_result["refreshed"].to_pylist()),
        0,
    ]


def test_emblem_store_upsert_matches_full_refresh_and_is_idempotent(
    spark, odd_data, tmp_path
):
    emblem_store_upsert(spark, odd_data, str(tmp_path))
    assert to_sorted_tuples(
        emblem_store_upsert(spark, odd_data, str(tmp_path)).select("change").distinct()
    ) == [("unchanged",)]
    stored_df = KeyedTable(spark, str(tmp_path), ["name", "level"]).read()
    assert_same_rows(
        stored_df,
        run_reference_sql(odd_data, "emblem_refresh").select(stored_df.columns),
    )


@pytest.mark.parametrize("job", ["confusable_name_groups", "emission_concentration"])
def test_result_survives_loss_of_shuffle_outputs_and_cached_blocks(
    spark, odd_data, many_slices, job
):
    result_df = JOBS[job](spark, odd_data)
    result_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.collect(), run_reference_sql(odd_data, job))
