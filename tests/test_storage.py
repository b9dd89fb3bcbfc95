"""Tests for versioned datasets, keyed tables and the shared folder."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import count_scanned_rows, to_sorted_tuples
from tonnewise.sources.csv_files import read_csv
from tonnewise.sources.datasets import (
    get_current_path,
    expired_paths,
    read_documents,
    read_current_table,
    write_csv,
    write_documents,
    write_table,
)
from tonnewise.sources.folders import scratch_folder, get_shared_folder
from tonnewise.sources.keyed_table import KeyedTable
from tonnewise.sources.tables import SCHEMAS, stream_table
from tonnewise.streaming.runner import run_available_batches


def inject_write_failure(df):
    return df.repartition(2).where(
        "assert_true(key != 'stop', 'stopped on purpose') IS NULL"
    )


def test_dataset_is_replaced_atomically(spark, frame, tmp_path):
    folder = str(tmp_path / "data set")
    with pytest.raises(FileNotFoundError):
        get_current_path(spark, folder)
    first_version_df = write_table(frame("key string", [("old",)]), folder)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_table(
            inject_write_failure(frame("key string", [("new",), ("stop",)])), folder
        )
    # Simulate a killed job, which leaves part files but no _SUCCESS marker.
    Path(folder, "v000007").mkdir()
    Path(folder, "v000007", "part-0.parquet").write_text(
        "made-up remains of a killed write"
    )
    assert to_sorted_tuples(read_current_table(spark, folder)) == [("old",)]
    write_table(frame("key string", [("new",)]), folder)
    assert to_sorted_tuples(read_current_table(spark, folder)) == [("new",)]
    assert to_sorted_tuples(first_version_df) == [("old",)]


def test_current_pointer_resolves_to_latest_version_and_old_versions_expire(
    spark, frame, tmp_path
):
    for name in ("first", "second", "third"):
        write_documents(frame("name string", [(name,)]), str(tmp_path))
        # Simulate an incomplete version left by a killed job.
        Path(tmp_path, f"v{len(list(tmp_path.glob('v*'))) + 1:06d}").mkdir()
    current_dir = tmp_path / (tmp_path / "_CURRENT").read_text().strip()
    assert [
        json.loads(line) for file in current_dir.glob("*.json") for line in file.open()
    ] == [{"name": "third"}]
    assert [Path(path).name for path in expired_paths(spark, str(tmp_path))] == [
        "v000001",
        "v000002",
        "v000004",
    ]
    assert len(expired_paths(spark, str(tmp_path), keep=1)) == 4


def test_keyed_table_prunes_scan_by_key_and_never_expires_deltas(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for start in (0, 20_000, 40_000):
        table.upsert(spark.range(start, start + 20_000))
    matched_df = table.read(matching=frame("id int", [(7,), (50_000,), (-1,)]))
    assert (
        sorted(matched_df.collect()) == [(7,), (50_000,)]
        and count_scanned_rows(matched_df) < 6000
    )
    assert expired_paths(spark, str(tmp_path), keep=1) == []


def test_malformed_document_raises_on_read(spark, frame, tmp_path):
    write_documents(frame("name string", [("Ale",)]), str(tmp_path))
    Path(get_current_path(spark, str(tmp_path)), "part-9.json").write_text(
        '{"name": "cut off for the te'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_documents(spark, str(tmp_path), "name string").collect()


def test_csv_round_trip_preserves_leading_zeros_whitespace_quotes_and_newlines(
    spark, frame, tmp_path
):
    rows = [("0114", ' Å, "B"\n\\ ', None)]
    path = write_csv(frame("Kod string, Län string, url string", rows), str(tmp_path))
    with next(Path(path).glob("*.csv")).open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            ["Kod", "Län", "url"],
            ["0114", ' Å, "B"\n\\ ', ""],
        ]
    assert to_sorted_tuples(read_csv(spark, path, ["code", "region", "url"])) == rows


def test_read_csv_handles_byte_order_mark_and_blank_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '"","Antal"\r\n"ALE","3712.0"\r\n', encoding="utf-8-sig"
    )
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), ["place", "vehicles"])) == [
        ("ALE", "3712.0")
    ]


def test_keyed_table_upserts_deletes_compacts_and_skips_applied_labels(
    spark, frame, tmp_path
):
    def make_changes(*rows):
        return frame("key string, value int, gone boolean", rows)

    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.upsert(
        make_changes(("a", 1, False), ("b", 1, False), ("c", 1, False)), "one", "gone"
    )
    table.upsert(make_changes(("a", 2, False), ("b", None, True)), "two", "gone")
    table.upsert(make_changes(("c", None, True)), "three", "gone")
    table.upsert(make_changes(("b", 4, False)), "four", "gone")

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    reopened.upsert(make_changes(("a", 9, False)), "two", "gone")
    assert to_sorted_tuples(reopened.read()) == [("a", 2), ("b", 4)]
    assert {Path(file).parent.name for file in reopened.read().inputFiles()} == {
        "v000004-compacted",
        "v000005-four",
    }
    assert to_sorted_tuples(reopened.read(only=["one", "two"])) == [("a", 2), ("c", 1)]
    assert to_sorted_tuples(
        reopened.read(matching=frame("key string", [("b",), ("c",)]))
    ) == [("b", 4)]


def test_scratch_folder_is_created_under_shared_folder_and_removes_only_itself(spark):
    with scratch_folder(spark) as outer:
        with scratch_folder(spark) as inner:
            assert inner.startswith(get_shared_folder(spark))
        outer_path, inner_path = (
            Path(folder.removeprefix("file:")) for folder in (outer, inner)
        )
        assert outer_path.is_dir() and not inner_path.exists()
    assert outer_path.parent.is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_stream_skips_superseded_and_incomplete_versions(spark, frame, tmp_path):
    folder = f"{tmp_path}/territory_codes.parquet"
    streamed_rows = []
    for place in ("superseded", "current", "unfinished"):
        write_table(frame(SCHEMAS["territory_codes"], [(1, "01", place)]), folder)
    Path(folder, "v000003", "_SUCCESS").unlink()
    stream_df = stream_table(spark, str(tmp_path), "territory_codes", 100)
    run_available_batches(
        stream_df,
        f"{tmp_path}/stream",
        lambda batch_df, _: streamed_rows.extend(to_sorted_tuples(batch_df)),
    )
    assert streamed_rows == [(1, "01", "current")]
