"""Tests for atomic publication and rollback of multiple datasets."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import make_cube_row, to_sorted_tuples, write_tables
from tonnewise import cli
from tonnewise.plans.reports import national
from tonnewise.plans.reports.formats import FORMATS
from tonnewise.plans.reports.publish import publish_all_datasets
from tonnewise.sources import folders
from tonnewise.sources.datasets import (
    json_writer,
    get_current_path,
    get_current_paths,
    expired_paths,
    publishing,
    read_documents,
    roll_back,
    write_documents,
)


def read_published_datasets(root: Path) -> dict[str, list[dict]]:
    """Read each published dataset's documents via the manifest, as a consumer without this library would."""
    current_paths = json.loads((root / "_PUBLICATION.json").read_text())["current"]
    return {
        name: [
            json.loads(line)
            for file in (root / path).glob("*.json")
            for line in file.read_bytes().splitlines()
        ]
        for name, path in current_paths.items()
    }


@pytest.fixture
def publish(spark, frame, tmp_path):
    def publish_datasets(names: str, edition: str, stop: bool = False):
        with publishing(
            spark, str(tmp_path), [f"{tmp_path}/{name}" for name in names]
        ) as save:
            for name in names:
                save(
                    json_writer(frame("edition string", [(edition,)])),
                    f"{tmp_path}/{name}",
                )
                if stop:
                    raise InterruptedError

    return publish_datasets


def test_failure_between_datasets_keeps_all_previous_versions_current(
    spark, tmp_path, monkeypatch
):
    def write_source_tables(tonnes: int) -> str:
        rows = [
            make_cube_row(1, "Alla", [tonnes]),
            make_cube_row(2, "Alla", [tonnes], sector="Huspannor"),
        ]
        return write_tables(tmp_path / str(tonnes), emission_cube=rows)

    def read_regional_tonnes() -> tuple:
        datasets = read_published_datasets(output_dir)
        assert datasets.keys() == FORMATS.keys()
        (total,), (by_sector,) = (
            datasets["regional_report"],
            datasets["regional_sector_report"],
        )
        return total["emissions"]["2024"], by_sector["sectors"]["2024"]["Huspannor"]

    def get_current_versions() -> list[str]:
        return [
            Path(get_current_path(spark, f"{output_dir}/{name}")).name
            for name in FORMATS
        ]

    output_dir = tmp_path / "site"
    new_data_dir = write_source_tables(2)
    publish_all_datasets(spark, write_source_tables(1), str(output_dir))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(national, "national_documents", lambda *_, **__: 1 / 0)
        publish_all_datasets(spark, new_data_dir, str(output_dir))
    assert len(list(output_dir.glob("*/v000002/_SUCCESS"))) == 5
    assert (
        read_regional_tonnes() == (1, 1) and get_current_versions() == ["v000001"] * 6
    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            publish_all_datasets, spark, new_data_dir, str(output_dir), ["regional"]
        )
        observed_tonnes = set()
        while not future.done():
            observed_tonnes.add(read_regional_tonnes())
    assert future.result().count() == 2 and observed_tonnes | {
        read_regional_tonnes()
    } == {(1, 1), (2, 2)}


def test_interrupted_first_publication_exposes_no_datasets(spark, publish, tmp_path):
    with pytest.raises(InterruptedError):
        publish("ab", "first", stop=True)
    assert (
        read_published_datasets(tmp_path)
        == {}
        == get_current_paths(spark, str(tmp_path), "ab")
    )


def test_standalone_dataset_can_be_added_to_publication_and_replaced_individually(
    spark, frame, publish, tmp_path
):
    def read_editions() -> list[str]:
        return [
            read_documents(spark, f"{tmp_path}/{name}", "edition string").first()[0]
            for name in "ab"
        ]

    for name in "ab":
        write_documents(frame("edition string", [("alone",)]), f"{tmp_path}/{name}")
    with pytest.raises(InterruptedError):
        publish("ab", "stopped", stop=True)
    assert read_editions() == ["alone", "alone"]
    publish("ab", "together")
    assert (tmp_path / "a/_CURRENT").read_text() == "v000003\n"
    assert to_sorted_tuples(
        write_documents(frame("edition string", [("mended",)]), f"{tmp_path}/b")
    ) == [("mended",)]
    assert (
        read_editions()
        == ["together", "mended"]
        == [
            documents[0]["edition"]
            for documents in read_published_datasets(tmp_path).values()
        ]
    )


def test_uncommitted_version_does_not_expire_previous_version(spark, publish, tmp_path):
    publish("ab", "first")
    with pytest.raises(InterruptedError):
        publish("ab", "stopped", stop=True)
    assert expired_paths(spark, f"{tmp_path}/a", keep=1) == []
    publish("ab", "second")
    assert expired_paths(spark, f"{tmp_path}/a") == [f"{tmp_path}/a/v000002"]


def test_rollback_reverts_one_whole_publication_at_a_time(
    spark, publish, tmp_path, monkeypatch, capsys
):
    def read_editions() -> list[str]:
        return [
            documents[0]["edition"]
            for documents in read_published_datasets(tmp_path).values()
        ]

    for names, edition in [("ab", "first"), ("ab", "second"), ("b", "third")]:
        publish(names, edition)
    assert (
        roll_back(spark, str(tmp_path)) == {"b": f"{tmp_path}/b/v000002"}
        and read_editions() == ["second"] * 2
    )
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["roll-back", "--output", f"{tmp_path}/"])
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/{name}/v000001" for name in "ab"
    ]
    assert (
        read_editions() == ["first"] * 2
        and expired_paths(spark, f"{tmp_path}/a", keep=1) == []
    )

    publish("ab", "mended")
    assert read_editions() == ["mended"] * 2 and expired_paths(
        spark, f"{tmp_path}/a"
    ) == [f"{tmp_path}/a/v000002"]


def test_rollback_fails_without_changes_if_any_previous_version_is_missing(
    spark, publish, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no publication"):
        roll_back(spark, str(tmp_path))
    publish("ab", "first")
    with pytest.raises(FileNotFoundError, match="a has no earlier version"):
        roll_back(spark, str(tmp_path))
    publish("ab", "second")
    (tmp_path / "b/v000001/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="b has no earlier version"):
        roll_back(spark, str(tmp_path))
    assert read_published_datasets(tmp_path) == dict.fromkeys(
        "ab", [{"edition": "second"}]
    )


def test_atomic_write_never_exposes_partial_file(spark, tmp_path):
    def overwrite_repeatedly():
        for i in range(100):
            folders.write_line_atomically(spark, str(file), "ab"[i % 2] * 50_000)

    file = tmp_path / "pointer"
    observed_lengths = set()
    folders.write_line_atomically(spark, str(file), "a" * 50_000)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(overwrite_repeatedly)
        while not future.done():
            observed_lengths.add(len(file.read_text()))
    assert (
        future.result() is None
        and observed_lengths == {50_001}
        and list(tmp_path.iterdir()) == [file]
    )


def test_rename_with_overwrite_replaces_existing_file(spark, tmp_path):
    for name in ("draft", "pointer"):
        (tmp_path / name).write_text(name)
    paths = [
        folders._get_fs_and_path(spark, f"file:{tmp_path}/{name}")[1]
        for name in ("draft", "pointer")
    ]
    folders._rename_with_overwrite(spark, *paths)
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("pointer", "draft")
    ]
