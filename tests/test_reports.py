"""Tests for the output files of the publishing jobs and data quality checks."""

import csv
import json
from pathlib import Path

import pytest

from tests.odd_rows import SPECIAL_CHARS_SECTOR
from tests.support import run_reference_sql_as_pandas, to_sorted_tuples, write_tables
from tonnewise import cli
from tonnewise.plans.indicators.chargers import charger_csv_scan
from tonnewise.plans.indicators.per_capita import bike_lane_per_capita
from tonnewise.plans.inventory.quality import inventory_release_check
from tonnewise.plans.reports.publish import (
    publish_all_datasets,
    publish_sector_datasets,
)
from tonnewise.settings import INVENTORY_YEARS
from tonnewise.sources.datasets import get_current_path, read_current_table


@pytest.fixture(scope="module")
def command(spark, odd_data):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield lambda name, output, *options: cli.main(
            [name, "--data", odd_data, "--output", str(output), *options]
        )


@pytest.fixture(scope="module")
def published(command, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("published")
    command("publish", output_dir, "--current-year", "2027")
    return output_dir


@pytest.fixture
def files(spark):
    return lambda folder: sorted(
        Path(get_current_path(spark, str(folder))).glob("part-*")
    )


@pytest.fixture
def documents(files):
    return lambda folder: [
        json.loads(line)
        for file in files(folder)
        for line in file.read_bytes().splitlines()
    ]


def test_municipal_documents(published, documents, files):
    municipal_docs = documents(published / "municipal_report")
    by_name = {document["name"]: document for document in municipal_docs}
    assert list(by_name) == sorted(by_name) and len(by_name) == len(municipal_docs)
    assert {len(document) for document in municipal_docs} == {22}
    steep_decline = by_name["Brantby"]
    assert (
        list(steep_decline["emissions"]) == [str(year) for year in INVENTORY_YEARS]
        and steep_decline["emissions"]["1990"] is None
    )
    assert steep_decline["approximatedHistoricalEmission"] == {
        "2024": 250,
        "2025": 150,
        "2026": 50,
        "2027": 0,
    }
    assert list(steep_decline["trend"]) == [str(year) for year in range(2027, 2051)]
    assert (
        steep_decline["hitNetZero"] == "2026-07-02"
        and steep_decline["politicalRule"] is None
    )
    assert by_name["Flatby"]["politicalRule"] == ["A", "b", "A", "Nya", "Listan"]
    assert any(
        "Kalvås" in file.read_text(encoding="utf-8")
        for file in files(published / "municipal_report")
    )


def test_regional_documents(published, documents):
    by_name = {
        document["region"]: document
        for document in documents(published / "regional_report")
    }
    assert list(by_name) == sorted(by_name) and {
        len(document) for document in by_name.values()
    } == {13}
    zero_budget = by_name["Provs län"]
    assert (
        zero_budget["meetsParis"] is False
        and zero_budget["municipalities"][-1] == "Åre|Bo"
    )
    assert by_name["Tomt län"]["meetsParis"] is None


def test_national_documents_and_invalid_cells(spark, published, documents):
    by_book_id = {
        document["book_id"]: document
        for document in documents(published / "national_report")
    }
    assert by_book_id[901]["territorialFossilEmissions"] == {
        "2021": None,
        "2024": 41250000,
    }
    assert (
        by_book_id[901]["consumptionAbroadEmissions"]["2024"] == 2.68
        and by_book_id[901]["biogenicEmissions"] == {}
    )
    assert (
        by_book_id[902]["logoUrl"].endswith("/Coat_of_ARMS.png")
        and 903 not in by_book_id
    )
    invalid_df = read_current_table(
        spark, str(published / "national_report/invalid_cells")
    ).where("book_id = 901")
    assert to_sorted_tuples(invalid_df) == [
        (901, "Alla", 8, 2, "consumption", 2021, "1\xa0000")
    ]


def test_sector_documents_contain_all_sectors_in_sorted_order(published, documents):
    by_name = {
        document["name"]: document["sectors"]
        for document in documents(published / "municipal_sector_report")
    }
    (sectors,) = {
        tuple(by_sector)
        for by_year in by_name.values()
        for by_sector in by_year.values()
    }
    assert list(sectors) == sorted(sectors) and {
        SPECIAL_CHARS_SECTOR,
        "Bara detaljer",
    } < set(sectors)
    rounded_ties = [
        by_name["Halvby"][year]["Huspannor"]
        for year in ("2015", "2020", "2021", "2022")
    ]
    assert rounded_ties == [2.67, 2.67, 0.12, 0.38]


def test_publish_sectors_replaces_previous_output(command, documents, tmp_path):
    for decimals in ("3", "0"):
        options = [
            "--levels",
            "national",
            "--decimals",
            decimals,
            "--output-path",
            str(tmp_path / "elsewhere"),
        ]
        command("publish-sectors", tmp_path / "unused", *options)
    (national_doc,) = documents(tmp_path / "elsewhere")
    assert all(
        tonnes is None or tonnes == round(tonnes)
        for tonnes in national_doc["sectors"]["2020"].values()
    )
    assert [path.name for path in tmp_path.iterdir()] == ["elsewhere"]


def test_output_path_with_multiple_levels_is_rejected(
    spark, odd_data, command, tmp_path
):
    with pytest.raises(ValueError, match="single level"):
        publish_all_datasets(spark, odd_data, output_path=str(tmp_path))
    with pytest.raises(SystemExit):
        command("publish", tmp_path, "--output-path", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_empty_dataset_is_reported(spark, tmp_path, caplog):
    summary_df = publish_sector_datasets(
        spark, write_tables(tmp_path), levels=["regional"]
    )
    assert to_sorted_tuples(summary_df) == [
        ("regional_sector_report", "regional", 0, None, None)
    ]
    assert "regional_sector_report has no documents" in caplog.text


def test_emblem_lookup_files(command, files, odd_data, tmp_path):
    command("refresh-emblems", tmp_path)
    expected = run_reference_sql_as_pandas(odd_data, "emblem_refresh").fillna("")
    column_mappings = {
        "municipal": {
            "Kommun": "name",
            "Kod": "code",
            "Län": "region",
            "coatOfArms": "url",
        },
        "regional": {"Län": "name", "coatOfArms": "url"},
    }
    for level, column_mapping in column_mappings.items():
        rows = []
        for file in files(tmp_path / level):
            header, *data_rows = csv.reader(
                file.read_text(encoding="utf-8").splitlines(keepends=True)
            )
            assert header == list(column_mapping)
            rows += data_rows
        assert sorted(rows) == sorted(
            expected[expected.level == level][
                list(column_mapping.values())
            ].values.tolist()
        )


def test_release_check_lists_every_failing_municipality(spark, odd_data, tmp_path):
    summary_df = inventory_release_check(spark, odd_data, str(tmp_path))
    failure_count_expr = (
        "sum(not_positive + IF(expected, no_row + null_cells + junk_cells, positive))"
    )
    failures = to_sorted_tuples(read_current_table(spark, str(tmp_path)))
    assert len(failures) == summary_df.selectExpr(failure_count_expr).first()[0]
    assert {
        ("Tomby", 2026, 2024, "no_row"),
        ("Nollby", 2026, 2024, "not_positive"),
        ("Skräpby", 2026, 1990, "junk_cells"),
        ("Luckby", 2025, 2024, "unexpected_number"),
    } < set(failures)


def test_malformed_charger_lines_are_quarantined(spark, odd_data, tmp_path):
    charger_csv_scan(spark, odd_data, str(tmp_path))
    malformed_df = (
        read_current_table(spark, str(tmp_path))
        .where("file_id >= 1000000")
        .selectExpr("line_no", "left(line, 10)")
    )
    assert to_sorted_tuples(malformed_df) == [
        (11, '"UNCLOSED"'),
        (12, '"THIRTEEN"'),
        (13, " "),
    ]


def test_unparseable_lane_lengths_are_reported(spark, odd_data, tmp_path):
    lanes_df = bike_lane_per_capita(spark, odd_data, str(tmp_path))
    reported_ids = to_sorted_tuples(
        read_current_table(spark, str(tmp_path)).select("row_id")
    )
    assert len(reported_ids) >= 3 and reported_ids == to_sorted_tuples(
        lanes_df.where("metres IS NULL").select("row_id")
    )
