"""Test schema evolution: new year columns in the source data are picked up without code changes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_cube_row,
    to_sorted_tuples,
    write_tables,
)
from tonnewise import Horizon, Transport, cli
from tonnewise.plans.indicators.vehicles import rechargeable_share
from tonnewise.plans.inventory.facts import inventory_facts
from tonnewise.plans.national.accounts import (
    national_trend_by_cutoff,
    national_years_left_out,
)
from tonnewise.plans.outlook.territories import (
    municipal_outlook,
    compute_territory_outlooks,
    total_gaps,
)
from tonnewise.plans.reports.sectors import municipal_sector_report
from tonnewise.settings import NAMING
from tonnewise.sources.datasets import read_documents
from tonnewise.sources.tables import SCHEMAS

CODES = [
    (row_id, f"00000100000{row_id}", name)
    for row_id, name in enumerate(["Ale", "Bo", "Ek"])
]


@pytest.fixture(scope="module")
def extended(tmp_path_factory) -> str:
    """Write a dataset with two inventory files, of which only the newer has a 2025 column."""
    data_dir = tmp_path_factory.mktemp("extended")
    newer_rows = [
        make_cube_row(3, "Ale", [100] * 6),
        make_cube_row(4, "Ale", [1], sector="Huspannor"),
    ]
    rows_by_path = {
        "territory_codes.parquet": CODES,
        "car_registrations.parquet": [(1, "Ale", "0", "0", "9", "0", "10")],
        "ev_shares.parquet": [(1, "Ale", *[0.5] * 10)],
        "emission_cube.parquet/a.parquet": [
            make_cube_row(1, "Ale", [7] * 6),
            make_cube_row(2, "Bo", [7] * 6),
        ],
        "emission_cube.parquet/b.parquet": newer_rows,
    }
    values_2025 = {
        "ev_shares.parquet": [0.75],
        "emission_cube.parquet/b.parquet": ["10", "2"],
    }
    for path, rows in rows_by_path.items():
        table = make_arrow_table(SCHEMAS[path.partition(".")[0]], rows)
        Path(data_dir, path).parent.mkdir(exist_ok=True)
        pq.write_table(
            (
                table.append_column("y2025", pa.array(values_2025[path]))
                if path in values_2025
                else table
            ),
            data_dir / path,
        )
    return str(data_dir)


def test_outlook_baseline_uses_latest_year_column_unless_overridden(spark, extended):
    def get_baselines(horizon: Horizon) -> list[tuple]:
        return to_sorted_tuples(
            municipal_outlook(spark, extended, horizon).select(
                "municipality", "baseline"
            )
        )

    assert get_baselines(Horizon()) == [("Ale", 10), ("Bo", None), ("Ek", None)]
    assert get_baselines(Horizon(last_year=2024)) == [
        ("Ale", 100),
        ("Bo", 7),
        ("Ek", None),
    ]


def test_facts_and_sector_report_include_new_year(spark, extended):
    facts_df = (
        inventory_facts(spark, extended)
        .where("year = 2025")
        .select("sector", "municipality", "tonnes")
    )
    assert to_sorted_tuples(facts_df) == [
        ("Alla", "Ale", 10),
        ("Alla", "Bo", None),
        ("Huspannor", "Ale", 2),
    ]
    assert to_sorted_tuples(municipal_sector_report(spark, extended))[-1] == (
        "Ale",
        2025,
        "Huspannor",
        2,
    )


def test_stored_share_is_used_when_registration_year_is_later(spark, extended):
    for year, expected in {
        2025: [(2025, 90.0)],
        2026: [(2025, 75.0), (2026, 90.0)],
    }.items():
        shares_df = rechargeable_share(
            spark, extended, Transport(registration_year=year)
        )
        assert_same_rows(
            shares_df.where("year > 2024").select("year", "share_percent"), expected
        )


@pytest.mark.parametrize(
    ("horizon", "missing"),
    [
        (
            Horizon(cutoff_year=2022),
            {
                "Ale": "2024",
                "Bo": "2022,2024",
                "Ek": "2022,2023,2024",
                "Provs län": "2024",
            },
        ),
        (
            Horizon(cutoff_year=2021, last_year=2023),
            {"Bo": "2022", "Ek": "2021,2022,2023"},
        ),
    ],
    ids=["a year missing everywhere", "another horizon"],
)
def test_total_gaps_match_territories_with_null_outlooks(
    spark, tmp_path, horizon, missing
):
    totals = {
        "Ale": [4, 3, 2, None],
        "Bo": [4, "..", 2, None],
        "Alla": [8, 6, 4, None],
        "Unregistered": [None],
    }
    cube_rows = [
        make_cube_row(row_id, *row) for row_id, row in enumerate(totals.items())
    ]
    data_dir = write_tables(tmp_path, territory_codes=CODES, emission_cube=cube_rows)
    gaps = total_gaps(spark, data_dir, horizon).collect()
    assert {row.name: row.missing_years for row in gaps} == missing
    assert [row.name for row in gaps if not row.has_total] == ["Ek"]
    null_outlooks_df = compute_territory_outlooks(
        spark, data_dir, horizon, NAMING
    ).where("slope IS NULL")
    assert {
        row.name for row in null_outlooks_df.select("name").collect()
    } == missing.keys()


def test_new_national_year_is_reported_as_excluded_unless_requested(
    spark, tmp_path, monkeypatch, caplog
):
    def publish_and_read_emissions(*cli_args: str) -> dict:
        cli.main(
            [
                "publish",
                "--data",
                data_dir,
                "--output",
                f"{tmp_path}/site",
                "--levels",
                "national",
                *cli_args,
            ]
        )
        schema = "territorialFossilEmissions map<string, double>"
        return read_documents(
            spark, f"{tmp_path}/site/national_report", schema
        ).first()[0]

    sheet = {5: ["Variabel", "2024", "2025"], 6: ["Terr_CO2e_foss", "40", "38"]}
    cells = [
        (1, "Alla", row_no, *cell)
        for row_no, row in sheet.items()
        for cell in enumerate(row, start=1)
    ]
    data_dir = write_tables(tmp_path / "data", sheet_cells=cells)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        publish_and_read_emissions("--last-account-year", "2025")
        == {"2024": 40, "2025": 38}
        and "outside" not in caplog.text
    )
    assert (
        publish_and_read_emissions() == {"2024": 40}
        and "figures of 2025 lie outside" in caplog.text
    )
    assert to_sorted_tuples(national_years_left_out(spark, data_dir)) == [
        ("fossil", 2025, 1, 1)
    ]
    assert to_sorted_tuples(
        national_trend_by_cutoff(spark, data_dir, end_year=2027)
    ) == [(1, None, "fossil", 2024, 2025, 2, -2, -2, -2, 36 + 34)]
