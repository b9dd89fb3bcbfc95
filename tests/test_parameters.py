"""Test jobs with non-default parameters."""

from datetime import date

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    run_reference_sql_as_pandas,
    to_sorted_tuples,
    write_tables,
)
from tonnewise import Horizon, Naming, Transport
from tonnewise.plans.emblems.resolution import resolve_emblem
from tonnewise.plans.indicators.chargers import vehicles_per_charger
from tonnewise.plans.indicators.vehicles import rechargeable_share
from tonnewise.plans.outlook.series import emission_projection
from tonnewise.plans.outlook.territories import municipal_outlook
from tonnewise.plans.registry.hierarchy import clean_names


def test_shares_as_fractions_include_latest_release(spark, odd_data):
    fractions_df = rechargeable_share(spark, odd_data, Transport(as_percent=False))
    percent_df = fractions_df.selectExpr(
        "row_id", "name", "year", "100 * share_fraction"
    )
    assert_same_rows(percent_df, run_reference_sql(odd_data, "rechargeable_share"))


def test_reversed_year_range_produces_no_rows(spark, odd_data):
    def get_projection_years(horizon: Horizon) -> list[tuple]:
        return to_sorted_tuples(
            emission_projection(spark, odd_data, horizon)
            .select("kind", "year")
            .distinct()
        )

    assert get_projection_years(Horizon(current_year=2023, end_year=2024)) == [
        ("trend", 2023),
        ("trend", 2024),
    ]
    assert get_projection_years(Horizon(current_year=2024, end_year=2020)) == [
        ("approximated", 2024)
    ]


def test_municipal_outlook_with_custom_horizon(spark, odd_data):
    horizon = Horizon(
        cutoff_year=2020,
        current_year=2025,
        end_year=2026,
        reduction_rate=0.5,
        base_year=2020,
    )
    outlook_df = (
        municipal_outlook(spark, odd_data, horizon)
        .where("municipality = 'Likby'")
        .drop("code", "region")
    )
    assert_same_rows(
        outlook_df,
        [("Likby", 3.75, 28.75, 61.25, 43.125, False, None, 100 * (2.5**0.25 - 1))],
    )


def test_clean_names_with_custom_aliases_and_protected_names(spark, tmp_path):
    raw_names = ["Borås stad", "Lunds kommun", "Trelu kommun", "Gamla namnet"]
    data_dir = write_tables(tmp_path, climate_plans=list(enumerate(raw_names)))
    naming = Naming(aliases={"Gamla namnet": "Nya"}, protected_names=("Borås",))
    expected = [
        (raw, clean, clean)
        for raw, clean in zip(raw_names, ["Borås", "Lund", "Trelu", "Nya"])
    ]
    assert_same_rows(clean_names(spark, data_dir, naming), expected)


def test_vehicles_per_charger_with_earlier_snapshot_date(spark, odd_data):
    snapshot_date = date(2024, 12, 31)
    expected = run_reference_sql_as_pandas(odd_data, "charger_snapshots").loc[
        lambda pdf: pdf.snapshot_date == snapshot_date
    ]
    actual_df = vehicles_per_charger(spark, odd_data, snapshot_date).select(
        "level", "name"
    )
    assert_same_rows(actual_df, expected[["level", "name"]].values.tolist())


def test_resolve_emblem_with_custom_base_url(spark, odd_data):
    emblem_df = resolve_emblem(spark, odd_data, "https://example.org/").where(
        "term = 'Håbo'"
    )
    assert to_sorted_tuples(emblem_df.select("entity_id", "url")) == [
        ("Q2", "https://example.org/H%C3%A5bo_logo.png")
    ]
