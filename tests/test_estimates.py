"""Test jobs that have no SQL equivalent against brute-force results or their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from tests.jobs import started
from tests.support import assert_same_rows, run_reference_sql_as_pandas
from tonnewise.plans.inventory.releases import (
    merge_coverage_sketches,
    build_coverage_sketches,
    edition_coverage_estimate,
)
from tonnewise.plans.sectors.structure import sector_balancing
from tonnewise.sources.datasets import read_current_table
from tonnewise.sources.tables import read_table

LOCATION_COLUMNS = ["region", "municipality"]


@pytest.fixture(scope="module", autouse=True)
def result_of(spark, odd_data, sample_data):
    jobs = [
        "peer_municipalities",
        "sector_profile_clusters",
        "pooled_median_trend",
        "unmatched_name_suggestions",
        "ev_adoption_curve",
    ]
    data_dirs = dict.fromkeys(jobs, odd_data) | {
        "sector_emission_quantiles": sample_data / "sf0.1"
    }
    with started(
        spark, {job: (job, data_dir) for job, data_dir in data_dirs.items()}
    ) as futures:
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def subtotals(odd_data) -> pd.DataFrame:
    return run_reference_sql_as_pandas(odd_data, "current_cells").query(
        "subsector == 'Alla'"
    )


@pytest.fixture(scope="module")
def emitting(subtotals) -> pd.DataFrame:
    return subtotals.query("year == 2024 and tonnes > 0")


@pytest.fixture(scope="module")
def profiles(emitting) -> pd.DataFrame:
    cells = emitting.query("level == 'municipal' and sector != 'Alla'")
    tonnes = cells.pivot(
        index=LOCATION_COLUMNS, columns="sector", values="tonnes"
    ).fillna(0)
    return tonnes.div(tonnes.sum(axis=1), axis=0)


@pytest.mark.parametrize(("sweeps", "rows_per_task"), [(20, 5), (1, 1000)])
def test_balancing_matches_pandas_with_and_without_region_splitting(
    spark, odd_data, emitting, sweeps, rows_per_task
):
    cells = emitting.query("level == 'municipal' and sector != 'Alla'").assign(
        balanced=lambda pdf: pdf.tonnes
    )
    region_sizes = cells.groupby("region").municipality.nunique()
    assert region_sizes.min() <= 5 < region_sizes.max()
    steps = [
        (LOCATION_COLUMNS, "level == 'municipal' and sector == 'Alla'"),
        (["region", "sector"], "level == 'regional'"),
    ]
    for keys, target_filter in steps * sweeps:
        target = (
            cells[keys]
            .merge(emitting.query(target_filter), on=keys, how="left")
            .tonnes.to_numpy()
        )
        cells["balanced"] *= (
            target / cells.groupby(keys).balanced.transform("sum")
        ).fillna(1)
    assert_same_rows(
        sector_balancing(spark, odd_data, sweeps=sweeps, rows_per_task=rows_per_task),
        cells[[*LOCATION_COLUMNS, "sector", "tonnes", "balanced"]].values.tolist(),
    )


def test_peers_match_brute_force_nearest_neighbors(result_of, profiles):
    peer_groups = (
        result_of("peer_municipalities")
        .to_pandas()
        .sort_values("peer_rank")
        .groupby(LOCATION_COLUMNS)
    )
    assert len(peer_groups) == len(profiles)
    for location, peers in peer_groups:
        distances = np.sqrt(
            np.square(profiles.drop(index=location) - profiles.loc[location]).sum(
                axis=1
            )
        )
        assert list(peers.peer_rank) == [1, 2, 3, 4, 5]
        assert list(peers.distance) == pytest.approx(sorted(distances)[:5], abs=1e-12)
        peer_keys = list(zip(peers.peer_region, peers.peer_municipality))
        assert list(peers.distance) == pytest.approx(
            list(distances[peer_keys]), abs=1e-12
        )


def test_adoption_curve_rmse_and_forecast_match_fitted_parameters(result_of, odd_data):
    shares = (
        run_reference_sql_as_pandas(odd_data, "rechargeable_share")
        .dropna(subset="share_percent")
        .groupby("row_id")
    )
    curves = list(result_of("ev_adoption_curve").to_pandas().itertuples())
    assert {curve.row_id: curve.years_present for curve in curves} == shares.size().loc[
        lambda n: n >= 6
    ].to_dict()
    for curve in curves:
        observed = shares.get_group(curve.row_id)
        *fitted, forecast_2030 = 100 / (
            1
            + np.exp(
                -curve.steepness
                * (np.append(observed.year, 2030) - curve.midpoint_year)
            )
        )
        assert curve.rmse == pytest.approx(
            np.sqrt(np.square(observed.share_percent - fitted).mean()), abs=1e-9
        )
        assert curve.share_2030 == pytest.approx(forecast_2030)


def test_quantiles_are_input_values_within_rank_error_bound(result_of, sample_data):
    facts = (
        run_reference_sql_as_pandas(sample_data / "sf0.1", "current_cells")
        .query("level == 'municipal'")
        .dropna(subset="tonnes")
    )
    groups = {
        key: np.sort(values)
        for key, values in facts.groupby(["sector", "subsector", "year"]).tonnes
    }
    quantiles = list(result_of("sector_emission_quantiles").to_pandas().itertuples())
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values = groups[row.sector, row.subsector, row.year]
        ranks = np.flatnonzero(values == row.tonnes) + 1
        assert row.value_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.percentile / 100).min()
            <= 0.005 * len(values) + 1
        )


def test_coverage_estimates_are_within_tolerance_and_sketches_are_mergeable(
    spark, sample_data, tmp_path
):
    data_dir = str(sample_data / "sf0.1")
    cube = pd.read_parquet(f"{data_dir}/emission_cube.parquet").query(
        "region != 'Alla' and municipality != 'Alla'"
    )
    scoped = pd.concat(
        [cube.assign(scope=cube.edition.astype(str)), cube.assign(scope="all")]
    )
    exact = scoped.groupby(["sector", "scope"]).municipality.agg(["size", "nunique"])

    single_run_df = edition_coverage_estimate(spark, data_dir, str(tmp_path))
    stored_sketches_df = read_current_table(spark, str(tmp_path)).where(
        "edition < 2026"
    )
    new_sketches_df = build_coverage_sketches(
        read_table(spark, data_dir, "emission_cube").where("edition >= 2026")
    )
    for estimates_df in (
        single_run_df,
        merge_coverage_sketches(stored_sketches_df.union(new_sketches_df)),
    ):
        actual = estimates_df.toPandas().set_index(["sector", "scope"]).sort_index()
        assert (actual.row_count == exact["size"]).all()
        assert (
            (actual.municipalities - exact["nunique"]).abs()
            <= (0.05 * exact["nunique"]).clip(lower=2)
        ).all()
