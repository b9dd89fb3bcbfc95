"""Evaluate the trained models on held-out rows and check that those rows do not leak into training."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.jobs import started
from tests.support import run_reference_sql_as_pandas, to_sorted_tuples, write_tables
from tonnewise.sources.datasets import read_documents


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        / 2
        + 0.5
    )


def copy_with_last_year_value(
    source_dir: Path, folder: Path, municipalities: pd.Series, value: str
) -> str:
    """Copy ``source_dir`` to ``folder``, setting the latest year to ``value`` for the given municipalities."""
    write_tables(folder, base=source_dir)
    cube = pd.read_parquet(source_dir / "emission_cube.parquet")
    cube.loc[cube.municipality.isin(municipalities), "y2024"] = value
    cube.to_parquet(folder / "emission_cube.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def fitted(spark, sample_data, folder):
    large_dir = sample_data / "sf0.1"
    small_dir = sample_data / "sf0.01"
    registry = run_reference_sql_as_pandas(large_dir, "registered_municipalities")
    held_out = registry.municipality[registry.code.str[-1].isin(["0", "5"])]
    all_municipalities = pd.read_parquet(
        small_dir / "emission_cube.parquet"
    ).municipality
    no_training_dir = write_tables(
        folder / "untrained",
        territory_codes=[(1, "000001000005", "Provby"), (2, "000001000001", "Luckby")],
        territory_lists=[(1, "consumption_municipal", "Provby", "5000")],
    )
    runs = {
        "verdicts": ("budget_verdict_model", large_dir, folder / "verdict_scores"),
        "verdicts with other test labels": (
            "budget_verdict_model",
            copy_with_last_year_value(large_dir, folder / "a", held_out, "0"),
        ),
        "nowcasts": ("next_year_emission_model", small_dir, folder / "nowcast_scores"),
        "nowcasts of another year": (
            "next_year_emission_model",
            copy_with_last_year_value(small_dir, folder / "b", all_municipalities, "1"),
        ),
        "consumption": (
            "consumption_gap_model",
            large_dir,
            folder / "consumption_scores",
        ),
        "consumption without training": ("consumption_gap_model", no_training_dir),
    }
    with started(spark, runs) as futures:
        yield lambda run_name: futures[run_name].result()


def test_consumption_model_rmse_is_no_worse_than_linear_baseline(
    spark, sample_data, fitted, folder
):
    data_dir = sample_data / "sf0.1"
    result = fitted("consumption").to_pandas().set_index("municipality")
    codes = (
        run_reference_sql_as_pandas(data_dir, "registered_municipalities")
        .set_index("municipality")
        .code
    )
    observed = (
        run_reference_sql_as_pandas(data_dir, "first_consumption")
        .query("level == 'municipal'")
        .set_index("name")
        .tonnes_per_capita
    )
    subsets = codes.str[-1].isin(["0", "5"]).map({True: "test", False: "train"})
    assert (
        result.subset.to_dict()
        == subsets.where(observed.reindex(codes.index).notna(), "gap").to_dict()
    )
    assert result.observed.dropna().to_dict() == observed.dropna().to_dict()
    assert np.isfinite(result.predicted).all()

    mean_shares = (
        run_reference_sql_as_pandas(data_dir, "rechargeable_share")
        .groupby(["name", "row_id"])
        .share_percent.mean()
    )
    result["share"] = mean_shares.groupby("name").first(skipna=False)
    result["share"] = result.share.fillna(
        result.query("subset == 'train'").share.mean()
    )
    train = result.query("subset == 'train'")
    test = result.query("subset == 'test'")
    baseline = np.polyval(np.polyfit(train.share, train.observed, 1), test.share)
    rmses = [
        np.sqrt(np.square(test.observed - predictions).mean())
        for predictions in (test.predicted, baseline)
    ]
    assert rmses[0] <= rmses[1]
    reported_metrics = read_documents(
        spark, str(folder / "consumption_scores"), "rmse double, baseline_rmse double"
    ).first()
    assert tuple(reported_metrics) == pytest.approx(rmses, rel=1e-5)


def test_predictions_are_null_without_training_rows(fitted):
    rows = to_sorted_tuples(fitted("consumption without training"))
    assert rows == [("Luckby", "gap", None, None), ("Provby", "test", 5.0, None)]


def test_verdict_model_beats_procurement_score_auc_without_label_leakage(
    spark, sample_data, fitted, folder
):
    data_dir = sample_data / "sf0.1"
    result = fitted("verdicts").to_pandas().set_index("municipality")
    labels = (
        run_reference_sql_as_pandas(data_dir, "municipal_outlook")
        .set_index("municipality")
        .meets_budget.dropna()
    )
    assert (
        result.meets_budget.to_dict() == labels.to_dict()
        and result.probability.between(0, 1).all()
    )

    test = result.query("subset == 'test'")
    baseline_scores = (
        run_reference_sql_as_pandas(data_dir, "procurement_score")
        .sort_values("row_id")
        .groupby("name")
        .score.first()
    )
    auc = compute_roc_auc(test.probability, test.meets_budget)
    assert len(test) >= 200 and auc > compute_roc_auc(
        baseline_scores.reindex(test.index, fill_value=0), test.meets_budget
    )
    assert read_documents(
        spark, str(folder / "verdict_scores"), "auc double"
    ).first().auc == pytest.approx(auc)

    relabeled = (
        fitted("verdicts with other test labels")
        .to_pandas()
        .set_index("municipality")
        .loc[result.index]
    )
    assert (relabeled.meets_budget != result.meets_budget).sum() > 100
    assert list(relabeled.probability) == pytest.approx(
        list(result.probability), abs=1e-9
    )
