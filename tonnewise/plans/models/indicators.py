"""Models trained on the municipal indicators. A fifth of the municipalities is held out as the test set."""

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.sql import DataFrame, SparkSession

from tonnewise.operators.joins import left_join_all
from tonnewise.operators.learning import (
    compute_roc_auc,
    clip_sql,
    build_feature_vector,
    with_linear_prediction,
    with_logistic_probability,
    with_z_scores,
)
from tonnewise.plans.indicators.municipal import municipal_facts
from tonnewise.plans.indicators.per_capita import read_consumption, read_inhabitants
from tonnewise.plans.indicators.vehicles import read_shares, get_share_columns
from tonnewise.plans.inventory.cube import read_inventory
from tonnewise.plans.models.scores import report_scores
from tonnewise.plans.outlook.territories import with_outlook
from tonnewise.plans.registry.hierarchy import Registry
from tonnewise.settings import HORIZON, MUNICIPAL, NAMING, TRANSPORT, Horizon, Naming
from tonnewise.sources.folders import checkpointed

SPLIT_SQL = "IF(right(code, 1) IN ('0', '5'), 'test', 'train')"
IS_TRAIN = "subset = 'train'"
IS_TEST = "subset = 'test'"

SHARE_COLUMNS = get_share_columns(TRANSPORT)

# Number of hash buckets for the party features.
NUM_PARTY_FEATURES = 1 << 12
L2_PENALTY = 4.0


def _mean_ignoring_nulls(columns: Iterable[str]) -> str:
    sum_terms, count_terms = zip(
        *[(f"coalesce({name}, 0D)", f"nvl2({name}, 1, 0)") for name in columns]
    )
    return f"try_divide({' + '.join(sum_terms)}, {' + '.join(count_terms)})"


# Mean z-score of a place's non-null yearly shares. Unlike the mean share, it is not biased by missing years.
MEAN_SHARE_Z_SCORE = _mean_ignoring_nulls(
    f"z_{column}" for column in SHARE_COLUMNS.values()
)


def consumption_gap_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    naming: Naming = NAMING,
) -> DataFrame:
    """Impute missing consumption emissions from rechargeable shares and population.

    The prediction averages two linear regressions: a baseline on the mean share, and a full model on the mean share
    z-score and log population. The full model is more accurate overall, while the baseline stabilises it when
    training data is scarce. The test RMSE of both the ensemble and the baseline is reported to ``output``.
    """
    registry = Registry.read(spark, data_dir, naming)
    municipalities = registry.municipalities.withColumnRenamed("municipality", "name")
    sources = [
        read_shares(spark, data_dir, first_only=True),
        read_inhabitants(spark, data_dir, naming).selectExpr(
            "name", "ln(inhabitants) AS log_inhabitants"
        ),
        read_consumption(spark, data_dir, registry, MUNICIPAL, first_only=True),
    ]
    dataset = left_join_all(municipalities, "name", sources).selectExpr(
        "name AS municipality",
        f"IF(tonnes_per_capita IS NULL, 'gap', {SPLIT_SQL}) AS subset",
        "tonnes_per_capita AS label",
        "log_inhabitants",
        *SHARE_COLUMNS.values(),
        f"{clip_sql(_mean_ignoring_nulls(SHARE_COLUMNS.values()), 100.0)} AS mean_share",
    )
    dataset = checkpointed(dataset)
    train_mean_share = (
        dataset.where(IS_TRAIN).selectExpr("coalesce(avg(mean_share), 0D)").first()[0]
    )
    scored = with_z_scores(
        dataset, ["log_inhabitants", *SHARE_COLUMNS.values()], IS_TRAIN
    )
    for prediction_col, feature_exprs in {
        "plain": [f"mean_share - ({train_mean_share}D)"],
        "full": [MEAN_SHARE_Z_SCORE, "z_log_inhabitants"],
    }.items():
        scored = scored.withColumn("features", build_feature_vector(feature_exprs))
        scored = with_linear_prediction(scored, scored.where(IS_TRAIN), prediction_col)
    predictions = scored.selectExpr(
        "municipality",
        "subset",
        "label AS observed",
        "(plain + full) / 2 AS predicted",
        "plain",
    )
    metrics = predictions.where(IS_TEST).selectExpr(
        "count(*) AS test_rows",
        "sqrt(avg(pow(predicted - observed, 2))) AS rmse",
        "sqrt(avg(pow(plain - observed, 2))) AS baseline_rmse",
    )
    report_scores(metrics, "consumption_gap_model", output)
    return predictions.drop("plain")


def budget_verdict_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: Horizon = HORIZON,
    naming: Naming = NAMING,
) -> DataFrame:
    """Predict the probability that a municipality meets its budget from policy and transport indicators alone.

    The ROC AUC on the test set is reported to ``output``.
    """
    facts = municipal_facts(
        spark,
        data_dir,
        read_inventory(spark, data_dir),
        Registry.read(spark, data_dir, naming),
    )
    labelled = with_outlook(facts, horizon).where("meets_budget IS NOT NULL")
    numeric_features = {
        "log_inhabitants": "ln(inhabitants)",
        "consumption": "tonnes_per_capita",
        "log_lanes": "log1p(metres_per_capita)",
        "log_vehicles_per_point": "log1p(vehicles_per_point)",
        "procurement_score": "score",
        "reports_demands": "int(outcome > 0)",
        "has_evidence": "int(startswith(link, 'http') IS TRUE)",
        "has_plan": "int(startswith(plan_link, 'http') IS TRUE)",
    }
    dataset = labelled.selectExpr(
        "name AS municipality",
        f"{SPLIT_SQL} AS subset",
        "meets_budget",
        "double(meets_budget) AS label",
        "coalesce(parties, array()) AS parties",
        *SHARE_COLUMNS.values(),
        *[f"{expr} AS {name}" for name, expr in numeric_features.items()],
    )
    standardised = with_z_scores(
        checkpointed(dataset), [*numeric_features, *SHARE_COLUMNS.values()], IS_TRAIN
    )
    feature_exprs = [MEAN_SHARE_Z_SCORE, *[f"z_{name}" for name in numeric_features]]
    features = standardised.withColumn("measures", build_feature_vector(feature_exprs))
    encoder = PipelineModel(
        [
            VectorSizeHint(
                inputCol="measures", size=len(feature_exprs), handleInvalid="optimistic"
            ),
            HashingTF(
                inputCol="parties",
                outputCol="governing",
                numFeatures=NUM_PARTY_FEATURES,
                binary=True,
            ),
            VectorAssembler(inputCols=["measures", "governing"], outputCol="features"),
        ]
    )
    features = encoder.transform(features)
    predictions = with_logistic_probability(
        features, features.where(IS_TRAIN), L2_PENALTY
    )
    result = checkpointed(
        predictions.select("municipality", "subset", "meets_budget", "probability")
    )
    roc_auc = compute_roc_auc(result.where(IS_TEST), "probability", "meets_budget")
    report_scores(roc_auc, "budget_verdict_model", output)
    return result
