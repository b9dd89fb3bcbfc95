"""Feature preparation and linear model fitting with MLlib. Training is distributed; only weights reach the driver."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonnewise.operators.ordered import SlicedGroups

MAX_Z_SCORE = 4.0


def clip_sql(value_sql: str, limit: float) -> str:
    """Return SQL that clips ``value_sql`` to ``[-limit, limit]``. Null and NaN yield null."""
    return f"nanvl(signum({value_sql}), NULL) * least(abs({value_sql}), {limit}D)"


def with_z_scores(
    df: DataFrame, columns: Sequence[str], fit_condition: str
) -> DataFrame:
    """Add a clipped ``z_<column>``, using the mean and standard deviation of the rows matching ``fit_condition``."""
    moments = (
        df.where(fit_condition)
        .selectExpr(*[f"struct(avg({name}), stddev_pop({name}))" for name in columns])
        .first()
    )
    z_score_exprs = []
    for name, (mean, stddev) in zip(columns, moments):
        z_score_sql = f"({name} - double('{mean or 0}')) / double('{stddev or 'inf'}')"
        z_score_exprs.append(f"{clip_sql(z_score_sql, MAX_Z_SCORE)} AS z_{name}")
    return df.selectExpr("*", *z_score_exprs)


def build_feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib vector, replacing null and non-finite values with 0."""
    values_sql = ", ".join(f"double({expr})" for expr in feature_exprs)
    return array_to_vector(
        F.expr(
            f"transform(array({values_sql}), x -> IF(abs(x) < double('inf'), x, 0D))"
        )
    )


def with_linear_prediction(
    df: DataFrame, train_df: DataFrame, prediction_col: str
) -> DataFrame:
    """Add the least-squares prediction of ``label`` from ``features``, or null if ``train_df`` is empty."""
    if train_df.isEmpty():
        return df.selectExpr("*", f"double(NULL) AS {prediction_col}")
    # The small regularization term only keeps the normal equations solvable when features are collinear.
    return (
        LinearRegression(solver="normal", regParam=1e-6, predictionCol=prediction_col)
        .fit(train_df)
        .transform(df)
    )


def with_logistic_probability(
    df: DataFrame, train_df: DataFrame, l2_penalty: float
) -> DataFrame:
    """Add the logistic regression ``probability`` that ``label`` is 1, or 0.5 if ``train_df`` is empty.

    ``l2_penalty`` is the precision of a normal prior on each weight, so its effect shrinks as the training set grows.
    Features are not standardized, which keeps the weights of rare features small.
    """
    num_examples = train_df.count()
    if not num_examples:
        return df.selectExpr("*", "0.5D AS probability")
    estimator = LogisticRegression(
        family="binomial",
        regParam=l2_penalty / num_examples,
        tol=1e-4,
        standardization=False,
    )
    scored = estimator.fit(train_df).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact ROC ``auc``, counting ties as half. It is null unless both classes occur."""
    counts = df.groupBy(score_col).agg(
        F.expr(f"count_if({label_col}) AS yes"),
        F.expr(f"count_if(NOT {label_col}) AS no"),
    )
    cumulative = SlicedGroups.of(
        counts.selectExpr("*", "0 AS curve"), ["curve"], [score_col]
    ).with_running_sums(no_so_far="no")
    return cumulative.rows.selectExpr(
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc"
    )
