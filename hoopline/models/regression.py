"""Poisson regression on form features: a count model between the shrinkage baseline and boosted trees in complexity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from hoopline.functions.columns import quoted

COUNT_MODEL_INPUTS = (
    "points_player_avg",
    "points_roll5",
    "minutes_player_avg",
    "minutes_roll5",
)


def fit_count_model(
    training_df: DataFrame,
    target: str,
    feature_cols: Sequence[str] = COUNT_MODEL_INPUTS,
) -> PipelineModel:
    """Fit an unregularised Poisson regression of ``target`` on ``ln(1 + feature)`` that outputs ``projected_mean``.

    The log transform is a pipeline stage, so a saved model can score raw form features.
    """
    log_features = {
        f"log_{name}": f"log1p(greatest({quoted(name)}, 0D))" for name in feature_cols
    }
    select_list = ", ".join(
        f"{sql} AS {quoted(name)}" for name, sql in log_features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(log_features), outputCol="features"),
        GeneralizedLinearRegression(
            family="poisson",
            link="log",
            labelCol=target,
            predictionCol="projected_mean",
            maxIter=50,
            tol=1e-8,
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)
