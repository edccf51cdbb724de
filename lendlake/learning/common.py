"""Shared model utilities: train/test splitting, robust regression and evaluation reports."""

import uuid

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.sources.lake import Lake

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_RIDGE_PENALTY = 0.005
_REWEIGHTING_PASSES = 2
# Residuals below this fraction of the RMSE all get the maximum weight.
_RESIDUAL_FLOOR = 0.2


def assign_split(label: Column) -> Column:
    """Assign a split, holding out request IDs that end in A to D (25% of hexadecimal IDs).

    Splitting by request ID is deterministic and keeps an application's rows in the same split.
    """
    is_test = F.right("request_id", F.lit(1)).isin("A", "B", "C", "D")
    return F.when(label.isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def relative_difference(a: str, b: str) -> Column:
    """Return `(a - b) / (|a| + |b|)`, in the range [-1, 1], or 0 if it is undefined."""
    a, b = (F.col(name).cast("decimal(26,2)") for name in (a, b))
    return F.zeroifnull(
        F.try_divide((a - b).cast("double"), (F.abs(a) + F.abs(b)).cast("double"))
    )


def new_model_folder(lake: Lake, name: str) -> str:
    """Return a unique model path for a training run. The run's report records this path."""
    return f"{lake.root}/models/{name}/{uuid.uuid4().hex}"


def fit_robust_regression(train: DataFrame) -> LinearRegressionModel:
    """Regress `target` on `features`, approximately minimizing absolute rather than squared error.

    Uses iteratively reweighted least squares (IRLS). Each pass solves the normal equations in one
    aggregation, weighting rows by the inverse of their absolute residual from the previous fit.
    """
    regression = LinearRegression(
        labelCol="target", solver="normal", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(train)
    min_residual = _RESIDUAL_FLOOR * model.summary.rootMeanSquaredError
    weight = 1 / F.greatest(
        F.abs(F.col("target") - F.col("prediction")), F.lit(min_residual)
    )
    for _ in range(_REWEIGHTING_PASSES if min_residual > 0 else 0):
        weighted = model.transform(train).select(
            "features", "target", weight.alias("weight")
        )
        model = regression.setWeightCol("weight").fit(weighted)
    return model


def report_test_score(
    lake: Lake, name: str, model_folder: str, scored: DataFrame, **scores: Column
) -> None:
    """Average each per-row score over the test split and append the result to the report `name`."""
    means = (
        F.avg(score.cast("double")).alias(score_name)
        for score_name, score in scores.items()
    )
    summary = filter_split(scored, TEST).agg(F.count("*").alias("test_rows"), *means)
    lake.report(name).append(summary.withColumn("model_folder", F.lit(model_folder)))
