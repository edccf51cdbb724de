"""Predict the credit limit the decision service would assign, based on its past decisions."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.learning import common
from lendlake.learning.common import relative_difference
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake

NAME = "service_limits"

# Prevents overflow when the model extrapolates. The cap is far above any real limit.
_MAX_LOG_LIMIT = 50.0


def _features() -> Column:
    """Build a vector of log-scaled amounts (limits grow with revenue) and bounded risk ratios."""
    amount_cols = [
        "revenue_total",
        "debits_total",
        "average_daily_revenue",
        "average_weekly_revenue",
    ]
    return array_to_vector(
        F.array(
            *(F.zeroifnull(F.log1p(name)) for name in amount_cols),
            F.zeroifnull(F.log1p("revenue_total") ** 2),
            relative_difference("revenue_recent_90d", "revenue_91_to_180d"),
            relative_difference("revenue_recent_90d", "debits_recent_90d"),
            relative_difference("revenue_total", "debits_total"),
            relative_difference("average_daily_balance", "revenue_recent_90d"),
            relative_difference(
                "most_recent_balance_across_bank_accounts", "average_daily_balance"
            ),
        )
    )


def predict_limits(metrics: DataFrame, model_folder: str) -> DataFrame:
    """Add `predicted_limit` to credit metrics using a saved model."""
    model = LinearRegressionModel.load(model_folder)
    log_limit = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_LIMIT))
    scored = model.transform(metrics.withColumn("features", _features()))
    return scored.withColumn("predicted_limit", F.expm1(log_limit)).drop(
        "features", "prediction"
    )


def train_limit_model(
    lake: Lake, metrics: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Train on applications with a service decision and predict a limit for every application.

    The report compares test mean absolute log error with a baseline that always predicts the
    training median.
    """
    limit = F.col("service_limit")
    limits = decisions.selectExpr(
        *APPLICATION_KEY, "credit_limit AS service_limit"
    ).filter(limit >= 0)
    labelled = metrics.join(limits, APPLICATION_KEY, "left").withColumn(
        "split", common.assign_split(limit)
    )
    examples = staged(labelled, "limit-examples")
    train = common.filter_split(examples, common.TRAIN).select(
        _features().alias("features"), F.log1p(limit).alias("target")
    )
    if train.isEmpty():
        scored = examples.withColumn("predicted_limit", F.lit(None).cast("double"))
    else:
        model_folder = common.new_model_folder(lake, NAME)
        common.fit_robust_regression(train).save(model_folder)
        scored = predict_limits(examples, model_folder)
        median = train.agg(F.percentile_approx("target", 0.5)).scalar()
        common.report_test_score(
            lake,
            NAME,
            model_folder,
            scored.withColumn("median", median),
            error=F.abs(F.log1p("predicted_limit") - F.log1p(limit)),
            baseline_error=F.abs(F.col("median") - F.log1p(limit)),
        )
    return scored.select(*APPLICATION_KEY, "split", "service_limit", "predicted_limit")
