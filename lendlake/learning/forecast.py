"""Forecast the next 30 days' revenue, from which a cash advance would be repaid.

The model is linear in the square roots of past revenue and spending, which keeps large businesses
from dominating the fit. Training features are computed as of a cutoff 30 days before each
application's last transaction, so the actual outcome is known.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.money import total
from lendlake.learning import common
from lendlake.operators.days import summarize_days
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake

NAME = "revenue_forecast"
HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 120


def _features(offset_days: int) -> Column:
    """Build an aggregate expression for the features as of `offset_days` before the last date.

    Each feature is the square root of the average amount per 30 days in a lookback window.
    """
    age = F.col("age") - offset_days

    def window_rate(metric: str, start: int, end: int) -> Column:
        return total(f"{metric}_cents", age.between(start, end - 1)) / (end - start)

    def overall_rate(metric: str) -> Column:
        return F.try_divide(total(f"{metric}_cents", age >= 0), F.max(age) + 1)

    daily_rates = [
        window_rate("revenue", 0, 30),
        window_rate("revenue", 30, 60),
        window_rate("revenue", 60, 90),
        window_rate("revenue", 0, 90),
        window_rate("debits", 0, 90),
        overall_rate("revenue"),
        overall_rate("debits"),
    ]
    return F.array(*(F.sqrt(cents * (HORIZON_DAYS / 100)) for cents in daily_rates))


def forecast_examples(typed_transactions: DataFrame) -> DataFrame:
    """Build backtest and forecast features for each application with enough history."""
    last_date = F.max("date").over(Window.partitionBy(APPLICATION_KEY))
    return (
        summarize_days(typed_transactions, APPLICATION_KEY)
        .withColumn("age", F.datediff(last_date, "date"))
        .groupBy(APPLICATION_KEY)
        .agg(
            F.max("age").alias("history_days"),
            F.date_sub(F.max("date"), HORIZON_DAYS).alias("cutoff_date"),
            (total("revenue_cents", F.col("age") < HORIZON_DAYS) / 100).alias(
                "actual_revenue"
            ),
            _features(HORIZON_DAYS).alias("backtest_features"),
            _features(0).alias("forecast_features"),
        )
        .filter(F.col("history_days") >= MIN_HISTORY_DAYS)
    )


def predict_revenue(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add `backtest_revenue` and `forecast_revenue` to the output of `forecast_examples`."""
    for prefix in ("backtest", "forecast"):
        features = array_to_vector(F.col(f"{prefix}_features"))
        examples = (
            model.transform(examples.withColumn("features", features))
            .withColumn(f"{prefix}_revenue", F.greatest("prediction", F.lit(0.0)) ** 2)
            .drop("features", "prediction")
        )
    return examples


def forecast_revenue(lake: Lake, typed_transactions: DataFrame) -> DataFrame:
    """Train and backtest the model, then forecast revenue.

    The report compares test mean absolute error, on the square-root scale, with a naive baseline
    that repeats the previous 30 days.
    """
    actual = F.col("actual_revenue")
    examples = forecast_examples(typed_transactions).withColumn(
        "split", common.assign_split(actual)
    )
    examples = staged(examples, "forecast-examples")
    train = common.filter_split(examples, common.TRAIN).select(
        array_to_vector(F.col("backtest_features")).alias("features"),
        F.sqrt(actual).alias("target"),
    )
    prediction_cols = ["backtest_revenue", "forecast_revenue"]
    if train.isEmpty():
        scored = examples.withColumns(
            dict.fromkeys(prediction_cols, F.lit(None).cast("double"))
        )
    else:
        model_folder = common.new_model_folder(lake, NAME)
        model = common.fit_robust_regression(train)
        model.save(model_folder)
        scored = predict_revenue(examples, model)
        common.report_test_score(
            lake,
            NAME,
            model_folder,
            scored,
            error=F.abs(F.sqrt("backtest_revenue") - F.sqrt(actual)),
            baseline_error=F.abs(F.col("backtest_features")[0] - F.sqrt(actual)),
        )
    return scored.select(
        *APPLICATION_KEY, "split", "cutoff_date", "actual_revenue", *prediction_cols
    )
