"""Machine learning queries that train models on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.learning import categories, forecast, limits, segments
from lendlake.operators.service import latest_decisions
from lendlake.queries.inputs import Inputs
from lendlake.sources.lake import Lake


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subcategory for each bronze row."""
    return categories.categorize_transactions(
        Lake.scratch(spark), Inputs(spark, data_dir).bronze()
    )


def learn_service_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the credit limit the decision service would assign to each application."""
    inputs = Inputs(spark, data_dir)
    decisions = latest_decisions(inputs.replies())
    return limits.train_limit_model(Lake.scratch(spark), inputs.metrics(), decisions)


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each applicant's revenue for the next 30 days, with a backtest."""
    return forecast.forecast_revenue(
        Lake.scratch(spark), Inputs(spark, data_dir).typed()
    )


def cash_flow_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applications into five segments by size, growth and margin."""
    return segments.cash_flow_segments(
        Lake.scratch(spark), Inputs(spark, data_dir).metrics()
    )
