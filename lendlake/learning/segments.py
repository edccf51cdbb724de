"""Cluster applications by size, growth and margin with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.learning.common import relative_difference
from lendlake.plans.staging import staged
from lendlake.schemas import APPLICATION_KEY
from lendlake.sources.lake import Lake

NAME = "cash_flow_segments"
FEATURE_COLUMNS = ["size", "growth", "margin"]


def cash_flow_segments(
    lake: Lake, metrics: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each application's features and `segment`, and report segment centroids and sizes."""
    features = metrics.select(
        *APPLICATION_KEY,
        F.log1p("revenue_total").alias("size"),
        relative_difference("revenue_recent_90d", "revenue_91_to_180d").alias("growth"),
        relative_difference("revenue_total", "debits_total").alias("margin"),
    )
    features = staged(features, "segment-points")
    row_count, *stddevs = features.agg(
        F.count("*"), *map(F.stddev_pop, FEATURE_COLUMNS)
    ).first()
    if row_count == 0:
        clustered = features.withColumn("segment", F.lit(0))
    else:
        scaled = (
            F.col(name) / stddev if stddev else F.lit(0.0)
            for name, stddev in zip(FEATURE_COLUMNS, stddevs)
        )
        vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
        # The fit has converged when centroids move less than 0.01 standard deviations.
        k_means = KMeans(
            k=num_segments, predictionCol="segment", seed=1, tol=0.01, maxIter=100
        )
        clustered = k_means.fit(vectors).transform(vectors).drop("features")

    centroids = (F.avg(name).alias(name) for name in FEATURE_COLUMNS)
    segment_size = F.count("*").alias("applications")
    lake.report(NAME).replace(
        clustered.groupBy("segment").agg(segment_size, *centroids)
    )
    return clustered
