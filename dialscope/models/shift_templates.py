"""Derive shift templates by clustering the hourly traffic profiles of each group and date."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from dialscope.operators.treatment import filter_calls_with_start
from dialscope.schema import GROUP_COLUMN
from dialscope.scratch import checkpoint

_HOURS = range(24)
_MAX_ITERATIONS = 300


def build_hourly_profiles(calls: DataFrame) -> DataFrame:
    """Aggregate cleaned calls by group and date into a `calls` count and a `profile` of 24 hourly shares."""
    shares_sql = ", ".join(
        f"sum(if(hora = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    hourly_counts = (
        filter_calls_with_start(calls).groupBy(GROUP_COLUMN, "data", "hora").count()
    )
    return hourly_counts.groupBy(GROUP_COLUMN, "data").agg(
        F.sum("count").alias("calls"), expr(f"array({shares_sql}) AS profile")
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def cluster_profiles(
    calls: DataFrame, num_clusters: int = 3, num_restarts: int = 3
) -> DataFrame:
    """Assign each group and date a `cluster_id` and its squared `distance` from the cluster centroid.

    Profiles are unweighted. K-means runs to convergence with several seeds, and the best model is selected.
    """
    profiles = checkpoint(
        build_hourly_profiles(calls).withColumn(
            "features", array_to_vector(col("profile"))
        )
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters,
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        models = [
            kmeans.fit(profiles, {kmeans.seed: seed}) for seed in range(num_restarts)
        ]
        assignments = min(models, key=_model_selection_key).transform(profiles)
    mean_shares_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    # One row per cluster, so it is safe to broadcast.
    centroids = assignments.groupBy("cluster_id").agg(
        expr(f"array({mean_shares_sql}) AS mean")
    )
    distance = expr(
        "aggregate(zip_with(profile, mean, (x, m) -> (x - m) * (x - m)), 0D, (sum, d) -> sum + d)"
    )
    return assignments.join(broadcast(centroids), "cluster_id").select(
        GROUP_COLUMN, "data", "calls", "cluster_id", distance.alias("distance")
    )
