"""Cluster routes by their hourly demand profile, such as morning-peak or all-day demand."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetrace.session import checkpoint

NUM_CLUSTERS = 4
HOURS = range(24)

_SEEDS = range(1, 5)
_ROUTES_PER_TASK = 50_000


def build_route_profiles(boardings: DataFrame) -> DataFrame:
    """Return each route's tap count, peak hour and ``profile`` (its share of taps per hour)."""
    hourly_counts_expr = ", ".join(f"count_if(hour = {hour})" for hour in HOURS)
    return (
        boardings.filter("o_route IS NOT NULL")
        .selectExpr(
            "service_date", "o_boarding_id", "o_route", "hour(o_boarding_time) AS hour"
        )
        .distinct()
        .groupBy(F.col("o_route").alias("route"))
        .agg(
            F.count("*").alias("taps"), F.expr(f"array({hourly_counts_expr}) AS counts")
        )
        .selectExpr(
            "route",
            "taps",
            "int(array_position(counts, array_max(counts))) - 1 AS peak_hour",
            "transform(counts, n -> n / taps) AS profile",
        )
    )


def cluster_routes(
    boardings: DataFrame, centroids_dir: str, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each route's k-means cluster and its Euclidean distance from the cluster centroid.

    The centroids are written to ``centroids_dir``, which must not already exist.
    """
    spark = boardings.sparkSession
    profiles = checkpoint(build_route_profiles(boardings))
    profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    if effective_k > 1:
        assignments = _fit_best_kmeans(profiles, effective_k).transform(profiles)
    else:
        assignments = profiles.withColumn("cluster_id", F.lit(0))

    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)})"
    )
    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("routes"), mean_profile.alias("mean_profile")
    )
    centroids.write.parquet(centroids_dir)
    squared_diffs_expr = (
        "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    )
    saved_centroids = spark.read.schema(centroids.schema).parquet(centroids_dir)
    return assignments.join(saved_centroids, "cluster_id").selectExpr(
        "route",
        "taps",
        "peak_hour",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs_expr}, 0D, (total, square) -> total + square)) AS distance",
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit with several seeds and return the best model, since k-means only finds a local optimum.

    Routes are partitioned and sorted first, so that each seed's initialisation is deterministic.
    """
    num_partitions = profiles.count() // _ROUTES_PER_TASK + 1
    profiles = checkpoint(
        profiles.repartition(num_partitions, "route").sortWithinPartitions("route")
    )
    estimator = KMeans(
        k=num_clusters, maxIter=100, initSteps=num_clusters, predictionCol="cluster_id"
    )
    fit_with_seed = inheritable_thread_target(profiles.sparkSession)(
        lambda seed: estimator.fit(profiles, {estimator.seed: seed})
    )
    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        return min(pool.map(fit_with_seed, _SEEDS), key=_model_sort_key)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank by most non-empty clusters, then lowest cost, rounded to ignore task-order noise."""
    summary = model.summary
    return -sum(map(bool, summary.clusterSizes)), float(f"{summary.trainingCost:.9g}")
