"""K-means clustering of items by seasonal sales profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
)

from tallyhouse.functions.money import exact_sum
from tallyhouse.functions.periods import is_calendar_month
from tallyhouse.schema import PERIOD, TOTAL
from tallyhouse.sources.scratch import materialize

Centroids = Sequence[Sequence[float]]

# Convergence tolerance: the maximum fraction of items closer to another cluster's centroid.
MISASSIGNED_FRACTION = 0.002

_ITEMS_PER_PARTITION = 250_000


def item_season_clusters(
    sales: DataFrame, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each item's seasonal ``profile``, k-means ``cluster`` and centroid ``distance``.

    MLlib may stop with an empty cluster or before convergence, so its centroids are validated
    against all items. Empty clusters are reseeded and centroids are updated until convergence.
    """
    profiles = materialize(season_profiles(sales))
    centroids = _fit_centroids(profiles, clusters, seed)
    while True:
        assignments = profiles.withColumn("cluster", _nearest_centroid(centroids))
        means = _cluster_means(assignments)
        if len(means) < len(centroids):
            centroids = [centroids[cluster] for cluster in means]
            continue
        if len(centroids) < clusters and (
            outlier := _farthest_profile(profiles, centroids)
        ):
            centroids = [*centroids, outlier]
            continue
        centroids = list(means.values())
        distances = _centroid_distances(centroids)
        result = assignments.withColumn("distance", get(distances, "cluster"))
        is_misassigned = array_min(distances) < col("distance") - 1e-12
        if (
            result.agg(avg(is_misassigned.cast("int"))).first()[0] or 0
        ) <= MISASSIGNED_FRACTION:
            return result


def season_profiles(sales: DataFrame) -> DataFrame:
    """Return each item's mean sales per calendar month, January first, normalized to sum to 1.

    Items with a missing month, a negative mean or no sales at all are excluded.
    """
    means_sql = ", ".join(
        f"double(sum(sales) FILTER (WHERE month = {month})) / count_if(month = {month})"
        for month in range(1, 13)
    )
    annual_total = aggregate("means", lit(0.0), lambda acc, mean: acc + mean)
    return (
        sales.filter(is_calendar_month())
        .groupBy("item_code", *PERIOD)
        .agg(exact_sum(TOTAL).alias("sales"))
        .groupBy("item_code")
        .agg(expr(f"array_compact(array({means_sql}))").alias("means"))
        .filter("size(means) = 12 AND array_min(means) >= 0 AND array_max(means) > 0")
        .select(
            "item_code",
            transform("means", lambda mean: mean / annual_total).alias("profile"),
        )
    )


def _fit_centroids(profiles: DataFrame, clusters: int, seed: int) -> Centroids:
    num_items = profiles.count()
    if not num_items:
        return []
    # K-means initialization samples by partition and row position, so make both deterministic.
    features = (
        profiles.repartition(4 + num_items // _ITEMS_PER_PARTITION, "item_code")
        .sortWithinPartitions("item_code")
        .select(array_to_vector(col("profile")).alias("features"))
    )
    model = KMeans(k=clusters, seed=seed, initSteps=5, maxIter=50).fit(features)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _centroid_distances(centroids: Centroids) -> Column:
    """Return the Euclidean distance from a row's profile to each centroid."""
    distances_sql = ", ".join(
        "sqrt("
        + " + ".join(f"pow(profile[{i}] - {x!r}D, 2)" for i, x in enumerate(centroid))
        + ")"
        for centroid in centroids
    )
    return expr(f"cast(array({distances_sql}) AS array<double>)")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _cluster_means(assignments: DataFrame) -> dict[int, list[float]]:
    mean = expr("array(" + ", ".join(f"avg(profile[{i}])" for i in range(12)) + ")")
    return dict(sorted(assignments.groupBy("cluster").agg(mean).collect()))


def _farthest_profile(profiles: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the profile farthest from its nearest centroid, or None if all match one exactly."""
    candidates = profiles.withColumn(
        "gap", array_min(_centroid_distances(centroids))
    ).filter("gap > 0")
    return candidates.agg(F.max(struct("gap", "profile"))["profile"]).first()[0]
