"""K-means clustering of series by weekly revenue profile.

Spark ML's k-means does not accept initial cluster assignments. This implementation initialises from
weekend-share buckets, so the result is reproducible and can only improve on that baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum
from tillcast.rules import CONTEXT_DAYS, MARKET_KEY, WEEK

Centroids = list[list[float]]

# Clustering has converged when at most this fraction of series is closer to another centroid.
TOLERANCE = 0.005
MAX_ITERATIONS = 300

# Profiles closer than this differ only by rounding error.
SAME_PROFILE_EPSILON = 1e-12


def compute_weekly_profiles(
    daily_revenue: DataFrame, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Compute each series' mean revenue per weekday, Monday first, normalised to sum to 1.

    Only series with at least 31 days, all seven weekdays and a positive total are included.
    """
    weekday_means = [
        F.expr(f"avg(double(revenue)) FILTER (WHERE weekday(report_date) = {weekday})")
        for weekday in range(WEEK)
    ]
    weekly = daily_revenue.groupBy(*keys).agg(
        F.count("*").alias("n_days"), F.array(*weekday_means).alias("means")
    )
    weekly = weekly.withColumn("total", array_sum("means"))
    return weekly.filter(f"n_days >= {CONTEXT_DAYS} AND total > 0").selectExpr(
        *keys, "n_days", "transform(means, mean -> mean / total) AS profile"
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add each profile's `cluster`, its centroid as `centre`, and the `distance` to that centroid.

    Produces `n_clusters` non-empty clusters, or one per distinct profile if there are fewer.
    Each iteration runs one aggregation over `profiles`, which should be checkpointed.
    """
    cluster = _weekend_share_bucket(profiles, n_clusters)
    stats = _compute_cluster_stats(profiles, cluster)
    for _ in range(MAX_ITERATIONS):
        centroids = [row.centre for row in stats]
        if len(centroids) < n_clusters:
            centroids += _find_farthest_profile(profiles, centroids)
        assigned_centroid = _lookup_centroid(cluster, stats)
        clustered = profiles.withColumns(
            {
                "cluster": cluster,
                "centre": assigned_centroid,
                "distance": _euclidean_distance(assigned_centroid),
            }
        )
        nearest = _nearest_centroid(centroids)
        is_reassigned = nearest.distance < F.col("distance") - SAME_PROFILE_EPSILON
        next_stats = _compute_cluster_stats(clustered, nearest.cluster, is_reassigned)
        n_reassigned = sum(row.misplaced for row in next_stats)
        if len(centroids) == len(stats) and n_reassigned <= TOLERANCE * sum(
            row.size for row in stats
        ):
            return clustered
        cluster, stats = nearest.cluster, next_stats
    raise RuntimeError(
        f"the clusters did not settle within {MAX_ITERATIONS} iterations"
    )


def _weekend_share_bucket(profiles: DataFrame, n_buckets: int) -> Column:
    """Assign each profile to one of `n_buckets` quantile buckets by weekend share."""
    share = F.expr("round(profile[5] + profile[6], 12)")
    quantiles = [bucket / n_buckets for bucket in range(1, n_buckets + 1)]
    boundaries = profiles.agg(F.percentile_approx(share, quantiles)).first()[0] or []
    return F.size(F.filter(F.lit(boundaries), lambda boundary: share > boundary))


def _compute_cluster_stats(
    profiles: DataFrame, cluster: Column, is_reassigned: Column | None = None
) -> list:
    """Collect the `centre`, `size` and `misplaced` count of each non-empty cluster, in ID order."""
    centroid = F.array(*[F.expr(f"avg(profile[{weekday}])") for weekday in range(WEEK)])
    stats = profiles.groupBy(cluster.alias("cluster")).agg(
        centroid.alias("centre"),
        F.count("*").alias("size"),
        F.count_if(F.lit(False) if is_reassigned is None else is_reassigned).alias(
            "misplaced"
        ),
    )
    return sorted(stats.collect())


def _find_farthest_profile(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Find the profile farthest from its nearest centroid, to seed a missing cluster.

    Returns a single-item list, or an empty list if every profile coincides with a centroid.
    """
    farthest = profiles.agg(
        F.max(F.struct(_nearest_centroid(centroids).distance, "profile"))
    ).first()[0]
    return [farthest.profile] if farthest and farthest[0] > SAME_PROFILE_EPSILON else []


def _lookup_centroid(cluster: Column, stats: list) -> Column:
    position = F.array_position(
        F.lit([row.cluster for row in stats]).cast("array<int>"), cluster
    )
    return F.get(
        _centroids_literal([row.centre for row in stats]), position.cast("int") - 1
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _euclidean_distance(centroid).alias("distance"), index.alias("cluster")
        )

    return F.array_min(F.transform(_centroids_literal(centroids), build_candidate))


def _euclidean_distance(centroid: Column) -> Column:
    return F.sqrt(
        array_sum(F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))
    )


def _centroids_literal(centroids: Centroids) -> Column:
    return F.lit(centroids).cast("array<array<double>>")
