"""K-means segmentation of listening behaviour, for targeting retention campaigns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.literals import collection_literal
from churnlens.models.preparation import Scales
from churnlens.models.splits import SEED
from churnlens.session import checkpoint_frame, run_concurrently

_CLUSTERING_FEATURES = (
    "listen_days_7d",
    "listen_days_30d",
    "completion_ratio_30d",
    "log_completed_tracks",
)


def _squared_distance_to_centroid(
    assigned_df: DataFrame, num_segments: int
) -> tuple[Column, set[int]]:
    """Return each row's squared distance to its centroid, and the non-empty segment IDs."""
    dims = range(len(_CLUSTERING_FEATURES))
    centroid = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    centroids = dict(assigned_df.groupBy("segment").agg(centroid).collect())
    centroid_array = collection_literal(
        list(map(centroids.get, range(num_segments + 1))), "array<array<double>>"
    )
    deltas = [
        F.col("point")[dim] - centroid_array[F.col("segment")][dim] for dim in dims
    ]
    return sum(delta * delta for delta in deltas), set(centroids)


def _with_distances(assigned_df: DataFrame, num_segments: int) -> DataFrame:
    """Add ``squared_distance``, reseeding any empty segment with the farthest point."""
    while True:
        distance, used_segments = _squared_distance_to_centroid(
            assigned_df, num_segments
        )
        distances_df = assigned_df.withColumn("squared_distance", distance)
        if len(used_segments) == num_segments:
            return distances_df
        farthest_point = (
            distances_df.groupBy("segment")
            .agg(
                F.max(F.struct("squared_distance", "point")).alias("farthest"),
                (F.min("point") != F.max("point")).alias("is_mixed"),
            )
            .agg(F.max(F.when(F.col("is_mixed"), F.col("farthest")))["point"])
            .first()[0]
        )
        if farthest_point is None:
            return distances_df
        empty_segment = min(set(range(1, num_segments + 1)) - used_segments)
        new_segment = F.when(
            F.col("point") == F.lit(farthest_point), empty_segment
        ).otherwise(F.col("segment"))
        assigned_df = assigned_df.withColumn("segment", new_segment)


def listener_segments(
    usage: DataFrame, num_segments: int = 6, starts: int = 3, seed: int = SEED
) -> DataFrame:
    """Cluster subscribers active in the last 30 days, keeping the best of ``starts`` k-means runs.

    Uses four standardised features: listening days over 7 and over 30 days, the completion ratio,
    and the logarithm of completed tracks.
    """
    active_df = usage.filter(F.col("listen_days_30d") > 0).withColumn(
        "log_completed_tracks", F.log1p(F.greatest("num_100_30d", F.lit(0.0)))
    )
    active_df = checkpoint_frame(active_df.select("msno", *_CLUSTERING_FEATURES))
    points_df = active_df.withColumn(
        "point", Scales.learn(active_df, _CLUSTERING_FEATURES).standardised()
    )

    if active_df.isEmpty():
        assigned_df = points_df.withColumn("segment", F.lit(1))
    else:
        vectors_df = points_df.withColumn("features", array_to_vector(F.col("point")))
        models = run_concurrently(
            usage.sparkSession,
            lambda run_index: KMeans(
                k=num_segments, seed=seed + run_index, maxIter=100, tol=5e-3
            ).fit(vectors_df),
            range(starts),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assigned_df = best_model.transform(vectors_df).withColumn(
            "segment", F.col("prediction") + 1
        )
    distances_df = _with_distances(assigned_df, num_segments)
    return distances_df.select("msno", "segment", "listen_days_30d", "squared_distance")
