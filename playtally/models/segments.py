"""K-means player segmentation based on engagement, progress, ad views and purchases."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.models.fitting import ModelOutput
from playtally.operators import players
from playtally.runtime import cached, materialize, run_concurrently

COUNT_FEATURES = ("sessions", "active_days", "wins", "ads", "purchases")


def build_count_features(events: DataFrame) -> DataFrame:
    """Compute ``COUNT_FEATURES`` for every player with at least one session."""
    return (
        events.groupBy("user_id")
        .agg(
            F.count_if(ev.has_event_name(ev.SESSION_START)).alias("sessions"),
            F.size(players.active_dates()).cast("long").alias("active_days"),
            F.count_if(ev.completed_with(ev.WIN)).alias("wins"),
            F.count_if(ev.has_event_name(ev.AD)).alias("ads"),
            F.count_if(ev.has_event_name(ev.PURCHASE)).alias("purchases"),
        )
        .filter("sessions > 0")
    )


def cluster_players(
    events: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> ModelOutput:
    """Return each player's counts and ``segment``, with a report of segment sizes and mean counts.

    Players are clustered on standardized log counts, and segments are numbered by ascending sessions.
    K-means can converge to a poor local optimum, so the best of ``num_runs`` initializations is used.
    """
    counts = materialize(build_count_features(events), "player-counts")
    log_counts = [F.log1p(name) for name in COUNT_FEATURES]
    moments = counts.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_counts)
    ).first()
    features = [
        (value - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for value, (mean, stddev) in zip(log_counts, moments)
    ]
    segment = F.lit(0)
    if any(stddev for _, stddev in moments):
        segment = _nearest_centroid(
            features,
            _fit_centroids(
                counts.select(F.array(*features).alias("point")), num_segments, num_runs
            ),
        )
    assigned = counts.withColumn("segment", segment)
    means = (F.avg(name).alias(f"mean_{name}") for name in COUNT_FEATURES)
    return ModelOutput(
        assigned,
        assigned.groupBy("segment")
        .agg(F.count("*").alias("players"), *means)
        .orderBy("segment"),
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    with cached(
        points.select(array_to_vector(F.col("point")).alias("features")), eager=True
    ) as vectors:

        def fit(seed: int) -> KMeansModel:
            # The block solver fails when there are fewer distinct points than segments.
            return KMeans(
                k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
            ).fit(vectors)

        models = run_concurrently(
            points.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    """Return the zero-based index of the centroid nearest to ``point``."""
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
