"""Behavioural segmentation of households using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    transform,
    zip_with,
)

from tillworks.functions.dates import days_between
from tillworks.operators.frames import global_aggregate
from tillworks.scratch import materialize

FEATURES = ("total_trips", "avg_basket_size", "avg_basket_spend", "days_away")


def _standardized(summaries: DataFrame) -> DataFrame:
    """Return each household's log features as ``point``, standardized to mean 0 and variance 1."""
    raw_features = materialize(
        summaries.select("household_id", "last_visit", *FEATURES[:-1])
    )
    log_features = raw_features.withColumn(
        "days_away",
        days_between("last_visit", global_aggregate(raw_features, F.max("last_visit"))),
    ).withColumns({name: log1p(name) for name in FEATURES})
    moments = log_features.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]
    return log_features.select("household_id", array(*scaled_cols).alias("point"))


def _distance(centre: Column) -> Column:
    squared_diffs = zip_with("point", centre, lambda x, y: F.pow(x - y, 2))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _assign(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add the ``segment`` of the nearest cluster centre and the ``distance`` to it."""
    return (
        points.withColumn("distances", transform(lit(centres), _distance))
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "segment", (array_position("distances", col("distance")) - 1).cast("int")
        )
    )


def household_segments(
    summaries: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster households by trips, basket size, basket spend and time since their last visit.

    Returns each household's ``segment`` and its ``distance`` to the mean of that segment. All
    ``num_segments`` segments are non-empty unless there are fewer distinct feature vectors.
    """
    points = materialize(_standardized(summaries))
    if points.isEmpty():
        return points.selectExpr("household_id", "0 AS segment", "0D AS distance")
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    mean_point = array(*[avg(col("point")[axis]) for axis in range(len(FEATURES))])

    # K-means can leave empty clusters; reseed each with the point farthest from its nearest centre.
    while True:
        assigned = _assign(points, centres)
        cluster_stats = (
            assigned.groupBy("segment")
            .agg(
                mean_point.alias("mean"),
                F.max(struct("distance", "point")).alias("farthest"),
            )
            .collect()
        )
        cluster_stats.sort()
        farthest = max(cluster.farthest for cluster in cluster_stats)
        if len(cluster_stats) < len(centres):
            centres = [centres[cluster.segment] for cluster in cluster_stats]
        elif len(cluster_stats) < num_segments and farthest.distance > 1e-9:
            centres.append(farthest.point)
        else:
            break
    cluster_mean = get(lit([cluster.mean for cluster in cluster_stats]), "segment")
    return assigned.select(
        "household_id", "segment", _distance(cluster_mean).alias("distance")
    )
