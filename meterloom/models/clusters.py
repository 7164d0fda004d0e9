"""K-means clustering of homes by each meter's normalised daily load profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from meterloom.functions.draws import SEED
from meterloom.models.model import ConvergenceError
from meterloom.operators.cleaning import parse
from meterloom.operators.load import HOURS_OF_DAY, hourly_profiles
from meterloom.schema import ACTIVE_POWER
from meterloom.session import materialize

NUM_CLUSTERS = 4
_MAX_ITERATIONS = 100
_DISTANCE_TOLERANCE = 1e-9


def compute_load_profiles(readings: DataFrame) -> DataFrame:
    """Return the 24 hourly means divided by the overall mean for meters with positive mean power; 1 if missing."""
    profiles = hourly_profiles(
        parse(readings, "meter_id", required=["hour_of_day", ACTIVE_POWER])
    )
    load_shape = transform(
        "hourly_power", lambda mean: coalesce(mean / col("mean_power"), lit(1.0))
    )
    return profiles.filter(col("mean_power") > 0).select(
        "meter_id", load_shape.alias("load_shape")
    )


def cluster_homes(readings: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each meter's load profile, cluster (numbered by lowest meter id) and distance to the centroid."""
    profiles = materialize(
        compute_load_profiles(readings).sortWithinPartitions("meter_id")
    )
    centres = [
        profile
        for (profile,) in profiles.select("load_shape")
        .distinct()
        .take(num_clusters + 1)
    ]
    if not centres:
        return profiles.withColumns({"cluster_no": lit(1), "centre_distance": lit(0.0)})
    # Spark ML fails if initialisation finds fewer distinct profiles than the requested number of clusters.
    if len(centres) > num_clusters:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters + 1,
            seed=SEED,
            maxIter=_MAX_ITERATIONS,
            tol=_DISTANCE_TOLERANCE,
        )
        centres = [
            centre.tolist()
            for centre in kmeans.setFeaturesCol("load_shape")
            .fit(profiles)
            .clusterCenters()
        ]
    assignments, clusters = _refine_clusters(profiles, centres, num_clusters)

    def select_by_cluster(values: list[Column]) -> Column:
        return coalesce(
            *(
                when(col("cluster") == c.cluster, value)
                for c, value in zip(clusters, values)
            )
        )

    return assignments.select(
        "meter_id",
        "load_shape",
        select_by_cluster(
            [lit(cluster_no) for cluster_no in range(1, len(clusters) + 1)]
        ).alias("cluster_no"),
        select_by_cluster(
            [_distance_to_centroid(cluster.mean) for cluster in clusters]
        ).alias("centre_distance"),
    )


def _distance_to_centroid(centre: list[float]) -> Column:
    squared_diffs = zip_with(
        "load_shape", lit(np.array(centre)), lambda a, b: (a - b) * (a - b)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _refine_clusters(
    profiles: DataFrame, centres: list[list[float]], num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Run k-means iterations until the centroids converge, reseeding empty clusters where possible.

    Spark ML may return an empty cluster, which is reseeded with the profile farthest from its assigned
    centroid. Usually a single iteration confirms the Spark ML result.
    """
    for _ in range(_MAX_ITERATIONS):
        assignments = profiles.withColumn(
            "distances", array(*map(_distance_to_centroid, centres))
        ).withColumn("cluster", array_position("distances", array_min("distances")))
        summary = assignments.groupBy("cluster").agg(
            F.min("meter_id").alias("first_meter"),
            array(*(avg(col("load_shape")[hour]) for hour in HOURS_OF_DAY)).alias(
                "mean"
            ),
            F.max(struct(array_min("distances").alias("distance"), "load_shape")).alias(
                "farthest"
            ),
        )
        clusters = sorted(summary.collect(), key=lambda cluster: cluster.first_meter)
        max_shift = max(
            np.linalg.norm(np.subtract(c.mean, centres[c.cluster - 1]))
            for c in clusters
        )
        farthest = max(cluster.farthest for cluster in clusters)
        centres = [cluster.mean for cluster in clusters]
        if len(clusters) < num_clusters and farthest.distance > _DISTANCE_TOLERANCE:
            centres.append(farthest.load_shape)
        elif max_shift <= _DISTANCE_TOLERANCE:
            return assignments, clusters
    raise ConvergenceError(
        f"The clusters have not settled after {_MAX_ITERATIONS} passes."
    )
