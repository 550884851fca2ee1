"""Segment players by the local hours in which they play."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.clock import to_local_hour
from playtally.functions.masks import HOURS
from playtally.operators.minutes import aggregate_active_hours
from playtally.schemas import USER_DAY_KEY

NUM_SEGMENTS = 4
_SEEDS = range(5)


def build_hourly_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's ``active_minutes`` across games and a ``profile`` of the share in each of 24 local hours."""
    hourly_sums = ", ".join(
        f"sum(if(local_hour = {hour}, minutes, 0))" for hour in HOURS
    )
    return (
        aggregate_active_hours(events, USER_DAY_KEY)
        .select(
            "user_id",
            to_local_hour("hour").alias("local_hour"),
            F.bit_count("word").alias("minutes"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("minutes").alias("active_minutes"),
            F.expr(f"array({hourly_sums})").alias("profile"),
        )
        .withColumn(
            "profile",
            F.transform("profile", lambda minutes: minutes / F.col("active_minutes")),
        )
    )


def with_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add each user's k-means ``segment``, with segments numbered in order of peak hour.

    A fit that produces an empty cluster is retried with the next seed.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    # Unlike the block solver, the row solver handles fewer distinct profiles than segments.
    k_means = KMeans(
        k=num_segments, solver="row", maxIter=50, tol=1e-3, predictionCol="segment"
    )
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    segment_ids = np.argsort(
        np.argsort([centre.argmax() for centre in model.clusterCenters()])
    ).tolist()
    return (
        model.transform(features)
        .withColumn("segment", F.get(F.lit(segment_ids), "segment"))
        .drop("features")
    )


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's mean profile, user count and peak local hour."""
    means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    centres = segmented.groupBy("segment").agg(
        F.count("*").alias("users"), F.expr(f"array({means})").alias("centre")
    )
    return centres.withColumn(
        "peak_hour", F.array_position("centre", F.array_max("centre")) - 1
    )


def compute_centre_distances(segmented: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each user's segment and the squared Euclidean distance from their profile to its centre."""
    distance = F.expr(
        " + ".join(f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in HOURS)
    )
    return segmented.join(centres, "segment").select(
        "user_id", "active_minutes", "segment", distance.alias("distance")
    )
