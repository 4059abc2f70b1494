"""K-means segmentation of users by listening behaviour."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    when,
)

from playmart.functions.conditions import PAID, at_level
from playmart.functions.times import weekday
from playmart.operators.events import user_plays
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_log

logger = logging.getLogger(__name__)

FEATURES = ("log_plays", "variety", "paid_share", "weekend_share")
SATURDAY = 5
MAX_FIT_ATTEMPTS = 10


def listener_features(log: DataFrame) -> DataFrame:
    """Compute each user's log play count, distinct artists per play, and paid and weekend shares."""
    play_count = count("*")
    plays_by_user = user_plays(log).groupBy("user_id")
    return plays_by_user.agg(
        F.log(play_count).alias("log_plays"),
        (count_distinct("artist") / play_count).alias("variety"),
        (count_if(at_level(PAID)) / play_count).alias("paid_share"),
        (count_if(weekday("ts") >= SATURDAY) / play_count).alias("weekend_share"),
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on distinct weighted points, retrying with a new seed if a cluster is empty."""
    for seed in range(MAX_FIT_ATTEMPTS):
        # k-means|| gives better clusters, but only random initialisation guarantees k centres.
        init_mode = "k-means||" if seed < MAX_FIT_ATTEMPTS / 2 else "random"
        model = KMeans(
            k=num_segments,
            seed=seed,
            initMode=init_mode,
            maxIter=100,
            tol=0.005,
            weightCol="count",
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model


def segment_listeners(log: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's features and k-means ``segment``, fitted after scaling to unit variance."""
    users = materialize(listener_features(log), "listeners")
    stddevs = (when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES)
    num_distinct, *scales = users.agg(count_distinct(*FEATURES), *stddevs).first()
    if num_distinct < 2:
        return users.withColumn("segment", lit(0))

    scaled = (col(name) / scale for name, scale in zip(FEATURES, scales) if scale)
    vector = array_to_vector(array(*scaled))
    points = materialize(users.groupBy(*FEATURES).count(), "points")
    model = _fit_kmeans(
        points.withColumn("features", vector), min(num_segments, num_distinct)
    )
    predictions = model.transform(users.withColumn("features", vector))
    return predictions.select(*users.columns, col("prediction").alias("segment"))


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the user count and feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("users"), *means)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by volume, variety, paid usage and weekend usage."""
    segmented = segment_listeners(read_log(spark, data_dir))
    for segment in sorted(describe_segments(segmented).collect()):
        logger.info("Segment: %s", segment.asDict())
    return segmented
