"""K-means segmentation of jobs by their click distribution over the hours of the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    lit,
    when,
    zip_with,
)

from clickledger.functions.measures import total
from clickledger.functions.times import utc_hour
from clickledger.operators.events import filter_valid_clicks
from clickledger.schema import empty_frame
from clickledger.session import materialize

SEGMENT_FIELDS = {
    "job_id": "bigint",
    "clicks": "bigint",
    "segment": "int",
    "squared_distance": "double",
}


def build_hourly_profiles(events: DataFrame, min_clicks: int) -> DataFrame:
    """Build a `profile` of 24 hourly click shares for each job with at least `min_clicks`."""
    clicks = F.sum("clicks")
    shares = [
        total(when(col("hours") == hour, col("clicks"))) / clicks for hour in range(24)
    ]
    return (
        filter_valid_clicks(events, "job_id")
        .groupBy("job_id", utc_hour("event_time").alias("hours"))
        .agg(count("*").alias("clicks"))
        .groupBy("job_id")
        .agg(clicks.alias("clicks"), array(*shares).alias("profile"))
        .filter(col("clicks") >= min_clicks)
    )


def segment_jobs(
    events: DataFrame, num_segments: int, min_clicks: int, seed: int = 1
) -> DataFrame:
    """Assign each job to a segment and compute its squared distance to the segment centroid."""
    profiles = materialize(build_hourly_profiles(events, min_clicks))
    if profiles.isEmpty():
        return empty_frame(events.sparkSession, SEGMENT_FIELDS)
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, predictionCol="segment").fit(
        features
    )
    predictions = model.transform(features)
    centroid = vector_to_array(Summarizer.mean(col("features")))
    # Small enough to broadcast: one row per segment.
    centroids = broadcast(predictions.groupBy("segment").agg(centroid.alias("mean")))
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    segmented = predictions.join(centroids, "segment").withColumn(
        "squared_distance", squared_distance
    )
    return segmented.select(*SEGMENT_FIELDS)
