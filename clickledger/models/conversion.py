"""Model conversions as clicks * overall conversion rate * job factor * publisher factor.

This is a Poisson model with a gamma prior around 1 on each factor. Job and publisher factors are
fitted alternately, so a publisher is not credited for showing jobs that convert well everywhere.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import count_track, is_track, total
from clickledger.functions.times import utc_date
from clickledger.operators.events import with_event_time
from clickledger.operators.keyed import broadcast_if_small, join_lookup
from clickledger.session import cached, materialize

JOB_PUBLISHER_KEYS = ("job_id", "publisher_id")

# For predictions, a job or publisher needs a few conversions before its data outweighs the prior.
PREDICTION_PRIOR = 5.0
PREDICTION_ITERATIONS = 3


@dataclass(frozen=True)
class ConversionFactors:
    """Fitted conversion model. Factors are stored in DataFrames to support high-cardinality ids."""

    clicks: int
    conversions: int
    jobs: DataFrame
    publishers: DataFrame

    def expected(self, counts_df: DataFrame) -> DataFrame:
        """Add a strictly positive `expected_conversions` column. Unseen ids get a factor of 1."""
        rate = max(self.conversions, 0.5) / max(self.clicks, 1)
        scored_df = join_lookup(counts_df, self.jobs, ["job_id"])
        factors_df = self.publishers.select("publisher_id", "factor")
        scored_df = join_lookup(scored_df, factors_df, ["publisher_id"])
        scored_df = scored_df.fillna(1.0, subset=["job_factor", "factor"])
        expected = col("clicks") * rate * col("job_factor") * col("factor")
        return scored_df.select(
            *counts_df.columns, expected.alias("expected_conversions")
        )


def count_clicks_and_conversions(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count clicks and conversions per job and publisher, dropping groups with no clicks."""
    return (
        events.filter(
            all_not_null(*JOB_PUBLISHER_KEYS)
            & (is_track("click") | is_track("conversion"))
        )
        .groupBy(*extra_keys, *JOB_PUBLISHER_KEYS)
        .agg(
            count_track("click").alias("clicks"),
            count_track("conversion").alias("conversions"),
        )
        .filter(col("clicks") > 0)
    )


def fit_factors(
    counts_df: DataFrame, iterations: int, prior: float
) -> ConversionFactors:
    """Fit the model on one row of `clicks` and `conversions` per job and publisher.

    The input is partitioned by job once. As long as the publisher factors can be broadcast, each
    iteration shuffles only per-publisher partial sums.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with cached(
        counts_df.repartition("job_id").sortWithinPartitions("job_id")
    ) as partitioned_df:
        publishers_df = materialize(
            partitioned_df.groupBy("publisher_id")
            .agg(
                F.sum("clicks").alias("clicks"),
                F.sum("conversions").alias("conversions"),
            )
            .withColumn("factor", lit(1.0))
        )
        num_publishers, clicks, conversions = publishers_df.agg(
            count("*"), total("clicks"), total("conversions")
        ).first()
        baseline_conversions = col("clicks") * (conversions / max(clicks, 1))
        job_window = Window.partitionBy("job_id")
        job_factor = (prior + F.sum("conversions").over(job_window)) / (
            prior + F.sum(baseline_conversions * col("factor")).over(job_window)
        )
        publisher_factor = (prior + F.sum("conversions")) / (
            prior + F.sum(baseline_conversions * col("job_factor"))
        )
        for _ in range(iterations):
            factors_df = broadcast_if_small(
                publishers_df.select("publisher_id", "factor"), num_publishers
            )
            weighted_df = partitioned_df.join(factors_df, "publisher_id").withColumn(
                "job_factor", job_factor
            )
            publishers_df = materialize(
                weighted_df.groupBy("publisher_id").agg(
                    F.sum("clicks").alias("clicks"),
                    F.sum("conversions").alias("conversions"),
                    publisher_factor.alias("factor"),
                )
            )
    jobs_df = weighted_df.groupBy("job_id").agg(F.max("job_factor").alias("job_factor"))
    return ConversionFactors(clicks, conversions, jobs_df, publishers_df)


def expected_conversions(events: DataFrame, cutoff_date: str) -> DataFrame:
    """Train on days before `cutoff_date`, then score each job, publisher and day on or after it."""
    timestamped_df = with_event_time(events).filter(col("event_time").isNotNull())
    daily_df = materialize(
        count_clicks_and_conversions(
            timestamped_df, utc_date("event_time").alias("dates")
        )
    )
    is_history = col("dates") < lit(cutoff_date).cast("date")
    train_df = (
        daily_df.filter(is_history)
        .groupBy(*JOB_PUBLISHER_KEYS)
        .agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    )
    model = fit_factors(train_df, PREDICTION_ITERATIONS, PREDICTION_PRIOR)
    return model.expected(daily_df.filter(~is_history))
