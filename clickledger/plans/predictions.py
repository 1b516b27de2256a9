"""Scores, segments and predictions from models trained on stored events."""

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import conversion
from clickledger.models.forecast import HALF_LIFE_DAYS, forecast_week
from clickledger.models.invalid_clicks import backtest_scores, score_clicks
from clickledger.models.qualification import predict_qualification
from clickledger.models.recommendations import recommend_publishers
from clickledger.models.segments import segment_jobs
from clickledger.plans.inputs import read_input_table, read_stored_events

# Default train/test split: models train on events before this date and predict from it onward.
CUTOFF = "2025-06-23"


def publisher_adjusted_conversion(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each publisher's conversion factor (1 is average), adjusted for its job mix."""
    pair_counts = conversion.count_clicks_and_conversions(
        read_stored_events(spark, data_dir)
    )
    return conversion.fit_factors(pair_counts, iterations, prior=1.0).publishers


def conversion_count_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict conversions from clicks per day, job and publisher, alongside the actuals."""
    return conversion.expected_conversions(read_stored_events(spark, data_dir), cutoff)


def qualified_application_model(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each application's qualification probability from publisher, campaign, job and bid."""
    return predict_qualification(read_stored_events(spark, data_dir), cutoff)


def campaign_click_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each campaign's clicks for the week starting at `cutoff`, alongside the actuals."""
    return forecast_week(read_stored_events(spark, data_dir), cutoff, half_life_days)


def publisher_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, picks: int = 3
) -> DataFrame:
    """Recommend publishers that each job does not use yet, based on clicks for similar jobs."""
    return recommend_publishers(read_stored_events(spark, data_dir), cutoff, picks)


def job_traffic_segments(
    spark: SparkSession, data_dir: str, segments: int = 6, minimum_clicks: int = 20
) -> DataFrame:
    """Cluster jobs by their hour-of-day click distribution."""
    return segment_jobs(read_stored_events(spark, data_dir), segments, minimum_clicks)


def invalid_click_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invalid-click score and the spend to dispute per day, job and publisher."""
    return score_clicks(read_stored_events(spark, data_dir))


def invalid_click_backtest(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Backtest dispute precision and recall at each score threshold against later verdicts."""
    verdicts = read_input_table(spark, data_dir, "click_verdicts")
    return backtest_scores(read_stored_events(spark, data_dir), verdicts, cutoff)
