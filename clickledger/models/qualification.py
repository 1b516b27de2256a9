"""Predict whether an application is qualified from its publisher, bid, campaign and job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickledger.functions.measures import is_track
from clickledger.functions.times import utc_timestamp_literal
from clickledger.models.effects import CategoryEffects
from clickledger.operators.events import with_event_time

# Ordered from coarse to fine, so that a job's effect is the residual after its campaign's effect.
CATEGORICAL_COLUMNS = ("publisher_id", "bid", "campaign_id", "job_id")
OUTPUT_COLUMNS = (
    "create_time",
    "job_id",
    "campaign_id",
    "publisher_id",
    "event_time",
    "label",
)

# The prior variance of each category's effect on the log odds.
EFFECT_VARIANCE = 0.25


def get_labelled_applications(events: DataFrame) -> DataFrame:
    """Return qualified (`label` 1) and unqualified (`label` 0) applications with an event time."""
    return (
        with_event_time(events.filter(is_track("qualified") | is_track("unqualified")))
        .filter(col("event_time").isNotNull())
        .withColumn("label", is_track("qualified").cast("int"))
    )


def predict_qualification(events: DataFrame, cutoff_date: str) -> DataFrame:
    """Train on applications before `cutoff_date` and predict a `probability` for the rest."""
    labelled = get_labelled_applications(events)
    is_train = col("event_time") < utc_timestamp_literal(cutoff_date)
    model = CategoryEffects.fit(
        labelled.filter(is_train), CATEGORICAL_COLUMNS, EFFECT_VARIANCE
    )
    return model.score(labelled.filter(~is_train), "probability").select(
        *OUTPUT_COLUMNS, "probability"
    )
