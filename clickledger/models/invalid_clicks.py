"""Invalid click scoring for each date, job and publisher.

Invoice disputes must be explainable, so the score uses three signals that a publisher can verify,
each reported alongside it. Where verdicts exist, a backtest fits weights for each signal and
publisher, and evaluates them on later verdicts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import (
    click_bid,
    count_track,
    is_track,
    sum_spend,
    total,
)
from clickledger.functions.times import DAY, MINUTE, period_number, utc_date
from clickledger.models.effects import CategoryEffects
from clickledger.operators.billing import get_latest_verdicts
from clickledger.operators.events import with_event_time
from clickledger.operators.keyed import join_lookup
from clickledger.operators.ordering import with_running_sum, range_partition
from clickledger.schema import DAILY_CLICK_KEY
from clickledger.session import materialize

# Legitimate traffic peaks at a few times its daily mean. A minute counts as click flooding only if
# it exceeds that peak by this many Poisson standard deviations (six clicks at low traffic).
PEAK_TO_MEAN = 5
FLOOD_DEVIATIONS = 5

# Some jobs naturally convert poorly, so the shortfall is measured against this fraction of the
# overall conversion rate, and its contribution to the score is capped at this weight.
LOW_CONVERSION_RATIO = 0.5
SHORTFALL_WEIGHT = 0.4

# The prior variance of an effect on the log odds of an invalid verdict.
EFFECT_VARIANCE = 1.0


def _compute_daily_features(events: DataFrame) -> DataFrame:
    """Aggregate features by date, job and publisher. The only window runs on per-minute rows."""
    repeats = when(
        col("create_time").isNotNull() & (col("clicks") > 1), col("clicks") - 1
    )
    sum_exprs = [total(name).alias(name) for name in ("clicks", "conversions")]
    per_minute = (
        with_event_time(events.filter(is_track("click") | is_track("conversion")))
        .filter(all_not_null("job_id", "publisher_id", "event_time"))
        .withColumn("dates", utc_date("event_time"))
        .groupBy(
            *DAILY_CLICK_KEY,
            period_number("event_time", MINUTE).alias("minute"),
            "create_time",
        )
        .agg(
            count_track("click").alias("clicks"),
            count_track("conversion").alias("conversions"),
            F.sum(click_bid()).alias("bids"),
        )
        .groupBy(*DAILY_CLICK_KEY, "minute")
        .agg(*sum_exprs, total(repeats).alias("repeats"), F.sum("bids").alias("bids"))
        .withColumn("fresh", col("clicks") - col("repeats"))
    )
    peak = (
        F.sum("fresh").over(Window.partitionBy(*DAILY_CLICK_KEY))
        * PEAK_TO_MEAN
        * MINUTE
        / DAY
    )
    return (
        per_minute.withColumn(
            "flood", col("fresh") > peak + FLOOD_DEVIATIONS * sqrt(peak + 1)
        )
        .groupBy(*DAILY_CLICK_KEY)
        .agg(
            *sum_exprs,
            sum_spend("bids").alias("spend"),
            total("repeats").alias("repeated_clicks"),
            total(when(col("flood"), col("fresh"))).alias("flood_clicks"),
        )
        .filter(col("clicks") > 0)
    )


def score_clicks(events: DataFrame) -> DataFrame:
    """Compute `invalid_score` (0 to 1) and disputed spend for each date, job and publisher.

    Only duplicate and flood clicks are disputed, at the day's mean cost per click. A conversion
    shortfall raises the score but does not prove that any individual click is invalid.
    """
    features = materialize(_compute_daily_features(events))
    overall_rate = features.agg(
        try_divide(F.sum("conversions"), F.sum("clicks"))
    ).scalar()
    min_expected = col("clicks") * overall_rate * LOW_CONVERSION_RATIO
    shortfall = greatest(min_expected - col("conversions"), lit(0))
    suspect_share = (col("repeated_clicks") + col("flood_clicks")) / col("clicks")
    valid_score = (1 - suspect_share) * (
        1 - SHORTFALL_WEIGHT * col("conversion_shortfall")
    )
    return features.withColumn(
        "conversion_shortfall", shortfall / (min_expected + 1)
    ).withColumns(
        {
            "invalid_score": 1 - valid_score,
            "disputed_spend": col("spend") * suspect_share,
        }
    )


def _with_dispute_rates(scored: DataFrame) -> DataFrame:
    """Add precision (`hit_rate`) and recall (`caught_share`) at each row's `score` threshold."""
    thresholds = scored.groupBy((-col("score")).alias("level")).agg(
        count("*").alias("rows"), F.sum("label").alias("hits")
    )
    partitioned = materialize(range_partition(thresholds, ["level"]))
    predicted_positives, true_positives = (
        with_running_sum(partitioned, [], ["level"], col(value), name).select(
            "level", name
        )
        for value, name in (("rows", "flagged"), ("hits", "caught"))
    )
    rates = predicted_positives.join(true_positives, "level").select(
        (-col("level")).alias("score"),
        (col("caught") / col("flagged")).alias("hit_rate"),
        try_divide("caught", partitioned.agg(F.sum("hits")).scalar()).alias(
            "caught_share"
        ),
    )
    return join_lookup(scored, rates, ["score"], "inner")


def backtest_scores(
    events: DataFrame, verdicts: DataFrame, cutoff_date: str
) -> DataFrame:
    """Train on verdicts for dates before `cutoff_date` and score labelled rows on or after it."""
    verdict = col("verdict")
    labels = get_latest_verdicts(verdicts).filter(verdict.isin("valid", "invalid"))
    signals = {
        "has_flood": col("flood_clicks") > 0,
        "has_repeats": col("repeated_clicks") > 0,
        "unconverted_size": when(col("conversions") == 0, floor(log2("clicks"))),
    }
    labelled = materialize(
        _compute_daily_features(events)
        .join(labels, list(DAILY_CLICK_KEY))
        .withColumns(signals | {"label": (verdict == "invalid").cast("int")})
    )
    is_train = col("dates") < lit(cutoff_date).cast("date")
    categorical_cols = ["publisher_id", *signals]
    model = CategoryEffects.fit(
        labelled.filter(is_train), categorical_cols, EFFECT_VARIANCE
    )
    output_cols = [
        "job_id",
        "publisher_id",
        "dates",
        "clicks",
        "spend",
        "label",
        "score",
    ]
    scored = model.score(labelled.filter(~is_train), "score").select(*output_cols)
    return _with_dispute_rates(materialize(scored))
