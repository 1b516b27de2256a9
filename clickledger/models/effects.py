"""Ridge logistic regression on categorical features, with one coefficient DataFrame per feature.

Features may have any cardinality, and each value has its own coefficient. Fitting uses block
coordinate descent: one Newton step updates all coefficients of one feature at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, least, lit, zeroifnull

from clickledger.functions.measures import total
from clickledger.operators.keyed import join_lookup
from clickledger.session import materialize

# Clip Newton steps, which overshoot when nearly all labels in a group are the same.
MAX_STEP_SIZE = 2.0
MIN_PROBABILITY = 1e-6


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(value, lit(high)))


def _predict_probability(intercept: float, feature_cols: Sequence[str]) -> Column:
    log_odds = sum(
        (zeroifnull(f"{feature}_effect") for feature in feature_cols), lit(intercept)
    )
    return _clip(1 / (1 + exp(-log_odds)), MIN_PROBABILITY, 1 - MIN_PROBABILITY)


@dataclass(frozen=True)
class CategoryEffects:
    """Fitted model: a log-odds intercept and a DataFrame of additive effects for each feature."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        prior_variance: float,
        iterations: int = 2,
    ) -> "CategoryEffects":
        """Fit on rows with a 0/1 `label`. `prior_variance` is the variance of each effect's prior."""
        counts_df = materialize(
            train_df.groupBy(*feature_cols)
            .agg(count("*").alias("rows"), F.sum("label").alias("hits"))
            .withColumns({f"{feature}_effect": lit(0.0) for feature in feature_cols})
        )
        num_rows, num_positives = counts_df.agg(total("rows"), total("hits")).first()
        intercept = math.log((num_positives + 1) / (num_rows - num_positives + 1))
        probability = _predict_probability(intercept, feature_cols)
        expected = col("rows") * probability
        effects = {}
        for feature in list(feature_cols) * (iterations if num_rows else 0):
            effect = F.max(f"{feature}_effect")
            gradient = F.sum(col("hits") - expected) - effect / prior_variance
            step = gradient / (F.sum(expected * (1 - probability)) + 1 / prior_variance)
            updated_effect = (
                effect + _clip(step, -MAX_STEP_SIZE, MAX_STEP_SIZE)
            ).alias(f"{feature}_effect")
            effects[feature] = counts_df.groupBy(feature).agg(updated_effect)
            other_effects_df = counts_df.drop(f"{feature}_effect")
            counts_df = materialize(
                join_lookup(
                    other_effects_df, effects[feature], [feature], nulls_match=True
                )
            )
        return cls(intercept, effects)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1, strictly between 0 and 1. Unseen values have no effect."""
        scored_df = df
        for feature, effects_df in self.effects.items():
            scored_df = join_lookup(scored_df, effects_df, [feature], nulls_match=True)
        return scored_df.select(
            *df.columns,
            _predict_probability(self.base, list(self.effects)).alias(output_col),
        )
