"""Predict a card's type from its usage when the profile text doesn't specify it.

The model is a decision table that predicts the most frequent type among training cards with the
same feature values. With too few examples, it backs off to progressively fewer features, and
finally to the most frequent type overall.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, mode, when

from swipeworks.functions.cards import value_at_last_swipe
from swipeworks.functions.dates import to_epoch_seconds, is_valid_time
from swipeworks.operators.skew import aggregate_by_key
from swipeworks.sources.scratch import materialize

# Most predictive first. Each feature is clamped to a small range, and -1 means unknown.
_FEATURES = {
    "last_valid_day": "greatest(-1, least(4, coalesce(datediff(last_date, activation), -1)))",
    "quarter_days_used": "least(13, coalesce(seconds_used DIV 21600, -1))",
    "swipe_pairs": "least(6, swipe_count DIV 2)",
}
_MIN_EXAMPLES = 25


def build_usage_features(swipes: DataFrame) -> DataFrame:
    """Return one row per card with its `first_date`, recorded `actual_type` and usage features."""
    features = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    cards = aggregate_by_key(swipes, ["card_id"], _aggregate_card_usage)
    return cards.selectExpr("card_id", "first_date", "actual_type", *features)


def predict_types(training: DataFrame, cards: DataFrame) -> DataFrame:
    """Fit on `training` and add `predicted_type` to `cards`, both from `build_usage_features`."""
    type_mode = mode("actual_type", deterministic=True)
    columns, prediction_cols = cards.columns, []
    for depth in range(len(_FEATURES), 0, -1):
        feature_cols = list(_FEATURES)[:depth]
        prediction_col = f"answer_{depth}"
        decision_table = training.groupBy(*feature_cols).agg(
            when(count("*") >= _MIN_EXAMPLES, type_mode).alias(prediction_col)
        )
        # Safe to broadcast: the clamped features allow at most 630 combinations.
        cards = cards.join(broadcast(decision_table), feature_cols, "left")
        prediction_cols.append(prediction_col)
    global_mode = training.select(type_mode).scalar()
    return cards.select(
        *columns, coalesce(*prediction_cols, global_mode).alias("predicted_type")
    )


def backtest_card_types(swipes: DataFrame, cutoff: date) -> DataFrame:
    """Train on cards first used before `cutoff` and predict the type of the remaining cards."""
    cards = materialize(build_usage_features(swipes))
    is_training = col("first_date") < cutoff
    predictions = predict_types(cards.filter(is_training), cards.filter(~is_training))
    return predictions.select("card_id", "actual_type", "predicted_type")


def _aggregate_card_usage(swipes: DataFrame) -> DataFrame:
    timestamped = swipes.withColumn(
        "instant", when(is_valid_time(), to_epoch_seconds())
    )
    return timestamped.groupBy("card_id").agg(
        value_at_last_swipe("card_type").alias("actual_type"),
        F.expr("min(swipe_date) AS first_date"),
        F.expr("max(swipe_date) AS last_date"),
        F.expr("max(card_activation) AS activation"),
        F.expr("max(instant) - min(instant) AS seconds_used"),
        F.expr("count(*) AS swipe_count"),
    )
