"""Predict a card's next POI from historical transitions out of its current POI."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    row_number,
)

from swipeworks.operators.ordered import with_previous
from swipeworks.operators.skew import Lookup
from swipeworks.reports.traffic import parse_swipe_times
from swipeworks.sources.scratch import materialize

NUM_PREDICTIONS = 3

# Weight of the global popularity prior, in transitions per POI. Smooths estimates for rare POIs.
_PRIOR_TRANSITIONS = 30


def predict_next_pois(transitions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add `guess_1` to `guess_3` to `cards`, which holds the current `from_poi` of each `card_id`.

    `transitions` holds the `step_count` of each `(from_poi, to_poi)` pair seen in training; a first
    swipe has a null `from_poi`. Falls back to the most popular POIs if too few pairs are known.
    """
    popularity = transitions.groupBy("to_poi").agg(expr("sum(step_count) AS arrivals"))
    top_pois = [
        row.to_poi
        for row in popularity.sort(desc("arrivals"), "to_poi").take(NUM_PREDICTIONS)
    ]

    prior = (
        _PRIOR_TRANSITIONS
        * col("arrivals")
        / transitions.select(F.sum("step_count")).scalar()
    )
    rank_window = Window.partitionBy("from_poi").orderBy(desc("score"), "to_poi")
    candidates = (
        transitions.filter("from_poi IS NOT NULL")
        .join(popularity, "to_poi")
        .withColumn("score", col("step_count") + prior)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {NUM_PREDICTIONS}")
        .groupBy("from_poi")
        .agg(
            expr("sort_array(collect_list(struct(place, to_poi))).to_poi AS likeliest")
        )
    )
    fallback = lit(top_pois).cast("array<string>")
    ranked = array_union(coalesce("likeliest", array()), fallback)
    prediction_cols = [
        get(ranked, i).alias(f"guess_{i + 1}") for i in range(NUM_PREDICTIONS)
    ]
    joined = Lookup(candidates, ["from_poi"]).join(cards, "left", row_id="card_id")
    return joined.select(*cards.columns, *prediction_cols)


def backtest_next_poi(swipes: DataFrame, cutoff: date) -> DataFrame:
    """Train on cards first used before `cutoff` and predict the last POI of the remaining cards."""
    order_by = ["swipe_date", "instant", "seq"]
    card_window = "OVER (PARTITION BY card_id)"
    # One row per card and distinct transition keeps the window small, even for a heavily used card.
    card_transitions = (
        with_previous(parse_swipe_times(swipes), ["card_id"], order_by, ["poi_name"])
        .groupBy(
            "card_id", expr("previous.poi_name AS from_poi"), expr("poi_name AS to_poi")
        )
        .agg(
            expr("count(*) AS step_count"),
            expr("min(swipe_date) AS first_date"),
            expr("max(struct(instant, seq)) AS latest"),
        )
        .selectExpr(
            "*",
            f"min(first_date) {card_window} < DATE '{cutoff}' AS is_training",
            f"latest = max(latest) {card_window} AS is_last",
        )
    )
    # Group training cards under a null card_id, so one pass yields both the model and the test set.
    transitions = materialize(
        card_transitions.filter("is_training OR (is_last AND from_poi IS NOT NULL)")
        .groupBy(
            expr("IF(is_training, NULL, card_id) AS card_id"), "from_poi", "to_poi"
        )
        .agg(expr("sum(step_count) AS step_count"))
    )
    held_out = transitions.filter("card_id IS NOT NULL")
    test_set = held_out.selectExpr("card_id", "from_poi", "to_poi AS actual_poi")
    return predict_next_pois(transitions.filter("card_id IS NULL"), test_set).drop(
        "from_poi"
    )
