"""Test the models against simple baselines on held-out data and check for target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from swipeworks.models import card_type, forecast, next_poi, segments
from swipeworks.plans import models as plans
from swipeworks.plans.common_sql import LAST_SWIPES, TIMED
from swipeworks.reports.accesses import day_counts
from swipeworks.sources.extracts import read_extract
from tests.support import rows, sql_rows, swipe, swipes_frame, values

CUTOFF = date(2019, 1, 1)

FORECAST_DAYS_SQL = """
    WITH pois AS (
        SELECT poi_name, count(*) FILTER (year(swipe_date) = 2018) / 365 AS baseline FROM swipes
        WHERE poi_name IS NOT NULL AND year(swipe_date) BETWEEN 2014 AND 2018 GROUP BY ALL),
    days AS (SELECT *, DATE '2019-01-01' + range::INT AS swipe_date FROM pois, range(365))
    SELECT poi_name, swipe_date, count(seq), baseline
    FROM days LEFT JOIN swipes USING (poi_name, swipe_date) GROUP BY ALL"""

CARD_TYPES_SQL = f"""
    WITH {LAST_SWIPES}
    SELECT card_id, l.card_type, min(swipe_date) < '{CUTOFF}'
    FROM swipes JOIN last_swipes l USING (card_id) GROUP BY ALL"""

POSITIONED_SWIPES_CTE = f"""{TIMED},
    placed AS (
        SELECT *, min(swipe_date) OVER card < '{CUTOFF}' AS is_training, count(*) OVER card AS used,
               row_number() OVER (card ORDER BY instant DESC, seq DESC) = 1 AS is_last
        FROM timed WINDOW card AS (PARTITION BY card_id)),
    cases AS (FROM placed WHERE is_last AND used > 1 AND NOT is_training)"""


@pytest.mark.parametrize(
    ("folder", "limit"), [("medium_dir", 1.05), ("large_dir", 0.9)]
)
def test_forecast_error_is_bounded_relative_to_prior_year_mean_baseline(
    spark, request, folder, limit
):
    data_dir = request.getfixturevalue(folder)
    predictions = rows(plans.forecast_daily_accesses(spark, data_dir))
    expected = sql_rows(data_dir, FORECAST_DAYS_SQL)
    assert [row[:3] for row in predictions] == [row[:3] for row in expected]
    assert all(0 <= row[3] < np.inf for row in predictions)
    model_error, baseline_error = (
        sum((r[3] - r[2]) ** 2 for r in result) for result in (predictions, expected)
    )
    assert model_error <= limit * baseline_error


def test_forecast_ignores_data_from_forecast_year_onward(spark, odd_dir):
    counts = day_counts(read_extract(spark, odd_dir, "swipes"))
    with_future_data, without_future_data = (
        values(forecast.forecast_year(df, 2019), "forecast")
        for df in (counts, counts.where("year(swipe_date) < 2019"))
    )
    assert any(with_future_data)
    assert with_future_data == pytest.approx(without_future_data)


def test_card_type_model_beats_majority_class_baseline(spark, medium_dir):
    cards = pd.DataFrame(
        sql_rows(medium_dir, CARD_TYPES_SQL), columns=["card", "type", "is_training"]
    )
    held_out = cards[~cards.is_training]
    predictions = rows(plans.predict_card_type(spark, medium_dir))
    assert [row[:2] for row in predictions] == list(
        zip(held_out.card, held_out.type, strict=True)
    )
    baseline = (held_out.type == cards[cards.is_training].type.mode()[0]).mean()
    assert (
        np.mean([actual == predicted for _, actual, predicted in predictions])
        >= baseline + 0.1
    )


def test_card_type_model_has_no_target_leakage(spark, odd_dir):
    held_out = [
        card
        for card, _, is_training in sql_rows(odd_dir, CARD_TYPES_SQL)
        if not is_training
    ]
    swipes = read_extract(spark, odd_dir, "swipes")
    masked_type = when(col("card_id").isin(held_out), "?").otherwise(col("card_type"))
    with_labels, without_labels = (
        rows(card_type.backtest_card_types(df, CUTOFF), "card_id", "predicted_type")
        for df in (swipes, swipes.withColumn("card_type", masked_type))
    )
    assert len(with_labels) == len(held_out) > 0
    assert with_labels == without_labels


def test_next_poi_model_beats_popularity_baseline(spark, medium_dir):
    predictions = rows(plans.predict_next_poi(spark, medium_dir))
    held_out = sql_rows(
        medium_dir, f"WITH {POSITIONED_SWIPES_CTE} SELECT card_id, poi_name FROM cases"
    )
    assert [row[:2] for row in predictions] == held_out
    popularity_query = f"WITH {POSITIONED_SWIPES_CTE} SELECT -count(*), poi_name FROM placed WHERE is_training GROUP BY ALL"
    ranked_pois = [name for _, name in sql_rows(medium_dir, popularity_query)]
    assert all(len(set(row[2:]) & set(ranked_pois)) == 3 for row in predictions)
    baseline = np.mean([actual in ranked_pois[:3] for _, actual in held_out])
    assert np.mean([row[1] in row[2:] for row in predictions]) >= baseline + 0.05


def test_next_poi_model_has_no_target_leakage(spark, odd_dir):
    target_seqs = [
        seq
        for (seq,) in sql_rows(
            odd_dir, f"WITH {POSITIONED_SWIPES_CTE} SELECT seq FROM cases"
        )
    ]
    swipes = read_extract(spark, odd_dir, "swipes")
    masked_poi = when(col("seq").isin(target_seqs), "?").otherwise(col("poi_name"))
    with_labels, without_labels = (
        rows(next_poi.backtest_next_poi(df, CUTOFF).drop("actual_poi"))
        for df in (swipes, swipes.withColumn("poi_name", masked_poi))
    )
    assert len(with_labels) == len(target_seqs) > 0
    assert with_labels == without_labels


def test_predictions_are_null_only_when_training_data_is_insufficient(spark):
    held_out = [swipe("new", poi, "2020-01-01") for poi in "XY"]
    without_training = swipes_frame(spark, held_out)
    with_training = swipes_frame(spark, [*held_out, swipe("old", "A")])
    assert rows(card_type.backtest_card_types(without_training, CUTOFF)) == [
        ("new", "24", None)
    ]
    assert rows(card_type.backtest_card_types(with_training, CUTOFF)) == [
        ("new", "24", "24")
    ]
    assert rows(next_poi.backtest_next_poi(without_training, CUTOFF)) == [
        ("new", "Y", None, None, None)
    ]
    assert rows(next_poi.backtest_next_poi(with_training, CUTOFF)) == [
        ("new", "Y", "A", None, None)
    ]


def test_segments_converge_and_explain_variance(spark, medium_dir):
    swipes = pd.read_parquet(f"{medium_dir}/swipes.parquet")
    visits = swipes.groupby(["card_id", "poi_name"]).size().unstack(fill_value=0)
    result = (
        plans.segment_cards(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("card_id")
    )
    assert result.swipe_count.sort_index().equals(visits.sum(axis=1).sort_index())

    shares = visits.div(visits.sum(axis=1), axis=0).to_numpy()
    labels = result.segment[visits.index].to_numpy()
    assert set(labels) == set(range(8))
    centroids = np.array(
        [shares[labels == segment].mean(axis=0) for segment in range(8)]
    )
    nearest = ((centroids**2).sum(axis=1) - 2 * shares @ centroids.T).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.85 * shares.var(
        axis=0
    ).sum() * len(shares)


@pytest.mark.parametrize("cards", [0, 1, 3])
def test_fewer_cards_than_segments(spark, cards):
    records = [
        swipe(str(card), poi) for card in range(cards) for poi in ("", None, str(card))
    ]
    result = segments.segment_cards(swipes_frame(spark, records))
    assert values(result, "swipe_count") == cards * [2]
    assert len(set(values(result, "segment"))) == cards


def test_poi_shares_are_exact_for_card_with_million_swipes(spark):
    swipes = spark.range(1_000_100).selectExpr(
        "'staff' AS card_id", "IF(id < 100, concat('rare ', id), 'gate') AS poi_name"
    )
    [card] = segments.compute_poi_shares(swipes).collect()
    assert card.shares.toArray().tolist() == [1_000_000 / 1_000_100] + 100 * [
        1 / 1_000_100
    ]
