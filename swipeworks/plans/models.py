"""Plans that train a model and return its predictions alongside the actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipeworks.models import card_type, forecast, next_poi, segments
from swipeworks.plans.defaults import HOLDOUT_YEAR
from swipeworks.reports.accesses import day_counts
from swipeworks.sources.extracts import read_extract


def forecast_daily_accesses(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Forecast each POI's daily access counts for `year` from the preceding five years."""
    return forecast.forecast_year(
        day_counts(read_extract(spark, data_dir, "swipes")), year
    )


def predict_card_type(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the card type from usage patterns for each card first used in `year` or later."""
    return card_type.backtest_card_types(
        read_extract(spark, data_dir, "swipes"), date(year, 1, 1)
    )


def predict_next_poi(
    spark: SparkSession, data_dir: str, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return top-3 predictions for the last POI of each card first used in `year` or later."""
    return next_poi.backtest_next_poi(
        read_extract(spark, data_dir, "swipes"), date(year, 1, 1)
    )


def segment_cards(
    spark: SparkSession, data_dir: str, num_segments: int = 8
) -> DataFrame:
    """Cluster the cards into visitor segments by the POIs that they visit."""
    return segments.segment_cards(read_extract(spark, data_dir, "swipes"), num_segments)
