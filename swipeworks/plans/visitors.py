"""Plans that report on card usage, visitor journeys and travel companions."""

from pyspark.sql import DataFrame, SparkSession

from swipeworks.reports import companions, journeys, usage
from swipeworks.sources.extracts import read_extract


def card_usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize yearly usage of the 24-, 48- and 72-hour cards."""
    return usage.summarize_usage_by_type(read_extract(spark, data_dir, "swipes"))


def frequent_poi_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of POIs frequently visited on the same card, as candidates for combined tickets."""
    return usage.find_frequent_poi_sets(read_extract(spark, data_dir, "swipes"))


def poi_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and mean duration of same-day transitions between POIs."""
    return journeys.summarize_transitions(read_extract(spark, data_dir, "swipes"))


def top_day_routes(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the most common single-day card routes."""
    return journeys.top_day_routes(read_extract(spark, data_dir, "swipes"), size)


def poi_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each POI's centrality in the visitor flow graph."""
    return journeys.compute_flow_rank(read_extract(spark, data_dir, "swipes"))


def companion_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card pairs swiped on the same reader within seconds of each other at several POIs."""
    return companions.find_companion_pairs(read_extract(spark, data_dir, "swipes"))


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify families and tour groups as connected components of companion pairs."""
    return companions.find_travel_parties(companion_cards(spark, data_dir))
