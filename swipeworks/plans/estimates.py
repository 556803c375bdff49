"""Plans that return approximate results within documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from swipeworks.reports import estimates
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.warehouse import Warehouse


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a card sketch per POI and year and estimate distinct cards from the stored sketches."""
    sketch_table = Warehouse.temporary(spark).card_sketches
    sketch_table.replace(
        estimates.card_sketches(read_extract(spark, data_dir, "swipes"))
    )
    return estimates.estimate_distinct_cards(sketch_table.read())


def approx_poi_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of cards shared by each pair of POIs."""
    return estimates.estimate_pair_overlaps(read_extract(spark, data_dir, "swipes"))


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantile of the time between swipes at consecutive POIs."""
    return estimates.estimate_transfer_quantiles(
        read_extract(spark, data_dir, "swipes")
    )


def approx_heavy_cards(
    spark: SparkSession, data_dir: str, inverse_support: int = 1_000
) -> DataFrame:
    """Find heavy hitters: cards, such as staff passes, with a disproportionate share of swipes."""
    return estimates.find_heavy_hitter_cards(
        read_extract(spark, data_dir, "swipes"), inverse_support
    )
