"""Plans that report on POI traffic over time."""

from pyspark.sql import DataFrame, SparkSession

from swipeworks.reports import accesses, traffic
from swipeworks.sources.extracts import read_extract


def access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accesses and distinct cards by POI, year and month, including a grand total."""
    return traffic.compute_access_rollup(read_extract(spark, data_dir, "swipes"))


def busiest_pois_per_month(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the most visited POIs per month, with their share of that month's accesses."""
    return accesses.busiest_per_month(_read_day_counts(spark, data_dir), top)


def daily_access_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accesses per POI with a 7-day mean, year-to-date total and prior-year count."""
    return accesses.compute_access_trends(_read_day_counts(spark, data_dir))


def unusual_access_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a POI's access count deviates sharply from its recent same-weekday mean."""
    return accesses.find_anomalous_days(_read_day_counts(spark, data_dir))


def poi_idle_spells(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find long periods when a POI had no accesses, such as closures or reader failures."""
    return accesses.find_idle_periods(
        _read_day_counts(spark, data_dir), min_days=min_days
    )


def daily_accesses_without_double_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily swipes per POI before and after deduplicating double taps and resent swipes."""
    return traffic.count_deduplicated_visits(read_extract(spark, data_dir, "swipes"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each POI's access distribution by weekday and hour."""
    return traffic.compute_weekday_hour_profile(read_extract(spark, data_dir, "swipes"))


def peak_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per POI and year."""
    return traffic.find_peak_loads(read_extract(spark, data_dir, "swipes"))


def _read_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accesses.day_counts(read_extract(spark, data_dir, "swipes"))
