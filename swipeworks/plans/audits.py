"""Plans that run data quality checks on the exports and the stored swipes."""

from pyspark.sql import DataFrame, SparkSession

from swipeworks.reports import audits
from swipeworks.sources.extracts import read_extract


def poi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every POI name in the flat swipes or the POI documents, with its file years."""
    return audits.build_poi_catalog(
        read_extract(spark, data_dir, "swipes"),
        read_extract(spark, data_dir, "poi_docs"),
    )


def card_profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each profile text to its card type, flagging unknown or ambiguous profiles."""
    return audits.map_profiles_to_types(_read_swipe_lines(spark, data_dir))


def export_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's date formats, with the number of unparseable dates per format."""
    return audits.summarize_date_formats(_read_swipe_lines(spark, data_dir))


def overwritten_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that are overwritten during a load by a later line with the same swipe key."""
    return audits.find_overwritten_lines(_read_swipe_lines(spark, data_dir))


def poi_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find POI names whose document keys collide because spaces are stripped from keys."""
    return audits.find_poi_key_collisions(read_extract(spark, data_dir, "swipes"))


def poi_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled POI names, each with the canonical name that its swipes belong to."""
    return audits.find_poi_name_variants(read_extract(spark, data_dir, "swipes"))


def split_card_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose swipes span multiple files or have conflicting types or activation dates."""
    return audits.find_split_card_histories(read_extract(spark, data_dir, "swipes"))


def misfiled_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count swipes stored in a different year's file."""
    return audits.count_misfiled_swipes(read_extract(spark, data_dir, "swipes"))


def swipes_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swipes made before a card's activation or after its latest possible expiry."""
    return audits.find_swipes_outside_validity(read_extract(spark, data_dir, "swipes"))


def simultaneous_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which the same card was swiped at multiple POIs."""
    return audits.find_simultaneous_swipes(read_extract(spark, data_dir, "swipes"))


def silent_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: consecutive days on which a reader had no swipes although its POI was busy."""
    return audits.find_reader_outages(read_extract(spark, data_dir, "swipes"))


def _read_swipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "swipe_lines")
