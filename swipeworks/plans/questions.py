"""Plans for the three standard queries, run for one parameter set, all values or each request."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipeworks import schemas
from swipeworks.jobs import lookups
from swipeworks.jobs.calendar import calendar_days
from swipeworks.jobs.card_documents import to_card_chunks, card_entries
from swipeworks.jobs.poi_documents import poi_entries, poi_entry_days
from swipeworks.operators.skew import get_fan_out
from swipeworks.plans.defaults import (
    AMPHITHEATRE,
    BASILICA,
    CASTLE,
    LANTERN_HOUSE,
    REPORT_DAY,
    REPORT_MONTH,
    REPORT_YEAR,
    RIVER_TOUR,
    TOWER,
)
from swipeworks.plans.documents import poi_day_lookup
from swipeworks.reports import accesses, requests, two_pois
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.scratch import materialize_in_buckets
from swipeworks.sources.warehouse import Warehouse


def daily_accesses(
    spark: SparkSession,
    data_dir: str,
    poi: str = AMPHITHEATRE,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Return a POI's daily access counts for one month, including days with no accesses."""
    return accesses.daily_accesses(
        _read_document_day_counts(spark, data_dir), poi, year, month
    )


def daily_accesses_full_calendar(
    spark: SparkSession,
    data_dir: str,
    poi: str = LANTERN_HOUSE,
    year: int = 2020,
    month: int = 7,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Join a POI's daily counts for one month onto a full calendar (default: the standard one)."""
    days = calendar_days(spark) if calendar is None else calendar
    return accesses.daily_accesses(
        _read_document_day_counts(spark, data_dir), poi, year, month, days
    )


def daily_accesses_from_lookup(
    spark: SparkSession,
    data_dir: str,
    poi: str = AMPHITHEATRE,
    year: int = REPORT_YEAR,
    month: int = REPORT_MONTH,
) -> DataFrame:
    """Build the daily lookup and read a POI's daily counts from it instead of the documents."""
    return accesses.daily_accesses(poi_day_lookup(spark, data_dir), poi, year, month)


def poi_day_swipes(
    spark: SparkSession, data_dir: str, poi: str = AMPHITHEATRE, day: date = REPORT_DAY
) -> DataFrame:
    """Return the individual swipes at `poi` on `day`."""
    entries = poi_entries(read_extract(spark, data_dir, "poi_docs"))
    matching_entries = entries.filter(
        (col("poi_name") == poi) & (col("swipe_date") == day)
    )
    return matching_entries.select(
        "doc_id", "position", "swipe_time", "card_id", "poi_device"
    )


def daily_accesses_all_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access counts for every POI and calendar day, including days with no accesses."""
    return accesses.build_daily_series(_read_swipe_day_counts(spark, data_dir))


def requested_daily_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily access counts for each requested POI and month."""
    report_requests = read_extract(spark, data_dir, "report_requests")
    return requests.answer_daily(
        report_requests, _read_swipe_day_counts(spark, data_dir)
    )


def least_visited(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the least visited POIs on `day`, excluding POIs with no accesses."""
    return accesses.least_visited(_read_document_day_counts(spark, data_dir), day)


def least_visited_with_zeros(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the least visited POIs on `day`, including zero counts for POIs from any year."""
    documents = read_extract(spark, data_dir, "poi_docs")
    return accesses.least_visited(
        accesses.day_counts(poi_entry_days(documents)), day, documents
    )


def least_visited_from_lookup(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the daily lookup and return the POIs with the lowest nonzero count on `day`."""
    return accesses.least_visited(poi_day_lookup(spark, data_dir), day)


def least_visited_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least visited POIs per day, excluding POIs with no accesses that day."""
    return accesses.least_visited_per_day(_read_swipe_day_counts(spark, data_dir))


def least_visited_every_day_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least visited POIs per calendar day, including zeros for POIs from any year."""
    series = daily_accesses_all_pois(spark, data_dir).select(
        "date", "poi_name", "access_count"
    )
    return accesses.least_visited_per_day(series, "date")


def requested_least_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least visited POIs for each requested date."""
    report_requests = read_extract(spark, data_dir, "report_requests")
    return requests.answer_least_visited(
        report_requests, _read_swipe_day_counts(spark, data_dir)
    )


def cards_visiting_both(
    spark: SparkSession, data_dir: str, poi_a: str = RIVER_TOUR, poi_b: str = BASILICA
) -> DataFrame:
    """Return the full chronological history of each card swiped at both POIs."""
    cards = read_extract(spark, data_dir, "card_docs")
    return _explode_card_histories(
        two_pois.documents_visiting_both(cards, poi_a, poi_b)
    )


def cards_visiting_both_documents(
    spark: SparkSession, data_dir: str, poi_a: str = RIVER_TOUR, poi_b: str = BASILICA
) -> DataFrame:
    """Return the ID and chronological `swipes` array of each card swiped at both POIs."""
    cards = read_extract(spark, data_dir, "card_docs")
    matching_cards = two_pois.documents_visiting_both(cards, poi_a, poi_b)
    return to_card_chunks(matching_cards).select("card_id", "swipes")


def cards_visiting_both_from_lookup(
    spark: SparkSession, data_dir: str, poi_a: str = RIVER_TOUR, poi_b: str = BASILICA
) -> DataFrame:
    """Build a POI-to-card lookup and use it to fetch the histories of cards swiped at both POIs.

    The documents are bucketed by `card_id`, so the join moves only the IDs and does not
    shuffle the documents.
    """
    cards = read_extract(spark, data_dir, "card_docs")
    warehouse = Warehouse.temporary(spark)
    bucketed_cards = materialize_in_buckets(cards, "card_id", get_fan_out(spark))
    lookups.create_poi_card_lookup(cards, warehouse, [poi_a, poi_b])
    candidates = bucketed_cards.join(
        lookups.find_cards_at_all_pois(warehouse, [poi_a, poi_b]), "card_id"
    )
    return _explode_card_histories(
        two_pois.documents_visiting_both(candidates, poi_a, poi_b)
    )


def cards_visiting_both_flat(
    spark: SparkSession, data_dir: str, poi_a: str = CASTLE, poi_b: str = BASILICA
) -> DataFrame:
    """Return all swipes of cards that visited both POIs, using flat swipes instead of documents."""
    swipes = two_pois.swipes_visiting_both(
        read_extract(spark, data_dir, "swipes"), poi_a, poi_b
    )
    return swipes.select("seq", "card_id", *schemas.CARD_ENTRY.names)


def preview_result(
    spark: SparkSession, data_dir: str, poi_a: str = AMPHITHEATRE, poi_b: str = TOWER
) -> DataFrame:
    """Preview the first ten documents matching the two-POI query, with the total match count."""
    cards = read_extract(spark, data_dir, "card_docs")
    return two_pois.preview_documents(
        two_pois.documents_visiting_both(cards, poi_a, poi_b)
    )


def card_swipe_pairs(
    spark: SparkSession, data_dir: str, poi_a: str = CASTLE, poi_b: str = BASILICA
) -> DataFrame:
    """Return the swipe pairs that qualify a card as having visited both POIs."""
    return two_pois.swipe_pairs(
        read_extract(spark, data_dir, "card_docs"), poi_a, poi_b
    )


def repeat_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each POI, the cards that visited it more than once."""
    return two_pois.find_repeat_visitors(read_extract(spark, data_dir, "swipes"))


def poi_pair_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards swiped at both POIs of each pair, omitting pairs with no matches."""
    return two_pois.count_cards_per_poi_pair(read_extract(spark, data_dir, "swipes"))


def requested_cards_visiting_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards swiped at both POIs of each requested pair."""
    report_requests = read_extract(spark, data_dir, "report_requests")
    return requests.answer_visiting_both(
        report_requests, read_extract(spark, data_dir, "swipes")
    )


def cards_visiting_both_daily_accesses(
    spark: SparkSession,
    data_dir: str,
    poi_a: str = RIVER_TOUR,
    poi_b: str = BASILICA,
    target_poi: str = AMPHITHEATRE,
) -> DataFrame:
    """Count daily accesses at `target_poi`, in total and for the cohort that visited both POIs."""
    swipes = read_extract(spark, data_dir, "swipes")
    return two_pois.count_cohort_accesses(
        swipes, poi_a, poi_b, target_poi, calendar_days(spark)
    )


def _read_swipe_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accesses.day_counts(read_extract(spark, data_dir, "swipes"))


def _read_document_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accesses.day_counts(
        poi_entry_days(read_extract(spark, data_dir, "poi_docs"))
    )


def _explode_card_histories(card_docs: DataFrame) -> DataFrame:
    entries = card_entries(to_card_chunks(card_docs))
    return entries.select(
        "card_id", col("position").cast("int"), *schemas.CARD_ENTRY.names
    )
