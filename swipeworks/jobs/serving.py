"""Serve queries from a warehouse, using lookups where available and falling back to documents.

A query for a day or a month reads only that year. Upstream tables are refreshed first, so results
stay correct after a reload or after a lookup is created or dropped.
"""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from swipeworks.functions.dates import month_bounds
from swipeworks.jobs import derived, lookups
from swipeworks.jobs.card_documents import (
    card_entries,
    distinct_card_ids,
    filter_by_cards,
)
from swipeworks.jobs.poi_documents import poi_entry_days
from swipeworks.operators.skew import Lookup, aggregate_by_key
from swipeworks.reports import accesses
from swipeworks.reports.requests import (
    VALID_REQUEST_FILTERS,
    answer_visiting_both,
    answer_daily,
    answer_least_visited,
    answer_visiting_both_from_documents,
)
from swipeworks.reports.two_pois import chunks_visiting_both
from swipeworks.sources.scratch import materialize
from swipeworks.sources.warehouse import Warehouse

_REQUEST_YEAR_EXPR = f"""CASE WHEN {VALID_REQUEST_FILTERS["daily"]} THEN ask_year
                       WHEN {VALID_REQUEST_FILTERS["least"]} THEN year(ask_date) END"""


def read_day_counts(warehouse: Warehouse, years: Iterable[int]) -> DataFrame:
    """Return the `day_counts` of the swipes made in `years`, regardless of source file."""
    derived.refresh_days(warehouse)
    years = set(years)
    indexed = lookups.indexed_years(warehouse, years)
    documents = warehouse.poi_years.require().read(years - indexed)
    indexed_counts = warehouse.poi_days.read(indexed).drop("year")
    return indexed_counts.unionByName(accesses.day_counts(poi_entry_days(documents)))


def daily_accesses(
    warehouse: Warehouse, poi: str, year: int, month: int, whole_calendar: bool = False
) -> DataFrame:
    """Return a POI's daily accesses in a month, joined to that month or the whole calendar."""
    days = warehouse.calendar.require().read()
    if not whole_calendar:
        days = days.filter(col("date").between(*month_bounds(year, month)))
    return accesses.daily_accesses(
        read_day_counts(warehouse, [year]), poi, year, month, days
    )


def least_visited(
    warehouse: Warehouse, day: date, with_zeros: bool = False
) -> DataFrame:
    """Return a day's least visited POIs. `with_zeros` reads only POI names from other years."""
    counts = read_day_counts(warehouse, [day.year])
    return accesses.least_visited(
        counts, day, warehouse.poi_years.read() if with_zeros else None
    )


def cards_visiting_both(warehouse: Warehouse, poi_a: str, poi_b: str) -> DataFrame:
    """Return the stored documents of the cards swiped at both POIs."""
    derived.refresh_cards(warehouse)
    chunks = warehouse.cards.require().read()
    if lookups.has_card_index(warehouse, [poi_a, poi_b]):
        card_ids = Lookup(
            lookups.find_cards_at_all_pois(warehouse, [poi_a, poi_b]), ["card_id"]
        )
        chunks = filter_by_cards(chunks, card_ids)
    return chunks_visiting_both(chunks, poi_a, poi_b)


def serve_requests(requests: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored results with those for `requests`, and log each request's outcome."""
    years = [
        year
        for (year,) in requests.selectExpr(_REQUEST_YEAR_EXPR)
        .dropna()
        .distinct()
        .collect()
    ]
    counts = read_day_counts(warehouse, years)
    results = warehouse.requested_answers
    results["daily"].replace(
        answer_daily(requests, counts, warehouse.calendar.require().read())
    )
    results["least"].replace(
        answer_least_visited(requests, counts, warehouse.poi_years.read())
    )
    results["both"].replace(_get_requested_documents(requests, warehouse))

    is_indexed = expr(_REQUEST_YEAR_EXPR).isin(*lookups.indexed_years(warehouse, years))
    served_from = (
        when(
            expr(VALID_REQUEST_FILTERS["both"])
            & lit(lookups.has_card_index(warehouse)),
            "lookup",
        )
        .when(is_indexed, "lookup")
        .when(expr(" OR ".join(VALID_REQUEST_FILTERS.values())), "documents")
        .otherwise("rejected")
    )
    log = requests.select("request_id", served_from.alias("served_from"))
    count_exprs = [
        f"IF(served_from = 'rejected', NULL, coalesce({column}, 0)) AS {column}"
        for column in ("row_count", "swipe_count")
    ]
    log = log.join(_get_result_sizes(warehouse), "request_id", "left")
    warehouse.request_log.replace(
        log.selectExpr("request_id", "served_from", *count_exprs)
    )


def _get_requested_documents(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    derived.refresh_cards(warehouse)
    chunks = warehouse.cards.require().read()
    if lookups.has_card_index(warehouse):
        chunks = filter_by_cards(
            chunks, _find_candidate_cards(requests, warehouse.poi_cards.read())
        )
    is_split = expr("entry_count > coalesce(array_size(swipes), 0)")
    unsplit_results = answer_visiting_both_from_documents(
        requests, chunks.filter(~is_split).dropna(subset="card_id")
    )
    split_docs = materialize(chunks.filter(is_split))
    if split_docs.isEmpty():
        return unsplit_results
    matches = answer_visiting_both(requests, card_entries(split_docs)).select(
        "request_id", "card_id"
    )
    split_results = Lookup(matches, ["card_id"]).join(
        split_docs, "inner", row_id="first_position"
    )
    return unsplit_results.unionByName(split_results)


def _find_candidate_cards(requests: DataFrame, poi_cards: DataFrame) -> Lookup:
    """Return the cards that the card lookup lists under both POIs of at least one request.

    POIs are aggregated per card first, so the shuffle doesn't grow with the number of requests.
    """
    requested = requests.filter(VALID_REQUEST_FILTERS["both"]).select(
        "poi_name", "other_poi_name"
    )
    pairs = Lookup(requested.distinct(), ["poi_name"])
    names = pairs.rows.selectExpr(
        "explode(array(poi_name, other_poi_name)) AS poi_name"
    )
    relevant = Lookup(names.distinct(), ["poi_name"]).join(
        poi_cards, "left_semi", row_id="card_id"
    )
    names_agg = expr("collect_list(poi_name) AS names")
    cards = aggregate_by_key(
        relevant, ["card_id"], lambda df: df.groupBy("card_id").agg(names_agg)
    )
    matches = pairs.join(
        cards.selectExpr("*", "explode(names) AS poi_name"), "inner", "card_id"
    )
    return distinct_card_ids(matches.filter("array_contains(names, other_poi_name)"))


def _get_result_sizes(warehouse: Warehouse) -> DataFrame:
    daily, least, both = (
        table.read() for table in warehouse.requested_answers.values()
    )
    result_dfs = [
        daily.select("request_id", "access_count"),
        least.select("request_id", "access_count"),
        both.filter("first_position = 0").select("request_id", "entry_count"),
    ]
    count_exprs = [
        expr("count(*) AS row_count"),
        expr("sum(access_count) AS swipe_count"),
    ]
    return reduce(DataFrame.union, result_dfs).groupBy("request_id").agg(*count_exprs)
