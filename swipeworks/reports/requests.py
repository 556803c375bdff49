"""Batch processing of report requests in a single pass over the swipes.

Requests with missing or invalid arguments produce no rows. Duplicate requests are each answered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, last_day, when

from swipeworks.functions.dates import date_sequence
from swipeworks.functions.visits import visit_from_entries, visits_differ
from swipeworks.operators.ranking import min_by_group_with_ties
from swipeworks.operators.skew import Lookup
from swipeworks.reports.accesses import add_zero_counts
from swipeworks.reports.two_pois import summarize_card_visits
from swipeworks.sources.scratch import materialize

# Validation predicate for each request type.
VALID_REQUEST_FILTERS = {
    "daily": """question = 'daily' AND poi_name IS NOT NULL
                AND ask_year BETWEEN 1900 AND 9999 AND ask_month BETWEEN 1 AND 12""",
    "least": "question = 'least' AND ask_date IS NOT NULL",
    "both": "question = 'both' AND poi_name IS NOT NULL AND other_poi_name IS NOT NULL",
}


def answer_daily(
    requests: DataFrame, counts: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return daily access counts for the POI and month of each 'daily' request.

    All days of the month are included, or only those in `calendar` if it is given.
    """
    month_start = expr("make_date(ask_year, ask_month, 1)")
    valid_requests = requests.filter(VALID_REQUEST_FILTERS["daily"])
    if calendar is None:
        days = valid_requests.withColumn(
            "swipe_date", explode(date_sequence(month_start, last_day(month_start)))
        )
    else:
        date_exprs = [
            "date AS swipe_date",
            "year(date) AS ask_year",
            "month(date) AS ask_month",
        ]
        days = valid_requests.join(
            calendar.selectExpr(*date_exprs), ["ask_year", "ask_month"]
        )
    return days.join(counts, ["swipe_date", "poi_name"], "left").selectExpr(
        "request_id", "swipe_date AS date", "coalesce(access_count, 0) AS access_count"
    )


def answer_least_visited(
    requests: DataFrame, counts: DataFrame, known_pois: DataFrame | None = None
) -> DataFrame:
    """Return the least visited POIs on the date of each 'least' request.

    Requests that set `with_zeros` also consider unvisited POIs, taken from `known_pois` or, by
    default, from all of `counts`.
    """
    query_key = ["swipe_date", "with_zeros"]
    valid_requests = requests.filter(VALID_REQUEST_FILTERS["least"]).selectExpr(
        "request_id", "ask_date AS swipe_date", "with_zeros IS TRUE AS with_zeros"
    )
    counts = materialize(counts)
    visited = counts.join(valid_requests.select(*query_key).distinct(), "swipe_date")

    # The number of distinct days is bounded by the calendar, regardless of the request count.
    days = (
        valid_requests.filter("with_zeros")
        .selectExpr("collect_set(swipe_date)")
        .scalar()
    )
    poi_names = (counts if known_pois is None else known_pois).select("poi_name")
    pois = poi_names.distinct().withColumn("days", days)
    poi_days = pois.selectExpr(
        "poi_name", "explode(days) AS swipe_date", "true AS with_zeros"
    )

    least_visited = min_by_group_with_ties(
        add_zero_counts(visited, poi_days), query_key, "access_count"
    )
    return valid_requests.join(least_visited, query_key).select(
        "request_id", "poi_name", "access_count"
    )


def answer_visiting_both(requests: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return each 'both' request's qualifying cards with their swipe counts and date ranges."""
    valid_requests = requests.filter(VALID_REQUEST_FILTERS["both"]).select(
        "request_id", "poi_name", "other_poi_name"
    )
    history_cols = ["card_id", "history_count", "first_date", "last_date"]
    visits = summarize_card_visits(swipes).selectExpr(
        *history_cols, "visits", "explode(visits) AS (poi_name, a)"
    )
    candidates = Lookup(valid_requests, ["poi_name"]).join(
        visits, "inner", row_id="card_id"
    )
    return (
        candidates.withColumn("b", expr("try_element_at(visits, other_poi_name)"))
        .filter(visits_differ("a", "b"))
        .select("request_id", *history_cols)
    )


def answer_visiting_both_from_documents(
    requests: DataFrame, card_docs: DataFrame
) -> DataFrame:
    """Return each 'both' request's qualifying single-row card documents, with its `request_id`.

    Each document is evaluated as a whole, so its entries are never exploded and regrouped.
    """
    valid_requests = requests.filter(VALID_REQUEST_FILTERS["both"]).select(
        "request_id", "poi_name", "other_poi_name"
    )
    docs_with_names = card_docs.selectExpr("*", "swipes.poi_name AS names")
    docs_by_poi = docs_with_names.selectExpr(
        "*", "explode(array_distinct(names)) AS poi_name"
    )
    poi_cols = {"a": "poi_name", "b": "other_poi_name"}
    a, b = (
        f"get(swipes, int(array_position(names, {poi})) - 1)"
        for poi in poi_cols.values()
    )
    # Fast path: comparing the first entry at each POI nearly always avoids aggregating the visits.
    first_entries_differ = (
        f"{a}.swipe_time <> {b}.swipe_time OR {a}.swipe_date <> {b}.swipe_date"
    )
    is_fast_match = col("is_settled")
    visits = {side: visit_from_entries(col(poi)) for side, poi in poi_cols.items()}
    return (
        Lookup(valid_requests, ["poi_name"])
        .join(docs_by_poi, "inner", row_id="card_id")
        .filter("array_contains(names, other_poi_name)")
        .selectExpr("*", f"({first_entries_differ}) IS TRUE AS is_settled")
        .withColumns(
            {side: when(~is_fast_match, visit) for side, visit in visits.items()}
        )
        .filter(is_fast_match | visits_differ("a", "b"))
        .select("request_id", *card_docs.columns)
    )
