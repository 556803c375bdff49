"""Test the reports on a small set of swipes against hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from swipeworks import schemas
from swipeworks.reports import (
    accesses,
    audits,
    journeys,
    requests,
    traffic,
    two_pois,
    usage,
)
from tests.support import make_frame, rows, swipe, swipes_frame

THURSDAY = date(2015, 12, 31)
FRIDAY = date(2016, 1, 1)
MONDAY = date(2016, 1, 11)


@pytest.fixture(scope="module")
def swipes(spark):
    card_48h = {"card_type": "48", "card_activation": THURSDAY}
    records = [
        swipe("1", "A", "2015-12-31", "23:30:00", **card_48h),
        swipe("1", "B", "2015-12-31", "23:59:30", **card_48h),
        swipe("1", "B", "2016-01-01", "00:00:30", **card_48h),
        swipe("2", "A", "2016-01-01", "00:29:59"),
        swipe("2", "B", "2016-01-01", "00:40:29"),
        swipe("3", "A", "2016-01-01", "00:30:00"),
        swipe("3", "C", "2016-01-01", "01:30:00"),
        swipe("4", "A", "2016-01-11", "9:05", source_year=2015),
        swipe("5", None, "2016-01-11"),
    ]
    return swipes_frame(spark, records)


@pytest.fixture(scope="module")
def counts(swipes):
    return accesses.day_counts(swipes)


def test_access_rollup(swipes):
    rollup = traffic.compute_access_rollup(swipes).filter(
        "poi_name = 'B' OR level = 'total'"
    )
    assert rows(rollup) == [
        ("month", "B", 2015, 12, 1, 1),
        ("month", "B", 2016, 1, 2, 2),
        ("poi", "B", None, None, 3, 2),
        ("total", None, None, None, 8, 4),
        ("year", "B", 2015, None, 1, 1),
        ("year", "B", 2016, None, 2, 2),
    ]


def test_busiest_pois(counts):
    assert rows(accesses.busiest_per_month(counts, top=1)) == [
        (2015, 12, "A", 1, 1, 1 / 2),
        (2015, 12, "B", 1, 1, 1 / 2),
        (2016, 1, "A", 3, 1, 3 / 6),
    ]


def test_access_trends(counts):
    trends = accesses.compute_access_trends(
        counts, THURSDAY, date(2016, 12, 31)
    ).filter("poi_name = 'A'")
    metrics_by_date = {row[1]: row[2:] for row in rows(trends)}
    assert len(metrics_by_date) == 367
    assert metrics_by_date[FRIDAY] == (2, 3 / 2, 2, None)
    assert metrics_by_date[date(2016, 1, 7)] == (0, 2 / 7, 2, None)
    assert metrics_by_date[date(2016, 12, 30)] == (0, 0, 3, 2)


def test_anomalous_days(spark):
    baseline = [(FRIDAY + timedelta(weeks=week), "A", 15) for week in range(8)]
    closure_date = FRIDAY + timedelta(weeks=8)
    counts = make_frame(
        spark,
        schemas.DAY_COUNTS,
        [*baseline, (closure_date, "B", 3), (closure_date, "C", 2)],
    )
    anomalies = accesses.find_anomalous_days(counts, FRIDAY, closure_date)
    assert rows(anomalies) == [
        ("A", closure_date, 0, 15, -15 / 4),
        ("B", closure_date, 3, 0, 3),
    ]


def test_idle_periods(counts):
    assert rows(accesses.find_idle_periods(counts)) == [
        ("A", date(2016, 1, 2), date(2016, 1, 10), 9)
    ]


def test_deduplicates_double_taps_across_midnight(swipes):
    visits = traffic.count_deduplicated_visits(swipes).filter("poi_name = 'B'")
    assert rows(visits) == [("B", THURSDAY, 1, 1), ("B", FRIDAY, 2, 1)]


def test_weekday_hour_profile(swipes):
    profile = traffic.compute_weekday_hour_profile(swipes).filter("poi_name = 'A'")
    assert rows(profile) == [("A", 4, 23, 1, 1 / 3), ("A", 5, 0, 2, 2 / 3)]


def test_peak_loads_across_year_boundary(swipes):
    assert rows(traffic.find_peak_loads(swipes).filter("poi_name < 'C'")) == [
        ("A", 2015, datetime(2015, 12, 31, 23, 30), 2),
        ("A", 2016, datetime(2016, 1, 1, 0, 29, 59), 2),
        ("B", 2015, datetime(2015, 12, 31, 23, 59, 30), 3),
        ("B", 2016, datetime(2016, 1, 1, 0, 0, 30), 2),
    ]


def test_usage_by_type(swipes):
    expected = [(2015, "48", 1, 3, 3, 2, 2), (2016, "24", 4, 6 / 4, 3 / 2, 5 / 4, 1)]
    assert rows(usage.summarize_usage_by_type(swipes)) == expected


def test_transitions(swipes):
    expected = [("A", "B", 2, (1770 + 630) / 2, 2 / 3), ("A", "C", 1, 3600, 1 / 3)]
    assert rows(journeys.summarize_transitions(swipes)) == expected


def test_card_counts_per_poi_pair(swipes):
    expected = [("A", "B", 2, 5), ("A", "C", 1, 2), ("B", "B", 1, 3)]
    assert rows(two_pois.count_cards_per_poi_pair(swipes)) == expected


def test_swipe_pairs(spark):
    history = [
        (FRIDAY, "9", "B"),
        (FRIDAY, "9", "A"),
        None,
        (MONDAY, None, "A"),
        (None, "9", "A"),
    ]
    cards = make_frame(spark, schemas.CARD_DOCS, [("1", "24", None, history)])
    pairs = two_pois.swipe_pairs(cards, "A", "B")
    assert rows(pairs) == [("1", 3, 0, MONDAY, None, FRIDAY, "9")]


def test_split_histories_and_misfiled_swipes(swipes):
    assert rows(audits.find_split_card_histories(swipes)) == [("1", 2, 2, 1, 1, 3)]
    assert rows(audits.count_misfiled_swipes(swipes)) == [
        (2015, 2016, 1, MONDAY, MONDAY, 1 / 3)
    ]


def test_report_requests(spark, swipes, counts):
    request_params = [
        {"question": "daily", "poi_name": "A", "ask_year": 2016, "ask_month": 1},
        {"question": "daily", "poi_name": "A", "ask_year": 2016, "ask_month": 13},
        {"question": "least", "ask_date": MONDAY},
        {"question": "least", "ask_date": MONDAY, "with_zeros": True},
        {"question": "both", "poi_name": "B", "other_poi_name": "A"},
        {"question": "both", "poi_name": "B"},
    ]
    records = [params | {"request_id": i} for i, params in enumerate(request_params)]
    requests_df = make_frame(spark, schemas.REPORT_REQUESTS, records)
    daily = rows(requests.answer_daily(requests_df, counts))
    assert len(daily) == 31 and [row for row in daily if row[2]] == [
        (0, FRIDAY, 2),
        (0, MONDAY, 1),
    ]
    assert rows(requests.answer_least_visited(requests_df, counts)) == [
        (2, "A", 1),
        (3, "B", 0),
        (3, "C", 0),
    ]
    expected_both = [(4, "1", 3, THURSDAY, FRIDAY), (4, "2", 2, FRIDAY, FRIDAY)]
    assert rows(requests.answer_visiting_both(requests_df, swipes)) == expected_both
