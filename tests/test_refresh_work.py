"""Tests for the data an incremental refresh reads and for derived table statistics."""

from swipeworks.jobs import derived, loading, workflow
from tests.support import format_time, lines_frame, rows, swipe, swipes_frame


def test_card_lookup_refreshes_after_reload_without_full_scan(
    spark, warehouse, monkeypatch
):
    swipes = [
        swipe("A", "Arena"),
        swipe("A", "Tower", "2017-03-01"),
        swipe("B", "Arena"),
    ]
    loading.initialize_swipe_table(swipes_frame(spark, swipes), warehouse)
    workflow.run_workflow(warehouse, ["cards", "card_lookup"])
    loading.load_years(lines_frame(spark, {}), warehouse, [2017])
    monkeypatch.setattr(warehouse.cards, "read", lambda: 1 / 0)
    derived.refresh(warehouse)
    assert rows(warehouse.poi_cards.read()) == [("Arena", "A"), ("Arena", "B")]


def test_short_long_and_split_documents_count_once_per_poi_and_year(
    spark, warehouse, either_route
):
    swipes = [
        swipe("staff", "Arena", f"2016-08-0{n % 3 + 1}", format_time(n))
        for n in range(70)
    ]
    swipes += [swipe("A", "Arena")] * 2 + [
        swipe("A", "Arena", "2017-01-01"),
        swipe("A", None),
    ]
    loading.initialize_swipe_table(swipes_frame(spark, swipes), warehouse)
    workflow.run_workflow(warehouse, ["cards", "pois"])
    assert rows(derived.describe_derived_tables(warehouse)) == [
        (table, "Arena", *year_stats)
        for table in ("cards", "pois")
        for year_stats in [(2016, 72, 4, 2), (2017, 1, 1, 1)]
    ]
