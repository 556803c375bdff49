"""Test the refresh, serving, restatement and retention jobs on small, hand-checkable warehouses."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from swipeworks import schemas
from swipeworks.jobs import (
    derived,
    loading,
    lookups,
    restating,
    retention,
    serving,
    workflow,
)
from swipeworks.reports.accesses import day_counts
from swipeworks.sources.warehouse import Warehouse
from tests.support import (
    get_file_mtimes,
    make_frame,
    lines_frame,
    rows,
    swipe,
    swipes_frame,
    values,
)

DAY = date(2016, 8, 9)
SWIPES = [
    swipe("old", "Arena", "2015-07-01"),
    swipe("old", "Tower", "2015-07-02"),
    swipe("loyal", "Arena"),
    swipe("loyal", "Tower", "2017-03-01"),
    swipe("late", "Arena", source_year=2017),
    swipe("late", "Kiosk", time="11:00:00", source_year=2017),
]


@pytest.fixture
def built(spark, warehouse):
    loading.initialize_swipe_table(swipes_frame(spark, SWIPES), warehouse)
    workflow.run_workflow(warehouse, workflow.BUILD_STEPS[1:])
    return warehouse


def get_scanned_tables(df):
    folders = {Path(file).parent for file in df.inputFiles()}
    return {(folder.parents[2].name, folder.name) for folder in folders}


def test_query_scans_one_year_partition_of_lookup_or_falls_back_to_documents(built):
    mtimes_before = get_file_mtimes(built.poi_days.folders([2015, 2017]))
    for table in ("poi_days", "poi_years"):
        result = serving.least_visited(built, DAY)
        assert rows(result) == [("Kiosk", 1)]
        assert get_scanned_tables(result) == {(table, "year=2016")}
        lookups.drop_poi_day_lookup(built, [2016])
    lookups.index_days(built, [2016])
    assert lookups.indexed_years(built, [2013, 2014, 2016]) == {2014, 2016}
    assert get_file_mtimes(built.poi_days.folders([2015, 2017])) == mtimes_before

    built.calendar.replace(built.calendar.read().filter("day(date) IN (9, 10)"))
    daily_counts = rows(serving.daily_accesses(built, "Arena", 2016, 8))
    assert daily_counts == [(DAY, 2), (date(2016, 8, 10), 0)]


def test_results_are_fresh_after_reload_and_refresh_writes_only_changes(spark, built):
    mtimes_before = get_file_mtimes(
        built.pois.folders([2015, 2016]) + built.poi_years.folders([2015])
    )
    cards_version = built.cards.stamp()
    loading.load_years(lines_frame(spark, {}), built, [2017])
    assert rows(serving.least_visited(built, DAY)) == [("Arena", 1)]
    assert values(serving.cards_visiting_both(built, "Arena", "Tower"), "card_id") == [
        "old"
    ]

    derived.refresh(built)
    assert rows(built.cards.read(), "card_id", "entry_count") == [
        ("loyal", 1),
        ("old", 2),
    ]
    assert rows(built.poi_cards.read()) == [
        ("Arena", "loyal"),
        ("Arena", "old"),
        ("Tower", "old"),
    ]
    assert set(values(built.cards.rows_changed_since(cards_version), "card_id")) == {
        "late",
        "loyal",
    }
    assert (
        get_file_mtimes(built.pois.folders() + built.poi_years.folders([2015]))
        == mtimes_before
    )
    versions_before = [table.stamp() for table in built.tables()]
    derived.refresh(built)
    assert [table.stamp() for table in built.tables()] == versions_before


def test_refresh_falls_back_to_full_rebuild_when_replaced_files_are_deleted(
    spark, built
):
    loading.load_years(lines_frame(spark, {}), built, [2017])
    for folder in built.swipes.unused_folders():
        shutil.rmtree(folder)
    derived.refresh(built)
    assert values(built.cards.read(), "card_id") == ["loyal", "old"]
    assert sum(values(built.poi_days.read(), "access_count")) == 3


def test_batches_are_restated_exactly_once_after_crash(spark, warehouse, monkeypatch):
    def restate(*updates):
        records = [
            r | {"batch_no": batch_no, "update_id": i}
            for i, (batch_no, r) in enumerate(updates)
        ]
        restating.restate_counts(
            make_frame(spark, schemas.SWIPE_UPDATES, records), warehouse
        )

    loading.initialize_swipe_table(
        swipes_frame(spark, [swipe("1", "Arena"), swipe("2", "Tower")]), warehouse
    )
    lookups.write_day_counts(day_counts(warehouse.swipes.read()), warehouse)
    first_batch = [(2, swipe("1", "Kiosk")), (2, swipe("1", "Tower"))]
    later_batches = [
        (4, swipe("1", None)),
        (4, swipe("3", "Tower")),
        (5, swipe("2", "Kiosk")),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.swipes, "upsert", lambda *_: 1 / 0)
        restate(*first_batch)
    for _ in range(2):
        restate(*first_batch, *later_batches)
        assert rows(warehouse.restatements.read().drop("swipe_date")) == [
            (2, "Arena", 1, 0),
            (2, "Tower", 1, 2),
            (5, "Kiosk", 0, 1),
            (5, "Tower", 2, 1),
        ]
        assert rows(warehouse.poi_days.read()) == [
            (DAY, "Kiosk", 1, 2016),
            (DAY, "Tower", 1, 2016),
        ]
    with pytest.raises(ValueError, match=r"\[3\] come after batch 5"):
        restate((3, swipe("9", "Arena")))


def test_card_erasure_retains_only_aggregates_even_after_crash(
    spark, built, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(built.swipes, "publish", lambda *_, **__: 1 / 0)
        retention.erase_expired_cards(built, DAY)
    for _ in range(2):
        leftover_folders = retention.erase_expired_cards(built, DAY)
        totals = retention.retention_report(built).groupBy("stored_table").sum()
        assert rows(totals) == [
            ("card_docs", 4, 2),
            ("poi_docs", 4, 2),
            ("swipes", 4, 2),
        ]
    for table in filter(lambda table: table.exists(), built.tables()):
        stored_rows = [
            spark.read.parquet(folder).toJSON().collect() for folder in table.folders()
        ]
        assert '"old"' not in str(stored_rows), table.path
    assert not [
        folder
        for folder in leftover_folders
        if "/swipes/" in folder or "cards/" in folder
    ]


def test_card_erasure_reports_files_from_previous_runs_without_deleting_them(
    spark, tmp_path
):
    loading.initialize_swipe_table(
        swipes_frame(spark, SWIPES), Warehouse(spark, str(tmp_path))
    )
    reopened = Warehouse(spark, str(tmp_path))
    folders_before = reopened.swipes.folders()
    assert retention.erase_expired_cards(reopened, DAY) == folders_before
    assert (
        all(Path(folder).exists() for folder in folders_before)
        and not reopened.cards.exists()
    )
