from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swipeworks import schemas
from swipeworks.jobs import calendar, loading, subsets
from swipeworks.plans.loading import load_mini_dataset, sample_whole_cards
from swipeworks.plans.loading_sql import LOAD_MINI_DATASET
from swipeworks.reports.audits import find_overwritten_lines
from swipeworks.sources import files
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.warehouse import Warehouse
from tests.sample_exports import VALID_EXPORTS, MALFORMED_EXPORTS
from tests.support import (
    assert_matches_sql,
    with_read_counter,
    get_file_mtimes,
    make_frame,
    lines_frame,
    rows,
    swipe,
    swipes_frame,
    values,
)

YEARS = [2015, 2016, 2017]


@pytest.fixture
def lines(spark):
    return lines_frame(spark, VALID_EXPORTS | MALFORMED_EXPORTS)


def test_load_keeps_last_duplicate_and_quarantines_invalid_lines(lines, warehouse):
    loading.load_years(lines, warehouse, YEARS)
    loaded = loading.read_loaded_swipes(warehouse)
    stored_counts = rows(loading.count_stored_swipes(warehouse, YEARS))
    assert stored_counts == [(2015, 8, 5), (2016, 6, 4), (2017, 2, 2)]
    assert rows(
        loaded.where("card_id IN ('B', '007')"), "swipe_key", "poi_name", "poi_device"
    ) == [
        ("swipe_007_20170301_093000", 'The "Red" House, East', ""),
        ("swipe_B_20150701_093000", "Arena", "9"),
    ]
    assert values(loaded.where("card_id = 'G'"), "card_type") == ["24"]
    year_mismatch = loaded.where("card_id = 'N'")
    assert rows(year_mismatch, "source_year", "year", "card_activation") == [
        (2017, 2016, None)
    ]
    assert rows(warehouse.rejected_lines.read(), "line_id", "reason") == [
        (1, "unknown_card_type"),
        (2, "short_row"),
        (3, "bad_date"),
    ]


def test_each_line_is_read_once(lines, warehouse):
    tracked_lines, rows_read = with_read_counter(lines)
    loading.load_years(tracked_lines, warehouse, YEARS)
    assert rows_read.value == lines.count()
    assert rows(find_overwritten_lines(tracked_lines)) == [(4, 2015, 5, True)]
    assert rows_read.value == 2 * lines.count()


def test_failed_load_commits_neither_table_and_leaves_no_files(lines, warehouse):
    def fail_validation(years):
        raise ValueError(f"not {years}")

    with pytest.raises(ValueError, match="2017"):
        loading.load_years(lines, warehouse, YEARS, gate=fail_validation)
    for table in (warehouse.swipes, warehouse.rejected_lines):
        assert (
            not table.exists()
            and table.unused_folders() == table.unfinished_folders() == []
        )


def test_stored_files_are_sorted_by_date_for_page_skipping(spark, odd_dir, warehouse):
    loading.load_years(read_extract(spark, odd_dir, "swipe_lines"), warehouse, [2016])
    [folder] = warehouse.swipes.folders()
    dates_per_file = [
        pq.ParquetFile(file).read()["swipe_date"]
        for file in Path(folder).glob("*.parquet")
    ]
    assert dates_per_file and all(
        dates.to_pylist() == sorted(dates.to_pylist()) for dates in dates_per_file
    )


def test_reloading_year_is_idempotent_and_does_not_rewrite_other_partitions(
    lines, warehouse
):
    loading.load_years(lines, warehouse, YEARS)
    rows_before = rows(warehouse.swipes.read())
    mtimes_before = get_file_mtimes(warehouse.swipes.folders([2015, 2016]))
    loading.load_years(lines, warehouse, [2017])
    assert rows(warehouse.swipes.read()) == rows_before
    assert warehouse.rejected_lines.read().count() == 3
    assert get_file_mtimes(warehouse.swipes.folders([2015, 2016])) == mtimes_before


def test_strict_load_rejects_invalid_year_and_preserves_existing_rows(
    spark, lines, warehouse, caplog
):
    existing = [swipe("old", "Arena", f"{year}-01-01") for year in (2016, 2017, 2018)]
    loading.initialize_swipe_table(swipes_frame(spark, existing), warehouse)
    report = loading.load_years_strict(lines, warehouse, [2016, 2017, 2018])
    assert rows(report) == [
        (2016, "loaded", 6, 0, None),
        (2017, "refused", 5, 3, 1),
        (2018, "loaded", 0, 0, None),
    ]
    assert values(warehouse.swipes.read().where("card_id = 'old'"), "source_year") == [
        2017
    ]
    assert "refused the file of 2017" in caplog.text


def test_line_limit_is_applied_before_deduplication(lines, warehouse):
    loading.load_years(loading.limit_lines_per_year(lines, YEARS, 4), warehouse, YEARS)
    assert values(loading.count_stored_swipes(warehouse, YEARS), "swipe_count") == [
        1,
        4,
        4,
    ]
    assert values(warehouse.swipes.read().where("card_id = 'B'"), "poi_name") == [
        "Old Tower"
    ]


def test_mini_dataset_matches_reference_sql_when_files_exceed_line_limit(
    spark, medium_dir
):
    assert_matches_sql(
        load_mini_dataset(spark, medium_dir), medium_dir, LOAD_MINI_DATASET
    )


def test_interrupted_load_resumes_from_persisted_state(
    spark, lines, tmp_path, monkeypatch
):
    original_create_text = files.create_text

    def interrupt_before_2016_commit(session, path, text):
        if "/swipes/" in path and '"2016"' in text:
            raise InterruptedError
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", interrupt_before_2016_commit)
        loading.resume_load(lines, Warehouse(spark, str(tmp_path)), "nightly", YEARS)

    warehouse = Warehouse(spark, str(tmp_path))
    committed_mtimes = get_file_mtimes(warehouse.swipes.folders())
    [orphaned_folder] = warehouse.swipes.unused_folders()
    [reported_folder] = loading.resume_load(lines, warehouse, "nightly", [*YEARS, 2018])
    assert orphaned_folder == f"{reported_folder}/source_year=2016"
    assert rows(loading.describe_load(warehouse, "nightly")) == [
        (2015, 1, 8, 5),
        (2016, 2, 6, 4),
        (2017, 2, 2, 2),
        (2018, 2, 0, 0),
    ]
    assert get_file_mtimes(warehouse.swipes.folders([2015])) == committed_mtimes
    assert warehouse.swipes.unused_folders() == [orphaned_folder]
    assert loading.get_completed_years(warehouse, "another load") == {}


def test_newer_batch_takes_precedence_regardless_of_merge_order(spark, warehouse):
    def make_updates(batch_no, *records):
        batch_records = [
            r | {"batch_no": batch_no, "update_id": 9 - batch_no} for r in records
        ]
        return make_frame(spark, schemas.SWIPE_UPDATES, batch_records)

    loading.initialize_swipe_table(
        swipes_frame(spark, [swipe("A", "Arena"), swipe("B", "Arena")]), warehouse
    )
    newer_batch = make_updates(2, swipe("A", None, time="100000"), swipe("C", "Tower"))
    merged = loading.merge_updates(newer_batch, warehouse)
    assert rows(merged, "card_id", "poi_name", "swipe_time", "action") == [
        ("A", None, "100000", "replaced"),
        ("B", "Arena", "10:00:00", "kept"),
        ("C", "Tower", "10:00:00", "inserted"),
    ]
    rows_before = rows(warehouse.swipes.read())
    loading.merge_updates(
        newer_batch.union(make_updates(1, swipe("A", "Stale"))), warehouse
    )
    assert rows(warehouse.swipes.read()) == rows_before


def test_build_calendar_overwrites_table_and_validates_date_range(warehouse):
    calendar.build_calendar(warehouse)
    calendar.build_calendar(warehouse, date(2016, 2, 28), date(2016, 3, 1))
    keys = values(warehouse.calendar.read(), "date_key")
    assert keys == ["2016-02-28", "2016-02-29", "2016-03-01"]
    with pytest.raises(ValueError, match="cannot end"):
        calendar.build_calendar(warehouse, date(2016, 3, 1), date(2016, 2, 28))


def test_sample_contains_ten_percent_of_each_yearly_cohort_with_full_histories(
    spark, medium_dir
):
    swipes = read_extract(spark, medium_dir, "swipes")
    all_swipes = swipes.toArrow().to_pandas()
    sample = subsets.sample_cards(swipes).toArrow().to_pandas()
    sampled_ids = set(sample.card_id)
    assert sorted(sample.seq) == sorted(
        all_swipes[all_swipes.card_id.isin(sampled_ids)].seq
    )

    first_years = (
        all_swipes.groupby("card_id").swipe_date.min().map(lambda day: day.year)
    )
    for _, cohort in first_years.groupby(first_years):
        assert (
            abs(cohort.index.isin(sampled_ids).sum() - len(cohort) / 10)
            <= 1.5 * len(cohort) ** 0.5 + 1
        )

    single_year_sample = subsets.sample_cards(
        swipes.where("source_year = 2016").repartition(3)
    )
    assert values(single_year_sample, "seq") == sorted(
        sample[sample.source_year == 2016].seq
    )


def test_sample_is_stored_as_separate_dataset(spark, small_dir):
    sample = sample_whole_cards(spark, small_dir)
    assert all("/sample/swipes/" in file for file in sample.inputFiles())
    swipes = read_extract(spark, small_dir, "swipes")
    assert rows(sample) == rows(subsets.sample_cards(swipes)) != []
