"""Check that task count scales with row count, so that memory per task stays bounded."""

from datetime import date

import pytest

from swipeworks.jobs import loading
from swipeworks.models.next_poi import backtest_next_poi
from swipeworks.operators.ordered import with_previous
from swipeworks.reports import traffic
from swipeworks.reports.audits import find_simultaneous_swipes
from swipeworks.reports.two_pois import find_repeat_visitors
from tests.support import physical_plan, rows, settings
from tests.task_sizes import (
    SMALL_TASK_SETTINGS,
    count_shuffles,
    fixed_shuffle_partition_counts,
    visitors,
)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        yield


def expected_task_count(spark, row_count):
    return max(row_count // 10, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("cards", [200, 400])
def test_repeat_visitors_task_count_scales_with_input(spark, cards):
    result = find_repeat_visitors(visitors(spark, cards))
    assert fixed_shuffle_partition_counts(result) == [
        expected_task_count(spark, 4 * cards)
    ]
    assert rows(result.drop("card_id")) == [("Arena", 3, 4)] * cards


def test_access_rollup_has_bounded_task_size(spark):
    rollup = traffic.compute_access_rollup(visitors(spark, 100))
    assert fixed_shuffle_partition_counts(rollup) == [expected_task_count(spark, 400)]
    totals = rows(rollup.filter("year IS NULL"), "level", "access_count", "card_count")
    assert totals == [("poi", 100, 100), ("poi", 300, 100), ("total", 400, 100)]


def test_poi_transitions_have_bounded_task_size(spark):
    swipes = visitors(spark, 100)
    lagged = with_previous(swipes, ["card_id"], ["seq"], ["poi_name"])
    assert (
        fixed_shuffle_partition_counts(lagged) == [expected_task_count(spark, 400)]
        and count_shuffles(lagged) == 1
    )
    predictions = backtest_next_poi(swipes, date(2019, 1, 1))
    assert rows(predictions.drop("card_id")) == [("Arena", "Arena", "Tower", None)] * 50


def test_compaction_shuffles_once_with_bounded_task_size(spark, warehouse, monkeypatch):
    loading.upsert_swipes(visitors(spark, 100), warehouse)
    written_dfs = []
    monkeypatch.setattr(
        warehouse.swipes, "replace", lambda df, _: written_dfs.append(df)
    )
    warehouse.swipes.compact()
    (latest,) = written_dfs
    assert (
        fixed_shuffle_partition_counts(latest) == [expected_task_count(spark, 400)]
        and count_shuffles(latest) == 1
    )
    assert sorted(row.seq for row in latest.collect()) == [
        n for n in range(400) if n % 4
    ]


def test_simultaneous_swipe_detection_has_bounded_task_size(spark):
    result = find_simultaneous_swipes(visitors(spark, 100))
    assert fixed_shuffle_partition_counts(result) == [expected_task_count(spark, 400)]
    assert (
        rows(result, "swipe_time", "poi_count", "swipe_count")
        == [("00:00:00", 2, 2)] * 100
    )


@pytest.mark.parametrize(
    "version", ["seq AS update_id", "seq + 1000 AS seq", "-1L AS seq"]
)
def test_merge_joins_only_potentially_updated_swipes(spark, warehouse, version):
    loading.upsert_swipes(visitors(spark, 3), warehouse)
    updates = visitors(spark, 4).filter("seq IN (0, 15)")
    merged = loading.merge_updates(
        updates.selectExpr(version, *updates.columns[1:]), warehouse
    )
    assert rows(merged.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 8),
        ("replaced", 1),
    ]
    assert ("IsNotNull(update_id)" in physical_plan(merged)) == ("update_id" in version)


def test_peak_loads_shuffle_swipes_once_with_bounded_task_size(spark):
    peaks = traffic.find_peak_loads(visitors(spark, 50))
    # Three in four swipes also count towards the previous day, so 200 swipes become 350 rows.
    assert (
        fixed_shuffle_partition_counts(peaks) == [expected_task_count(spark, 350)]
        and count_shuffles(peaks) == 2
    )
    assert (
        rows(peaks, "poi_name", "access_count")
        == [("Arena", 2)] * 2 + [("Tower", 1)] * 2
    )
