"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from swipeworks.plans import audits, documents, loading, questions, traffic, visitors
from swipeworks.plans.defaults import AMPHITHEATRE
from swipeworks.reports import accesses
from swipeworks.sources.extracts import read_extract
from tests.support import physical_plan


def _count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def test_poi_and_month_filters_are_pushed_down_to_flat_swipes_scan(spark, small_dir):
    counts = accesses.day_counts(read_extract(spark, small_dir, "swipes"))
    plan = physical_plan(accesses.daily_accesses(counts, "Arena", 2015, 7))
    assert "EqualTo(poi_name,Arena)" in plan
    assert "GreaterThanOrEqual(swipe_date,2015-07-01)" in plan
    assert "ReadSchema: struct<poi_name:string,swipe_date:date>" in plan


def test_daily_accesses_pushes_down_poi_filter_and_prunes_nested_columns(
    spark, small_dir
):
    plan = physical_plan(questions.daily_accesses(spark, small_dir))
    assert f"EqualTo(poi_name,{AMPHITHEATRE})" in plan
    assert "swipes:array<struct<swipe_date:date>>" in plan


def test_single_year_scan_uses_partition_pruning(spark, small_dir):
    plan = physical_plan(loading.year_routed_scan(spark, small_dir))
    assert re.search(r"PartitionFilters: .*\(year#\d+ = 2016\)", plan)


@pytest.mark.parametrize(
    ("plan", "most"),
    [
        (questions.cards_visiting_both, 0),
        (documents.flatten_poi_documents, 0),
        (audits.swipes_outside_validity, 0),
        (questions.cards_visiting_both_flat, 0),
        (questions.daily_accesses, 1),
        (traffic.daily_access_trends, 2),
        (traffic.unusual_access_days, 2),
        (traffic.daily_accesses_without_double_taps, 2),
        (visitors.card_usage_by_type, 2),
    ],
)
def test_shuffle_count_is_within_limit(spark, small_dir, plan, most):
    assert _count_shuffles(plan(spark, small_dir)) <= most
