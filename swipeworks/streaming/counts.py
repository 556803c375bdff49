"""Streaming jobs that maintain access counts and the reports derived from them.

Each batch upserts only the totals that changed. There is one total per POI and day or hour, so
the tables don't grow with the number of swipes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from swipeworks import schemas
from swipeworks.operators.skew import Lookup
from swipeworks.reports.accesses import day_counts, least_visited_per_day
from swipeworks.reports.traffic import HOUR_OF_SWIPE, parse_swipe_times
from swipeworks.sources.tables import KeyedTable
from swipeworks.sources.warehouse import Warehouse
from swipeworks.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_stream,
    make_idempotent,
    start_job,
)

_YEAR_EXPR = "year(swipe_date) AS year"


def count_days(
    swipes: DataFrame,
    warehouse: Warehouse,
    with_least_visited: bool = False,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain daily access counts per POI and, optionally, each day's least visited POIs.

    Each batch overwrites the report's affected year partitions, which removes results invalidated
    by late swipes. A year has at most one row per POI and day. If the report is stale because
    earlier runs didn't enable it, it is refreshed before the stream starts.
    """
    counts_table = warehouse.live_day_counts
    report_table = warehouse.live_least_visited

    def refresh_least_visited(years: list[int] | None) -> None:
        least_visited_df = least_visited_per_day(counts_table.read(years))
        report_table.replace(least_visited_df, years, {"counts": counts_table.stamp()})

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        years = _upsert_totals(counts_table, batch)
        if with_least_visited and years:
            refresh_least_visited(years)

    if (
        with_least_visited
        and report_table.notes().get("counts", {}) != counts_table.stamp()
    ):
        refresh_least_visited(None)
    return start_job(
        "days",
        day_counts(swipes).selectExpr("*", _YEAR_EXPR),
        counts_table,
        process_batch,
        trigger,
    )


def count_hours_once(
    swipes: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain access counts per POI, day and hour, deduplicating redelivered swipes."""
    counts_table = warehouse.live_hour_counts
    group_keys = ["poi_name", "swipe_date", "hour", "year"]

    def increment_counts(batch: DataFrame, notes: dict) -> None:
        by_hour = batch.selectExpr(
            "poi_name", "swipe_date", HOUR_OF_SWIPE, _YEAR_EXPR
        ).groupBy(*group_keys)
        increments = Lookup(by_hour.agg(expr("count(*) AS access_count")), group_keys)
        years = [
            row.year for row in increments.rows.select("year").distinct().collect()
        ]
        versions_df = increments.join(counts_table.read_versions(years), "left_semi")
        partial_counts = (
            counts_table.newest(versions_df)
            .unionByName(increments.rows)
            .groupBy(*group_keys)
        )
        _upsert_totals(
            counts_table,
            partial_counts.agg(expr("sum(access_count) AS access_count")),
            notes,
        )

    deduplicated_df = deduplicate_stream(
        parse_swipe_times(swipes).select("card_id", *schemas.CARD_ENTRY.names)
    )
    return start_job(
        "hours",
        deduplicated_df,
        counts_table,
        make_idempotent(counts_table, increment_counts),
        trigger,
        ROCKSDB_STATE_SETTINGS,
    )


def _upsert_totals(
    table: KeyedTable, totals: DataFrame, notes: dict | None = None
) -> list[int]:
    # Rebalancing avoids many small files for a small batch, yet splits a large year across tasks.
    return table.upsert(totals.hint("rebalance", "year"), notes)
