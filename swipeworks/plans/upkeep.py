"""Plans that maintain a warehouse and serve report requests from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipeworks.jobs import derived, loading, lookups, restating, retention, workflow
from swipeworks.jobs.card_documents import to_card_chunks
from swipeworks.jobs.poi_documents import initialize_poi_table
from swipeworks.plans import defaults
from swipeworks.plans.loading import create_swipes_warehouse
from swipeworks.reports.accesses import day_counts
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.warehouse import Warehouse


def refresh_after_reload(
    spark: SparkSession, data_dir: str, years: Sequence[int] = defaults.RELOADED_YEARS
) -> DataFrame:
    """Build the derived tables, reload the given source years, then refresh and summarize them."""
    warehouse = create_swipes_warehouse(spark, data_dir)
    derived.build_pois(warehouse)
    workflow.run_workflow(warehouse, ["cards", "poi_years", "card_lookup"])
    lookups.index_days(warehouse)
    lines = read_extract(spark, data_dir, "swipe_lines")
    workflow.run_workflow(warehouse, ["load", "refresh"], lines=lines, years=years)
    return derived.describe_derived_tables(warehouse)


def serve_report_requests(
    spark: SparkSession,
    data_dir: str,
    unindexed_years: Sequence[int] = defaults.UNINDEXED_YEARS,
) -> DataFrame:
    """Serve all requests with `unindexed_years` dropped from the day lookup and return the log."""
    warehouse = create_swipes_warehouse(spark, data_dir)
    workflow.run_workflow(
        warehouse, ["calendar", "cards", "poi_years", "day_lookup", "card_lookup"]
    )
    lookups.drop_poi_day_lookup(warehouse, unindexed_years)
    requests = read_extract(spark, data_dir, "report_requests")
    workflow.run_workflow(
        warehouse, ["requests"], questions=workflow.QueryParams(requests=requests)
    )
    return warehouse.request_log.read()


def restate_daily_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the day lookup, apply all update batches and return the counts each batch changed."""
    warehouse = Warehouse.temporary(spark, by_text_key=False)
    swipes = loading.add_version_columns(read_extract(spark, data_dir, "swipes"))
    warehouse.swipes.replace(warehouse.swipes.newest(swipes))
    lookups.write_day_counts(day_counts(warehouse.swipes.read()), warehouse)
    restating.restate_counts(read_extract(spark, data_dir, "swipe_updates"), warehouse)
    return warehouse.restatements.read()


def erase_expired_cards(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.RETENTION_CUTOFF
) -> DataFrame:
    """Delete cards last used before `cutoff` and report retained and deleted record counts."""
    warehouse = create_swipes_warehouse(spark, data_dir)
    warehouse.cards.replace(to_card_chunks(read_extract(spark, data_dir, "card_docs")))
    initialize_poi_table(read_extract(spark, data_dir, "poi_docs"), warehouse)
    retention.erase_expired_cards(warehouse, cutoff)
    return retention.retention_report(warehouse)
