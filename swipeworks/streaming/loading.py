"""Streaming ingestion of export lines and updates into the swipe table.

Each row carries its own version, so both jobs are stateless and tolerate out-of-order or duplicate
records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipeworks.jobs.loading import (
    parse_lines,
    rejected_lines,
    upsert_swipes,
    valid_swipes,
)
from swipeworks.sources.warehouse import Warehouse
from swipeworks.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    make_idempotent,
    start_job,
)


def load_lines(
    lines: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert a swipe for each valid line, and quarantine invalid lines."""
    quarantine_table = warehouse.rejected_lines
    write_rejected = make_idempotent(quarantine_table, quarantine_table.append)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch)) as parsed_df:
            upsert_swipes(valid_swipes(parsed_df), warehouse)
            write_rejected(rejected_lines(parsed_df), batch_id)

    return start_job("lines", lines, warehouse.swipes, process_batch, trigger)


def apply_updates(
    updates: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Upsert whole swipe records. A late-arriving older version has no effect."""
    return start_job(
        "updates",
        updates,
        warehouse.swipes,
        lambda batch, _: upsert_swipes(batch, warehouse),
        trigger,
    )
