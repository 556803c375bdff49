"""Streaming jobs that detect cards seen at two POIs and validate card updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipeworks.operators.skew import Lookup
from swipeworks.reports.two_pois import card_ids_visiting_both
from swipeworks.sources.warehouse import Warehouse
from swipeworks.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    deduplicate_stream,
    make_idempotent,
    start_job,
)

_STATUS_EXPR = """CASE WHEN document IS NULL THEN 'unknown_card'
                  WHEN card_type <> document.card_type THEN 'type_differs'
                  WHEN card_activation <> document.card_activation THEN 'activation_differs'
                  ELSE 'ok' END AS status"""


def announce_cards_visiting_both(
    swipes: DataFrame,
    warehouse: Warehouse,
    poi_a: str,
    poi_b: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each card once, as soon as it has been seen at both POIs at different times.

    The state holds eight values per card seen at either POI, regardless of its swipe count, plus
    the IDs already emitted, so batches never read the table. A warehouse supports one POI pair.
    """
    table = warehouse.announced_cards
    poi_pair = sorted([poi_a, poi_b])
    # Wrapping the ID in a struct forces a shuffle between the two state stores, which Spark cannot
    # open together.
    matched_df = card_ids_visiting_both(swipes, *poi_pair).selectExpr(
        "struct(card_id) AS card"
    )
    deduplicated_df = matched_df.dropDuplicates().select("card.card_id")
    handler = make_idempotent(table, table.append)
    return start_job(
        "announce",
        deduplicated_df,
        table,
        handler,
        trigger,
        ROCKSDB_STATE_SETTINGS,
        {"pois": poi_pair},
    )


def check_cards(
    updates: DataFrame,
    card_docs: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Validate each update against its card's single-row document and append its status."""
    status_table = warehouse.card_verdicts
    headers_df = card_docs.selectExpr(
        "card_id", "struct(card_type, card_activation) AS document"
    )
    card_lookup = Lookup(headers_df, ["card_id"])

    def write_batch(batch: DataFrame, notes: dict) -> None:
        with cached(batch):
            joined_df = card_lookup.narrowed_to(batch).join(
                batch, "left", row_id="update_id"
            )
            status_table.append(
                joined_df.selectExpr("update_id", "card_id", _STATUS_EXPR), notes
            )

    attributes_df = updates.select(
        "update_id", "card_id", "card_type", "card_activation"
    )
    deduplicated_df = deduplicate_stream(attributes_df)
    handler = make_idempotent(status_table, write_batch)
    return start_job(
        "check", deduplicated_df, status_table, handler, trigger, ROCKSDB_STATE_SETTINGS
    )
