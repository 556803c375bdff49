"""Build one nested document per card, containing its full history in chronological order.

Nearly every card fits in one row. A card with too many swipes for one task, such as a shared staff
pass, is split into consecutive chunks; see `schemas.CARD_CHUNKS`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from swipeworks import schemas
from swipeworks.functions.cards import value_at_last_swipe
from swipeworks.functions.keys import COMPACT_TIME_EXPR
from swipeworks.operators.ordered import with_position
from swipeworks.operators.ranking import latest_by_key
from swipeworks.operators.skew import Lookup, get_chunk_length, profile_key, spread
from swipeworks.sources.scratch import materialize
from swipeworks.sources.warehouse import Warehouse

_ENTRY_FIELDS = schemas.CARD_ENTRY.names
_HEADER_EXPR = "struct(card_type, card_activation)"


def card_documents(swipes: DataFrame) -> DataFrame:
    """Group swipes by card across all years, taking type and activation from the latest swipe."""
    return _nest_entries(swipes, value_at_last_swipe(_HEADER_EXPR), row_id="seq")


def build_card_documents(swipes: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored card documents."""
    warehouse.cards.replace(card_documents(swipes))


def to_card_chunks(card_docs: DataFrame) -> DataFrame:
    """Convert single-row documents to the chunked storage schema, sorting their entries."""
    return card_docs.selectExpr(
        "card_id",
        "card_type",
        "card_activation",
        "sort_array(swipes) AS swipes",
        "0L AS first_position",
        "bigint(coalesce(array_size(swipes), 0)) AS entry_count",
    )


def card_entries(chunks: DataFrame) -> DataFrame:
    """Explode document chunks into one row per entry, with its `position` in the card's history."""
    header_cols = ["card_type", "card_activation"]
    return chunks.selectExpr(
        "card_id",
        *header_cols,
        "first_position",
        "posexplode(swipes) AS (place, entry)",
    ).selectExpr(
        "card_id", "first_position + place AS position", *header_cols, "entry.*"
    )


def get_first_use(card_docs: DataFrame) -> DataFrame:
    """Return each single-row document's first swipe date and days from activation, or nulls."""
    first_date = "array_min(swipes.swipe_date)"
    return card_docs.selectExpr(
        "card_id",
        f"{first_date} AS first_date",
        f"datediff({first_date}, card_activation) AS days_after_activation",
    )


def apply_card_updates(chunks: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` and return only the affected documents. The merge is idempotent.

    The latest update per card, date and time replaces all matching entries, or is inserted if none
    match. A card's latest update also sets its type and activation.
    """
    merge_keys = ["card_id", "swipe_date", "bare_time"]
    compact_time = f"{COMPACT_TIME_EXPR} AS bare_time"
    version_cols = ["batch_no", "update_id"]
    updates = updates.drop("source_year", "poi_device").selectExpr("*", compact_time)
    latest = Lookup(latest_by_key(updates, merge_keys, version_cols), merge_keys)

    existing = card_entries(filter_by_cards(chunks, distinct_card_ids(latest.rows)))
    unchanged = latest.join(
        existing.selectExpr("*", compact_time), "left_anti", row_id="position"
    )
    entries = unchanged.unionByName(latest.rows, allowMissingColumns=True)
    # Unchanged entries have a null `batch_no`, so the header always comes from an update.
    header = expr(f"max_by({_HEADER_EXPR}, struct({', '.join(version_cols)}))")
    return _nest_entries(
        entries.selectExpr("*", "coalesce(position, update_id) AS id"), header, "id"
    )


def merge_card_documents(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert `updates` into the stored card documents, writing only the affected documents."""
    warehouse.cards.upsert(apply_card_updates(warehouse.cards.read(), updates))


def distinct_card_ids(df: DataFrame) -> Lookup:
    """Return a lookup of the distinct card ids in `df`."""
    return Lookup(df.select("card_id").distinct(), ["card_id"])


def filter_by_cards(df: DataFrame, cards: Lookup) -> DataFrame:
    """Filter `df` to `cards`. An id range filter enables data skipping in files sorted by card."""
    min_id, max_id = cards.rows.selectExpr("min(card_id)", "max(card_id)").first()
    in_range = df.filter(col("card_id").between(min_id, max_id))
    return materialize(cards.join(in_range, "left_semi"))


def _nest_entries(entries: DataFrame, header: Column, row_id: str) -> DataFrame:
    summary_aggs = [header.alias("header"), expr("count(*) AS entry_count")]
    history_agg = expr(
        f"sort_array(collect_list(struct({', '.join(_ENTRY_FIELDS)}))) AS swipes"
    )
    output_cols = ["card_id", "header.*", "swipes", "first_position", "entry_count"]

    row_count, is_hot = profile_key(entries, ["card_id"])
    non_hot_entries = entries if is_hot is None else entries.filter(~is_hot)
    # Partial aggregation doesn't reduce `collect_list` data, so shuffling first saves a sort.
    single_row_docs = (
        spread(non_hot_entries, ["card_id"], row_count)
        .groupBy("card_id")
        .agg(*summary_aggs, history_agg, expr("0L AS first_position"))
        .selectExpr(*output_cols)
    )
    if is_hot is None:
        return single_row_docs

    hot_entries = materialize(entries.filter(is_hot))
    order_cols = [*_ENTRY_FIELDS, row_id]
    chunks = (
        with_position(
            hot_entries.select("card_id", *order_cols), ["card_id"], order_cols
        )
        .groupBy(
            "card_id", expr(f"position DIV {get_chunk_length(entries.sparkSession)}")
        )
        .agg(history_agg, expr("min(position) AS first_position"))
    )
    summaries = Lookup(hot_entries.groupBy("card_id").agg(*summary_aggs), ["card_id"])
    chunked_docs = summaries.join(chunks, "inner", row_id="first_position")
    return single_row_docs.unionByName(chunked_docs.selectExpr(*output_cols))
