"""Erase inactive cards from the swipes and the documents, retaining only anonymous counts.

A *record* is a flat swipe or an entry of a card or POI document.
"""

from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
)

from swipeworks.jobs import derived
from swipeworks.jobs.poi_documents import to_poi_chunks
from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import materialize, scratch_block
from swipeworks.sources.tables import Table
from swipeworks.sources.warehouse import Warehouse

_GROUP_KEYS = ["stored_table", "swipe_date", "poi_name"]


def erase_expired_cards(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase all records of the cards whose latest dated record, in any table, is before `cutoff`.

    The erased records are counted by table, day and POI in `erased_counts`, and the other documents
    and the lookups are refreshed. Stored query results, quarantined lines and the tables of
    streaming jobs are not modified. The operation is idempotent.

    Superseded files written by this `warehouse` instance are deleted. Paths from earlier runs are
    returned: they still contain the cards, so the caller must delete them to complete the erasure.
    """
    with scratch_block(warehouse.spark):
        last_use = (
            _read_all_records(warehouse)
            .groupBy("card_id")
            .agg(F.max("swipe_date").alias("last"))
        )
        inactive = last_use.filter(col("card_id").isNotNull() & (col("last") < cutoff))
        expired = Lookup(inactive.select("card_id"), ["card_id"])
        if not expired.rows.isEmpty():
            _erase_records(warehouse, expired)
        derived.refresh(warehouse, rewrite_cards=True)
    for table in warehouse.tables():
        table.free_own_unused()
    return [folder for table in warehouse.tables() for folder in table.unused_folders()]


def retention_report(warehouse: Warehouse) -> DataFrame:
    """Return the retained and erased record counts per table, day and POI."""
    retained = _read_all_records(warehouse).selectExpr(
        *_GROUP_KEYS, "1L AS kept_count", "0L AS erased_count"
    )
    erased = warehouse.erased_counts.read().withColumn("kept_count", lit(0))
    totals = [F.sum(name).alias(name) for name in ("kept_count", "erased_count")]
    return retained.unionByName(erased).groupBy(*_GROUP_KEYS).agg(*totals)


def _get_retention_tables(warehouse: Warehouse) -> dict[str, Table]:
    # Process swipes last: they always have dates, so a resumed erasure still finds their cards.
    return {
        "poi_docs": warehouse.pois,
        "card_docs": warehouse.cards,
        "swipes": warehouse.swipes,
    }


def _read_all_records(warehouse: Warehouse) -> DataFrame:
    record_dfs = []
    for name, table in _get_retention_tables(warehouse).items():
        df = table.read()
        flat = df.selectExpr("*", "inline(swipes)") if "swipes" in df.columns else df
        record_dfs.append(
            flat.withColumn("stored_table", lit(name)).select("card_id", *_GROUP_KEYS)
        )
    return reduce(DataFrame.union, record_dfs)


def _erase_records(warehouse: Warehouse, expired: Lookup) -> None:
    tables = {
        name: table
        for name, table in _get_retention_tables(warehouse).items()
        if table.exists()
    }
    retained = {
        "poi_docs": _remove_card_entries(warehouse.pois.read(), expired),
        "card_docs": expired.join(
            warehouse.cards.read(), "left_anti", row_id="first_position"
        ),
        "swipes": expired.join(warehouse.swipes.read(), "left_anti"),
    }
    with ExitStack() as stack:
        drafts = {
            name: stack.enter_context(tables[name].draft(retained[name]))
            for name in tables
        }
        _log_erased_counts(warehouse, expired)
        for name, table in tables.items():
            table.publish(drafts[name], notes=table.notes())


def _log_erased_counts(warehouse: Warehouse, expired: Lookup) -> None:
    """Log the erased record counts, skipping table versions that an interrupted run counted."""
    log = warehouse.erased_counts
    versions = {
        name: table.stamp() for name, table in _get_retention_tables(warehouse).items()
    }
    uncounted = [
        name for name, version in versions.items() if log.notes().get(name) != version
    ]
    records = _read_all_records(warehouse).filter(col("stored_table").isin(*uncounted))
    erased = expired.join(records, "left_semi").groupBy(*_GROUP_KEYS)
    log.append(erased.agg(expr("count(*) AS erased_count")), versions)


def _remove_card_entries(chunks: DataFrame, cards: Lookup) -> DataFrame:
    with_ids = materialize(chunks.withColumn("doc_id", monotonically_increasing_id()))
    entries = with_ids.selectExpr(
        "doc_id", "posexplode(swipes.card_id) AS (place, card_id)"
    )
    erased = cards.join(entries, "left_semi")
    erased_positions = erased.groupBy("doc_id").agg(collect_list("place").alias("gaps"))
    retained_expr = "transform(array_except(sequence(0, size(swipes) - 1), gaps), place -> swipes[place])"
    filtered = with_ids.join(erased_positions, "doc_id", "left").selectExpr(
        "doc_id",
        "source_year",
        "poi_name",
        f"IF(gaps IS NULL, swipes, {retained_expr}) AS swipes",
    )
    return to_poi_chunks(materialize(filtered))
