"""Build and incrementally refresh the documents and lookups derived from a warehouse's swipes.

Each derived table stores its source's version as metadata alongside its rows. A refresh compares
that with the current version and rebuilds only the years and cards that changed. It is therefore
idempotent, resumable after an interruption, and cheap when nothing has changed.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from swipeworks.jobs import lookups
from swipeworks.jobs.card_documents import (
    card_documents,
    distinct_card_ids,
    filter_by_cards,
)
from swipeworks.jobs.lookups import BUILT_FROM
from swipeworks.jobs.poi_documents import poi_documents, poi_year_documents
from swipeworks.operators.skew import aggregate_by_key
from swipeworks.sources.scratch import materialize
from swipeworks.sources.tables import Table
from swipeworks.sources.warehouse import Warehouse

# Up to this many entries, a linear search of the document per entry is cheaper than a shuffle.
_SHORT_DOCUMENT_THRESHOLD = 64


def build_cards(warehouse: Warehouse) -> None:
    """Rebuild the card documents."""
    swipes = warehouse.swipes.require()
    warehouse.cards.replace(
        card_documents(swipes.read()), notes={BUILT_FROM: swipes.stamp()}
    )


def build_pois(warehouse: Warehouse, years: Sequence[int] | None = None) -> None:
    """Rebuild the POI documents for the given source years, or for all years by default."""
    swipes, versions = warehouse.swipes.require(), warehouse.swipes.stamp()
    if years is not None:
        previous = warehouse.pois.notes().get(BUILT_FROM, {})
        unchanged = {
            year: writes for year, writes in previous.items() if int(year) not in years
        }
        versions = unchanged | {
            year: writes for year, writes in versions.items() if int(year) in years
        }
    warehouse.pois.replace(
        poi_documents(swipes.read(years)), years, {BUILT_FROM: versions}
    )


def build_poi_years(warehouse: Warehouse) -> None:
    """Rebuild the POI documents grouped by swipe year."""
    swipes = warehouse.swipes.require()
    documents = poi_year_documents(swipes.read())
    warehouse.poi_years.replace(documents, notes={BUILT_FROM: swipes.stamp()})


def refresh(warehouse: Warehouse, rewrite_cards: bool = False) -> None:
    """Refresh all documents and lookups previously built from the warehouse's swipe table."""
    if _is_stale(warehouse.pois, warehouse.swipes):
        built_from = warehouse.pois.notes()[BUILT_FROM]
        build_pois(warehouse, warehouse.swipes.partitions_changed_since(built_from))
    refresh_days(warehouse)
    refresh_cards(warehouse, rewrite_cards)


def refresh_days(warehouse: Warehouse) -> None:
    """Update the POI-year documents and the day lookup for the years in which swipes changed."""
    swipes = warehouse.swipes
    documents = warehouse.poi_years
    if _is_stale(documents, swipes):
        if (changes := _get_changed_rows(documents, swipes)) is None:
            build_poi_years(warehouse)
        else:
            changed_years = changes.select(F.year("swipe_date")).distinct()
            years = [year for (year,) in changed_years.collect()]
            rebuilt = poi_year_documents(_filter_by_swipe_years(swipes.read(), years))
            documents.replace(rebuilt, years, {BUILT_FROM: swipes.stamp()})
    if _is_stale(warehouse.poi_days, documents):
        lookups.index_days(warehouse, [])


def refresh_cards(warehouse: Warehouse, rewrite: bool = False) -> None:
    """Update the card documents and the card lookup for the cards whose swipes changed.

    With `rewrite`, stale tables are fully rebuilt, which purges deleted cards from their files.
    """
    swipes = warehouse.swipes
    cards = warehouse.cards
    lookup = warehouse.poi_cards
    if _is_stale(cards, swipes):
        if rewrite or (changes := _get_changed_rows(cards, swipes)) is None:
            build_cards(warehouse)
        else:
            changed_cards = distinct_card_ids(changes)
            rebuilt = card_documents(filter_by_cards(swipes.read(), changed_cards))
            cards.upsert(rebuilt, changed_cards.rows, {BUILT_FROM: swipes.stamp()})
    if _is_stale(lookup, cards):
        pois = lookup.notes()["pois"]
        if rewrite or (changes := _get_changed_rows(lookup, cards)) is None:
            lookups.index_cards(warehouse, pois)
        else:
            changed_cards = distinct_card_ids(changes)
            if (documents := cards.upserted_since(lookup.notes()[BUILT_FROM])) is None:
                documents = filter_by_cards(cards.read(), changed_cards)
            rebuilt = lookups.distinct_poi_cards(documents, pois)
            lookup.upsert(rebuilt, changed_cards.rows, {BUILT_FROM: cards.stamp()})


def describe_derived_tables(warehouse: Warehouse) -> DataFrame:
    """Return swipe, day and card counts per derived table, POI and year, where applicable."""
    group_cols = ["poi_name", "year"]
    day_lookup = warehouse.poi_days.read().groupBy(*group_cols)
    card_lookup = warehouse.poi_cards.read().groupBy(
        "poi_name", expr("int(NULL) AS year")
    )
    counts = {
        "pois": _poi_document_sizes(
            warehouse.pois.read().withColumnRenamed("source_year", "year")
        ),
        "poi_years": _poi_document_sizes(warehouse.poi_years.read()),
        "cards": _card_document_sizes(warehouse.cards.read()),
        "day_lookup": day_lookup.agg(
            expr("sum(access_count) AS swipe_count"), expr("count(*) AS day_count")
        ),
        "card_lookup": card_lookup.agg(expr("count(*) AS card_count")),
    }
    summaries = [
        df.selectExpr(f"'{name}' AS stored_table", "*") for name, df in counts.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


def _poi_document_sizes(chunks: DataFrame) -> DataFrame:
    # Two distinct counts in one aggregation would triple the rows, so each scans its own field.
    group_cols = ["poi_name", "year"]
    days = chunks.selectExpr(*group_cols, "explode(swipes.swipe_date) AS day").groupBy(
        *group_cols
    )
    cards = chunks.selectExpr(*group_cols, "explode(swipes.card_id) AS card_id")
    distinct_cards = aggregate_by_key(
        cards, ["card_id", *group_cols], lambda df: df.distinct()
    )
    card_counts = distinct_cards.groupBy(*group_cols).agg(
        expr("count(card_id) AS card_count")
    )
    return (
        days.agg(
            count("*").alias("swipe_count"), count_distinct("day").alias("day_count")
        )
        .unionByName(card_counts, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("swipe_count", "day_count", "card_count")
            )
        )
    )


def _card_document_sizes(chunks: DataFrame) -> DataFrame:
    """Count swipes, days and cards per POI and year.

    A short document is counted only at its first entry for each POI and year, avoiding a shuffle.
    """
    group_cols = ["poi_name", "year"]
    is_short = (
        f"entry_count = size(swipes) AND entry_count <= {_SHORT_DOCUMENT_THRESHOLD}"
    )
    visits = "transform(swipes, entry -> struct(entry.poi_name, year(entry.swipe_date) AS year))"
    is_first_entry = "array_position(visits, struct(poi_name, year)) = place + 1"
    daily_counts = materialize(
        chunks.selectExpr(
            f"IF({is_short}, NULL, card_id) AS long_card",
            f"IF({is_short} AND card_id IS NOT NULL, {visits}, NULL) AS visits",
            "swipes",
        )
        .selectExpr("long_card", "visits", "posexplode(swipes) AS (place, entry)")
        .selectExpr("*", "entry.*", "year(entry.swipe_date) AS year")
        .filter("poi_name IS NOT NULL")
        .groupBy(*group_cols, "swipe_date", "long_card")
        .agg(
            expr("count(*) AS swipes"),
            expr(f"count_if({is_first_entry}) AS short_cards"),
        )
    )
    return daily_counts.groupBy(*group_cols).agg(
        expr("sum(swipes) AS swipe_count"),
        expr("count(DISTINCT swipe_date) AS day_count"),
        expr("sum(short_cards) + count(DISTINCT long_card) AS card_count"),
    )


def _is_stale(table: Table, source: Table) -> bool:
    return table.notes().get(BUILT_FROM) not in (None, source.stamp())


def _get_changed_rows(table: Table, source: Table) -> DataFrame | None:
    return source.rows_changed_since(table.notes()[BUILT_FROM])


def _filter_by_swipe_years(swipes: DataFrame, years: Sequence[int]) -> DataFrame:
    # Date range predicates are pushed down to the scan, skipping most of each sorted file.
    ranges = (
        col("swipe_date").between(date(year, 1, 1), date(year, 12, 31))
        for year in years
    )
    return swipes.filter(reduce(or_, ranges, lit(False)))
