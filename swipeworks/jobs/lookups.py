"""Flat, sorted lookup tables that serve the standard queries without reading nested documents.

Filters can't be pushed down into arrays, so these tables act as secondary indexes. Recreating a
lookup overwrites it, and dropping a missing one is a no-op. Lookups built from a warehouse's own
documents record their source version, so that `jobs.derived` can keep them up to date.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipeworks.jobs.poi_documents import poi_entry_days
from swipeworks.reports.accesses import day_counts
from swipeworks.sources.warehouse import Warehouse

BUILT_FROM = "built_from"


def create_poi_day_lookup(poi_documents: DataFrame, warehouse: Warehouse) -> None:
    """Write the access counts per day and POI for the given POI documents."""
    write_day_counts(day_counts(poi_entry_days(poi_documents)), warehouse)


def write_day_counts(
    counts: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int] | None = None,
    metadata: dict | None = None,
) -> None:
    """Overwrite the day lookup, or the given year partitions, with the output of `day_counts`."""
    counts_by_year = counts.withColumn("year", F.year("swipe_date")).hint(
        "rebalance", "year"
    )
    warehouse.poi_days.replace(counts_by_year, years, metadata)


def index_days(warehouse: Warehouse, years: Iterable[int] | None = None) -> None:
    """Build the day lookup from the stored POI-year documents, for the given years or all years.

    Other indexed years are rewritten only if their documents have changed.
    """
    source_table = warehouse.poi_years.require()
    metadata = warehouse.poi_days.notes()
    covered = metadata.get("years", [])
    if years is None:
        covered = None
    else:
        changed = source_table.partitions_changed_since(metadata.get(BUILT_FROM, {}))
        years = {
            *years,
            *(year for year in changed if covered is None or year in covered),
        }
        covered = None if covered is None else sorted({*covered, *years})
    counts = day_counts(poi_entry_days(source_table.read(years)))
    write_day_counts(
        counts, warehouse, years, {"years": covered, BUILT_FROM: source_table.stamp()}
    )


def indexed_years(warehouse: Warehouse, years: Iterable[int]) -> set[int]:
    """Return the subset of `years` for which the day lookup is up to date, even if empty."""
    metadata = warehouse.poi_days.notes()
    covered = metadata.get("years", [])
    stale = warehouse.poi_years.partitions_changed_since(metadata.get(BUILT_FROM, {}))
    return {year for year in years if covered is None or year in covered} - set(stale)


def drop_poi_day_lookup(
    warehouse: Warehouse, years: Sequence[int] | None = None
) -> None:
    """Drop the lookup of accesses by day and POI, or only the given year partitions."""
    lookup = warehouse.poi_days
    if years is None:
        lookup.drop()
    elif lookup.exists():
        covered = lookup.notes().get("years", [])
        remaining = set(lookup.partitions() if covered is None else covered) - set(
            years
        )
        with lookup.draft() as empty_draft:
            lookup.publish(empty_draft, years, {"years": sorted(remaining)})
    lookup.free_own_unused()


def create_poi_card_lookup(
    card_documents: DataFrame,
    warehouse: Warehouse,
    pois: Sequence[str] | None = None,
    metadata: dict | None = None,
) -> None:
    """Write the cards seen at each POI, optionally restricted to `pois`."""
    coverage = {"pois": None if pois is None else list(pois)}
    warehouse.poi_cards.replace(
        distinct_poi_cards(card_documents, pois), notes=coverage | (metadata or {})
    )


def index_cards(warehouse: Warehouse, pois: Sequence[str] | None = None) -> None:
    """Build the card lookup from the stored card documents, for the given POIs or all POIs."""
    cards = warehouse.cards.require()
    create_poi_card_lookup(cards.read(), warehouse, pois, {BUILT_FROM: cards.stamp()})


def distinct_poi_cards(
    card_documents: DataFrame, pois: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct `(poi_name, card_id)` pairs, range-partitioned by POI and card."""
    poi_expr = "explode(array_distinct(swipes.poi_name)) AS poi_name"
    poi_cards = card_documents.selectExpr(poi_expr, "card_id")
    poi_name = col("poi_name")
    poi_cards = poi_cards.filter(
        poi_name.isNotNull() if pois is None else poi_name.isin(*pois)
    )
    # Include `card_id` in the range key so that a hot POI is spread across many files.
    return poi_cards.repartitionByRange("poi_name", "card_id").distinct()


def has_card_index(warehouse: Warehouse, pois: Sequence[str] | None = None) -> bool:
    """Return whether the card lookup is up to date and covers `pois` (all POIs by default)."""
    metadata = warehouse.poi_cards.notes()
    if metadata.get(BUILT_FROM) != warehouse.cards.stamp():
        return False
    return metadata["pois"] is None or (
        pois is not None and set(pois) <= set(metadata["pois"])
    )


def drop_poi_card_lookup(warehouse: Warehouse) -> None:
    """Drop the lookup of cards by POI."""
    warehouse.poi_cards.drop()
    warehouse.poi_cards.free_own_unused()


def find_cards_at_all_pois(warehouse: Warehouse, pois: Sequence[str]) -> DataFrame:
    """Return the IDs of the cards seen at every POI in `pois`, using the stored lookup."""
    lookup, requested = warehouse.poi_cards, set(pois)
    covered = lookup.notes().get("pois", [])
    if covered is not None and not requested <= set(covered):
        raise LookupError(
            f"no card lookup has been created for {sorted(requested - set(covered))}"
        )
    matches = lookup.read().filter(col("poi_name").isin(*requested))
    return (
        matches.groupBy("card_id")
        .count()
        .filter(f"count = {len(requested)}")
        .select("card_id")
    )
