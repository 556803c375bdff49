"""Plans that build, update, flatten and export nested documents and their lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipeworks import schemas
from swipeworks.functions.keys import card_key, poi_key
from swipeworks.jobs import card_documents, lookups, poi_documents
from swipeworks.plans import defaults
from swipeworks.sources import json_lines
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.scratch import new_scratch_path
from swipeworks.sources.warehouse import Warehouse


def build_card_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per card with its chronological history and return the stored entries."""
    warehouse = Warehouse.temporary(spark)
    card_documents.build_card_documents(
        read_extract(spark, data_dir, "swipes"), warehouse
    )
    return card_documents.card_entries(warehouse.cards.read()).select(
        "card_id",
        col("position").cast("int"),
        card_key().alias("doc_key"),
        "card_type",
        "card_activation",
        *schemas.CARD_ENTRY.names,
    )


def merge_card_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge swipe updates into the stored card documents and return the resulting entries."""
    warehouse = Warehouse.temporary(spark)
    warehouse.cards.replace(
        card_documents.to_card_chunks(read_extract(spark, data_dir, "card_docs"))
    )
    card_documents.merge_card_documents(
        read_extract(spark, data_dir, "swipe_updates"), warehouse
    )
    entries = card_documents.card_entries(warehouse.cards.read())
    return entries.withColumn("position", col("position").cast("int"))


def card_first_swipe_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's first swipe date and the number of days from activation to that date."""
    return card_documents.get_first_use(read_extract(spark, data_dir, "card_docs"))


def export_cards_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the card documents as JSON Lines, then read back and summarize each record."""
    export_dir = new_scratch_path(spark, "cards")
    json_lines.write_cards_json(read_extract(spark, data_dir, "card_docs"), export_dir)
    return json_lines.read_cards_json(spark, export_dir).selectExpr(
        "card_id",
        "card_type",
        "card_activation",
        "array_size(swipes) AS entry_count",
        "json",
    )


def build_poi_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per POI and source year and return the stored entries."""
    warehouse = Warehouse.temporary(spark)
    poi_documents.build_poi_documents(
        read_extract(spark, data_dir, "swipes"), warehouse
    )
    keyed_docs = warehouse.pois.read().select(
        "source_year", "poi_name", poi_key().alias("doc_key"), "entry_count", "swipes"
    )
    return poi_documents.poi_entries(keyed_docs).drop("position")


def build_poi_year_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per POI and swipe year and return the stored entries."""
    warehouse = Warehouse.temporary(spark)
    poi_documents.build_poi_year_documents(
        read_extract(spark, data_dir, "swipes"), warehouse
    )
    return poi_documents.poi_entries(warehouse.poi_years.read()).drop("position")


def rebuild_selected_poi_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = defaults.RELOADED_YEARS
) -> DataFrame:
    """Rebuild the POI documents for the given source years, then summarize all stored documents."""
    warehouse = Warehouse.temporary(spark)
    poi_documents.initialize_poi_table(
        read_extract(spark, data_dir, "poi_docs"), warehouse
    )
    poi_documents.build_poi_documents(
        read_extract(spark, data_dir, "swipes"), warehouse, years
    )
    return poi_documents.describe_poi_documents(warehouse.pois.read())


def flatten_poi_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the POI documents into one row per swipe, with its position in the stored array."""
    entries = poi_documents.poi_entries(read_extract(spark, data_dir, "poi_docs"))
    return entries.select(
        "doc_id", "position", "source_year", "poi_name", *schemas.POI_ENTRY.names
    )


def poi_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table of access counts by day and POI."""
    warehouse = Warehouse.temporary(spark)
    lookups.create_poi_day_lookup(read_extract(spark, data_dir, "poi_docs"), warehouse)
    return warehouse.poi_days.read().drop("year")


def poi_card_lookup(
    spark: SparkSession, data_dir: str, pois: Sequence[str] | None = None
) -> DataFrame:
    """Write and return the POI-to-card lookup table, optionally restricted to `pois`."""
    warehouse = Warehouse.temporary(spark)
    lookups.create_poi_card_lookup(
        read_extract(spark, data_dir, "card_docs"), warehouse, pois
    )
    return warehouse.poi_cards.read()
