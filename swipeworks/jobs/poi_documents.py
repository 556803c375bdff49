"""Build one nested document per POI and year.

A busy POI has too many swipes per year to fit in one row, so each document is split into as many
chunks as needed; see `schemas.POI_CHUNKS`. A POI is identified by its exact name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64, year

from swipeworks import schemas
from swipeworks.jobs.loading import filter_by_source_years
from swipeworks.operators.skew import Lookup, get_chunk_length, spread
from swipeworks.sources.warehouse import Warehouse

_ENTRY_COUNT_EXPR = "coalesce(array_size(swipes), 0)"


def poi_documents(swipes: DataFrame) -> DataFrame:
    """Group swipes by POI and source file year. Swipes with a null POI are dropped."""
    return _nest_entries(swipes, "source_year")


def poi_year_documents(swipes: DataFrame) -> DataFrame:
    """Group swipes by POI and swipe year, regardless of source file."""
    return _nest_entries(swipes.withColumn("year", year("swipe_date")), "year")


def build_poi_documents(
    swipes: DataFrame, warehouse: Warehouse, years: Sequence[int] | None = None
) -> None:
    """Overwrite the stored documents for the given source years, or for all years."""
    selected = swipes if years is None else filter_by_source_years(swipes, years)
    warehouse.pois.replace(poi_documents(selected), years)


def build_poi_year_documents(swipes: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored documents grouped by swipe year."""
    warehouse.poi_years.replace(poi_year_documents(swipes))


def initialize_poi_table(poi_docs: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the POI table from existing documents."""
    warehouse.pois.replace(to_poi_chunks(poi_docs))


def to_poi_chunks(poi_docs: DataFrame) -> DataFrame:
    """Convert documents with a `doc_id` into the stored chunks of one document per POI and year."""
    # Wrap the join key in a struct to make the join null-safe.
    keyed = poi_docs.selectExpr("*", "struct(source_year, poi_name) AS document")
    entry_counts = keyed.groupBy("document").agg(
        expr(f"sum({_ENTRY_COUNT_EXPR}) AS entry_count")
    )
    return Lookup(entry_counts, ["document"]).join(keyed, "inner", row_id="doc_id")


def poi_entries(documents: DataFrame) -> DataFrame:
    """Explode to one row per entry, with the document columns, array `position` and swipe."""
    parent_columns = [column for column in documents.columns if column != "swipes"]
    exploded = documents.selectExpr(
        *parent_columns, "posexplode(swipes) AS (position, entry)"
    )
    return exploded.selectExpr(*parent_columns, "position", "entry.*")


def poi_entry_days(documents: DataFrame) -> DataFrame:
    """Return the `poi_name` and `swipe_date` of every entry without reading its other fields."""
    return documents.selectExpr("poi_name", "explode(swipes.swipe_date) AS swipe_date")


def describe_poi_documents(documents: DataFrame) -> DataFrame:
    """Return the entry count and the first and last date per source year and non-null POI."""
    return (
        documents.filter("poi_name IS NOT NULL")
        .selectExpr("source_year", "poi_name", "swipes.swipe_date AS swipes")
        .groupBy("source_year", "poi_name")
        .agg(
            expr(f"sum({_ENTRY_COUNT_EXPR}) AS entry_count"),
            expr("min(array_min(swipes)) AS first_date"),
            expr("max(array_max(swipes)) AS last_date"),
        )
    )


def _nest_entries(swipes: DataFrame, year_column: str) -> DataFrame:
    doc_keys = ["poi_name", year_column]
    entry_fields = ", ".join(schemas.POI_ENTRY.names)
    # Salting on `seq` spreads duplicate swipes; the other columns cover updates, which lack `seq`.
    salted = swipes.filter("poi_name IS NOT NULL").selectExpr(
        "*", "xxhash64(seq, card_id, swipe_date, swipe_time) AS draw"
    )
    entry_counts = Lookup(
        salted.groupBy(*doc_keys).agg(expr("count(*) AS entry_count")), doc_keys
    )
    chunk_expr = f"pmod(draw, ceil(entry_count / {get_chunk_length(swipes.sparkSession)})) AS piece"
    chunked = entry_counts.join(salted, "inner", row_id="draw").selectExpr(
        "*", chunk_expr
    )
    row_count = entry_counts.rows.selectExpr("coalesce(sum(entry_count), 0)").first()[0]
    # Group by a hash first: Spark sorts fastest when the leading column distinguishes the groups.
    return (
        spread(chunked, [*doc_keys, "piece"], row_count)
        .groupBy(xxhash64(*doc_keys, "piece"), *doc_keys, "piece", "entry_count")
        .agg(expr(f"sort_array(collect_list(struct({entry_fields}))) AS swipes"))
        .selectExpr(year_column, "poi_name", "entry_count", "swipes")
    )
