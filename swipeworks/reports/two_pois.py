"""Reports on cards that were swiped at both of two POIs, at different times.

Passing the same POI twice finds repeat visitors. See `functions.visits` for the matching rule and
why it can be applied without generating swipe pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, expr

from swipeworks.functions.visits import (
    visit_from_entries,
    visit_from_swipes,
    visits_differ,
)
from swipeworks.jobs.card_documents import card_entries
from swipeworks.operators.ranking import top_n_with_row_number
from swipeworks.operators.skew import Lookup, get_fan_out, aggregate_by_key
from swipeworks.sources.scratch import materialize

_ENTRIES_PER_TILE_SIDE = 256


def documents_visiting_both(card_docs: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """Filter single-row documents to cards that visited both POIs, without a shuffle."""
    poi_names = col("swipes.poi_name")
    return (
        card_docs.filter(
            array_contains(poi_names, poi_a) & array_contains(poi_names, poi_b)
        )
        .withColumns({"a": visit_from_entries(poi_a), "b": visit_from_entries(poi_b)})
        .filter(visits_differ("a", "b"))
        .drop("a", "b")
    )


def chunks_visiting_both(chunks: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """Return all stored document chunks for cards that visited both POIs."""
    is_multi_chunk = expr("entry_count > coalesce(array_size(swipes), 0)")
    multi_chunk_rows = chunks.filter(is_multi_chunk)
    matching_cards = Lookup(
        card_ids_visiting_both(card_entries(multi_chunk_rows), poi_a, poi_b),
        ["card_id"],
    )
    single_chunk_matches = documents_visiting_both(
        chunks.filter(~is_multi_chunk), poi_a, poi_b
    )
    return single_chunk_matches.unionByName(
        matching_cards.join(multi_chunk_rows, "left_semi", row_id="first_position")
    )


def card_ids_visiting_both(swipes: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """Return each `card_id` that visited both POIs, from flat swipes. Supports streaming input."""
    return (
        swipes.filter(col("poi_name").isin(poi_a, poi_b))
        .groupBy("card_id")
        .agg(visit_from_swipes(poi_a).alias("a"), visit_from_swipes(poi_b).alias("b"))
        .filter(visits_differ("a", "b"))
        .select("card_id")
    )


def swipes_visiting_both(swipes: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """Return all flat swipes, at any POI, for cards that visited both POIs."""
    matching_cards = Lookup(card_ids_visiting_both(swipes, poi_a, poi_b), ["card_id"])
    return matching_cards.join(swipes, "left_semi", row_id="seq")


def preview_documents(documents: DataFrame, limit: int = 10) -> DataFrame:
    """List the first `limit` card documents by id, with entry counts and the document total."""
    entry_counts = materialize(
        documents.selectExpr("card_id", "array_size(swipes) AS entry_count")
    )
    total = entry_counts.selectExpr("count(*)").scalar().alias("total_documents")
    return top_n_with_row_number(entry_counts, ["card_id"], limit, "row_no").select(
        "*", total
    )


def swipe_pairs(card_docs: DataFrame, poi_a: str, poi_b: str) -> DataFrame:
    """Return each card's qualifying entry pairs, with their positions in the stored array.

    The output is quadratic in a card's swipes at the two POIs, so its pairs are split into tiles
    of bounded size, which are repartitioned across tasks before being exploded.
    """
    indexed_entries = expr(
        "transform(swipes, (entry, position) -> struct(position, entry))"
    )
    tiles = documents_visiting_both(card_docs, poi_a, poi_b).select(
        "card_id",
        F.filter(
            indexed_entries, lambda item: item["entry"]["poi_name"] == poi_a
        ).alias("a"),
        F.filter(
            indexed_entries, lambda item: item["entry"]["poi_name"] == poi_b
        ).alias("b"),
    )
    for side in ("a", "b"):
        starts = f"sequence(1, size({side}), {_ENTRIES_PER_TILE_SIDE})"
        slices = f"transform({starts}, start -> slice({side}, start, {_ENTRIES_PER_TILE_SIDE}))"
        tiles = tiles.withColumn(side, expr(f"explode({slices})"))
    tile_key = expr("xxhash64(card_id, a[0].position, b[0].position)")
    return (
        tiles.repartition(get_fan_out(card_docs.sparkSession), tile_key)
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .selectExpr(
            "card_id",
            "a.position AS position_a",
            "b.position AS position_b",
            "a.entry.swipe_date AS date_a",
            "a.entry.swipe_time AS time_a",
            "b.entry.swipe_date AS date_b",
            "b.entry.swipe_time AS time_b",
        )
        .filter("date_a <> date_b OR time_a <> time_b")
    )


def summarize_card_visits(swipes: DataFrame) -> DataFrame:
    """Return each card's swipe count, date range and `visits`, a map from POI to visit summary.

    The map has one small entry per POI, regardless of the card's swipe count.
    """
    return aggregate_by_key(swipes, ["card_id"], _aggregate_card_visits)


def _aggregate_card_visits(swipes: DataFrame) -> DataFrame:
    return (
        swipes.groupBy("card_id", "poi_name")
        .agg(visit_from_swipes().alias("visit"), expr("count(*) AS swipe_count"))
        .groupBy("card_id")
        .agg(
            expr("sum(swipe_count) AS history_count"),
            expr("min(visit.min_swipe_date) AS first_date"),
            expr("max(visit.max_swipe_date) AS last_date"),
            expr("""map_from_entries(collect_list(struct(poi_name, visit))
                                    FILTER (WHERE poi_name IS NOT NULL)) AS visits"""),
        )
    )


def count_cards_per_poi_pair(swipes: DataFrame) -> DataFrame:
    """Count qualifying cards and their swipes for each POI pair, including self-pairs.

    A card contributes one row per pair of its distinct POIs. These rows are aggregated map-side,
    so only partial totals are shuffled.
    """
    return (
        summarize_card_visits(swipes)
        .selectExpr("history_count", "visits", "explode(visits) AS (poi_a, a)")
        .selectExpr("history_count", "poi_a", "a", "explode(visits) AS (poi_b, b)")
        .filter(expr("poi_a <= poi_b") & visits_differ("a", "b"))
        .groupBy("poi_a", "poi_b")
        .agg(
            expr("count(*) AS card_count"), expr("sum(history_count) AS history_count")
        )
    )


def find_repeat_visitors(swipes: DataFrame) -> DataFrame:
    """Find POI-card pairs with multiple distinct swipe times, with the card's total swipe count."""
    return aggregate_by_key(swipes, ["card_id"], _aggregate_repeat_visits)


def _aggregate_repeat_visits(swipes: DataFrame) -> DataFrame:
    return (
        swipes.groupBy("card_id", "poi_name")
        .agg(
            expr("count(DISTINCT swipe_date, swipe_time) AS instant_count"),
            expr("count(*) AS swipe_count"),
        )
        .selectExpr(
            "poi_name",
            "card_id",
            "instant_count",
            "sum(swipe_count) OVER (PARTITION BY card_id) AS history_count",
        )
        .filter("poi_name IS NOT NULL AND instant_count > 1")
    )


def count_cohort_accesses(
    swipes: DataFrame, poi_a: str, poi_b: str, target_poi: str, calendar: DataFrame
) -> DataFrame:
    """Count `target_poi` accesses per calendar day, overall and by cards that visited both POIs."""
    cohort = card_ids_visiting_both(swipes, poi_a, poi_b).selectExpr(
        "*", "true AS is_member"
    )
    counts = (
        Lookup(cohort, ["card_id"])
        .join(swipes.filter(col("poi_name") == target_poi), "left", row_id="seq")
        .groupBy(expr("swipe_date AS date"))
        .agg(expr("count(*) AS access_count"), expr("count(is_member) AS cohort_count"))
    )
    return calendar.select("date").join(counts, "date", "left").fillna(0)
