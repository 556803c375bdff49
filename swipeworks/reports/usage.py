"""Reports on card usage, for pricing and for designing combined tickets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swipeworks.functions.cards import value_at_last_swipe
from swipeworks.operators.itemsets import frequent_itemsets
from swipeworks.operators.skew import aggregate_by_key
from swipeworks.sources.scratch import materialize


def summarize_usage_by_type(swipes: DataFrame) -> DataFrame:
    """Summarize swipes, POIs and days per card, grouped by first-swipe year and card type."""
    card_usage = aggregate_by_key(swipes, ["card_id"], _aggregate_card_usage)
    # Spark's exact median keeps a count per distinct value, and cardinality is low here.
    return card_usage.groupBy("year", "card_type").agg(
        expr("count(*) AS card_count"),
        expr("avg(swipes) AS mean_swipes"),
        expr("median(swipes) AS median_swipes"),
        expr("avg(pois) AS mean_pois"),
        expr("avg(days) AS mean_days"),
    )


def find_frequent_poi_sets(
    swipes: DataFrame, min_cards: int = 20, one_in: int = 200
) -> DataFrame:
    """Find frequent itemsets of two or more POIs.

    A set must be visited in full by at least `min_cards` cards and have support >= 1 / `one_in`.
    """
    poi_swipes = swipes.filter("poi_name IS NOT NULL")
    card_baskets = aggregate_by_key(poi_swipes, ["card_id"], _build_card_baskets)
    baskets = materialize(card_baskets.groupBy("items").agg(expr("count(*) AS weight")))
    [basket_count] = baskets.selectExpr("coalesce(sum(weight), 0)").first()
    min_count = max(min_cards, -(-basket_count // one_in))
    itemsets = frequent_itemsets(baskets, min_count).filter("size(items) > 1")
    return itemsets.selectExpr(
        "array_join(items, ' | ') AS pois",
        "size(items) AS set_size",
        "count AS card_count",
        f"count / {basket_count} AS support",
    )


def _aggregate_card_usage(swipes: DataFrame) -> DataFrame:
    # The two sets are bounded by the POI catalog and the calendar, not by a card's swipe count.
    return swipes.groupBy("card_id").agg(
        expr("year(min(swipe_date)) AS year"),
        value_at_last_swipe("card_type").alias("card_type"),
        expr("count(*) AS swipes"),
        expr("size(collect_set(poi_name)) AS pois"),
        expr("size(collect_set(swipe_date)) AS days"),
    )


def _build_card_baskets(swipes: DataFrame) -> DataFrame:
    return swipes.groupBy("card_id").agg(
        expr("sort_array(collect_set(poi_name)) AS items")
    )
