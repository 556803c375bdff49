"""Visitor segments: k-means over the share of its swipes that a card makes at each POI."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from swipeworks.operators.ordered import with_position
from swipeworks.operators.skew import Lookup, aggregate_by_key
from swipeworks.sources.scratch import materialize


def segment_cards(swipes: DataFrame, segments: int = 8, seed: int = 0) -> DataFrame:
    """Each card with a swipe at a named POI, the number of those swipes, and its `segment`."""
    cards = materialize(compute_poi_shares(swipes))
    if cards.isEmpty():
        return cards.selectExpr("card_id", "swipe_count", "0 AS segment")
    # The block solver fails when there are fewer distinct cards than segments.
    means = KMeans(
        k=segments, seed=seed, tol=2e-3, maxIter=50, solver="row", featuresCol="shares"
    )
    segmented = means.fit(cards).transform(cards)
    return segmented.selectExpr("card_id", "swipe_count", "prediction AS segment")


def compute_poi_shares(swipes: DataFrame) -> DataFrame:
    """Per card its `swipe_count` and exact `shares`, a sparse vector over the POIs by name."""
    named = swipes.filter("poi_name IS NOT NULL").select("card_id", "poi_name")
    names = named.select("poi_name").distinct()
    pois = Lookup(with_position(names, [], ["poi_name"]), ["poi_name"])
    cards = aggregate_by_key(pois.join(named, "inner"), ["card_id"], _count_visits)
    # SQL has no constructor for sparse vectors, but it can parse their stored form.
    stored_form = f"""to_json(struct(struct(
        0 AS type, {pois.rows.count()} AS size, visits.position AS indices,
        transform(visits, visit -> visit.count / swipe_count) AS values) AS shares))"""
    shares = from_json(expr(stored_form), StructType().add("shares", VectorUDT()))[
        "shares"
    ]
    return cards.select("card_id", "swipe_count", shares.alias("shares"))


def _count_visits(swipes: DataFrame) -> DataFrame:
    return (
        swipes.groupBy("card_id", "position")
        .count()
        .groupBy("card_id")
        .agg(
            expr("sum(count) AS swipe_count"),
            expr("sort_array(collect_list(struct(position, count))) AS visits"),
        )
    )
