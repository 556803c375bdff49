"""Approximate reports based on fixed-size sketches that are built per task and then merged.

Sketches ignore empty strings, but '' is a valid card id, so ids are hashed before aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from swipeworks.reports.journeys import extract_moves
from swipeworks.sources.scratch import materialize

_OVERLAP_TILES_PER_SIDE = 4
_SKETCH_MERGE_PARTITIONS = 64


def card_sketches(swipes: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact access count and a HyperLogLog sketch (`cards`) per POI and year.

    The default precision takes 8 KB per sketch and has a standard error of 0.8%.
    """
    return (
        swipes.filter("poi_name IS NOT NULL")
        .groupBy("poi_name", expr("year(swipe_date) AS year"))
        .agg(
            expr("count(*) AS access_count"),
            expr(f"hll_sketch_agg(xxhash64(card_id), {precision}) AS cards"),
        )
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per POI and `period` (a year or 'all') from `card_sketches`."""
    periods_expr = "explode(array(format_string('%04d', year), 'all')) AS period"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("poi_name", "period")
        .agg(
            expr("sum(access_count) AS access_count"),
            expr("hll_sketch_estimate(hll_union_agg(cards)) AS card_estimate"),
        )
    )


def estimate_pair_overlaps(swipes: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate the number of cards shared by each POI pair, using one theta sketch per POI.

    The default precision has a standard error of at most 0.6% of the pair's union. The result has
    a row for every pair, so the self-join is tiled: each sketch is replicated once per tile in its
    row and column instead of once per pair.
    """
    sketch = expr(f"theta_sketch_agg(xxhash64(card_id), {precision}) AS cards")
    sketches = materialize(
        swipes.filter("poi_name IS NOT NULL").groupBy("poi_name").agg(sketch)
    )
    hash_bucket = f"pmod(hash(poi_name), {_OVERLAP_TILES_PER_SIDE})"
    all_buckets = f"explode(sequence(0, {_OVERLAP_TILES_PER_SIDE - 1}))"

    def assign_tiles(side: str, row: str, column: str) -> DataFrame:
        tiled = sketches.selectExpr(
            f"poi_name AS poi_{side}",
            f"cards AS {side}",
            f"{row} AS row",
            f"{column} AS column",
        )
        return tiled.repartition(_OVERLAP_TILES_PER_SIDE**2, "row", "column")

    pairs = assign_tiles("a", hash_bucket, all_buckets).join(
        assign_tiles("b", all_buckets, hash_bucket).hint("merge"), ["row", "column"]
    )
    overlap_expr = "theta_sketch_estimate(theta_intersection(a, b)) AS shared_estimate"
    return pairs.filter("poi_a < poi_b").selectExpr("poi_a", "poi_b", overlap_expr)


def estimate_transfer_quantiles(swipes: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the median and 90th percentile transfer time, in seconds, per origin POI.

    Both are observed values with a relative rank error of at most 1 / `accuracy`.
    """
    quantiles = f"percentile_approx(gap_seconds, array(0.5, 0.9), {accuracy})"
    return (
        extract_moves(swipes)
        .groupBy("from_poi")
        .agg(expr("count(*) AS move_count"), expr(f"{quantiles} AS gaps"))
        .selectExpr(
            "from_poi",
            "move_count",
            "gaps[0] AS median_seconds",
            "gaps[1] AS p90_seconds",
        )
    )


def find_heavy_hitter_cards(swipes: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return all cards with at least 1 / `one_in` of the swipes, and none below half that share.

    A frequent-items sketch avoids shuffling by card. Its count error is at most
    3.5 * total swipes / capacity, and the capacity is sized to keep that below a quarter of the
    threshold. Filtering at three quarters of the threshold therefore satisfies both guarantees.
    """
    capacity = 16 * one_in
    # Merge in two stages so that no single task receives a sketch from every other task.
    merge_bucket = expr(
        f"pmod(spark_partition_id(), {_SKETCH_MERGE_PARTITIONS}) AS merger"
    )
    partial_sketches = (
        swipes.select("card_id", merge_bucket)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(card_id, {capacity}) AS sketch"),
            expr("count(*) AS swipes"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        expr("sum(swipes) AS swipes"),
    )
    return (
        merged.selectExpr(
            "swipes", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(f"count >= 0.75D * swipes / {one_in}")
        .selectExpr("item AS card_id", "count AS swipe_estimate")
    )
