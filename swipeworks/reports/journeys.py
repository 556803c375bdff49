"""Reports on visitor movement between POIs within a day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, desc, expr

from swipeworks.operators.graphs import page_rank
from swipeworks.operators.ordered import with_previous
from swipeworks.operators.ranking import top_n_with_row_number
from swipeworks.operators.skew import Lookup, build_hot_key_filter, get_max_group_rows
from swipeworks.reports.traffic import parse_swipe_times
from swipeworks.sources.scratch import materialize

ROUTE_SEPARATOR = " > "

_CARD_DAY_KEY = ["card_id", "swipe_date"]
_ROUTE_PREFIX_STOPS = 100


def extract_moves(swipes: DataFrame) -> DataFrame:
    """Return `(from_poi, to_poi, gap_seconds)` for each same-day change of POI by a card."""
    moves = _with_previous_swipe(parse_swipe_times(swipes)).filter(
        "previous.poi_name <> poi_name"
    )
    return moves.selectExpr(
        "previous.poi_name AS from_poi",
        "poi_name AS to_poi",
        "instant - previous.instant AS gap_seconds",
    )


def summarize_transitions(swipes: DataFrame) -> DataFrame:
    """Return the move count, mean gap and `share` of the origin's outgoing moves per POI pair."""
    return (
        extract_moves(swipes)
        .groupBy("from_poi", "to_poi")
        .agg(
            expr("count(*) AS move_count"), expr("avg(gap_seconds) AS mean_gap_seconds")
        )
        .selectExpr(
            "*", "move_count / sum(move_count) OVER (PARTITION BY from_poi) AS share"
        )
    )


def compute_flow_rank(swipes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each POI's PageRank `score` in the move graph, with edges weighted by move count."""
    lagged = _with_previous_swipe(parse_swipe_times(swipes))
    edges = materialize(
        lagged.selectExpr("previous.poi_name AS source", "poi_name AS target")
        .groupBy("source", "target")
        .agg(expr("count(*) AS weight"))
    )
    nodes = edges.selectExpr("target AS node").distinct()
    return page_rank(nodes, edges.filter("source <> target"), damping).toDF(
        "poi_name", "score"
    )


def top_day_routes(swipes: DataFrame, limit: int = 100) -> DataFrame:
    """Return the `limit` most frequent multi-stop card-day routes, breaking ties by route text."""
    timed_swipes = parse_swipe_times(swipes)
    is_hot = build_hot_key_filter(timed_swipes, _CARD_DAY_KEY)
    if is_hot is None:
        routes = _count_routes(timed_swipes)
    else:
        lagged = _with_previous_swipe(timed_swipes.filter(is_hot))
        stops = lagged.filter("previous.poi_name IS DISTINCT FROM poi_name").drop(
            "previous"
        )
        routes = _count_candidate_routes(
            timed_swipes.filter(~is_hot), materialize(stops), limit
        )
    return top_n_with_row_number(routes, ["-day_count", "route"], limit, "rank")


def _with_previous_swipe(timed_swipes: DataFrame) -> DataFrame:
    return with_previous(
        timed_swipes, _CARD_DAY_KEY, ["instant", "seq"], ["poi_name", "instant"]
    )


def _count_routes(timed_swipes: DataFrame) -> DataFrame:
    stops = "filter(names, (name, i) -> name IS DISTINCT FROM get(names, i - 1))"
    return (
        timed_swipes.repartition(*_CARD_DAY_KEY)
        .groupBy(*_CARD_DAY_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(instant, seq, poi_name))).poi_name AS names"
            )
        )
        .selectExpr(
            f"explode(filter(array({stops}), stops -> size(stops) > 1)) AS stops"
        )
        .groupBy(array_join("stops", ROUTE_SEPARATOR).alias("route"))
        .agg(expr("count(*) AS day_count"))
    )


def _count_candidate_routes(
    cold_swipes: DataFrame, hot_stops: DataFrame, limit: int
) -> DataFrame:
    """Count routes, pruning oversized ones that cannot rank. The top `limit` counts are exact.

    Equal routes have equal lengths, which gives an upper bound on an oversized route's count
    without building its string. The string is built only if that bound exceeds the count at the
    top-N cutoff, or ties with it and the route's prefix does not sort after the cutoff route.
    """
    separator_len = len(ROUTE_SEPARATOR)
    oversized_days = Lookup(
        hot_stops.groupBy(*_CARD_DAY_KEY)
        .agg(
            expr("count(*) AS stop_count"),
            expr(
                f"sum(length(poi_name) + {separator_len}) - {separator_len} AS length"
            ),
        )
        .filter(col("stop_count") > get_max_group_rows(hot_stops.sparkSession)),
        _CARD_DAY_KEY,
    )
    regular_stops = oversized_days.join(hot_stops, "left_anti", row_id="seq")
    routes = materialize(
        _count_routes(
            cold_swipes.select(*regular_stops.columns).unionByName(regular_stops)
        )
    )

    top_routes = routes.sort(desc("day_count"), "route").take(limit)
    cutoff_route, cutoff_count = top_routes[-1] if len(top_routes) == limit else ("", 0)
    max_counts = routes.groupBy(expr("length(route) AS length")).agg(
        expr("max(day_count) AS days")
    )
    by_length = max_counts.unionByName(
        oversized_days.rows.selectExpr("length", "1 AS days")
    ).groupBy("length")
    oversized_stops = oversized_days.join(hot_stops, "inner", row_id="seq")
    upper_bounds = _build_route_prefixes(oversized_stops).join(
        by_length.agg(expr("sum(days) AS days")), "length"
    )
    may_tie = (col("days") == cutoff_count) & (col("opening") <= cutoff_route)
    candidates = Lookup(
        upper_bounds.filter((col("days") > cutoff_count) | may_tie), _CARD_DAY_KEY
    )

    candidate_routes = _count_routes(
        candidates.join(hot_stops, "left_semi", row_id="seq")
    )
    return (
        routes.unionByName(candidate_routes)
        .groupBy("route")
        .agg(expr("sum(day_count) AS day_count"))
    )


def _build_route_prefixes(stops: DataFrame) -> DataFrame:
    """Build each card-day's route prefix. Spark also applies the stop limit before the shuffle."""
    row_number = f"row_number() OVER (PARTITION BY {', '.join(_CARD_DAY_KEY)} ORDER BY instant, seq)"
    first_stops = stops.selectExpr("*", f"{row_number} AS place").filter(
        col("place") <= _ROUTE_PREFIX_STOPS
    )
    poi_names = expr("sort_array(collect_list(struct(place, poi_name))).poi_name")
    prefix = array_join(poi_names, ROUTE_SEPARATOR).alias("opening")
    return first_stops.groupBy(*_CARD_DAY_KEY, "length").agg(prefix)
