"""Reports on POI traffic volume and peak hours, for staffing and capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from swipeworks.functions.dates import (
    SECONDS_PER_DAY,
    to_epoch_seconds,
    instant_to_timestamp,
    is_valid_time,
)
from swipeworks.operators.ordered import with_previous
from swipeworks.operators.skew import aggregate_by_key

HOUR_OF_SWIPE = "try_cast(substr(swipe_time, 1, 2) AS INT) AS hour"


def parse_swipe_times(swipes: DataFrame) -> DataFrame:
    """Keep swipes with a POI and a valid time of day, and add `instant` in epoch seconds."""
    valid_swipes = swipes.filter("poi_name IS NOT NULL").filter(is_valid_time())
    return valid_swipes.withColumn("instant", to_epoch_seconds())


def compute_access_rollup(swipes: DataFrame) -> DataFrame:
    """Roll up access and distinct card counts at the 'month', 'year', 'poi' and 'total' levels.

    At each level, only one of a card's rows is counted per group. This turns the distinct counts
    into plain sums and avoids shuffling the cards once per level.
    """
    dated = swipes.filter("poi_name IS NOT NULL").selectExpr(
        "card_id", "poi_name", "year(swipe_date) AS year", "month(swipe_date) AS month"
    )
    level_template = "decode(grouping_id(), 0, {}, 1, {}, 3, {}, {})"
    level_expr = level_template.format("'month'", "'year'", "'poi'", "'total'")
    card_count_expr = level_template.format(
        "count(*)", *(f"count_if(opens_{x})" for x in ("year", "poi", "card"))
    )
    return (
        aggregate_by_key(dated, ["card_id"], _aggregate_card_months)
        .rollup("poi_name", "year", "month")
        .agg(
            expr(f"{level_expr} AS level"),
            expr("sum(count) AS access_count"),
            expr(f"{card_count_expr} AS card_count"),
        )
        .selectExpr("level", "poi_name", "year", "month", "access_count", "card_count")
    )


def _aggregate_card_months(dated: DataFrame) -> DataFrame:
    lag_expr = "lag(struct(poi_name, year)) OVER (PARTITION BY card_id ORDER BY poi_name, year)"
    return (
        dated.groupBy("card_id", "poi_name", "year", "month")
        .count()
        .selectExpr("*", f"{lag_expr} AS before")
        .selectExpr(
            "*",
            "before IS NULL AS opens_card",
            "before.poi_name IS DISTINCT FROM poi_name AS opens_poi",
            "before IS DISTINCT FROM struct(poi_name, year) AS opens_year",
        )
    )


def compute_weekday_hour_profile(swipes: DataFrame) -> DataFrame:
    """Count accesses by POI, weekday (1 is Monday) and hour, with the `share` of the POI total."""
    return (
        parse_swipe_times(swipes)
        .groupBy(
            "poi_name", expr("weekday(swipe_date) + 1 AS weekday"), expr(HOUR_OF_SWIPE)
        )
        .agg(expr("count(*) AS access_count"))
        .selectExpr(
            "*",
            "access_count / sum(access_count) OVER (PARTITION BY poi_name) AS share",
        )
    )


def count_deduplicated_visits(swipes: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return the raw `swipe_count` and the deduplicated `visit_count` per POI and day.

    A duplicate follows the same card's previous swipe at the POI within `within_seconds`.
    """
    key = ["card_id", "poi_name"]
    lagged = with_previous(
        parse_swipe_times(swipes), key, ["instant", "seq"], ["swipe_date", "instant"]
    )
    is_visit = f"previous IS NULL OR instant - previous.instant > {within_seconds}"
    return lagged.groupBy("poi_name", "swipe_date").agg(
        expr("count(*) AS swipe_count"), expr(f"count_if({is_visit}) AS visit_count")
    )


def find_peak_loads(swipes: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Find the busiest `span_seconds` window per POI and year, choosing the earliest on ties.

    Windows start at a swipe. Each day's partition includes the next day's first swipes, so a POI's
    days can be processed independently. Swipes are pre-aggregated per second, which limits each
    partition to one row for each second in two days.
    """
    if not 0 < span_seconds <= SECONDS_PER_DAY:
        raise ValueError("span_seconds must be between 1 and a day")
    in_overlap = f"pmod(instant, {SECONDS_PER_DAY}) < {span_seconds}"
    days = f"IF({in_overlap}, array(swipe_date, swipe_date - 1), array(swipe_date))"
    # Two running sums take linear time, whereas Spark recomputes a sliding frame for each row.
    running_sum = (
        "sum(count) OVER (PARTITION BY day, poi_name ORDER BY instant RANGE BETWEEN {})"
    )
    sum_to_end = running_sum.format(
        f"UNBOUNDED PRECEDING AND {span_seconds - 1} FOLLOWING"
    )
    sum_to_start = running_sum.format("UNBOUNDED PRECEDING AND CURRENT ROW")

    def compute_window_loads(df: DataFrame) -> DataFrame:
        counts_per_second = df.groupBy(
            "day", "poi_name", "swipe_date", "instant"
        ).count()
        return counts_per_second.selectExpr(
            "*", f"{sum_to_end} - {sum_to_start} + count AS load"
        )

    by_day = parse_swipe_times(swipes).selectExpr(
        "poi_name", "swipe_date", "instant", f"explode({days}) AS day"
    )
    return (
        aggregate_by_key(by_day, ["day", "poi_name"], compute_window_loads)
        .filter("day = swipe_date")
        .groupBy("poi_name", expr("year(swipe_date) AS year"))
        .agg(
            expr("max_by(instant, struct(load, -instant)) AS peak_start"),
            expr("max(load) AS access_count"),
        )
        .withColumn("peak_start", instant_to_timestamp("peak_start"))
    )
