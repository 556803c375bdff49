"""Access counts per POI and day, with the daily and least-visited queries and related reports.

The queries and reports take `counts`, the output of `day_counts`. Pre-aggregating to one row per
POI and day keeps joins and windows small, and lets the same function work on flat swipes, POI
documents and the stored lookup. Filters on POI and day are still pushed down to the scan.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    when,
)

from swipeworks.functions.dates import FIRST_DAY, LAST_DAY, date_sequence, month_bounds
from swipeworks.jobs.calendar import calendar_days
from swipeworks.operators.ranking import min_by_group_with_ties

_POI_DATE_WINDOW = "PARTITION BY poi_name ORDER BY date"


def day_counts(swipes: DataFrame) -> DataFrame:
    """Count swipes per non-null `swipe_date` and `poi_name`, including duplicates."""
    valid_swipes = swipes.filter("poi_name IS NOT NULL AND swipe_date IS NOT NULL")
    return valid_swipes.groupBy("swipe_date", "poi_name").agg(
        expr("count(*) AS access_count")
    )


def daily_accesses(
    counts: DataFrame,
    poi: str,
    year: int,
    month: int,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the daily access counts for `poi` in a month, filling missing days with 0.

    If `calendar` is given, return one row per calendar day instead, with 0 outside the month.
    """
    first, last = month_bounds(year, month)
    if calendar is None:
        calendar = calendar_days(counts.sparkSession, first, last)
    poi_counts = counts.filter(
        (col("poi_name") == poi) & col("swipe_date").between(first, last)
    )
    # Safe to broadcast: one POI has at most 31 rows in a month.
    counts_by_date = broadcast(
        poi_counts.selectExpr("swipe_date AS date", "access_count")
    )
    return calendar.select("date").join(counts_by_date, "date", "left").fillna(0)


def least_visited(
    counts: DataFrame, day: date, known_pois: DataFrame | None = None
) -> DataFrame:
    """Return the POIs with the fewest accesses on `day`, including ties.

    Candidates are the POIs visited that day plus any in `known_pois`, counted as 0 if unvisited.
    """
    candidates = counts.filter(col("swipe_date") == day)
    if known_pois is not None:
        poi_names = known_pois.select("poi_name").dropna()
        candidates = add_zero_counts(
            candidates, poi_names.withColumn("swipe_date", lit(day))
        )
    return least_visited_per_day(candidates).select("poi_name", "access_count")


def least_visited_per_day(
    counts: DataFrame, day_column: str = "swipe_date"
) -> DataFrame:
    """Return the rows with the lowest `access_count` for each day, including ties."""
    return min_by_group_with_ties(counts, [day_column], "access_count")


def add_zero_counts(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a zero-count row for each key in `keys` that is missing from `counts`."""
    zeros = keys.selectExpr("*", "0L AS access_count")
    total = expr("sum(access_count) AS access_count")
    return (
        counts.select(*zeros.columns)
        .unionByName(zeros)
        .groupBy(*keys.columns)
        .agg(total)
    )


def build_daily_series(
    counts: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build a dense daily series per POI from `first` to `last`, filling missing days with 0.

    Each row is exploded to cover the gap until the POI's next row. This needs a single pass and no
    join, and leaves the rows partitioned by POI for downstream window functions.
    """
    window = Window.partitionBy("poi_name").orderBy("swipe_date")
    start = when(row_number().over(window) > 1, col("swipe_date"))
    end = date_sub(lead("swipe_date").over(window), 1)
    # Set the partition count explicitly, because Spark would base it on the pre-explode size.
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    date_ranges = counts.repartition(num_partitions, "poi_name").withColumns(
        {"start": greatest(start, lit(first)), "end": least(end, lit(last))}
    )
    days = date_ranges.withColumn(
        "date", explode(date_sequence(col("start"), col("end")))
    )
    return days.selectExpr(
        "poi_name", "date", "IF(date = swipe_date, access_count, 0) AS access_count"
    )


def compute_access_trends(
    counts: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the daily series with a 7-day moving average, year-to-date total and 52-week lag."""
    ytd_window = (
        "PARTITION BY poi_name, year(date) ORDER BY date ROWS UNBOUNDED PRECEDING"
    )
    return build_daily_series(counts, first, last).selectExpr(
        "*",
        f"avg(access_count) OVER ({_POI_DATE_WINDOW} ROWS 6 PRECEDING) AS week_mean",
        f"sum(access_count) OVER ({ytd_window}) AS year_to_date",
        f"lag(access_count, 364) OVER ({_POI_DATE_WINDOW}) AS last_year_count",
    )


def find_anomalous_days(
    counts: DataFrame,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    weeks: int = 8,
    min_score: float = 3.0,
) -> DataFrame:
    """Find days whose count deviates sharply from the same-weekday mean of the previous `weeks`.

    `score` is the deviation in Poisson standard deviations, with 1 added to the variance so that
    low-traffic POIs aren't flagged for a single visitor. The first `weeks` weeks of the date range
    are used only as a baseline.
    """
    lag_exprs = [
        f"lag(access_count, {7 * week}) OVER ({_POI_DATE_WINDOW})"
        for week in range(1, weeks + 1)
    ]
    return (
        build_daily_series(counts, first, last)
        .selectExpr("*", f"({' + '.join(lag_exprs)}) / {weeks} AS expected")
        .selectExpr("*", "(access_count - expected) / sqrt(expected + 1) AS score")
        .filter(
            (col("date") >= first + timedelta(weeks=weeks))
            & (F.abs("score") >= min_score)
        )
    )


def find_idle_periods(
    counts: DataFrame, first: date = FIRST_DAY, last: date = LAST_DAY, min_days: int = 7
) -> DataFrame:
    """Find gaps of at least `min_days` between a POI's consecutive accesses in the date range."""
    next_date = "lead(swipe_date) OVER (PARTITION BY poi_name ORDER BY swipe_date)"
    return (
        counts.filter(col("swipe_date").between(first, last))
        .selectExpr(
            "poi_name", "swipe_date + 1 AS first_date", f"{next_date} - 1 AS last_date"
        )
        .selectExpr("*", "datediff(last_date, first_date) + 1 AS day_count")
        .filter(col("day_count") >= min_days)
    )


def busiest_per_month(counts: DataFrame, top: int = 3) -> DataFrame:
    """Return each month's `top` POIs, including ties, with their `rank` and `share` of accesses."""
    month_window = "PARTITION BY year, month"
    return (
        counts.selectExpr("*", "year(swipe_date) AS year", "month(swipe_date) AS month")
        .groupBy("year", "month", "poi_name")
        .agg(expr("sum(access_count) AS access_count"))
        .selectExpr(
            "*",
            f"rank() OVER ({month_window} ORDER BY access_count DESC) AS rank",
            f"access_count / sum(access_count) OVER ({month_window}) AS share",
        )
        .filter(col("rank") <= top)
    )
