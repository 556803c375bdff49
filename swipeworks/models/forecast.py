"""Forecast a year of daily accesses as a POI's level times its month and weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from swipeworks.reports.accesses import build_daily_series
from swipeworks.sources.scratch import materialize

# Weight of the city-wide seasonality prior, in accesses. Smooths estimates for low-traffic POIs.
_PRIOR_ACCESSES = 200
# A POI with a shorter history is treated as a temporary event that has ended once it is inactive.
_ESTABLISHED_DAYS = 540
_INACTIVE_DAYS = 30


def forecast_year(
    daily_counts: DataFrame, year: int, history_years: int = 5
) -> DataFrame:
    """Forecast every day of `year` for each POI seen in the preceding `history_years`.

    `daily_counts` holds `day_counts` rows. Counts from `year` itself are only used to populate
    `actual_count` for comparison.
    """
    daily_counts = materialize(daily_counts)
    end_date = date(year - 1, 12, 31)
    in_history = col("swipe_date").between(date(year - history_years, 1, 1), end_date)
    history = daily_counts.filter(in_history).selectExpr(
        "poi_name", "swipe_date AS date", "access_count AS accesses"
    )
    daily_series = build_daily_series(
        daily_counts, date(year, 1, 1), date(year, 12, 31)
    )
    return daily_series.join(_fit(history, end_date), "poi_name").selectExpr(
        "poi_name",
        "date",
        "access_count AS actual_count",
        """level * months[month(date) - 1] / day(last_day(date))
           * 7 * weekdays[weekday(date)] AS forecast""",
    )


def _fit(history: DataFrame, end_date: date) -> DataFrame:
    """Estimate each POI's yearly `level` and its seasonal shares, `months` and `weekdays`."""
    age = f"datediff(DATE '{end_date}', date)"
    agg_exprs = [
        expr(f"{_bucket_sums_sql('month(date) - 1', 12)} AS months"),
        expr(f"{_bucket_sums_sql('weekday(date)', 7)} AS weekdays"),
        expr("sum(accesses) AS total"),
    ]
    poi_stats = history.groupBy("poi_name").agg(
        *agg_exprs,
        expr(f"sum(IF({age} < 365, accesses, 0)) AS last_year"),
        expr(f"max({age}) - min({age}) >= {_ESTABLISHED_DAYS} AS is_established"),
        expr(f"min({age}) < {_INACTIVE_DAYS} AS is_open"),
    )
    return poi_stats.withColumn(
        "city", history.select(struct(*agg_exprs)).scalar()
    ).selectExpr(
        "poi_name",
        "IF(is_established OR is_open, last_year, 0) AS level",
        f"{_smoothed_shares_sql('months', own_weight='int(is_established)')} AS months",
        f"{_smoothed_shares_sql('weekdays', own_weight='1')} AS weekdays",
    )


def _bucket_sums_sql(bucket_expr: str, num_buckets: int) -> str:
    return f"array({', '.join(f'sum(IF({bucket_expr} = {i}, accesses, 0))' for i in range(num_buckets))})"


def _smoothed_shares_sql(counts_col: str, own_weight: str) -> str:
    return f"""zip_with({counts_col}, city.{counts_col}, (own, usual) ->
        ({own_weight} * own + {_PRIOR_ACCESSES} * usual / city.total)
        / ({own_weight} * total + {_PRIOR_ACCESSES}))"""
