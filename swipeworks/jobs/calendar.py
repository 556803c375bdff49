"""Date dimension with one row per day, so that reports can include days with no activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, expr

from swipeworks.functions.dates import FIRST_DAY, LAST_DAY
from swipeworks.sources.warehouse import Warehouse


def calendar_days(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return one `date` row per day from `start` to `end` inclusive."""
    if end < start:
        raise ValueError(
            f"the calendar cannot end on {end}, before its first day {start}"
        )
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS date")


def build_calendar(
    warehouse: Warehouse, start: date = FIRST_DAY, end: date = LAST_DAY
) -> None:
    """Overwrite the calendar table, adding a `date_key` column formatted as `yyyy-MM-dd`."""
    days = calendar_days(warehouse.spark, start, end)
    warehouse.calendar.replace(
        days.withColumn("date_key", date_format("date", "yyyy-MM-dd"))
    )


def calendar_coverage(calendar: DataFrame, swipes: DataFrame) -> DataFrame:
    """Return the calendar with each day's `swipe_count`."""
    counts = swipes.groupBy(expr("swipe_date AS date")).agg(
        expr("count(*) AS swipe_count")
    )
    return calendar.join(counts, "date", "left").fillna(0)
