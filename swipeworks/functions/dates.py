"""Date and time helpers. All results are independent of the session time zone."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, date_add, datediff, expr, lit, transform

# The range covered by the exports, and the default for every job that takes a year or date range.
YEARS = tuple(range(2014, 2021))
FIRST_DAY = date(YEARS[0], 1, 1)
LAST_DAY = date(YEARS[-1], 12, 31)

SECONDS_PER_DAY = 86_400


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """Return the first and last day of a month."""
    return date(year, month, 1), date(year, month, monthrange(year, month)[1])


def date_sequence(start: Column | date, end: Column | date) -> Column:
    """Return an array of dates from `start` to `end` inclusive, empty if `end` is earlier."""
    start, end = lit(start), lit(end)
    repeated_start = array_repeat(start, datediff(end, start) + 1)
    return transform(repeated_start, lambda day, offset: date_add(day, offset))


def parse_export_date(column: str) -> Column:
    """Parse `dd?mm?yy` (year 20yy) or `dd?mm?yyyy`, where `?` is any single character.

    Returns null for any other format or an invalid date.
    """
    return expr(rf"""
        CASE WHEN {column} RLIKE r'(?s)\A\d\d.\d\d.(?!0000)\d\d(?:\d\d)?\z'
        THEN try_cast(concat_ws('-', lpad(substr({column}, 7), 4, '20'),
                                substr({column}, 4, 2), substr({column}, 1, 2)) AS DATE)
        END""")


def is_valid_time(column: str = "swipe_time") -> Column:
    """Check for exactly `HH:mm:ss` with hours 00-23. Card readers also send other formats."""
    return expr(rf"{column} RLIKE r'\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z'")


def to_epoch_seconds(
    date_col: str = "swipe_date", time_col: str = "swipe_time"
) -> Column:
    """Return wall-clock seconds since the Unix epoch. The time must pass `is_valid_time`."""
    return expr(
        f"""
        unix_date({date_col}) * {SECONDS_PER_DAY}L + try_cast(substr({time_col}, 1, 2) AS INT) * 3600
        + try_cast(substr({time_col}, 4, 2) AS INT) * 60 + try_cast(substr({time_col}, 7, 2) AS INT)"""
    )


def instant_to_timestamp(column: str) -> Column:
    """Convert the output of `to_epoch_seconds` to a timestamp without time zone."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {column} * INTERVAL 1 SECOND")
