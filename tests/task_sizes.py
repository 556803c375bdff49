"""Helpers for generating synthetic swipes and inspecting shuffle partitioning in query plans."""

import re

from swipeworks.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.support import format_time, physical_plan, swipe, swipes_frame

# With a group size limit this low, every row is sampled, so the row count estimate is exact.
SMALL_TASK_SETTINGS = {"spark.swipeworks.taskRows": "10", MAX_GROUP_ROWS_SETTING: "32"}


def visitors(spark, num_cards):
    """Create four swipes per card: Arena and Tower simultaneously, then two more at the Arena."""
    visits = [("Arena", 0), ("Tower", 0), ("Arena", 60), ("Arena", 7200)]
    records = [
        swipe(
            f"card {n}",
            poi,
            f"{2018 + n % 2}-{n % 12 + 1:02}-{n % 25 + 1:02}",
            format_time(seconds),
        )
        for n in range(num_cards)
        for poi, seconds in visits
    ]
    return swipes_frame(spark, records)


def fixed_shuffle_partition_counts(df):
    """Return the partition counts of explicitly sized shuffles, which AQE does not coalesce."""
    return [
        int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", physical_plan(df))
    ]


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))
