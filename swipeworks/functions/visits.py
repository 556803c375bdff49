"""Expressions for checking whether a card visited both POIs of a pair.

The card needs a swipe at each POI, and the two must differ in date or time; nulls never count as
different. A quadratic pairwise comparison is unnecessary: two sets contain a differing pair if and
only if the minimum of one is less than the maximum of the other. A card's *visit* to a POI is
therefore summarized by four values, the min and max date and time, regardless of swipe count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, lit, struct, when

_FIELDS = ("swipe_date", "swipe_time")


def visit_from_swipes(poi: str | None = None) -> Column:
    """Aggregate a group of flat swipes into a visit, optionally using only those at `poi`."""
    poi_filter = lit(True) if poi is None else col("poi_name") == poi
    return _visit(lambda field: when(poi_filter, col(field)), F.min, F.max)


def visit_from_entries(poi: str | Column) -> Column:
    """Compute the visit to `poi` from the entries in a card document's `swipes` array."""
    entries = F.filter("swipes", lambda entry: entry["poi_name"] == poi)
    return _visit(entries.getField, array_min, array_max)


def visits_differ(a: str, b: str) -> Column:
    """Check whether any swipe in visit `a` differs in date or time from one in visit `b`."""
    conditions = [
        f"{low}.min_{field} < {high}.max_{field}"
        for field in _FIELDS
        for low, high in ((a, b), (b, a))
    ]
    return expr(" OR ".join(conditions))


def _visit(
    get_column: Callable[[str], Column], min_fn: Callable, max_fn: Callable
) -> Column:
    bounds = []
    for field in _FIELDS:
        column = get_column(field)
        bounds += [
            min_fn(column).alias(f"min_{field}"),
            max_fn(column).alias(f"max_{field}"),
        ]
    return struct(*bounds)
