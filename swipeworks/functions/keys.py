"""Deduplication keys for swipes and string keys for output records."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Strip colons so that '09:05:00' equals '090500'; times are otherwise compared as strings.
COMPACT_TIME_EXPR = "replace(swipe_time, ':', '')"

# A card cannot be in two places at once, so the POI is not part of the key. `card_id` comes first
# because Spark sorts fastest when the leading column has high cardinality.
SWIPE_DEDUP_KEYS = ("card_id", "swipe_date", COMPACT_TIME_EXPR, "source_year")

# The same key concatenated into a string. It is equivalent except that a malformed time containing
# underscores can collide with the key of another card's swipe.
_TEXT_KEY_EXPR = f"concat_ws('_', card_id, replace(CAST(swipe_date AS STRING), '-', ''), {COMPACT_TIME_EXPR})"
SWIPE_TEXT_DEDUP_KEYS = (_TEXT_KEY_EXPR, "source_year")


def swipe_key() -> Column:
    """Return a swipe's key within its source year, e.g. `swipe_B7_20150701_093000`."""
    return expr(f"concat('swipe_', {_TEXT_KEY_EXPR})")


def card_key() -> Column:
    """Return the card document key."""
    return expr("concat('card_', card_id)")


def poi_key() -> Column:
    """Return the POI document key. Spaces are removed, so it is not guaranteed to be unique."""
    return expr("concat('POI_', replace(poi_name, ' ', ''))")
