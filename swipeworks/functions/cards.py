"""Business rules for visitor cards."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Card types (hours of validity), in order of precedence when matching a profile.
CARD_TYPES = ("24", "48", "72")


def extract_card_type(profile_col: str) -> Column:
    """Return the first of `CARD_TYPES` found anywhere in a free-text profile, or null."""
    cases = " ".join(
        f"WHEN contains({profile_col}, '{hours}') THEN '{hours}'"
        for hours in CARD_TYPES
    )
    return expr(f"CASE {cases} END")


def is_ambiguous_profile(profile_col: str) -> Column:
    """Check whether a profile matches more than one card type, e.g. `until-2024-72h`."""
    match_count = " + ".join(
        f"int(contains({profile_col}, '{hours}'))" for hours in CARD_TYPES
    )
    return expr(f"{match_count} > 1")


def validity_days(card_type_col: str = "card_type") -> Column:
    """Return the maximum days a card is valid after activation, or null for an unknown type."""
    cases = " ".join(f"WHEN '{hours}' THEN {int(hours) // 24}" for hours in CARD_TYPES)
    return expr(f"CASE {card_type_col} {cases} END")


def value_at_last_swipe(value_expr: str) -> Column:
    """Aggregate to `value_expr` from a card's latest swipe, resolving conflicts between swipes."""
    return expr(
        f"max(struct(swipe_date, swipe_time, source_year, seq, {value_expr} AS value)).value"
    )
