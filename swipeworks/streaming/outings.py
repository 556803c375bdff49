"""Sessionize each card's swipes into outings: sessions that end after an inactivity gap.

Spark's session windows need a watermark except in complete output mode, and a swipe that is months
late may still merge two sessions. The table therefore serves as the state: each batch is merged
with its cards' existing sessions, and only the sessions that change are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from swipeworks import schemas
from swipeworks.functions.dates import (
    to_epoch_seconds,
    instant_to_timestamp,
    is_valid_time,
)
from swipeworks.operators.skew import Lookup
from swipeworks.sources.tables import KeyedTable
from swipeworks.sources.warehouse import Warehouse
from swipeworks.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    cached,
    make_idempotent,
    start_job,
)

# Sessions are partitioned by start month. This partition holds those that run past the next month.
_UNBOUNDED_PERIOD = 0


def track_outings(
    swipes: DataFrame,
    warehouse: Warehouse,
    max_pause_seconds: int = 10_800,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain sessions for all swipes with a valid time, including each card's open session."""
    table = warehouse.outings
    gap = f"INTERVAL {max_pause_seconds} SECONDS"

    def write_batch(batch: DataFrame, notes: dict) -> None:
        with cached(_build_partial_sessions(batch, max_pause_seconds)) as incoming_df:
            changes_df = _merge_sessions(
                _read_candidate_sessions(table, incoming_df, gap), incoming_df, gap
            )
            table.upsert(
                changes_df.withColumn("batch_id", lit(notes["batch_id"])), notes
            )

    events_df = swipes.filter(is_valid_time()).select(
        "card_id", to_epoch_seconds().alias("instant")
    )
    handler = make_idempotent(table, write_batch)
    arguments = {"max_pause_seconds": max_pause_seconds}
    return start_job("outings", events_df, table, handler, trigger, arguments=arguments)


def _month_index_expr(timestamp_expr: str) -> str:
    return f"(12 * year({timestamp_expr}) + month({timestamp_expr}))"


def _build_partial_sessions(events_df: DataFrame, max_pause_seconds: int) -> DataFrame:
    """Pre-aggregate each card's swipes into tumbling windows the length of the session gap.

    Swipes in one window always belong to the same session. This reduces each card to a few rows
    per day, regardless of its swipe count.
    """
    windows_df = events_df.groupBy(
        "card_id", expr(f"floor(instant / {max_pause_seconds + 1})")
    ).agg(
        expr("min(instant) AS first"),
        expr("max(instant) AS last"),
        expr("count(*) AS swipes"),
    )
    sessions_df = windows_df.select(
        "card_id", *map(instant_to_timestamp, ("first", "last")), "swipes"
    )
    return sessions_df.toDF(*schemas.CARD_SESSIONS.names)


def _read_candidate_sessions(
    table: KeyedTable, incoming_df: DataFrame, gap: str
) -> DataFrame:
    """Read the incoming cards' existing sessions from the partitions the new swipes can affect."""
    if not table.exists():
        return incoming_df.limit(0)
    start_month = _month_index_expr(f"started_at - {gap}")
    end_month = _month_index_expr(f"ended_at + {gap}")
    months = (
        incoming_df.selectExpr(f"explode(sequence({start_month} - 1, {end_month}))")
        .distinct()
        .collect()
    )
    versions_df = table.read_versions(
        [_UNBOUNDED_PERIOD, *(month for (month,) in months)]
    )
    card_lookup = Lookup(incoming_df.select("card_id").distinct(), ["card_id"])
    matched_df = card_lookup.join(versions_df, "left_semi", row_id="started_at")
    return table.newest(matched_df).select(*schemas.CARD_SESSIONS.names)


def _merge_sessions(
    existing_df: DataFrame, incoming_df: DataFrame, gap: str
) -> DataFrame:
    """Return the sessions with new swipes, plus a tombstone for each existing session merged in."""
    old_df = existing_df.selectExpr("*", "false AS is_new")
    new_df = incoming_df.selectExpr("*", "true AS is_new")
    window_prefix = "PARTITION BY card_id ORDER BY started_at, is_new ROWS BETWEEN UNBOUNDED PRECEDING"
    session_cutoff = f"max(ended_at) OVER ({window_prefix} AND 1 PRECEDING) + {gap}"
    session_start = (
        f"max(IF(opens, started_at, NULL)) OVER ({window_prefix} AND CURRENT ROW)"
    )
    tombstone = "struct(started_at, ended_at, 0L AS swipe_count)"
    session = """struct(opening AS started_at, max(ended_at) AS ended_at,
                       sum(swipe_count) AS swipe_count)"""
    start_month = _month_index_expr("started_at")
    end_month = _month_index_expr("ended_at")
    period = f"IF({end_month} - {start_month} <= 1, {start_month}, {_UNBOUNDED_PERIOD}) AS period"
    return (
        old_df.union(new_df)
        .selectExpr("*", f"(started_at > {session_cutoff}) IS NOT FALSE AS opens")
        .selectExpr("*", f"{session_start} AS opening")
        .groupBy("card_id", "opening")
        .agg(
            expr(f"{session} AS outing"),
            expr(f"collect_list({tombstone}) FILTER (WHERE NOT is_new) AS withdrawals"),
            expr("bool_or(is_new) AS has_changed"),
        )
        .filter("has_changed")
        .selectExpr("card_id", "inline(array_append(withdrawals, outing))")
        .selectExpr("*", period)
        .hint("rebalance", "period")
    )
