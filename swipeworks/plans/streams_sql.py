"""DuckDB reference queries for the streaming plans' tables after all input is processed."""

from swipeworks.plans.common_sql import (
    DAY_COUNTS,
    TIMED,
    cards_visiting_both_sql,
    build_loaded_cte,
)
from swipeworks.plans.defaults import BASILICA, RIVER_TOUR
from swipeworks.plans.questions_sql import LEAST_VISITED_EVERY_DAY

STREAM_LOAD_SWIPES = f"WITH {build_loaded_cte('FROM parsed')} FROM loaded"

STREAM_UPSERT_SWIPES = """
SELECT * EXCLUDE (batch_no, update_id), batch_no, update_id FROM swipe_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_year, card_id, swipe_date, replace(swipe_time, ':', '')
    ORDER BY batch_no DESC, update_id DESC)
"""

STREAM_DAILY_ACCESSES = f"""
WITH {DAY_COUNTS} SELECT poi_name, swipe_date, access_count FROM day_counts
"""

STREAM_HOURLY_ACCESSES_ONCE = f"""
WITH {TIMED}
SELECT poi_name, swipe_date, hour(moment)::INT AS hour,
       count(DISTINCT (card_id, swipe_time)) AS access_count
FROM timed GROUP BY ALL
"""

STREAM_LEAST_VISITED = LEAST_VISITED_EVERY_DAY

STREAM_CARDS_VISITING_BOTH = (
    f"FROM {cards_visiting_both_sql('swipes', RIVER_TOUR, BASILICA)}"
)

STREAM_CARD_OUTINGS = f"""
WITH {TIMED},
pauses AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY card_id ORDER BY instant) AS pause
    FROM clocked
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10800) OVER (PARTITION BY card_id ORDER BY instant) AS outing
    FROM pauses
)
SELECT card_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS swipe_count
FROM numbered GROUP BY card_id, outing
"""

STREAM_CARD_CHECKS = """
SELECT DISTINCT update_id, u.card_id,
       CASE WHEN d.card_id IS NULL THEN 'unknown_card'
            WHEN u.card_type <> d.card_type THEN 'type_differs'
            WHEN u.card_activation <> d.card_activation THEN 'activation_differs'
            ELSE 'ok' END AS status
FROM swipe_updates u LEFT JOIN card_docs d ON d.card_id = u.card_id
"""
