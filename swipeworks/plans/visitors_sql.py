"""DuckDB reference queries for the visitor plans with their default arguments."""

from swipeworks.plans.common_sql import LAST_SWIPES, MOVES, TIMED

_COMPANIONS = f"""{TIMED},
companions AS (
    SELECT a.card_id AS card_a, b.card_id AS card_b, count(DISTINCT poi_name)::INT AS poi_count
    FROM timed a JOIN timed b USING (poi_name, poi_device)
    WHERE a.card_id < b.card_id AND abs(a.instant - b.instant) <= 30
    GROUP BY ALL HAVING poi_count >= 3
)"""

CARD_USAGE_BY_TYPE = f"""
WITH {LAST_SWIPES},
cards AS (
    SELECT card_id, year(min(swipe_date))::INT AS year, count(*) AS swipe_count,
           count(DISTINCT poi_name) AS poi_count, count(DISTINCT swipe_date) AS day_count
    FROM swipes GROUP BY card_id
)
SELECT year, card_type, count(*) AS card_count, avg(swipe_count) AS mean_swipes,
       median(swipe_count) AS median_swipes, avg(poi_count) AS mean_pois,
       avg(day_count) AS mean_days
FROM cards JOIN last_swipes USING (card_id) GROUP BY ALL
"""

FREQUENT_POI_SETS = """
WITH RECURSIVE
items AS (SELECT DISTINCT card_id, poi_name FROM swipes WHERE poi_name IS NOT NULL),
baskets AS (SELECT count(DISTINCT card_id) AS n FROM items),
held(card_id, names) AS (
    SELECT card_id, [poi_name] FROM items
    UNION ALL
    SELECT card_id, list_append(names, poi_name)
    FROM held JOIN items USING (card_id), baskets WHERE poi_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, poi_name) >= greatest(20, n / 200)
)
SELECT array_to_string(names, ' | ') AS pois, len(names)::INT AS set_size, count(*) AS card_count,
       count(*) / any_value(n) AS support
FROM held, baskets WHERE len(names) > 1 GROUP BY names
"""

POI_TRANSITIONS = f"""
WITH {MOVES}
SELECT from_poi, to_poi, count(*) AS move_count, avg(gap) AS mean_gap_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_poi) AS share
FROM moves GROUP BY from_poi, to_poi
"""

TOP_DAY_ROUTES = f"""
WITH {MOVES},
days AS (
    SELECT string_agg(poi_name, ' > ' ORDER BY swipe_time, seq) AS route
    FROM steps WHERE from_poi IS DISTINCT FROM poi_name
    GROUP BY card_id, swipe_date HAVING count(*) > 1
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, route))::INT AS rank, route,
       count(*) AS day_count
FROM days GROUP BY route QUALIFY rank <= 100
"""

COMPANION_CARDS = f"WITH {_COMPANIONS} FROM companions"

TRAVEL_PARTIES = f"""
WITH RECURSIVE {_COMPANIONS},
links AS (SELECT card_a, card_b FROM companions UNION SELECT card_b, card_a FROM companions),
reach(card_id, other) AS (
    SELECT card_a, card_a FROM links
    UNION SELECT card_id, card_b FROM reach JOIN links ON card_a = other
)
SELECT card_id, min(other) AS party_id, count(*) AS party_size FROM reach GROUP BY card_id
"""
