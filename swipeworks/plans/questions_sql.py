"""DuckDB reference queries for the standard query plans with their default arguments."""

from swipeworks.plans.common_sql import (
    CALENDAR,
    CARD_ENTRIES,
    DAY_COUNTS,
    DIFFERENT_INSTANTS,
    POI_ENTRIES,
    POSITION,
    SERIES,
    cards_visiting_both_sql,
)
from swipeworks.plans.defaults import (
    AMPHITHEATRE,
    BASILICA,
    CASTLE,
    LANTERN_HOUSE,
    REPORT_DAY,
    RIVER_TOUR,
    TOWER,
)

_PAIRS_AND_HISTORIES = f"""
card_pairs AS (
    SELECT DISTINCT card_id, a.poi_name AS poi_a, b.poi_name AS poi_b
    FROM swipes a JOIN swipes b USING (card_id) WHERE {DIFFERENT_INSTANTS}
),
histories AS (
    SELECT card_id, count(*) AS history_count,
           min(swipe_date) AS first_date, max(swipe_date) AS last_date
    FROM swipes GROUP BY card_id
)"""

DAILY_ACCESSES = f"""
WITH {CALENDAR}, {POI_ENTRIES}
SELECT date, count(doc_id) AS access_count
FROM calendar LEFT JOIN poi_entries ON swipe_date = date AND poi_name = '{AMPHITHEATRE}'
WHERE year(date) = 2015 AND month(date) = 7 GROUP BY date
"""

DAILY_ACCESSES_FULL_CALENDAR = f"""
WITH {CALENDAR}, {POI_ENTRIES}
SELECT date, count(doc_id) FILTER (year(date) = 2020 AND month(date) = 7) AS access_count
FROM calendar LEFT JOIN poi_entries ON swipe_date = date AND poi_name = '{LANTERN_HOUSE}'
GROUP BY date
"""

DAILY_ACCESSES_FROM_LOOKUP = DAILY_ACCESSES

POI_DAY_SWIPES = f"""
WITH {POI_ENTRIES}
SELECT doc_id, position, swipe_time, card_id, poi_device
FROM poi_entries WHERE poi_name = '{AMPHITHEATRE}' AND swipe_date = '{REPORT_DAY}'
"""

DAILY_ACCESSES_ALL_POIS = f"WITH {SERIES} FROM series"

REQUESTED_DAILY_ACCESSES = """
WITH days AS (
    SELECT request_id, poi_name, try(make_date(ask_year, ask_month, range)) AS date
    FROM report_requests, range(1, 32) WHERE question = 'daily' AND poi_name IS NOT NULL
     AND ask_year BETWEEN 1900 AND 9999 AND ask_month BETWEEN 1 AND 12
)
SELECT request_id, date, count(seq) AS access_count
FROM days d LEFT JOIN swipes s ON s.poi_name = d.poi_name AND swipe_date = date
WHERE date IS NOT NULL GROUP BY ALL
"""

LEAST_VISITED = f"""
WITH {POI_ENTRIES}
SELECT poi_name, count(*) AS access_count
FROM poi_entries WHERE swipe_date = '{REPORT_DAY}' AND poi_name IS NOT NULL
GROUP BY poi_name QUALIFY access_count = min(access_count) OVER ()
"""

LEAST_VISITED_WITH_ZEROS = f"""
WITH {POI_ENTRIES}
SELECT d.poi_name, count(*) FILTER (swipe_date = '{REPORT_DAY}') AS access_count
FROM poi_docs d LEFT JOIN poi_entries USING (doc_id) WHERE d.poi_name IS NOT NULL
GROUP BY d.poi_name QUALIFY access_count = min(access_count) OVER ()
"""

LEAST_VISITED_FROM_LOOKUP = LEAST_VISITED

LEAST_VISITED_EVERY_DAY = f"""
WITH {DAY_COUNTS}
FROM day_counts QUALIFY access_count = min(access_count) OVER (PARTITION BY swipe_date)
"""

LEAST_VISITED_EVERY_DAY_WITH_ZEROS = f"""
WITH {SERIES}
SELECT date, poi_name, access_count
FROM series QUALIFY access_count = min(access_count) OVER (PARTITION BY date)
"""

REQUESTED_LEAST_VISITED = f"""
WITH {DAY_COUNTS},
competing AS (
    SELECT request_id, p.poi_name, coalesce(c.access_count, 0) AS access_count
    FROM report_requests CROSS JOIN (SELECT DISTINCT poi_name FROM day_counts) p
    LEFT JOIN day_counts c ON c.poi_name = p.poi_name AND c.swipe_date = ask_date
    WHERE question = 'least' AND ask_date IS NOT NULL AND (with_zeros OR c.access_count > 0)
)
FROM competing QUALIFY access_count = min(access_count) OVER (PARTITION BY request_id)
"""

CARDS_VISITING_BOTH = f"""
WITH {CARD_ENTRIES}
SELECT card_id, {POSITION}, swipe_date, swipe_time, poi_name
FROM card_entries WHERE card_id IN {cards_visiting_both_sql("card_entries", RIVER_TOUR, BASILICA)}
"""

CARDS_VISITING_BOTH_FROM_LOOKUP = CARDS_VISITING_BOTH

CARDS_VISITING_BOTH_FLAT = f"""
SELECT seq, card_id, swipe_date, swipe_time, poi_name
FROM swipes WHERE card_id IN {cards_visiting_both_sql("swipes", CASTLE, BASILICA)}
"""

PREVIEW_RESULT = f"""
WITH {CARD_ENTRIES}
SELECT (row_number() OVER (ORDER BY card_id))::INT AS row_no, card_id,
       len(swipes)::INT AS entry_count, count(*) OVER () AS total_documents
FROM card_docs WHERE card_id IN {cards_visiting_both_sql("card_entries", AMPHITHEATRE, TOWER)}
QUALIFY row_no <= 10
"""

CARD_SWIPE_PAIRS = f"""
WITH {CARD_ENTRIES}
SELECT card_id, a.place AS position_a, b.place AS position_b, a.swipe_date AS date_a,
       a.swipe_time AS time_a, b.swipe_date AS date_b, b.swipe_time AS time_b
FROM card_entries a JOIN card_entries b USING (card_id)
WHERE a.poi_name = '{CASTLE}' AND b.poi_name = '{BASILICA}' AND {DIFFERENT_INSTANTS}
"""

REPEAT_VISITORS = f"""
WITH {_PAIRS_AND_HISTORIES}
SELECT poi_name, card_id, count(DISTINCT (swipe_date, swipe_time)) AS instant_count, history_count
FROM swipes JOIN histories USING (card_id) WHERE poi_name IS NOT NULL
GROUP BY ALL HAVING instant_count > 1
"""

POI_PAIR_CARD_COUNTS = f"""
WITH {_PAIRS_AND_HISTORIES}
SELECT poi_a, poi_b, count(*) AS card_count, sum(history_count)::BIGINT AS history_count
FROM card_pairs JOIN histories USING (card_id) WHERE poi_a <= poi_b GROUP BY ALL
"""

REQUESTED_CARDS_VISITING_BOTH = f"""
WITH {_PAIRS_AND_HISTORIES}
SELECT request_id, card_id, history_count, first_date, last_date
FROM report_requests JOIN card_pairs ON poi_a = poi_name AND poi_b = other_poi_name
JOIN histories USING (card_id) WHERE question = 'both'
"""

CARDS_VISITING_BOTH_DAILY_ACCESSES = f"""
WITH {CALENDAR}
SELECT date, count(seq) AS access_count,
       count(seq) FILTER (card_id IN {cards_visiting_both_sql("swipes", RIVER_TOUR, BASILICA)})
           AS cohort_count
FROM calendar LEFT JOIN swipes ON swipe_date = date AND poi_name = '{AMPHITHEATRE}' GROUP BY date
"""
