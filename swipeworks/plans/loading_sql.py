"""DuckDB reference queries for the loading plans with their default arguments."""

from swipeworks.plans.common_sql import (
    SWIPE_KEY_FIELDS,
    CALENDAR,
    FIELDS,
    LOADED,
    LOADED_BY_FIELDS,
    PARSED,
    YEAR_ROWS,
    cards_visiting_both_sql,
    build_loaded_cte,
)
from swipeworks.plans.defaults import AMPHITHEATRE, BASILICA, REPORT_DAY, RIVER_TOUR

CSV_YEARLY_SCAN = f"""
WITH {FIELDS}
SELECT source_year, f[1] AS swipe_date, coalesce(f[2], '') AS swipe_time,
       coalesce(f[3], '') AS poi_name, coalesce(f[4], '') AS poi_device,
       coalesce(f[5], '') AS card_id, coalesce(f[6], '') AS card_activation,
       coalesce(f[9], '') AS card_profile
FROM fields WHERE source_year BETWEEN 2014 AND 2020 AND replace(raw_line, ' ', '') <> ''
"""

LOAD_SWIPES = f"WITH {LOADED} FROM loaded"

_NUMBERED_LINES = """
    SELECT * REPLACE (row_number() OVER (PARTITION BY source_year ORDER BY line_id) AS line_id)
    FROM parsed WHERE source_year BETWEEN 2014 AND 2020"""

LOAD_CSV_EXPORTS = f"WITH {build_loaded_cte(_NUMBERED_LINES)} FROM loaded"

LOAD_SWIPES_STRICT = f"""
WITH {LOADED_BY_FIELDS}, {YEAR_ROWS},
checks AS (
    SELECT source_year, IF(count(reason) > 0, 'refused', 'loaded') AS status,
           count(line_id) AS line_count, count(reason) AS invalid_count,
           min(line_id) FILTER (reason IS NOT NULL) AS first_invalid_line_id
    FROM years LEFT JOIN parsed USING (source_year) GROUP BY source_year
)
SELECT *, IF(status = 'refused',
             (SELECT count(*) FROM swipes s WHERE s.source_year = c.source_year),
             (SELECT count(*) FROM loaded l WHERE l.source_year = c.source_year)) AS stored_count
FROM checks c
"""

LOAD_REJECTED_LINES = f"""
WITH {PARSED} SELECT line_id, source_year, reason, raw_line FROM parsed WHERE reason IS NOT NULL
"""

_FIRST_LINES = """
    FROM parsed WHERE source_year BETWEEN 2014 AND 2020
    QUALIFY row_number() OVER (PARTITION BY source_year ORDER BY line_id) <= 3000"""

LOAD_MINI_DATASET = f"WITH {build_loaded_cte(_FIRST_LINES)} FROM loaded"

RELOAD_SELECTED_YEARS = f"""
WITH {build_loaded_cte("FROM parsed WHERE source_year IN (2020, 2021)", SWIPE_KEY_FIELDS)}
SELECT source_year, * EXCLUDE (source_year) FROM swipes WHERE source_year NOT IN (2020, 2021)
UNION ALL SELECT * EXCLUDE (swipe_key, year) FROM loaded
"""

UPSERT_SWIPE_BATCHES = """
SELECT source_year, card_id, card_type, card_activation, poi_name, poi_device, swipe_date,
       swipe_time,
       CASE WHEN count(seq) OVER identity = 0 THEN 'inserted'
            WHEN count(update_id) OVER identity = 0 THEN 'kept' ELSE 'replaced' END AS action
FROM (FROM swipes UNION ALL BY NAME FROM swipe_updates)
WINDOW identity AS (PARTITION BY source_year, card_id, swipe_date, replace(swipe_time, ':', ''))
QUALIFY 1 = row_number() OVER (identity ORDER BY batch_no DESC NULLS LAST, update_id DESC, seq DESC)
"""

BUILD_CALENDAR = f"""
WITH {CALENDAR}
SELECT date, date::VARCHAR AS date_key, count(seq) AS swipe_count
FROM calendar LEFT JOIN swipes ON swipe_date = date GROUP BY date
"""

YEAR_ROUTED_SCAN = """
SELECT seq, source_year, card_id, poi_name, swipe_time, swipe_date::VARCHAR AS iso_date,
       iso_date[1:4] AS year_text, month(swipe_date)::INT AS month
FROM swipes WHERE year(swipe_date) = 2016
"""

RUN_ALL_JOBS = f"""
WITH {LOADED},
that_day AS (
    SELECT count(*) FILTER (swipe_date = '{REPORT_DAY}') AS n FROM loaded GROUP BY poi_name
),
outputs(step, row_count, swipe_count) AS (
    SELECT 'load', count(*), count(*) FROM loaded
    UNION ALL SELECT 'calendar', 2557, count(*) FROM loaded WHERE year BETWEEN 2014 AND 2020
    UNION ALL SELECT 'cards', count(DISTINCT card_id), count(*) FROM loaded
    UNION ALL SELECT 'pois', count(DISTINCT (source_year, poi_name)), count(*) FROM loaded
    UNION ALL SELECT 'daily', 31, count(*) FROM loaded
              WHERE poi_name = '{AMPHITHEATRE}' AND year = 2015 AND month(swipe_date) = 7
    UNION ALL SELECT 'least', count(*), sum(n) FROM that_day
              WHERE n = (SELECT min(n) FROM that_day WHERE n > 0)
    UNION ALL SELECT 'least_with_zeros', count(*), sum(n) FROM that_day
              WHERE n = (SELECT min(n) FROM that_day)
    UNION ALL SELECT 'both', count(DISTINCT card_id), count(*) FROM loaded
              WHERE card_id IN {cards_visiting_both_sql("loaded", RIVER_TOUR, BASILICA)}
)
SELECT step, row_count, coalesce(swipe_count, 0)::BIGINT AS swipe_count FROM outputs
"""
