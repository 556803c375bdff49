"""DuckDB reference queries for the audit plans."""

from swipeworks.plans.common_sql import (
    CARD_TYPE,
    FIELDS,
    PARSED,
    TIMED,
    parse_export_date_sql,
)

POI_CATALOG = """
SELECT poi_name, min(source_year) AS first_year, max(source_year) AS last_year,
       count(*)::INT AS year_count
FROM (SELECT poi_name, source_year FROM swipes UNION SELECT poi_name, source_year FROM poi_docs)
WHERE poi_name IS NOT NULL GROUP BY poi_name
"""

CARD_PROFILE_TYPES = f"""
WITH {FIELDS}
SELECT f[9] AS card_profile, {CARD_TYPE} AS card_type,
       contains(f[9], '24')::INT + contains(f[9], '48')::INT + contains(f[9], '72')::INT > 1
           AS ambiguous,
       count(*) AS line_count
FROM fields WHERE len(f) >= 9 GROUP BY ALL
"""

EXPORT_DATE_FORMATS = f"""
WITH {FIELDS},
texts AS (
    SELECT source_year, unnest(['swipe_date', 'card_activation']) AS field,
           unnest([f[1], f[6]]) AS spelled
    FROM fields WHERE len(f) >= 9
)
SELECT source_year, field, regexp_replace(spelled, '[0-9]', '9', 'g') AS pattern,
       count(*) AS line_count, count(*) - count(day) AS unreadable_count,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT *, {parse_export_date_sql("spelled")} AS day FROM texts) GROUP BY ALL
"""

OVERWRITTEN_LINES = f"""
WITH {PARSED}
SELECT line_id, source_year, first(line_id) OVER latest AS winner_line_id,
       poi_name <> first(poi_name) OVER latest AS poi_differs
FROM parsed WHERE reason IS NULL
WINDOW latest AS (PARTITION BY source_year, card_id, swipe_date, replace(swipe_time, ':', '')
                  ORDER BY line_id DESC)
QUALIFY line_id <> winner_line_id
"""

POI_KEY_COLLISIONS = """
SELECT source_year, poi_name, doc_key,
       (count(*) OVER (PARTITION BY source_year, doc_key))::INT AS name_count, swipe_count
FROM (
    SELECT source_year, poi_name, 'POI_' || replace(poi_name, ' ', '') AS doc_key,
           count(*) AS swipe_count
    FROM swipes WHERE poi_name IS NOT NULL GROUP BY ALL
) QUALIFY name_count > 1
"""

SPLIT_CARD_HISTORIES = """
SELECT card_id, count(DISTINCT (source_year, card_type, card_activation)) AS group_count,
       count(DISTINCT source_year) AS year_count, count(DISTINCT card_type) AS type_count,
       count(DISTINCT [card_activation]) AS activation_count, count(*) AS swipe_count
FROM swipes GROUP BY card_id HAVING group_count > 1
"""

MISFILED_SWIPES = """
SELECT source_year, year(swipe_date)::INT AS year, count(*) AS swipe_count,
       min(swipe_date) AS first_date, max(swipe_date) AS last_date,
       count(*) / any_value(file_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source_year) AS file_rows FROM swipes)
WHERE year(swipe_date) <> source_year GROUP BY ALL
"""

SWIPES_OUTSIDE_VALIDITY = """
SELECT seq, card_id, swipe_date, (swipe_date - card_activation)::INT AS days_after_activation,
       IF(days_after_activation < 0, 'before_activation', 'expired') AS reason
FROM swipes
JOIN (VALUES ('24', 1), ('48', 2), ('72', 3)) types(card_type, allowance) USING (card_type)
WHERE days_after_activation < 0 OR days_after_activation > allowance
"""

SIMULTANEOUS_SWIPES = f"""
WITH {TIMED}
SELECT card_id, swipe_date, swipe_time, count(DISTINCT poi_name) AS poi_count,
       count(*) AS swipe_count
FROM timed GROUP BY ALL HAVING poi_count > 1
"""

SILENT_READERS = """
WITH known AS (FROM swipes WHERE poi_name IS NOT NULL AND poi_device IS NOT NULL),
poi_days AS (SELECT poi_name AS poi, swipe_date AS day, count(*) AS n FROM known GROUP BY ALL),
readers AS (
    SELECT poi_name, poi_device, count(*) AS taken,
           min(swipe_date) AS since, max(swipe_date) AS till
    FROM known GROUP BY ALL
),
gaps AS (
    SELECT poi_name, poi_device, swipe_date + 1 AS first_date,
           lead(swipe_date) OVER reader - 1 AS last_date
    FROM known WINDOW reader AS (PARTITION BY poi_name, poi_device ORDER BY swipe_date)
)
SELECT gaps.*,
       (SELECT sum(n)::BIGINT FROM poi_days
        WHERE poi = poi_name AND day BETWEEN first_date AND last_date) AS poi_swipe_count,
       (SELECT sum(n) FILTER (day BETWEEN first_date AND last_date) * taken / sum(n) FROM poi_days
        WHERE poi = poi_name AND day BETWEEN since AND till) AS expected_count
FROM gaps JOIN readers USING (poi_name, poi_device) WHERE expected_count >= 5
"""
