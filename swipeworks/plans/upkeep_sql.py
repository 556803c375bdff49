"""DuckDB reference queries for the maintenance plans in `upkeep`."""

from swipeworks.plans.common_sql import SWIPE_KEY_FIELDS, CARD_ENTRIES, POI_ENTRIES
from swipeworks.plans.defaults import RETENTION_CUTOFF, UNINDEXED_YEARS
from swipeworks.plans.loading_sql import RELOAD_SELECTED_YEARS
from swipeworks.plans.questions_sql import (
    REQUESTED_CARDS_VISITING_BOTH,
    REQUESTED_DAILY_ACCESSES,
    REQUESTED_LEAST_VISITED,
)

REFRESH_AFTER_RELOAD = f"""
SELECT stored_table, poi_name,
       (CASE stored_table WHEN 'pois' THEN source_year WHEN 'card_lookup' THEN NULL
                          ELSE year(swipe_date) END)::INT AS year,
       IF(stored_table = 'card_lookup', NULL, count(*)) AS swipe_count,
       IF(stored_table = 'card_lookup', NULL, count(DISTINCT swipe_date)) AS day_count,
       IF(stored_table = 'day_lookup', NULL, count(DISTINCT card_id)) AS card_count
FROM ({RELOAD_SELECTED_YEARS}),
     unnest(['pois', 'poi_years', 'cards', 'day_lookup', 'card_lookup']) AS names(stored_table)
WHERE poi_name IS NOT NULL GROUP BY 1, 2, 3
"""

SERVE_REPORT_REQUESTS = f"""
WITH answers AS (
    SELECT request_id, access_count FROM ({REQUESTED_DAILY_ACCESSES})
    WHERE year(date) BETWEEN 2014 AND 2020
    UNION ALL SELECT request_id, access_count FROM ({REQUESTED_LEAST_VISITED})
    UNION ALL SELECT request_id, history_count FROM ({REQUESTED_CARDS_VISITING_BOTH})
),
asked AS (
    SELECT *, CASE WHEN question = 'least' THEN year(ask_date)
                   WHEN question = 'daily' AND poi_name IS NOT NULL AND ask_month BETWEEN 1 AND 12
                        AND ask_year BETWEEN 1900 AND 9999 THEN ask_year END AS year
    FROM report_requests
),
routed AS (
    SELECT request_id, CASE
        WHEN question = 'both' AND poi_name IS NOT NULL AND other_poi_name IS NOT NULL THEN 'lookup'
        WHEN year BETWEEN 2014 AND 2020 AND year NOT IN {list(UNINDEXED_YEARS)} THEN 'lookup'
        WHEN year IS NOT NULL THEN 'documents' ELSE 'rejected' END AS served_from
    FROM asked
)
SELECT request_id, served_from,
       IF(served_from = 'rejected', NULL, count(access_count)) AS row_count,
       IF(served_from = 'rejected', NULL, coalesce(sum(access_count), 0))::BIGINT AS swipe_count
FROM routed LEFT JOIN answers USING (request_id) GROUP BY 1, 2
"""

RESTATE_DAILY_ACCESSES = f"""
WITH moments AS (
    SELECT DISTINCT batch_no AS moment, is_after FROM swipe_updates, (VALUES (0), (1)) t(is_after)
),
standing AS (
    FROM moments, (FROM swipes UNION ALL BY NAME FROM swipe_updates)
    WHERE batch_no IS NULL OR batch_no < moment::BIGINT + is_after
    QUALIFY 1 = row_number() OVER (PARTITION BY moment, is_after, source_year, {SWIPE_KEY_FIELDS}
                                   ORDER BY batch_no DESC NULLS LAST, update_id DESC, seq DESC)
)
SELECT moment AS batch_no, swipe_date, poi_name,
       count(*) FILTER (is_after = 0) AS count_before, count(*) FILTER (is_after = 1) AS count_after
FROM standing WHERE poi_name IS NOT NULL GROUP BY 1, 2, 3 HAVING count_before <> count_after
"""

ERASE_EXPIRED_CARDS = f"""
WITH {CARD_ENTRIES}, {POI_ENTRIES},
records AS (
    SELECT 'swipes' AS stored_table, card_id, swipe_date, poi_name FROM swipes
    UNION ALL SELECT 'card_docs', card_id, swipe_date, poi_name FROM card_entries
    UNION ALL SELECT 'poi_docs', card_id, swipe_date, poi_name FROM poi_entries
),
judged AS (
    SELECT *, card_id IS NOT NULL
              AND max(swipe_date) OVER (PARTITION BY card_id) < '{RETENTION_CUTOFF}' AS has_expired
    FROM records
)
SELECT stored_table, swipe_date, poi_name,
       count(*) FILTER (has_expired IS NOT TRUE) AS kept_count,
       count(*) FILTER (has_expired) AS erased_count
FROM judged GROUP BY ALL
"""
