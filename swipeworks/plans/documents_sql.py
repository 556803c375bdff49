"""DuckDB reference queries for the document plans with their default arguments."""

from swipeworks.plans.common_sql import CARD_ENTRIES, LAST_SWIPES, POI_ENTRIES, POSITION

BUILD_CARD_DOCUMENTS = f"""
WITH {LAST_SWIPES}
SELECT card_id, {POSITION}, 'card_' || card_id AS doc_key, l.card_type, l.card_activation,
       swipe_date, swipe_time, poi_name
FROM swipes JOIN last_swipes l USING (card_id)
"""

MERGE_CARD_DOCUMENTS = f"""
WITH {CARD_ENTRIES},
newest AS (
    FROM swipe_updates QUALIFY 1 = row_number() OVER (
        PARTITION BY card_id, swipe_date, replace(swipe_time, ':', '')
        ORDER BY batch_no DESC, update_id DESC)
),
headers AS (
    SELECT card_id, card_type, card_activation
    FROM (SELECT * EXCLUDE (swipes) FROM card_docs UNION ALL BY NAME FROM swipe_updates)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY card_id ORDER BY batch_no DESC NULLS LAST, update_id DESC)
),
merged AS (
    SELECT card_id, swipe_date, swipe_time, poi_name FROM newest
    UNION ALL
    SELECT card_id, swipe_date, swipe_time, poi_name FROM card_entries e
    WHERE NOT EXISTS (
        FROM newest n WHERE n.card_id = e.card_id AND n.swipe_date = e.swipe_date
                        AND replace(n.swipe_time, ':', '') = replace(e.swipe_time, ':', ''))
)
SELECT card_id, {POSITION}, card_type, card_activation, swipe_date, swipe_time, poi_name
FROM merged JOIN headers USING (card_id)
"""

CARD_FIRST_SWIPE_DATE = f"""
WITH {CARD_ENTRIES}
SELECT card_id, min(swipe_date) AS first_date,
       (min(swipe_date) - d.card_activation)::INT AS days_after_activation
FROM card_docs d LEFT JOIN card_entries USING (card_id) GROUP BY card_id, d.card_activation
"""

BUILD_POI_DOCUMENTS = """
SELECT source_year, poi_name, 'POI_' || replace(poi_name, ' ', '') AS doc_key,
       count(*) OVER (PARTITION BY source_year, poi_name) AS entry_count,
       swipe_date, swipe_time, card_id, poi_device
FROM swipes WHERE poi_name IS NOT NULL
"""

BUILD_POI_YEAR_DOCUMENTS = """
SELECT year(swipe_date)::INT AS year, poi_name,
       count(*) OVER (PARTITION BY year(swipe_date), poi_name) AS entry_count,
       swipe_date, swipe_time, card_id, poi_device
FROM swipes WHERE poi_name IS NOT NULL
"""

REBUILD_SELECTED_POI_YEARS = f"""
WITH {POI_ENTRIES},
stored AS (
    SELECT d.source_year, d.poi_name, position AS entry, swipe_date
    FROM poi_docs d LEFT JOIN poi_entries USING (doc_id) WHERE d.source_year NOT IN (2020, 2021)
    UNION ALL
    SELECT source_year, poi_name, seq, swipe_date FROM swipes WHERE source_year IN (2020, 2021)
)
SELECT source_year, poi_name, count(entry) AS entry_count,
       min(swipe_date) AS first_date, max(swipe_date) AS last_date
FROM stored WHERE poi_name IS NOT NULL GROUP BY ALL
"""

FLATTEN_POI_DOCUMENTS = f"WITH {POI_ENTRIES} FROM poi_entries"

POI_DAY_LOOKUP = f"""
WITH {POI_ENTRIES}
SELECT swipe_date, poi_name, count(*) AS access_count
FROM poi_entries WHERE swipe_date IS NOT NULL AND poi_name IS NOT NULL GROUP BY ALL
"""

POI_CARD_LOOKUP = f"""
WITH {CARD_ENTRIES} SELECT DISTINCT poi_name, card_id FROM card_entries WHERE poi_name IS NOT NULL
"""
