"""DuckDB reference queries for the traffic plans with their default arguments."""

from swipeworks.plans.common_sql import SERIES, TIMED

ACCESS_ROLLUP = """
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN year IS NOT NULL THEN 'year'
            WHEN poi_name IS NOT NULL THEN 'poi' ELSE 'total' END AS level,
       poi_name, year, month, count(*) AS access_count, count(DISTINCT card_id) AS card_count
FROM (SELECT *, year(swipe_date)::INT AS year, month(swipe_date)::INT AS month FROM swipes)
WHERE poi_name IS NOT NULL GROUP BY ROLLUP (poi_name, year, month) HAVING count(*) > 0
"""

BUSIEST_POIS_PER_MONTH = """
SELECT *, (rank() OVER (PARTITION BY year, month ORDER BY access_count DESC))::INT AS rank,
       access_count / sum(access_count) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT year(swipe_date)::INT AS year, month(swipe_date)::INT AS month, poi_name,
           count(*) AS access_count
    FROM swipes WHERE poi_name IS NOT NULL GROUP BY ALL
) QUALIFY rank <= 3
"""

DAILY_ACCESS_TRENDS = f"""
WITH {SERIES}
SELECT s.*,
       avg(s.access_count) OVER (PARTITION BY s.poi_name ORDER BY s.date ROWS 6 PRECEDING)
           AS week_mean,
       (sum(s.access_count) OVER (PARTITION BY s.poi_name, year(s.date) ORDER BY s.date))::BIGINT
           AS year_to_date,
       earlier.access_count AS last_year_count
FROM series s
LEFT JOIN series earlier ON earlier.poi_name = s.poi_name AND earlier.date = s.date - 364
"""

UNUSUAL_ACCESS_DAYS = f"""
WITH {SERIES}
SELECT *, (access_count - expected) / sqrt(expected + 1) AS score
FROM (
    SELECT *, avg(access_count) OVER (PARTITION BY poi_name, isodow(date) ORDER BY date
                                      ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS expected
    FROM series
) WHERE date >= '2014-02-26' AND abs(score) >= 3
"""

POI_IDLE_SPELLS = f"""
WITH {SERIES},
marked AS (
    SELECT *, sum(access_count) OVER (PARTITION BY poi_name ORDER BY date) AS so_far,
           sum(access_count) OVER (PARTITION BY poi_name) AS total
    FROM series
)
SELECT poi_name, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS day_count
FROM marked WHERE access_count = 0 AND so_far > 0 AND so_far < total
GROUP BY poi_name, so_far HAVING day_count >= 7
"""

DAILY_ACCESSES_WITHOUT_DOUBLE_TAPS = f"""
WITH {TIMED}
SELECT poi_name, swipe_date, count(*) AS swipe_count,
       count(*) FILTER (gap IS NULL OR gap > 60) AS visit_count
FROM (
    SELECT *, instant - lag(instant) OVER (PARTITION BY card_id, poi_name ORDER BY instant, seq)
               AS gap
    FROM timed
) GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {TIMED}
SELECT *, access_count / sum(access_count) OVER (PARTITION BY poi_name) AS share
FROM (
    SELECT poi_name, isodow(swipe_date)::INT AS weekday, hour(moment)::INT AS hour,
           count(*) AS access_count
    FROM timed GROUP BY ALL
)
"""

PEAK_HOUR_LOAD = f"""
WITH {TIMED}
FROM (
    SELECT poi_name, year(swipe_date)::INT AS year, moment AS peak_start,
           count(*) OVER (PARTITION BY poi_name ORDER BY instant
                          RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS access_count
    FROM timed
) QUALIFY 1 = row_number() OVER (PARTITION BY poi_name, year ORDER BY access_count DESC, peak_start)
"""
