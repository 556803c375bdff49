"""Common table expressions shared by the plans' DuckDB reference queries.

The queries favor clarity over performance: they compare all pairs and join full calendars,
so they share no optimizations with the Spark code that is tested against them.
"""


def parse_export_date_sql(field: str) -> str:
    """Return a SQL expression that parses an export text field to a date, or null if invalid."""
    return f"""
        CASE WHEN regexp_full_match({field}, '[0-9]{{2}}.[0-9]{{2}}.([0-9]{{2}}|[0-9]{{4}})')
                  AND {field}[7:] <> '0000'
        THEN try_cast(IF(length({field}) = 8, '20', '') || {field}[7:] || '-' || {field}[4:5]
                      || '-' || {field}[1:2] AS DATE) END"""


FIELDS = """
fields AS (
    SELECT *, [IF(text LIKE '"%', replace(text[2:-2], '""', '"'), text)
               FOR text IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM swipe_lines
)"""

CARD_TYPE = """
    CASE WHEN contains(f[9], '24') THEN '24' WHEN contains(f[9], '48') THEN '48'
         WHEN contains(f[9], '72') THEN '72' END"""

PARSED = f"""{FIELDS},
parsed AS (
    SELECT line_id, source_year, raw_line, f[5] AS card_id, {CARD_TYPE} AS card_type,
           {parse_export_date_sql("f[6]")} AS card_activation, f[3] AS poi_name, f[4] AS poi_device,
           {parse_export_date_sql("f[1]")} AS swipe_date, f[2] AS swipe_time,
           CASE WHEN len(f) < 9 THEN 'short_row' WHEN card_type IS NULL THEN 'unknown_card_type'
                WHEN swipe_date IS NULL THEN 'bad_date' END AS reason
    FROM fields
)"""

SWIPE_KEY_FIELDS = "card_id, swipe_date, replace(swipe_time, ':', '')"


def build_loaded_cte(lines_sql: str, key: str = "swipe_key") -> str:
    """Build the `loaded` CTE: the last valid row of `lines_sql` per source year and `key`."""
    return f"""{PARSED},
loaded AS (
    SELECT source_year,
           concat_ws('_', 'swipe', card_id, strftime(swipe_date, '%Y%m%d'),
                     replace(swipe_time, ':', '')) AS swipe_key,
           line_id, card_id, card_type, card_activation, poi_name, poi_device, swipe_date,
           swipe_time, year(swipe_date)::INT AS year
    FROM ({lines_sql}) WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source_year, {key})
)"""


LOADED = build_loaded_cte("FROM parsed WHERE source_year BETWEEN 2014 AND 2020")

LOADED_BY_FIELDS = build_loaded_cte(
    "FROM parsed WHERE source_year BETWEEN 2014 AND 2020", SWIPE_KEY_FIELDS
)

YEAR_ROWS = "years AS (SELECT range::INT AS source_year FROM range(2014, 2021))"

CALENDAR = (
    "calendar AS (SELECT DATE '2014-01-01' + range::INT AS date FROM range(2557))"
)

DAY_COUNTS = """
day_counts AS (
    SELECT swipe_date, poi_name, count(*) AS access_count
    FROM swipes WHERE poi_name IS NOT NULL GROUP BY ALL
)"""

SERIES = f"""{CALENDAR}, {DAY_COUNTS},
series AS (
    SELECT p.poi_name, date, coalesce(access_count, 0) AS access_count
    FROM (SELECT DISTINCT poi_name FROM day_counts) p CROSS JOIN calendar
    LEFT JOIN day_counts c ON c.poi_name = p.poi_name AND c.swipe_date = date
)"""

TIMED = """
clocked AS (
    SELECT *, swipe_date + try_cast(swipe_time AS TIME) AS moment, epoch(moment)::BIGINT AS instant
    FROM swipes WHERE regexp_full_match(swipe_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
timed AS (FROM clocked WHERE poi_name IS NOT NULL)"""

MOVES = f"""{TIMED},
steps AS (
    SELECT *, lag(poi_name) OVER card_day AS from_poi, instant - lag(instant) OVER card_day AS gap
    FROM timed WINDOW card_day AS (PARTITION BY card_id, swipe_date ORDER BY swipe_time, seq)
),
moves AS (SELECT from_poi, poi_name AS to_poi, gap FROM steps WHERE from_poi <> poi_name)"""

CARD_ENTRIES = """
card_entries AS (
    SELECT card_id, card_type, card_activation, (place - 1)::INT AS place,
           entry.swipe_date, entry.swipe_time, entry.poi_name
    FROM (SELECT *, unnest(swipes) AS entry, generate_subscripts(swipes, 1) AS place FROM card_docs)
)"""

POI_ENTRIES = """
poi_entries AS (
    SELECT doc_id, (place - 1)::INT AS position, source_year, poi_name,
           entry.swipe_date, entry.swipe_time, entry.card_id, entry.poi_device
    FROM (SELECT *, unnest(swipes) AS entry, generate_subscripts(swipes, 1) AS place FROM poi_docs)
)"""

POSITION = """(row_number() OVER (PARTITION BY card_id ORDER BY swipe_date NULLS FIRST,
    swipe_time NULLS FIRST, poi_name NULLS FIRST) - 1)::INT AS position"""

LAST_SWIPES = """
last_swipes AS (
    SELECT card_id, card_type, card_activation FROM swipes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY card_id ORDER BY swipe_date DESC, swipe_time DESC, source_year DESC, seq DESC)
)"""

DIFFERENT_INSTANTS = "(a.swipe_date <> b.swipe_date OR a.swipe_time <> b.swipe_time)"


def cards_visiting_both_sql(table: str, poi_a: str, poi_b: str) -> str:
    """Return a subquery for the cards in `table` swiped at both POIs at different timestamps."""
    return f"""(
    SELECT DISTINCT card_id FROM {table} a JOIN {table} b USING (card_id)
    WHERE a.poi_name = '{poi_a}' AND b.poi_name = '{poi_b}' AND {DIFFERENT_INSTANTS})"""
