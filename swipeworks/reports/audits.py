"""Data quality reports on records dropped or merged during loads and anomalies in stored swipes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from swipeworks.functions.cards import (
    validity_days,
    extract_card_type,
    is_ambiguous_profile,
)
from swipeworks.functions.dates import parse_export_date
from swipeworks.functions.keys import COMPACT_TIME_EXPR, poi_key
from swipeworks.jobs.loading import parse_lines, valid_swipes
from swipeworks.operators.skew import Lookup, aggregate_by_key
from swipeworks.reports.traffic import parse_swipe_times
from swipeworks.sources.csv_exports import parse_csv_fields
from swipeworks.sources.scratch import materialize


def build_poi_catalog(*tables: DataFrame) -> DataFrame:
    """List every POI name in the given flat or nested tables, with its source year coverage."""
    names = reduce(
        DataFrame.union, (table.select("poi_name", "source_year") for table in tables)
    )
    return (
        names.filter("poi_name IS NOT NULL")
        .groupBy("poi_name")
        .agg(
            expr("min(source_year) AS first_year"),
            expr("max(source_year) AS last_year"),
            expr("int(count(DISTINCT source_year)) AS year_count"),
        )
    )


def map_profiles_to_types(lines: DataFrame) -> DataFrame:
    """Map each distinct card profile in the exports to its card type, or null if unrecognized."""
    profiles = (
        parse_csv_fields(lines).filter("NOT is_short").groupBy("card_profile").count()
    )
    return profiles.select(
        "card_profile",
        extract_card_type("card_profile").alias("card_type"),
        is_ambiguous_profile("card_profile").alias("ambiguous"),
        col("count").alias("line_count"),
    )


def summarize_date_formats(lines: DataFrame) -> DataFrame:
    """Summarize formats (digits masked as 9) and parse failures per source year and date field."""
    unpivot = "stack(2, 'swipe_date', swipe_date, 'card_activation', card_activation)"
    raw_dates = (
        parse_csv_fields(lines)
        .filter("NOT is_short")
        .selectExpr("*", f"{unpivot} AS (field, text)")
    )
    return (
        raw_dates.groupBy("source_year", "field", "text")
        .count()
        .withColumn("date", parse_export_date("text"))
        .groupBy(
            "source_year",
            "field",
            expr("regexp_replace(text, '[0-9]', '9') AS pattern"),
        )
        .agg(
            expr("sum(count) AS line_count"),
            expr("sum(IF(date IS NULL, count, 0)) AS unreadable_count"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )


def find_overwritten_lines(lines: DataFrame) -> DataFrame:
    """Find valid lines superseded by a later line with the same key, flagging POI mismatches."""
    key_columns = ["card_id", "swipe_date", "bare_time", "source_year"]
    swipes = valid_swipes(parse_lines(lines)).selectExpr(
        "*", f"{COMPACT_TIME_EXPR} AS bare_time"
    )
    valid_lines = materialize(swipes.select("seq", "poi_name", *key_columns))
    duplicate_keys = (
        valid_lines.groupBy(*key_columns)
        .agg(
            expr("max(struct(seq, poi_name)) AS winner"), expr("count(*) AS line_count")
        )
        .filter("line_count > 1")
    )
    duplicates = Lookup(duplicate_keys, key_columns).join(
        valid_lines, "inner", row_id="seq"
    )
    return duplicates.filter("seq < winner.seq").selectExpr(
        "seq AS line_id",
        "source_year",
        "winner.seq AS winner_line_id",
        "poi_name <> winner.poi_name AS poi_differs",
    )


def find_poi_key_collisions(swipes: DataFrame) -> DataFrame:
    """Find POI names sharing a document key in a source year, e.g. 'Tide Wall' and 'TideWall'."""
    return (
        swipes.filter("poi_name IS NOT NULL")
        .groupBy("source_year", "poi_name")
        .count()
        .withColumn("doc_key", poi_key())
        .selectExpr(
            "source_year",
            "poi_name",
            "doc_key",
            "int(count(*) OVER (PARTITION BY doc_key, source_year)) AS name_count",
            "count AS swipe_count",
        )
        .filter("name_count > 1")
    )


def find_poi_name_variants(swipes: DataFrame) -> DataFrame:
    """Find POI name variants that differ only in case, whitespace, accents or Unicode form.

    `usual_name` is the most frequent spelling. Names are compared exactly everywhere else, so
    swipes recorded under a variant are missing from the counts for its `usual_name`.
    """
    normalized_name = r"regexp_replace(poi_name, r'(?U)\s', '') COLLATE UNICODE_CI_AI"
    most_used = "first(poi_name) OVER (PARTITION BY loose_name ORDER BY swipe_count DESC, poi_name)"
    return (
        swipes.filter("poi_name IS NOT NULL")
        .groupBy("poi_name")
        .agg(expr("count(*) AS swipe_count"))
        .selectExpr("*", f"{normalized_name} AS loose_name")
        .selectExpr("poi_name", f"{most_used} AS usual_name", "swipe_count")
        .filter("poi_name <> usual_name")
    )


def find_split_card_histories(swipes: DataFrame) -> DataFrame:
    """Find cards whose swipes span multiple source years or conflict on type or activation date.

    A null activation counts as a distinct value. The collected sets stay small because they hold
    only years, types and dates, never individual swipes.
    """
    return (
        swipes.groupBy("card_id", "source_year", "card_type", "card_activation")
        .count()
        .groupBy("card_id")
        .agg(
            expr("count(*) AS group_count"),
            expr("bigint(size(collect_set(source_year))) AS year_count"),
            expr("bigint(size(collect_set(card_type))) AS type_count"),
            expr("""size(collect_set(card_activation))
                   + max(bigint(card_activation IS NULL)) AS activation_count"""),
            expr("sum(count) AS swipe_count"),
        )
        .filter("group_count > 1")
    )


def count_misfiled_swipes(swipes: DataFrame) -> DataFrame:
    """Count each source year's swipes dated in other years, with their `share` of the file."""
    return (
        swipes.groupBy("source_year", expr("year(swipe_date) AS year"))
        .agg(
            expr("count(*) AS swipe_count"),
            expr("min(swipe_date) AS first_date"),
            expr("max(swipe_date) AS last_date"),
        )
        .selectExpr(
            "*",
            "swipe_count / sum(swipe_count) OVER (PARTITION BY source_year) AS share",
        )
        .filter("year <> source_year")
    )


def find_swipes_outside_validity(swipes: DataFrame) -> DataFrame:
    """Find swipes dated before the card's activation or after its last possible valid day."""
    return (
        swipes.selectExpr(
            "*", "datediff(swipe_date, card_activation) AS days_after_activation"
        )
        .withColumn("allowance", validity_days())
        .filter(
            "allowance IS NOT NULL AND days_after_activation NOT BETWEEN 0 AND allowance"
        )
        .selectExpr(
            "seq",
            "card_id",
            "swipe_date",
            "days_after_activation",
            "IF(days_after_activation < 0, 'before_activation', 'expired') AS reason",
        )
    )


def find_simultaneous_swipes(swipes: DataFrame) -> DataFrame:
    """Find cards swiped at multiple POIs at once, suggesting a cloned card or reader clock skew."""
    key_columns = ["card_id", "swipe_date", "swipe_time"]

    def count_pois(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            expr("count(DISTINCT poi_name) AS poi_count"),
            expr("count(*) AS swipe_count"),
        )

    return aggregate_by_key(parse_swipe_times(swipes), key_columns, count_pois).filter(
        "poi_count > 1"
    )


def find_reader_outages(swipes: DataFrame, min_expected: float = 5.0) -> DataFrame:
    """Find date ranges when a reader recorded no swipes while others at its POI were busy.

    `expected_count` is the POI's swipe count on those days multiplied by the reader's share of POI
    swipes during its time in service. With 5 expected swipes, the probability that a working
    reader records none is below 1%.
    """
    by_reader = "PARTITION BY poi_name, poi_device"
    reader_swipes = swipes.filter("poi_name IS NOT NULL AND poi_device IS NOT NULL")
    reader_days = materialize(
        reader_swipes.groupBy("poi_name", "poi_device", "swipe_date").count()
    )
    poi_days = (
        reader_days.groupBy("poi_name", "swipe_date")
        .agg(expr("sum(count) AS total"))
        .selectExpr(
            "*",
            "sum(total) OVER (PARTITION BY poi_name ORDER BY swipe_date) AS through",
        )
        .selectExpr("poi_name", "swipe_date", "through", "through - total AS before")
    )
    return (
        Lookup(poi_days, ["poi_name", "swipe_date"])
        .join(reader_days, "inner", row_id="poi_device")
        .selectExpr(
            "poi_name",
            "poi_device",
            "swipe_date + 1 AS first_date",
            f"lead(swipe_date) OVER ({by_reader} ORDER BY swipe_date) - 1 AS last_date",
            f"lead(before) OVER ({by_reader} ORDER BY swipe_date) - through AS poi_swipe_count",
            f"sum(count) OVER ({by_reader}) AS taken",
            f"max(through) OVER ({by_reader}) - min(before) OVER ({by_reader}) AS offered",
        )
        .selectExpr("*", "double(poi_swipe_count) * taken / offered AS expected_count")
        .filter(col("expected_count") >= min_expected)
        .drop("taken", "offered")
    )
