"""Plans that load, reload and merge swipes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from swipeworks import schemas
from swipeworks.functions.dates import FIRST_DAY, LAST_DAY, YEARS
from swipeworks.jobs import calendar, loading, subsets, workflow
from swipeworks.plans import defaults
from swipeworks.sources import csv_exports
from swipeworks.sources.extracts import read_extract
from swipeworks.sources.scratch import new_scratch_path
from swipeworks.sources.warehouse import Warehouse

STANDARD_STEPS = [
    "load",
    "calendar",
    "cards",
    "pois",
    "daily",
    "least",
    "least_with_zeros",
    "both",
]
STANDARD_QUESTIONS = workflow.QueryParams(
    poi=defaults.AMPHITHEATRE,
    month=(defaults.REPORT_YEAR, defaults.REPORT_MONTH),
    day=defaults.REPORT_DAY,
    poi_pair=(defaults.RIVER_TOUR, defaults.BASILICA),
)


def csv_yearly_scan(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Write the raw lines as yearly CSV files and read the given years back as string columns."""
    export_dir = new_scratch_path(spark, "exports")
    csv_exports.write_exports(read_extract(spark, data_dir, "swipe_lines"), export_dir)
    return csv_exports.scan_exports(spark, export_dir, years)


def load_swipes(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Load the exports into a clean table, deduplicated by source year and swipe key."""
    warehouse = Warehouse.temporary(spark)
    loading.load_years(_read_swipe_lines(spark, data_dir), warehouse, years)
    return loading.read_loaded_swipes(warehouse)


def load_csv_exports(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Write and load yearly CSV files, so that `line_id` is the line number within each file."""
    export_dir = new_scratch_path(spark, "exports")
    warehouse = Warehouse.temporary(spark)
    csv_exports.write_exports(
        read_extract(spark, data_dir, "swipe_lines"), export_dir, keep_order=True
    )
    loading.load_years(
        csv_exports.read_export_lines(spark, export_dir, years), warehouse, years
    )
    return loading.read_loaded_swipes(warehouse)


def load_swipes_strict(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Overwrite only the years with no invalid lines and report each year's load status."""
    warehouse = create_swipes_warehouse(spark, data_dir)
    lines = _read_swipe_lines(spark, data_dir)
    report = loading.load_years_strict(lines, warehouse, years)
    stored_counts = loading.count_stored_swipes(warehouse, years)
    stored_counts = stored_counts.selectExpr(
        "source_year", "swipe_count AS stored_count"
    )
    return report.join(stored_counts, "source_year")


def load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from all years and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    loading.quarantine_lines(_read_swipe_lines(spark, data_dir), warehouse)
    return warehouse.rejected_lines.read()


def load_mini_dataset(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = YEARS,
    lines_per_year: int = loading.MINI_LINES_PER_YEAR,
) -> DataFrame:
    """Load the first `lines_per_year` lines of each file into the mini dataset for trial runs."""
    warehouse = Warehouse.temporary(spark, "mini")
    lines = loading.limit_lines_per_year(
        read_extract(spark, data_dir, "swipe_lines"), years, lines_per_year
    )
    loading.load_years(lines, warehouse, years)
    return loading.read_loaded_swipes(warehouse)


def reload_selected_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = defaults.RELOADED_YEARS
) -> DataFrame:
    """Truncate and reload the given source years and return the full swipes table."""
    warehouse = create_swipes_warehouse(spark, data_dir)
    loading.load_years(_read_swipe_lines(spark, data_dir), warehouse, years)
    other_columns = [name for name in schemas.SWIPES.names if name != "source_year"]
    return warehouse.swipes.read().select("source_year", *other_columns)


def upsert_swipe_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all update batches into the swipes table and return each row with its merge action."""
    warehouse = Warehouse.temporary(spark, by_text_key=False)
    loading.upsert_swipes(read_extract(spark, data_dir, "swipes"), warehouse)
    return loading.merge_updates(
        read_extract(spark, data_dir, "swipe_updates"), warehouse
    )


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write the calendar table and return the swipe count for each date."""
    warehouse = Warehouse.temporary(spark)
    calendar.build_calendar(warehouse, start_date, end_date)
    swipes = read_extract(spark, data_dir, "swipes")
    return calendar.calendar_coverage(warehouse.calendar.read(), swipes)


def year_routed_scan(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Write the swipes partitioned by year and read one year back with derived date columns."""
    warehouse = Warehouse.temporary(spark)
    subsets.write_partitioned_by_year(
        read_extract(spark, data_dir, "swipes"), warehouse
    )
    return subsets.read_swipes_for_year(warehouse, year).selectExpr(
        "seq",
        "source_year",
        "card_id",
        "poi_name",
        "swipe_time",
        "date_format(swipe_date, 'yyyy-MM-dd') AS iso_date",
        "date_format(swipe_date, 'yyyy') AS year_text",
        "month(swipe_date) AS month",
    )


def sample_whole_cards(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of cards, with their full histories, as a separate dataset."""
    warehouse = Warehouse.temporary(spark, "sample")
    swipes = read_extract(spark, data_dir, "swipes")
    loading.initialize_swipe_table(subsets.sample_cards(swipes, fraction), warehouse)
    return warehouse.swipes.read().select(*schemas.SWIPES.names)


def run_all_jobs(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS, mini: bool = False
) -> DataFrame:
    """Run all steps from the load to the three standard queries and return per-step counts."""
    warehouse = workflow.run_steps(
        spark,
        new_scratch_path(spark, "warehouse"),
        [*STANDARD_STEPS, "poi_years"],
        lines=_read_swipe_lines(spark, data_dir),
        questions=STANDARD_QUESTIONS,
        years=years,
        mini=mini,
    )
    return workflow.summarize_steps(warehouse, STANDARD_STEPS)


def create_swipes_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the unmodified swipes extract."""
    warehouse = Warehouse.temporary(spark, by_text_key=False)
    loading.initialize_swipe_table(read_extract(spark, data_dir, "swipes"), warehouse)
    return warehouse


def _read_swipe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "swipe_lines")
