"""Load the yearly exports and subsequent updates into the swipe table.

`lines` is always a DataFrame of `(line_id, source_year, raw_line)`.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
)

from swipeworks import schemas
from swipeworks.functions.cards import extract_card_type
from swipeworks.functions.dates import YEARS, parse_export_date
from swipeworks.functions.keys import swipe_key
from swipeworks.operators.ranking import top_n_per_group, latest_by_key
from swipeworks.operators.skew import aggregate_by_key
from swipeworks.sources import files
from swipeworks.sources.csv_exports import parse_csv_fields
from swipeworks.sources.scratch import materialize
from swipeworks.sources.warehouse import Warehouse

MINI_LINES_PER_YEAR = 3_000

# Pre-publish hook, called with a load's years once their rows are staged. May raise to abort.
Gate = Callable[[Sequence[int]], object]

_log = logging.getLogger(__name__)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add a rejection `reason`, which is null for valid lines.

    An invalid activation date becomes null without rejecting the line. The time is not validated.
    """
    typed = parse_csv_fields(lines).withColumns(
        {
            "swipe_date": parse_export_date("swipe_date"),
            "card_activation": parse_export_date("card_activation"),
            "card_type": extract_card_type("card_profile"),
        }
    )
    reason = """CASE WHEN is_short THEN 'short_row'
                     WHEN card_type IS NULL THEN 'unknown_card_type'
                     WHEN swipe_date IS NULL THEN 'bad_date' END"""
    return typed.selectExpr("*", f"{reason} AS reason")


def valid_swipes(parsed: DataFrame) -> DataFrame:
    """Return the valid swipes from `parse_lines`, including duplicates, with `line_id` as `seq`."""
    return parsed.filter("reason IS NULL").selectExpr(
        "line_id AS seq", *schemas.SWIPE_RECORD.names
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid raw lines from `parse_lines`, each with its rejection reason."""
    return parsed.filter("reason IS NOT NULL").select(*schemas.REJECTED_LINES.names)


def filter_by_source_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the rows that came from the export files for `years`."""
    return df.filter(col("source_year").isin(*years))


def limit_lines_per_year(
    lines: DataFrame, years: Sequence[int] = YEARS, limit: int = MINI_LINES_PER_YEAR
) -> DataFrame:
    """Return the first `limit` lines of each year, valid or not, as input for the mini dataset."""
    return top_n_per_group(lines, "source_year", years, "line_id", limit)


def load_years(
    lines: DataFrame,
    warehouse: Warehouse,
    years: Sequence[int] = YEARS,
    metadata: dict | None = None,
    gate: Gate | None = None,
) -> None:
    """Overwrite the swipe partitions for `years` with the valid lines, and quarantine the rest.

    Swipes are deduplicated, keeping the last line. A year with no lines is cleared, and partitions
    outside `years` are unaffected. Both tables are written in a single pass, and neither is
    published until all data has been staged.
    """
    swipes = warehouse.swipes
    quarantine = warehouse.rejected_lines
    with swipes.draft() as valid, quarantine.draft() as rejected:
        _write_valid_and_rejected(
            filter_by_source_years(lines, years), swipes.key, valid.path, rejected.path
        )
        if gate:
            gate(years)
        quarantine.publish(rejected, years)
        swipes.publish(valid, years, metadata)


def quarantine_lines(
    lines: DataFrame, warehouse: Warehouse, years: Sequence[int] | None = None
) -> None:
    """Overwrite the quarantine partitions for `years` (all by default) with the invalid lines."""
    # Rebalance to avoid small files, since most tasks find only a few invalid lines.
    rejected = rejected_lines(parse_lines(lines)).hint("rebalance", "source_year")
    warehouse.rejected_lines.replace(rejected, years)


def load_years_strict(
    lines: DataFrame, warehouse: Warehouse, years: Sequence[int] = YEARS
) -> DataFrame:
    """Load only the years whose lines are all valid; a rejected year keeps its existing rows.

    Returns the `validate_files` report and logs an error for each rejected year.
    """
    report = materialize(validate_files(lines, years))
    valid_years = []
    for row in report.collect():
        if row.status == "loaded":
            valid_years.append(row.source_year)
        else:
            details = (row.source_year, row.invalid_count, row.first_invalid_line_id)
            _log.error(
                "refused the file of %d: %d invalid lines, the first is line %d",
                *details,
            )
    if valid_years:
        load_years(lines, warehouse, valid_years)
    return report


def validate_files(lines: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return each year's total and invalid line counts, and its `status` under a strict load."""
    counts = (
        parse_lines(filter_by_source_years(lines, years))
        .groupBy("source_year")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(reason) AS invalid_count"),
            expr(
                "min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_invalid_line_id"
            ),
        )
    )
    all_years = _create_years_df(lines.sparkSession, years).join(
        counts, "source_year", "left"
    )
    return all_years.selectExpr(
        "source_year",
        "IF(invalid_count > 0, 'refused', 'loaded') AS status",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(invalid_count, 0) AS invalid_count",
        "first_invalid_line_id",
    )


def resume_load(
    lines: DataFrame,
    warehouse: Warehouse,
    load_name: str,
    years: Sequence[int] = YEARS,
    years_per_batch: int = 1,
    gate: Gate | None = None,
) -> list[str]:
    """Load the `years` not yet completed by a previous run with the same `load_name`.

    Each batch's rows and checkpoint are committed atomically through one file, so an interruption
    leaves both or neither. A failed batch cleans up its own output, but a killed one cannot; its
    orphaned folders are never published, and are returned for the caller to delete.
    """
    tables = [warehouse.swipes, warehouse.rejected_lines]
    orphaned_folders = [
        folder for table in tables for folder in table.unfinished_folders()
    ]
    completed = get_completed_years(warehouse, load_name)
    run_number = max(completed.values(), default=0) + 1
    for batch in batched(sorted(set(years) - completed.keys()), years_per_batch):
        completed |= dict.fromkeys(batch, run_number)
        load_years(lines, warehouse, batch, {f"load:{load_name}": completed}, gate)
    return orphaned_folders


def get_completed_years(warehouse: Warehouse, load_name: str) -> dict[int, int]:
    """Map each year completed by `resume_load` to the number of the run that loaded it."""
    checkpoint = warehouse.swipes.notes().get(f"load:{load_name}", {})
    return {int(year): run_number for year, run_number in checkpoint.items()}


def describe_load(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return the run number and current counts for each year completed by `resume_load`."""
    completed = get_completed_years(warehouse, load_name)
    run_by_year = map_from_arrays(lit(list(completed)), lit(list(completed.values())))
    run_number = try_element_at(run_by_year.cast("map<int, int>"), "source_year").alias(
        "finished_in_run"
    )
    counts = count_stored_swipes(warehouse, list(completed))
    return counts.select("source_year", run_number, "swipe_count", "card_count")


def initialize_swipe_table(swipes: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the swipe table from already parsed swipes, as is and without deduplication."""
    warehouse.swipes.replace(add_version_columns(swipes))


def upsert_swipes(records: DataFrame, warehouse: Warehouse) -> None:
    """Upsert full swipe records, versioned by either `seq` or `batch_no` and `update_id`.

    Conflicts resolve to the highest `batch_no`, then `update_id`, then `seq`. The upsert is
    therefore idempotent and independent of delivery order.
    """
    warehouse.swipes.upsert(add_version_columns(records))


def merge_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert `updates`, compact the table, and return it with each swipe's `action`.

    A swipe is 'inserted' if it was only in the updates, 'kept' if it was only in the table, and
    'replaced' if it was in both. The updates are applied atomically.
    """
    table = warehouse.swipes
    key_columns = {f"key_{i}": expr(key_expr) for i, key_expr in enumerate(table.key)}
    join_keys = list(key_columns)
    before = table.read_versions()
    upsert_swipes(updates, warehouse)
    table.compact()

    def compute_actions(keys: DataFrame) -> DataFrame:
        return (
            keys.groupBy(*join_keys)
            .agg(
                expr("bool_or(is_update) AS is_updated"),
                expr("every(is_update) AS is_new"),
            )
            .filter("is_updated")
            .selectExpr(*join_keys, "IF(is_new, 'inserted', 'replaced') AS action")
        )

    stored_keys = before.withColumns(key_columns).selectExpr(
        *join_keys, "false AS is_update"
    )
    update_keys = updates.withColumns(key_columns).selectExpr(
        *join_keys, "true AS is_update"
    )
    actions = materialize(
        aggregate_by_key(
            stored_keys.unionByName(update_keys), join_keys, compute_actions
        )
    )

    # Any versioned update supersedes a row from an export, so remaining export rows skip the join.
    is_export_row = expr("batch_no IS NULL AND update_id IS NULL")
    is_unchanged = is_export_row & lit(
        add_version_columns(updates).filter(is_export_row).isEmpty()
    )
    after = table.read()
    joined = (
        after.filter(~is_unchanged)
        .withColumns(key_columns)
        .join(actions, join_keys, "left")
    )
    merged = after.filter(is_unchanged).unionByName(joined, allowMissingColumns=True)
    return merged.selectExpr(
        *schemas.SWIPE_RECORD.names, "coalesce(action, 'kept') AS action"
    )


def add_version_columns(records: DataFrame) -> DataFrame:
    """Add any missing version columns to swipes or updates, filled with nulls."""
    missing = [
        field for field in schemas.STORED_SWIPES if field.name not in records.columns
    ]
    return records.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def read_loaded_swipes(warehouse: Warehouse) -> DataFrame:
    """Read the stored swipes with their string key, source line id and swipe year."""
    keyed = warehouse.swipes.read().withColumn("swipe_key", swipe_key())
    fields = [name for name in schemas.SWIPE_RECORD.names if name != "source_year"]
    return keyed.selectExpr(
        "source_year",
        "swipe_key",
        "seq AS line_id",
        *fields,
        "year(swipe_date) AS year",
    )


def count_stored_swipes(
    warehouse: Warehouse, years: Sequence[int] = YEARS
) -> DataFrame:
    """Count stored swipes and distinct cards for each of `years`, with zeros for empty years."""
    counts = (
        warehouse.swipes.read(years)
        .groupBy("source_year")
        .agg(
            expr("count(*) AS swipe_count"),
            expr("count(DISTINCT card_id) AS card_count"),
        )
    )
    return (
        _create_years_df(warehouse.spark, years)
        .join(counts, "source_year", "left")
        .fillna(0)
    )


def _write_valid_and_rejected(
    lines: DataFrame, dedup_keys: Sequence[str], valid_path: str, rejected_path: str
) -> None:
    """Write deduplicated swipes and invalid lines to separate paths, partitioned by source year."""
    spark = lines.sparkSession
    parsed = parse_lines(lines).selectExpr(
        "line_id AS seq",
        *schemas.SWIPE_RECORD.names,
        "reason",
        "IF(reason IS NULL, NULL, line_id) AS line_id",
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
    )
    deduped = latest_by_key(parsed, [*dedup_keys, "line_id"], ["seq"])
    partition_cols = ["is_valid", "source_year"]
    deduped = deduped.withColumn("is_valid", isnull("reason"))
    writer = deduped.sortWithinPartitions(
        *partition_cols, "swipe_date"
    ).write.partitionBy(*partition_cols)
    with files.temporary_folder(spark, valid_path) as staging_path:
        writer.parquet(staging_path, mode="append")
        for partition, target in {
            "is_valid=true": valid_path,
            "is_valid=false": rejected_path,
        }.items():
            for year_dir in files.list_dir(spark, f"{staging_path}/{partition}"):
                files.move(
                    spark,
                    f"{staging_path}/{partition}/{year_dir}",
                    f"{target}/{year_dir}",
                )


def _create_years_df(spark: SparkSession, years: Sequence[int]) -> DataFrame:
    years_array = lit(sorted(set(years))).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        explode(years_array).alias("source_year")
    )
