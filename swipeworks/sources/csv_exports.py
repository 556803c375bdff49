"""Read and write the yearly CSV exports: headerless UTF-8 files with one swipe per line.

Each year is stored as a file such as `swipes_2016.csv` or a folder such as `source_year=2016`.
Files are read as text before being parsed into fields, so that malformed lines can be
quarantined verbatim.
"""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    monotonically_increasing_id,
)

from swipeworks import schemas
from swipeworks.operators.skew import get_fan_out
from swipeworks.sources import files
from swipeworks.sources.scratch import materialize

USED_FIELDS = [
    name for name in schemas.CSV_FIELDS.names if not name.startswith("unused")
]

_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    # Quotes inside a field are escaped by doubling; backslashes are literal.
    "escape": '"',
    # If unset, NUL is treated as special. A newline is safe as it cannot occur within a line.
    "charToEscapeQuoteEscaping": "\n",
    "maxColumns": "1000000",
}
# Spark pads part-file numbers to five digits; longer ones would sort out of order.
_MAX_ORDERED_FILES = 100_000
# Matches non-hidden names ending in four digits, with optional `.csv` and compression extensions.
_FILENAME_YEAR_PATTERN = re.compile(
    r"(?![._]).*?(?<!\d)(\d{4})(\.csv(\.gz|\.bz2|\.zst)?)?"
)


def parse_csv_fields(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into string columns ('' if empty or missing) and add an `is_short` flag.

    Values are not trimmed or cast, and fields beyond the ninth are ignored.
    """
    # Wrapping in `inline` prevents the optimizer from re-parsing in every downstream filter.
    fields = inline(
        array(from_csv("raw_line", schemas.CSV_FIELDS.simpleString(), _CSV_OPTIONS))
    )
    # Count delimiters, as the parser returns null whether the last field is empty or missing.
    delimiter_count = "regexp_count(regexp_replace(raw_line, '\"[^\"]*\"', ''), ',')"
    return lines.select("*", fields).selectExpr(
        *lines.columns,
        *(f"coalesce({name}, '') AS {name}" for name in USED_FIELDS),
        f"card_profile IS NULL AND {delimiter_count} < {len(schemas.CSV_FIELDS) - 1} AS is_short",
    )


def write_exports(lines: DataFrame, folder: str, keep_order: bool = False) -> None:
    """Write `raw_line` values to a new folder, partitioned by `source_year`.

    `keep_order` adds a sort so that a year's files, read in name order, follow `line_id`.
    """
    if keep_order:
        sort_cols = ["source_year", "line_id"]
        num_partitions = min(get_fan_out(lines.sparkSession), _MAX_ORDERED_FILES)
        lines = lines.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    lines.select("source_year", "raw_line").write.partitionBy("source_year").text(
        folder
    )


def list_export_paths(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """List the files and folders in `folder` whose names end in a year, grouped by that year."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    paths: dict[int, list[str]] = {}
    for name in files.list_dir(spark, folder):
        if match := _FILENAME_YEAR_PATTERN.fullmatch(name):
            paths.setdefault(int(match[1]), []).append(f"{folder}/{name}")
    return paths


def scan_exports(spark: SparkSession, folder: str, years: Iterable[int]) -> DataFrame:
    """Parse the non-blank lines of the given years into string columns, with `source_year`."""
    lines = _read_text(spark, folder, years).select("source_year", "raw_line")
    return parse_csv_fields(lines.filter("trim(raw_line) <> ''")).select(
        "source_year", *USED_FIELDS
    )


def read_export_lines(
    spark: SparkSession, folder: str, years: Iterable[int]
) -> DataFrame:
    """Read all lines of the given years and number them for the loader.

    `line_id` starts at 1 for each year and continues across its files in name order. Row ids are
    consecutive within an input split, so a per-split offset converts them to line numbers.
    """
    raw_lines = _read_text(spark, folder, years)
    # Input splits, and therefore row ids, vary with the executor count, so read the files once.
    lines = materialize(raw_lines.withColumn("row_id", monotonically_increasing_id()))
    split_key = ["source_year", "file", "split_start"]
    window = Window.partitionBy("source_year").orderBy("file", "split_start")
    offsets = (
        lines.groupBy(*split_key)
        .agg(count("*").alias("line_count"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_key,
            (F.sum("line_count").over(window) - col("last_row_id")).alias("shift"),
        )
    )
    lines_with_offsets = lines.join(materialize(offsets), split_key)
    return lines_with_offsets.selectExpr(
        "row_id + shift AS line_id", "source_year", "raw_line"
    )


def _read_text(spark: SparkSession, folder: str, years: Iterable[int]) -> DataFrame:
    paths = list_export_paths(spark, folder)
    scans = [
        spark.read.text(paths[year], recursiveFileLookup=True).selectExpr(
            f"{year} AS source_year",
            "value AS raw_line",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
        )
        for year in sorted(paths.keys() & set(years))
    ]
    if not scans:
        schema = "source_year INT, raw_line STRING, file STRING, split_start BIGINT"
        return spark.createDataFrame([], schema).limit(0)
    return reduce(DataFrame.unionByName, scans)
