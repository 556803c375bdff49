"""Read the Parquet extracts in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from swipeworks import schemas

EXTRACT_SCHEMAS = {
    "swipe_lines": schemas.SWIPE_LINES,
    "swipes": schemas.SWIPES,
    "swipe_updates": schemas.SWIPE_UPDATES,
    "card_docs": schemas.CARD_DOCS,
    "poi_docs": schemas.POI_DOCS,
    "report_requests": schemas.REPORT_REQUESTS,
}


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema. The first column is always a row id."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        get_extract_path(data_dir, name)
    )
