"""Read and write card documents as JSON Lines, for tools that don't support Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from swipeworks import schemas

# Write nulls explicitly so that every object has the same fields.
JSON_OPTIONS = {"ignoreNullFields": "false"}

_COLUMN_TO_JSON_FIELD = dict(
    zip(schemas.CARD_DOCS.names, schemas.CARD_JSON.names, strict=True)
)


def write_cards_json(cards: DataFrame, folder: str) -> None:
    """Write one `{id, type, activation, swipes}` object per card document into a new folder."""
    documents = cards.select(*_COLUMN_TO_JSON_FIELD).withColumnsRenamed(
        _COLUMN_TO_JSON_FIELD
    )
    documents.write.options(**JSON_OPTIONS).json(folder)


def read_cards_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported card documents, keeping each raw line as `json`. Fail on malformed lines."""
    document = from_json("value", schemas.CARD_JSON, {"mode": "FAILFAST"})
    columns = [
        f"document.{field} AS {column}"
        for column, field in _COLUMN_TO_JSON_FIELD.items()
    ]
    lines = spark.read.text(folder)
    return lines.withColumn("document", document).selectExpr(*columns, "value AS json")
