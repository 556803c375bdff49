"""Shared column expressions and helpers for computing columns from text in Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from swipeworks.llm.arrays import batch_slices
from swipeworks.operators.skew import unique_column_name

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
_SLICE_BYTES = 2**18
_SLICE_ROWS = 256


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is explicitly configured.

    The JVM and Python each hold a few copies of a batch, which by default can be 64 MB of text.
    """
    if spark.conf.get(_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_CONFIG_KEY, _BATCH_BYTES)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add or replace the columns in `schema_ddl` by running `compute` in an Arrow UDF.

    `compute` receives small slices of the non-null strings in `input_col` and returns one array or
    list per field. No other column is transferred from the JVM to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def compute_struct(texts: pa.Array) -> pa.StructArray:
        columns = zip(compute(texts), arrow_fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
                yield compute_struct(texts[row_slice])

    result_col = unique_column_name("result", df)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    df = df.withColumn(
        result_col, arrow_udf(map_batches, schema).asNondeterministic()(input_col)
    )
    return df.withColumns({name: col(result_col)[name] for name in schema.names}).drop(
        result_col
    )
