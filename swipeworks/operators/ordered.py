"""Skew-tolerant `lag` and `row_number`.

A window sorts each group in a single task, which is fine for non-hot keys. Hot keys are range
partitioned into consecutive slices. The window runs within each slice, and a second window over
one summary row per slice carries values over from the preceding slices.

`key` columns must not be null, and `order_by` should end with a tie-breaker column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from swipeworks.operators.skew import get_fan_out, profile_key, spread
from swipeworks.sources.scratch import materialize


def with_previous(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the given columns and add `previous`, a struct of the preceding row's `columns`.

    `previous` is null for the first row of each group.
    """
    df = df.selectExpr(*dict.fromkeys([*key, *order_by, *columns]))
    previous = _previous_row(key, order_by, columns)
    row_count, is_hot = profile_key(df, key)
    if is_hot is None:
        return spread(df, key, row_count).withColumn("previous", previous)

    sliced = _slice(df.filter(is_hot), key, order_by)
    boundary_rows = (
        sliced.groupBy(*key, "_slice")
        .agg(max_by(struct(*columns), struct(*order_by)).alias("_last"))
        .select(
            *key, "_slice", lag("_last").over(_slice_window(key)).alias("_handover")
        )
    )
    previous_in_slice = _previous_row([*key, "_slice"], order_by, columns)
    hot_df = _join_slice_summaries(sliced, boundary_rows, key).select(
        *df.columns, coalesce(previous_in_slice, "_handover").alias("previous")
    )
    non_hot_df = spread(df.filter(~is_hot), key, row_count)
    return non_hot_df.withColumn("previous", previous).unionByName(hot_df)


def with_position(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number within each group. Intended for known hot keys."""
    sliced = _slice(df, key, order_by)
    slice_offset = F.sum("count").over(_slice_window(key)) - col("count")
    offsets = sliced.groupBy(*key, "_slice").count().withColumn("_offset", slice_offset)
    window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    position = col("_offset") + row_number().over(window) - 1
    joined = _join_slice_summaries(sliced, offsets.drop("count"), key)
    return joined.select(*df.columns, position.alias("position"))


def _slice(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(get_fan_out(df.sparkSession), *key, *order_by)
    # Range bounds are resampled on every evaluation, so materialize to keep the slices stable.
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _join_slice_summaries(
    sliced: DataFrame, summaries: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Fix the partition count: duplicates compress so well that Spark would coalesce the slices.
    partitioned = sliced.repartition(get_fan_out(sliced.sparkSession), *key, "_slice")
    return partitioned.join(summaries, [*key, "_slice"], "left")


def _previous_row(
    key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> Column:
    # Lag each column separately: lagging a struct would shuffle its fields a second time.
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order_by)})"
    lagged = ", ".join(f"lag({column}) {window} AS {column}" for column in columns)
    return expr(f"IF(row_number() {window} > 1, struct({lagged}), NULL)")


def _slice_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("_slice")
