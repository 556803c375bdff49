"""Hot key detection, and skew-tolerant aggregations and joins.

A key is *hot* when it has more rows than one task should process, such as a staff pass or a stuck
reader. Hot keys are detected by sampling. The sample only selects the execution path for a key;
both paths process every row and produce the same result.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from swipeworks.sources.scratch import MaterializedFrame

MAX_GROUP_ROWS_SETTING = "spark.swipeworks.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 50_000
TASK_ROWS_SETTING = "spark.swipeworks.taskRows"
_DEFAULT_TASK_ROWS = 250_000

# Expected sample count for a key at the hot key threshold. A key twice that size is missed about
# four times in a million, and a larger one practically never.
_SAMPLE_HITS = 32
_MAX_LISTED_KEYS = 1_000
_MIN_FAN_OUT = 32
_BYTES_PER_FIELD = 8
# The Parquet reader decodes thousands of rows per batch, so their arrays must stay small.
_MAX_CHUNK_LENGTH = 2_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_chunk_length(spark: SparkSession) -> int:
    """Return the array length used when a large group is split across several rows."""
    return min(get_max_group_rows(spark), _MAX_CHUNK_LENGTH)


def get_fan_out(spark: SparkSession) -> int:
    """Return the number of splits for hot keys, enough to cover every shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MIN_FAN_OUT)


def spread(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `key` (columns or SQL expressions), sizing tasks by the estimated `row_count`.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    Narrow rows take tens of times that space once sorted and grouped, so size by rows instead.
    """
    spark = df.sparkSession
    columns = [F.expr(expr) for expr in key]
    num_partitions = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    if num_partitions <= 1:
        return df.repartition(*columns)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *columns
    )


class KeyProfile(NamedTuple):
    """A table's estimated row count and hot key predicate (see `build_hot_key_filter`)."""

    row_count: int
    is_hot: Column | None


def profile_key(
    df: DataFrame, key: Sequence[str], max_rows: int | None = None
) -> KeyProfile:
    """Estimate the row count of `df` and detect its hot keys from a single sample."""
    max_rows = max_rows or get_max_group_rows(df.sparkSession)
    # The rollup total has a null hash, and is absent if the table is below the hot key threshold.
    counts = _sample_hot_key_counts(df, key, max_rows, with_total=True)
    top_counts = counts.orderBy(desc("count"), "key_hash").take(_MAX_LISTED_KEYS + 1)
    row_count = (
        top_counts[0]["count"] * max_rows // min(_SAMPLE_HITS, max_rows)
        if top_counts
        else 0
    )
    hashes = [row.key_hash for row in top_counts[1:]]
    if len(hashes) < _MAX_LISTED_KEYS:
        return KeyProfile(
            row_count, _literal_hash_filter(key, hashes) if hashes else None
        )
    return KeyProfile(
        row_count,
        _broadcast_hash_filter(key, _sample_hot_key_counts(df, key, max_rows)),
    )


def build_hot_key_filter(
    df: DataFrame, key: Sequence[str], max_rows: int | None = None
) -> Column | None:
    """Return a predicate on `key` that matches all rows of hot keys, or None if no key is hot.

    A small set of hot keys is inlined as literals, and a larger one becomes a broadcast table. If
    there are too many to broadcast, the predicate matches every row.
    """
    return profile_key(df, key, max_rows).is_hot


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `agg_func(df)` with skew handling. Every grouping in `agg_func` must include `key`.

    Non-hot keys have few rows each, so they don't benefit from partial aggregation. They are
    repartitioned once by `key` using `spread`, and `agg_func` then runs without another shuffle.
    Hot keys are not repartitioned, and are reduced by partial aggregation before each shuffle.
    """
    row_count, is_hot = profile_key(df, key)
    if is_hot is None:
        return agg_func(spread(df, key, row_count))
    non_hot_df = spread(df.filter(~is_hot), key, row_count)
    return agg_func(non_hot_df).unionByName(agg_func(df.filter(is_hot)))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    row_id: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti shuffle join, salting the hot keys of `left`.

    Rows with hot keys are salted by `row_id`, and matching rows in `right` are replicated per salt.
    Without `row_id`, the salt comes from the input partition, which also splits exact duplicates.
    """
    spark = left.sparkSession
    counts = _sample_hot_key_counts(left, key, get_max_group_rows(spark))
    if not (hot_hashes := _collect_hot_key_hashes(counts)):
        return left.join(right, list(key), how)
    num_salts = when(_literal_hash_filter(key, hot_hashes), get_fan_out(spark))
    if len(hot_hashes) == _MAX_LISTED_KEYS:
        # Each remaining key has under 0.1% of the rows, so far fewer salts are enough.
        reduced_fan_out = max(get_fan_out(spark) // _MAX_LISTED_KEYS, _MIN_FAN_OUT)
        num_salts = num_salts.when(_broadcast_hash_filter(key, counts), reduced_fan_out)
    salt_col = unique_column_name("salt", left, right)
    num_salts = num_salts.otherwise(1)
    salted = left.withColumn(
        salt_col, pmod(F.hash(row_id or spark_partition_id()), num_salts)
    )
    replicated = right.withColumn(salt_col, num_salts)
    replicated = replicated.withColumn(
        salt_col, explode(sequence(lit(0), col(salt_col) - 1))
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


class Lookup(MaterializedFrame):
    """A materialized lookup table with few rows per key, for joining to a much larger table.

    The planner can only estimate the size of an aggregate, so it would shuffle the large table
    unnecessarily. A lookup is measured instead: it is broadcast if both its on-disk and in-memory
    sizes are within `spark.sql.autoBroadcastJoinThreshold`, and uses a salted join otherwise.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        super().__init__(df)
        self.key = list(key)

    @cached_property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        threshold = _get_broadcast_threshold(self.rows.sparkSession)
        if self.size_in_bytes() > threshold:
            return False
        row_sizes = self.rows.select(
            _estimate_value_bytes(struct("*"), self.rows.schema).alias("size")
        )
        return row_sizes.selectExpr("coalesce(sum(size), 0)").first()[0] <= threshold

    def join(self, df: DataFrame, how: str, row_id: str | None = None) -> DataFrame:
        """Join the lookup to `df`, whose `row_id` column distinguishes rows with the same key."""
        if self.is_small:
            return df.join(broadcast(self.rows), self.key, how)
        return salted_join(df, self.rows, self.key, how, row_id)

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Filter a large lookup to the keys in a small `batch`, to avoid shuffling the lookup."""
        if self.is_small:
            return self
        batch_keys = Lookup(batch.select(*self.key).distinct(), self.key)
        return type(self)(
            batch_keys.join(self.rows, "left_semi", row_id=self.key[0]), self.key
        )


def _sample_hot_key_counts(
    df: DataFrame, key: Sequence[str], max_rows: int, with_total: bool = False
) -> DataFrame:
    min_hits = min(_SAMPLE_HITS, max_rows)
    sample = df.selectExpr(*key).sample(min_hits / max_rows, seed=0)
    hashes = sample.selectExpr("xxhash64(*) AS key_hash")
    groups = hashes.rollup("key_hash") if with_total else hashes.groupBy("key_hash")
    return groups.count().filter(f"count >= {min_hits}")


def _collect_hot_key_hashes(counts: DataFrame) -> list[int]:
    return [
        row.key_hash for row in counts.orderBy(desc("count")).take(_MAX_LISTED_KEYS)
    ]


def _literal_hash_filter(key: Sequence[str], hashes: list[int]) -> Column:
    return F.expr(
        f"xxhash64({', '.join(key)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def _broadcast_hash_filter(key: Sequence[str], counts: DataFrame) -> Column:
    hot_hashes = Lookup(counts.select("key_hash"), ["key_hash"])
    if not hot_hashes.is_small:
        return lit(True)
    # A non-nullable column lets Spark plan the negated predicate as a plain anti join.
    return xxhash64(*key).isin(
        broadcast(hot_hashes.rows).selectExpr("coalesce(key_hash, 0)")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size: a fixed-width slot plus any variable-length data."""
    zero = lit(0).cast("long")
    match data_type:
        case StringType() | BinaryType():
            sizes = [octet_length(value)]
        case StructType():
            sizes = [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
        case ArrayType(elementType=element_type):
            sizes = [
                aggregate(
                    value,
                    zero,
                    lambda acc, x: acc + _estimate_value_bytes(x, element_type),
                )
            ]
        case MapType():
            sizes = [
                _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType)),
                _estimate_value_bytes(
                    map_values(value), ArrayType(data_type.valueType)
                ),
            ]
        case _:
            return lit(_BYTES_PER_FIELD)
    return coalesce(sum(sizes, zero), zero) + _BYTES_PER_FIELD


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
