"""Select the latest, minimum or top-N rows per group, reducing the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def latest_by_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `version`. Nulls sort lowest.

    Both accept column names or SQL expressions. Spark also applies the row number filter before
    the shuffle, so each task shuffles one row per key regardless of the number of duplicates.
    """
    order_by = ", ".join(f"{expr} DESC" for expr in version)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def min_by_group_with_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Keep the rows with the minimum `value_col` in each group, including ties.

    Spark also applies the `rank` filter within each task before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(value_col))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def top_n_per_group(
    df: DataFrame, group_col: str, groups: Sequence, order_col: str, n: int
) -> DataFrame:
    """Keep the `n` lowest rows by the unique `order_col` for each of a small number of `groups`.

    Ranking a whole group would sort it in one task. Instead, rows are hashed into buckets and the
    minimum of each bucket is computed. The `n`-th lowest minimum has at least `n` rows at or below
    it, and rarely many more. It is pushed down as a scan filter, and only matching rows are ranked.
    """
    if n < 1:
        raise ValueError("count must be at least 1")
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(order_col))
    upper_bounds = dict(
        df.filter(col(group_col).isin(*groups))
        .groupBy(group_col, F.expr(f"pmod(xxhash64({order_col}), {2 * n})"))
        .agg(F.min(order_col).alias(order_col))
        .withColumn("_place", row_number)
        .filter(f"_place = {n}")
        .select(group_col, order_col)
        .collect()
    )
    is_candidate = col(group_col).isin(
        [value for value in groups if value not in upper_bounds]
    )
    for value, upper_bound in upper_bounds.items():
        is_candidate |= (col(group_col) == value) & (col(order_col) <= upper_bound)
    ranked = df.filter(is_candidate).withColumn("_place", row_number)
    return ranked.filter(f"_place <= {n}").drop("_place")


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by the ascending SQL expressions `order_by`, numbered from 1."""
    sort_key = f"struct({', '.join(order_by)})"
    top_rows = df.orderBy(*map(F.expr, order_by)).limit(n)
    collected = top_rows.selectExpr(
        f"sort_array(collect_list(struct({sort_key}, struct(*) AS row))) top"
    )
    return collected.selectExpr("posexplode(top.row)").selectExpr(
        f"pos + 1 AS {rank_col}", "col.*"
    )
