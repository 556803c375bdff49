"""Level-wise (Apriori) frequent itemset mining (Agrawal and Srikant, 1994).

MLlib's FP-growth builds each item's conditional tree in a single task, which an item present in a
third of all baskets would overload. This implementation shuffles counts instead of baskets.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import materialize


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return `(items, count)` for each sorted itemset contained in at least `min_count` baskets.

    Each row of `baskets` represents `weight` baskets with the same `items`, an array without
    duplicates or nulls. Rows are scanned once per level, and candidates are only generated by
    extending a frequent itemset with an item that sorts after its last one.
    """
    candidates, item_cols, levels = baskets, [], []
    for size in count(1):
        item_col = f"item_{size}"
        candidates = candidates.filter(f"size(items) >= {size}").selectExpr(
            "*", f"explode(items) AS {item_col}"
        )
        if item_cols:
            candidates = candidates.filter(f"{item_col} > {item_cols[-1]}")
        item_cols = [*item_cols, item_col]
        counts = candidates.groupBy(*item_cols).agg(expr("sum(weight) AS count"))
        frequent = Lookup(counts.filter(col("count") >= min_count), item_cols)
        levels.append(
            frequent.rows.selectExpr(f"array({', '.join(item_cols)}) AS items", "count")
        )
        # A frequent itemset at the next level requires size + 1 frequent subsets at this level.
        if frequent.rows.count() <= size:
            return reduce(DataFrame.union, levels)
        candidates = frequent.join(candidates, "left_semi", row_id="items")
        if not frequent.is_small:
            candidates = materialize(candidates)
