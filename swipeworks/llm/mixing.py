"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Each document gets a deterministic sample hash (the `lot` column). A source's target is met by a
number of full passes over it, plus the documents whose hash is below a threshold. Word counts are
aggregated by source and hash prefix to find the bucket that contains the threshold, and only that
bucket is subdivided. All budgets use the same hashes, so the mix for a smaller budget is a subset
of the mix for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from swipeworks.llm.columns import WORD_PATTERN, text_or_empty
from swipeworks.operators.skew import Lookup, unique_column_name
from swipeworks.sources.scratch import MaterializedFrame, materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12
_PLAN_COLUMNS = ["origin", "budget", "source_size", "target", "passes"]


@dataclass(frozen=True)
class MixPlan:
    """The `source_size`, `target`, full `passes` and hash `threshold` for each source and budget.

    The source is wrapped in the `origin` struct to make the join key null-safe.
    """

    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the total word count, to sources by `(source, weight)`.

    Each target is capped at `max_passes` times the source's word count, and the excess is
    redistributed until no target exceeds its cap. If every source is capped, the mix falls short of
    the budget. Each source deviates from its target by at most half a document, counting a row and
    its exact duplicates as one document.

    Null text has no words, and a null source is treated as its own source. Sources without a
    positive weight get no allocation, and duplicate weight entries for a source are summed.
    """
    if not budgets or min(budgets) < 0:
        raise ValueError("give at least one budget, and none below zero")
    budgets = tuple(sorted(set(map(float, budgets))))
    hashes = MaterializedFrame(
        documents.select(
            _origin(), _sample_hash(seed).alias("lot"), _word_count().alias("size")
        )
    )
    sizes = hashes.rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.filter("weight > 0")
        .groupBy(_origin())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = MaterializedFrame(
        sizes.join(weight_sums, "origin", "left").fillna(0, "weight")
    )
    targets = [
        _allocate_targets(sources.rows, budget, max_passes) for budget in budgets
    ]
    thresholds = materialize(
        _find_thresholds(hashes.rows, reduce(DataFrame.unionByName, targets))
    )
    hashes.free()
    sources.free()
    return MixPlan(thresholds, budgets, seed)


def assign_copies(
    documents: DataFrame, plan: MixPlan, budget: float = 1.0
) -> DataFrame:
    """Add or replace `size` (in words), `source_size`, `target` and `copies` (count in the mix).

    Preserves all rows and other columns. Sources missing from the plan get zero copies.
    """
    joined, plan_col = _with_plan(documents, plan, budget)
    return joined.withColumns(
        {
            "size": _word_count(),
            "source_size": col(plan_col)["source_size"],
            "target": col(plan_col)["target"],
            "copies": _copy_count(col(plan_col), plan.seed),
        }
    ).drop(plan_col)


def mix_documents(
    documents: DataFrame, plan: MixPlan, budget: float = 1.0
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, by its copy count from `assign_copies`."""
    joined, plan_col = _with_plan(documents, plan, budget)
    repeats = array_repeat(lit(0), _copy_count(col(plan_col), plan.seed))
    return joined.withColumn(plan_col, explode(repeats)).drop(plan_col)


def _origin() -> Column:
    return struct(col("source").alias("source")).alias("origin")


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


def _copy_count(entry: Column, seed: int) -> Column:
    return coalesce(
        entry["passes"] + (_sample_hash(seed) < entry["threshold"]).cast("int"), lit(0)
    )


def _with_plan(
    documents: DataFrame, plan: MixPlan, budget: float
) -> tuple[DataFrame, str]:
    if budget not in plan.budgets:
        raise ValueError(f"the plan covers only the budgets {plan.budgets}")
    join_key = unique_column_name("origin", documents)
    plan_col = unique_column_name("plan", documents)
    entries = plan.thresholds.filter(col("budget") == budget).select(
        col("origin").alias(join_key),
        struct("source_size", "target", "passes", "threshold").alias(plan_col),
    )
    keyed = documents.withColumn(join_key, _origin())
    return Lookup(entries, [join_key]).join(keyed, "left").drop(join_key), plan_col


def _allocate_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate words by weight, redistributing the excess from capped sources (water-filling)."""
    capacity = max_passes * col("source_size")
    weight = col("weight").cast("double")
    allocation, prev_num_capped = lit(0.0), None
    while True:
        is_capped = capacity <= allocation
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget * F.sum("source_size")
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        allocation = weight * remaining_words / uncapped_weight
        prev_num_capped = num_capped
    target = least(capacity.cast("double"), allocation)
    passes = floor(target / greatest("source_size", lit(1))).cast("int")
    return sources.withColumns(
        {"budget": lit(budget), "target": target, "passes": passes}
    )


def _find_thresholds(hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each threshold, a few bits at a time, until its bucket holds a single hash value."""
    remainders = targets.selectExpr(
        *_PLAN_COLUMNS, "target - passes * source_size AS wanted"
    )
    resolved = [
        remainders.filter("wanted <= 0").selectExpr(*_PLAN_COLUMNS, "0L AS threshold")
    ]
    pending = remainders.filter("wanted > 0").withColumn("prefix", lit(0).cast("long"))
    for remaining_bits in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        boundary = materialize(_boundary_buckets(hashes, pending, remaining_bits))
        threshold_expr = "first_lot + IF(2 * wanted >= size, 1, 0) AS threshold"
        single_hash_buckets = boundary.filter("first_lot = last_lot")
        resolved.append(single_hash_buckets.selectExpr(*_PLAN_COLUMNS, threshold_expr))
        pending = boundary.filter("first_lot < last_lot").select(*pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def _boundary_buckets(
    hashes: DataFrame, pending: DataFrame, remaining_bits: int
) -> DataFrame:
    """For each pending `prefix`, find the bucket whose cumulative word count reaches `wanted`."""
    prefixed = hashes.filter("size > 0").withColumn(
        "prefix", shiftright("lot", remaining_bits)
    )
    matched = Lookup(pending, ["origin", "prefix"]).join(
        prefixed, "inner", row_id="lot"
    )
    bucket = shiftright("lot", remaining_bits - _BUCKET_BITS).alias("prefix")
    histogram = matched.groupBy(*_PLAN_COLUMNS, "wanted", bucket).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("first_lot"),
        F.max("lot").alias("last_lot"),
    )
    running_total = F.sum("size").over(
        Window.partitionBy("origin", "budget").orderBy("prefix")
    )
    remaining = histogram.withColumn(
        "wanted", col("wanted") - (running_total - col("size"))
    )
    return remaining.filter("wanted > 0 AND wanted <= size")
