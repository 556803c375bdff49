"""Quality rules: fixed length and repetition thresholds, followed by robust outlier detection.

Each text is mapped to a small vector of transformed statistics. Within each *pool*, by default a
language and source, the centre and scatter are estimated from the 75% of texts with the minimum
covariance determinant, which is robust to outliers. That subset is found by concentration steps
(C-steps): keep the texts nearest to the estimate, then re-estimate (Rousseeuw and Van Driessen, "A
fast algorithm for the minimum covariance determinant estimator", 1999).

Each step aggregates moments by pool and distance bin, so a pool of any size is reduced before the
shuffle. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    min_by,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from swipeworks.llm.text_statistics import compute_text_statistics
from swipeworks.operators.skew import Lookup
from swipeworks.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Each statistic gets a variance-stabilizing transform and is scaled so that one unit is a
# negligible difference. One unit is added to the scatter as regularization, since clean texts often
# have identical values for a feature. The denominator constants smooth the ratios of short texts.
_FEATURES = [
    "ln(word_chars / n_words) / 0.12",
    "sqrt(n_symbols / (n_words + 10)) / 0.08",
    "sqrt(n_capitals / (word_chars + 50)) / 0.08",
    "sqrt(n_non_letters / (word_chars + 50)) / 0.08",
    "ln(n_distinct_words) / ln(n_words) / 0.04",
]
_FEATURE_INDICES = range(len(_FEATURES))
_LOWER_TRIANGLE_INDICES = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]
_SUPPORT_FRACTION = 0.75
_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 0.01
_MAX_STEPS = 30


def evaluate_quality(
    documents: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_pool_rows: int = 50,
    false_alarm_rate: float = 1e-5,
) -> DataFrame:
    """Return `doc_id`, the `compute_text_statistics` columns and the results for each input row.

    - `base_failed`: under 20 words, or over 30% of words in repeated 8-word windows
    - `distance`: Mahalanobis distance from the pool's centre, null where `base_failed`
    - `kept`: not failed, and within the distance a Gaussian pool exceeds at `false_alarm_rate`

    A pool with fewer than `min_pool_rows` passing texts falls back to the coarser pool without the
    last column of `by`, up to the whole corpus. If that is also too small, only the fixed
    thresholds apply. Null text has no words, null in `by` is grouped like any other value, and
    duplicate rows are each counted. Texts tied at the 75% cutoff share the remaining weight. Other
    columns are ignored.
    """
    return _apply_quality_rules(
        documents, col("doc_id"), by, min_pool_rows, false_alarm_rate
    )


def drop_rejected(
    documents: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_pool_rows: int = 50,
    false_alarm_rate: float = 1e-5,
) -> DataFrame:
    """Return rows that pass `evaluate_quality`, with all columns. IDs may be null or duplicated."""
    # Storing each row with its statistics avoids the shuffle needed to join the results back.
    evaluated = _apply_quality_rules(
        documents, struct("*").alias("row"), by, min_pool_rows, false_alarm_rate
    )
    return evaluated.filter("kept").select("row.*")


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_column: Column,
    by: Sequence[str],
    min_pool_rows: int,
    false_alarm_rate: float,
) -> DataFrame:
    levels = range(len(by), -1, -1)
    pool_keys = [xxhash64(to_json(struct(lit(level), *by[:level]))) for level in levels]
    texts = documents.select(
        passthrough_column, array(*pool_keys).alias("pools"), "text"
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats = materialize(compute_text_statistics(texts)).withColumn(
        "base_failed", expr(failure_condition)
    )
    stats = stats.withColumn(
        "point", expr(f"IF(base_failed, NULL, array({', '.join(_FEATURES)}))")
    )

    points = stats.filter("NOT base_failed").select(
        explode("pools").alias("pool"), "point"
    )
    estimates = robust_estimates(points, min_pool_rows)
    candidate_pools = (
        stats.select("pools")
        .distinct()
        .selectExpr("*", "posexplode(pools) AS (place, pool)")
    )
    finest_estimate = min_by(struct("centre", "factor"), "place").alias("estimate")
    selected_estimates = (
        estimates.join(candidate_pools, "inner", row_id="pools")
        .groupBy("pools")
        .agg(finest_estimate)
    )
    joined = Lookup(selected_estimates.select("pools", "estimate.*"), ["pools"]).join(
        stats, "left"
    )

    max_distance = math.sqrt(
        _chi_squared_quantile(1 - false_alarm_rate, len(_FEATURES))
    )
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return (
        joined.withColumn("distance", sqrt(_squared_distance()))
        .withColumn("kept", ~col("base_failed") & is_inlier)
        .drop("pools", "point", "centre", "factor")
    )


def robust_estimates(points: DataFrame, min_rows: int) -> Lookup:
    """Estimate the `centre` and the scatter matrix's Cholesky `factor` for each `pool`.

    Pools with fewer than `min_rows` points are omitted.
    """
    pool_moments = points.groupBy("pool").agg(count("*").alias("size"), *_moments(avg))
    # Starting from the mean and identity scatter finds the majority despite large outlier clusters.
    estimates = Lookup(
        _estimate_centre_and_scatter(
            pool_moments.filter(col("size") >= min_rows), scale=0
        ),
        ["pool"],
    )
    dimensions = len(_FEATURES)
    squared_radius = _chi_squared_quantile(_SUPPORT_FRACTION, dimensions)
    consistency_factor = _SUPPORT_FRACTION / _chi_squared_probability(
        squared_radius, dimensions + 2
    )
    for step in range(_MAX_STEPS):
        previous_estimates = estimates
        support_moments = _moments_of_nearest(previous_estimates.join(points, "inner"))
        estimates = Lookup(
            _estimate_centre_and_scatter(
                support_moments, consistency_factor, "previous"
            ),
            ["pool"],
        )
        previous_estimates.free()
        if (
            step
            and estimates.rows.filter(
                f"previous - log_determinant > {_CONVERGENCE_TOLERANCE}"
            ).isEmpty()
        ):
            break
    return estimates


def _moments(aggregate_fn) -> list[Column]:
    point = col("point")
    first_moments = [aggregate_fn(point[i]).alias(f"m{i}") for i in _FEATURE_INDICES]
    return first_moments + [
        aggregate_fn(point[i] * point[j]).alias(f"m{i}{j}")
        for i, j in _LOWER_TRIANGLE_INDICES
    ]


def _moments_of_nearest(points: DataFrame) -> DataFrame:
    distance_bin = floor(_BINS_PER_DOUBLING * log2(_squared_distance() + 1e-3)).alias(
        "ring"
    )
    bins = points.groupBy(
        "pool", col("log_determinant").alias("previous"), distance_bin
    ).agg(count("*").alias("size"), *_moments(avg))
    pool_window = Window.partitionBy("pool")
    preceding_count = F.sum("size").over(pool_window.orderBy("ring")) - col("size")
    weight = least(
        col("size"),
        ceil(_SUPPORT_FRACTION * F.sum("size").over(pool_window)) - preceding_count,
    )
    moment_columns = bins.drop("pool", "previous", "ring", "size").columns
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in moment_columns
    ]
    support_bins = bins.withColumn("weight", weight).filter("weight > 0")
    return support_bins.groupBy("pool", "previous").agg(*weighted_means)


def _estimate_centre_and_scatter(
    moments: DataFrame, scale: float, *extra_columns: str
) -> DataFrame:
    """Return the centre, and the Cholesky factor and log determinant of `scale * cov + I`."""
    factor_exprs = []
    for i, j in _LOWER_TRIANGLE_INDICES:
        residual = f"{scale}D * (m{i}{j} - m{i} * m{j})"
        residual += "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
        factor_exprs.append(
            (f"sqrt(1 + {residual})" if i == j else f"({residual}) / l{j}{j}")
            + f" AS l{i}{j}"
        )
    return moments.selectExpr("*", *factor_exprs).selectExpr(
        "pool",
        *extra_columns,
        f"array({', '.join(f'm{i}' for i in _FEATURE_INDICES)}) AS centre",
        f"array({', '.join(f'l{i}{j}' for i, j in _LOWER_TRIANGLE_INDICES)}) AS factor",
        f"2 * ({' + '.join(f'ln(l{i}{i})' for i in _FEATURE_INDICES)}) AS log_determinant",
    )


def _squared_distance() -> Column:
    """Return the squared Mahalanobis distance.

    Solves `factor @ z = point - centre` by forward substitution and sums the squares of z.
    """
    z_exprs = []
    for i in _FEATURE_INDICES:
        known_terms = "".join(
            f" - factor[{_LOWER_TRIANGLE_INDICES.index((i, j))}] * {z_exprs[j]}"
            for j in range(i)
        )
        z_exprs.append(
            f"((point[{i}] - centre[{i}]{known_terms}) / factor[{_LOWER_TRIANGLE_INDICES.index((i, i))}])"
        )
    return reduce(add, (expr(z) ** 2 for z in z_exprs))


def _chi_squared_probability(value: float, degrees_of_freedom: int) -> float:
    shapes = (degrees_of_freedom / 2 + term for term in range(400))
    half_value = value / 2
    return sum(
        math.exp(a * math.log(half_value) - half_value - math.lgamma(a + 1))
        for a in shapes
    )


def _chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        is_below = _chi_squared_probability(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high
