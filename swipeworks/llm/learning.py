"""Utilities for training small models: bounded sampling, distributed sums and an optimizer."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

Weights = dict[str, np.ndarray]


def uniform_hash(*columns: str) -> Column:
    """Hash `columns` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def collect_sample(
    df: DataFrame,
    max_rows: int,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> pa.Table:
    """Collect at most `max_rows` rows, sampled by a hash of their values for reproducibility.

    `transform` adds and drops columns on the executors, after the rows have been downsampled.
    """
    fraction = 1.2 * max_rows / max(df.count(), 1)
    sample = df.withColumn("draw", uniform_hash(*df.columns)).filter(
        col("draw") < fraction
    )
    projected = transform(sample) if transform else sample
    return (
        projected.orderBy("draw")
        .limit(max_rows)
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )


def distributed_sum(
    df: DataFrame, batch_fn: Callable[[pa.Array], np.ndarray], vector_size: int
) -> np.ndarray:
    """Apply `batch_fn` to each batch of a single-column DataFrame and sum the results element-wise.

    `batch_fn` must return an array of `vector_size` numbers.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum((batch_fn(batch[0]) for batch in batches), np.zeros(vector_size))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell long, total double")
    summed = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(vector_size)
    totals[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    return totals


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def minimize(
    weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> Weights:
    """Run Adam with decoupled weight `decay` (AdamW), annealing the learning `rate` to zero."""
    weights = {name: values.copy() for name, values in weights.items()}
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        for name, grad in grad_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            update = (
                first_moments[name] / (1 - 0.9**step) / denominator
                + decay * weights[name]
            )
            weights[name] -= rate * (1 - step / steps) * update
    return weights
