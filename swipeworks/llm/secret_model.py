"""Character-level CNN that distinguishes secrets from similar-looking strings.

The input is a candidate with its left and right context. Convolution outputs (kernel size 5) are
pooled separately over those three regions and fed to one hidden layer. Long candidates are split
into chunks and receive the maximum chunk score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from swipeworks.llm.arrays import run_starts
from swipeworks.llm.columns import limit_arrow_batch_size
from swipeworks.llm.learning import Weights, minimize, sigmoid
from swipeworks.sources.scratch import materialize, scratch_block

BEFORE, AFTER = 24, 8
_CHUNK_LENGTH = 40
_KERNEL_SIZE = 5
_POOLING_REGIONS = [
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + _CHUNK_LENGTH),
    slice(BEFORE + _CHUNK_LENGTH, None),
]
_VOCAB_SIZE = 129
_EMBEDDING_DIM = 10
_NUM_FILTERS = 32
_HIDDEN_SIZE = 32
_BATCH_SIZE = 64
_EPOCHS = 6
_STEPS_PER_EPOCH = 150
_LEARNING_RATE = 0.015
# Cap each candidate's total weight at this many chunks so one long blob cannot dominate the loss.
_MAX_WEIGHT = 5
# Multiples of this step sum without rounding error, so task completion order doesn't matter.
_QUANTIZATION_STEP = 2.0**-16
_BINS_PER_LOGIT = 256
_INFERENCE_BATCH_SIZE = 1024


class Finding(NamedTuple):
    """A candidate secret with its surrounding context."""

    before: str
    candidate: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    """Network weights, Platt scaling parameters and the decision threshold."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the calibrated probability that each finding is a secret."""
        return sigmoid(self.slope * _logits(self.weights, findings) + self.intercept)


def train_secret_model(findings: DataFrame, min_recall: float = 0.98) -> SecretModel:
    """Train deterministically on the distinct `(before, candidate, after, is_secret)` rows.

    Rows are hash-partitioned into shards of bounded size. In each epoch, the executors train one
    model replica per shard and the resulting weights are averaged.

    A quarter of the rows are held out to calibrate the output with Platt scaling and to select the
    highest threshold that meets `min_recall`. Null text is treated as empty, and unlabelled rows
    are skipped. Raises `ValueError` if either class has fewer than four examples.
    """
    limit_arrow_batch_size(findings.sparkSession)
    labelled_df = findings.filter("is_secret IS NOT NULL").select(
        *Finding._fields, "is_secret"
    )
    with scratch_block(findings.sparkSession):
        distinct_df = labelled_df.fillna("").distinct()
        examples_df = materialize(
            distinct_df.withColumn("draw", xxhash64(*distinct_df.columns))
        )
        class_stats = (
            examples_df.groupBy("is_secret")
            .agg(
                expr("count(*) AS size"),
                expr(
                    f"sum(greatest(ceil(length(candidate) / {_CHUNK_LENGTH}), 1)) AS pieces"
                ),
                expr("min(draw) AS lowest"),
                expr("max(draw) AS highest"),
            )
            .collect()
        )
        if len(class_stats) < 2 or min(row.size for row in class_stats) < 4:
            raise ValueError(
                "training needs at least four secrets and four other findings"
            )
        # Ensure that even a small class appears in both the training and holdout sets.
        row_hash = col("draw")
        is_held_out = (pmod(row_hash, 4) == 0) | row_hash.isin(
            [row.lowest for row in class_stats]
        )
        is_held_out &= ~row_hash.isin([row.highest for row in class_stats])

        num_shards = ceil(
            0.75
            * sum(row.pieces for row in class_stats)
            / (_BATCH_SIZE * _STEPS_PER_EPOCH)
        )
        train_df = examples_df.filter(~is_held_out).withColumn(
            "shard", pmod(xxhash64(row_hash), num_shards)
        )
        weights = _init_weights(np.random.default_rng(0))
        for epoch in range(_EPOCHS):
            weights = _run_epoch(weights, train_df, epoch)
        histogram = _logit_histogram(weights, examples_df.filter(is_held_out))

    logits, labels, counts = (
        histogram[name].to_numpy() for name in ("logit", "is_secret", "count")
    )
    slope, intercept = _calibrate(logits, labels, counts)
    positive_probs = sigmoid(slope * logits[labels] + intercept)
    threshold = np.quantile(
        positive_probs, 1 - min_recall, weights=counts[labels], method="inverted_cdf"
    )
    return SecretModel(weights, slope, intercept, float(threshold))


def _run_epoch(weights: Weights, train_df: DataFrame, epoch: int) -> Weights:
    """Train from `weights` on each shard and average the results, weighted by shard row count."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        fitted = _fit(
            weights, _to_findings(shard), shard["is_secret"].to_numpy(), epoch
        )
        flat_weights = np.concatenate(
            [fitted[name].ravel() for name in weights], dtype=float
        )
        totals = len(shard) * np.append(
            np.round(flat_weights / _QUANTIZATION_STEP) * _QUANTIZATION_STEP, 1
        )
        return pa.table({"cell": np.arange(len(totals)), "total": totals})

    shard_weights_df = train_df.groupBy("shard").applyInArrow(
        fit_shard, "cell long, total double"
    )
    summed = (
        shard_weights_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    split_indices = np.cumsum([values.size for values in weights.values()])
    *totals, num_findings = np.split(summed["total"].to_numpy(), split_indices)
    return {
        name: (total / num_findings).astype(np.float32).reshape(values.shape)
        for (name, values), total in zip(weights.items(), totals, strict=True)
    }


def _logit_histogram(weights: Weights, df: DataFrame) -> pa.Table:
    """Return the `count` and minimum `logit` for each label and logit bin."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = _logits(weights, _to_findings(batch))
            yield pa.record_batch({"is_secret": batch["is_secret"], "logit": logits})

    return (
        df.mapInArrow(score_batches, "is_secret boolean, logit double")
        .groupBy("is_secret", expr(f"floor(logit * {_BINS_PER_LOGIT}) AS bin"))
        .agg(expr("count(*) AS count"), expr("min(logit) AS logit"))
        .toArrow()
        .sort_by([("is_secret", "ascending"), ("bin", "ascending")])
    )


def _to_findings(rows: pa.Table | pa.RecordBatch) -> list[Finding]:
    return list(map(Finding, *(rows[name].to_pylist() for name in Finding._fields)))


def _encode(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-padded character ids and the index of its finding."""
    padding = _KERNEL_SIZE // 2
    chunks = []
    finding_indices = []
    for finding_index, (before, candidate, after) in enumerate(findings):
        before = before[-BEFORE:].rjust(BEFORE + padding, "\0")
        after = after[:AFTER].ljust(AFTER + padding, "\0")
        last_start = max(len(candidate) - _CHUNK_LENGTH, 0)
        for start in [*range(0, last_start, _CHUNK_LENGTH), last_start]:
            chunks.append(
                before
                + candidate[start : start + _CHUNK_LENGTH].ljust(_CHUNK_LENGTH, "\0")
                + after
            )
            finding_indices.append(finding_index)
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
    char_ids = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    return char_ids.reshape(-1, BEFORE + _CHUNK_LENGTH + AFTER + 2 * padding), np.array(
        finding_indices
    )


def _logits(weights: Weights, findings: Sequence[Finding]) -> np.ndarray:
    char_ids, finding_indices = _encode(findings)
    logits = np.empty(len(char_ids))
    for start in range(0, len(char_ids), _INFERENCE_BATCH_SIZE):
        batch = slice(start, start + _INFERENCE_BATCH_SIZE)
        logits[batch] = _forward(weights, char_ids[batch])[-1]
    return np.maximum.reduceat(logits, run_starts(finding_indices))


def _forward(weights: Weights, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    windows = sliding_window_view(char_ids, _KERNEL_SIZE, axis=1)
    patches = (
        weights["embedding"]
        .take(windows, axis=0)
        .reshape(-1, _KERNEL_SIZE * _EMBEDDING_DIM)
    )
    feature_maps = np.maximum(patches @ weights["filters"] + weights["filter_bias"], 0)
    feature_maps = feature_maps.reshape(len(char_ids), -1, _NUM_FILTERS)
    max_pooled = [feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS]
    pooled = np.hstack([*max_pooled, feature_maps[:, _POOLING_REGIONS[1]].mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return patches, feature_maps, pooled, hidden, hidden @ weights["output"]


def _gradient(
    weights: Weights,
    char_ids: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss, weighting chunks by `sample_weights`."""
    patches, feature_maps, pooled, hidden, logits = _forward(weights, char_ids)
    grad_logits = sample_weights * (sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    *grad_max_pools, grad_mean_pool = np.split(
        grad_hidden @ weights["hidden"].T, len(_POOLING_REGIONS) + 1, axis=1
    )

    grad_maps = np.zeros_like(feature_maps)
    for region, grad_max_pool in zip(_POOLING_REGIONS, grad_max_pools, strict=True):
        max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(
            grad_maps[:, region], max_indices, grad_max_pool[:, None], axis=1
        )
    grad_maps[:, _POOLING_REGIONS[1]] += grad_mean_pool[:, None] / _CHUNK_LENGTH
    grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _NUM_FILTERS)

    grad_patches = (grad_maps @ weights["filters"].T).reshape(-1, _EMBEDDING_DIM)
    patch_char_ids = (
        sliding_window_view(char_ids, _KERNEL_SIZE, axis=1).ravel().astype(np.intp)
    )
    return {
        "embedding": np.column_stack(
            [np.bincount(patch_char_ids, grad, _VOCAB_SIZE) for grad in grad_patches.T]
        ),
        "filters": patches.T @ grad_maps,
        "filter_bias": grad_maps.sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
    }


def _init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    # Give characters of the same class similar initial embeddings.
    embedding = rng.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING_DIM))
    for dim, is_in_class in enumerate(
        [str.isdigit, str.isupper, str.islower, str.isspace]
    ):
        embedding[:, dim] = [
            is_in_class(chr(char_id)) for char_id in range(_VOCAB_SIZE)
        ]
    weights = {
        "embedding": embedding,
        "filters": init_layer(_KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS),
        "filter_bias": np.zeros(_NUM_FILTERS),
        "hidden": init_layer((len(_POOLING_REGIONS) + 1) * _NUM_FILTERS, _HIDDEN_SIZE),
        "hidden_bias": np.zeros(_HIDDEN_SIZE),
        "output": init_layer(_HIDDEN_SIZE),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _fit(
    initial_weights: Weights,
    findings: Sequence[Finding],
    labels: np.ndarray,
    epoch: int,
) -> Weights:
    """Train on all chunks in shuffled order, repeating them as needed to fill the epoch."""
    char_ids, finding_indices = _encode(findings)
    sample_weights = np.minimum(_MAX_WEIGHT / np.bincount(finding_indices), 1).astype(
        np.float32
    )
    rng = np.random.default_rng(epoch)
    # Add one step because the learning rate is zero on the last one.
    steps = max(ceil(len(char_ids) / _BATCH_SIZE), _STEPS_PER_EPOCH) + 1
    batches = iter(np.resize(rng.permutation(len(char_ids)), (steps, _BATCH_SIZE)))

    def compute_gradient(weights: Weights) -> Weights:
        batch = next(batches)
        return _gradient(
            weights,
            char_ids[batch],
            labels[finding_indices[batch]],
            sample_weights[finding_indices[batch]],
        )

    return minimize(
        initial_weights,
        compute_gradient,
        steps,
        rate=_LEARNING_RATE * (1 - epoch / _EPOCHS),
        decay=0.01,
    )


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling parameters. Label smoothing keeps them finite for separable classes."""
    num_positives = counts[labels].sum()
    num_negatives = counts[~labels].sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    inputs = np.column_stack([logits, np.ones(len(logits))])
    sample_weights = counts / counts.sum()

    def compute_gradient(weights: Weights) -> Weights:
        return {
            "line": (sample_weights * (sigmoid(inputs @ weights["line"]) - targets))
            @ inputs
        }

    fitted = minimize(
        {"line": np.array([1.0, 0.0])}, compute_gradient, steps=400, rate=0.05, decay=0
    )
    return tuple(fitted["line"].tolist())
