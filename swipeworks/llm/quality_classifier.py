"""A positive-unlabelled (PU) quality classifier trained on trusted texts and unlabelled web text.

Web text is a mixture of positives (high quality) and negatives (low quality). Given the fraction of
positives (the class *prior*), the loss on the negatives equals the loss on all web text minus the
prior times the loss on trusted text, so no negative labels are needed. Training minimises this
unbiased risk while keeping the negative-class estimate from falling below zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is a small neural network over surface text statistics, so it transfers across languages.
It is first trained on samples, then fine-tuned on the risk gradient over all unlabelled documents.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swipeworks.llm.arrays import to_list_array
from swipeworks.llm.columns import text_or_empty, with_computed_columns
from swipeworks.llm.learning import (
    Weights,
    collect_sample,
    minimize,
    sigmoid,
    distributed_sum,
)
from swipeworks.sources.scratch import MaterializedFrame

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 6
_HIDDEN_SIZE = 16
_BATCH_SIZE = 512
_TRAINING_STEPS = 600
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05
_ERROR_RATE = 0.1
# How far below zero the negative-class risk may fall due to error in the prior and batch noise.
_RISK_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Fitted network weights, feature scaling parameters and the class prior used in training."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    prior: float


def train_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    max_rows: int = 20_000,
    prior: float | None = None,
    corpus_steps: int = 8,
) -> QualityModel:
    """Fit on at most `max_rows` trusted documents and on all unlabelled documents.

    The initial fit also samples up to `max_rows` unlabelled documents. Feature scaling, estimating
    `prior` (unless provided) and each of the `corpus_steps` fine-tuning steps scan the materialized
    features of the full corpus.

    Null text is treated as empty. If either input has fewer than two documents, training is skipped
    and the model scores every text 0.5.
    """
    rng = np.random.default_rng(0)
    materialized_features = MaterializedFrame(
        _extract_features(unlabelled.select("doc_id", "text"))
    )
    trusted_sample = collect_sample(
        trusted.select("doc_id", "text"), max_rows, _extract_features
    )
    unlabelled_sample = collect_sample(materialized_features.rows, max_rows)
    if min(len(trusted_sample), len(unlabelled_sample)) < 2:
        return QualityModel(
            _init_weights(rng), np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), 0.5
        )
    corpus = _CorpusFeatures(materialized_features.rows.select("features"))
    trusted_sample, unlabelled_sample = (
        corpus.scale(sample["features"].combine_chunks())
        for sample in (trusted_sample, unlabelled_sample)
    )

    if prior is None:
        prior = _estimate_prior(trusted_sample, unlabelled_sample, corpus, rng)
    sample_gradient = partial(
        _sampled_risk_gradient, trusted_sample, unlabelled_sample, prior, rng
    )
    weights = minimize(
        _fit_baseline_classifier(trusted_sample, unlabelled_sample, rng),
        sample_gradient,
        _TRAINING_STEPS,
        _LEARNING_RATE / 2,
        _WEIGHT_DECAY,
    )
    corpus_gradient = partial(_whole_risk_gradient, trusted_sample, corpus, prior)
    weights = minimize(
        weights, corpus_gradient, corpus_steps, _LEARNING_RATE / 10, _WEIGHT_DECAY
    )
    materialized_features.free()
    return QualityModel(weights, corpus.centre, corpus.spread, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `quality_score`, from 0 (low quality) to 1 (similar to the trusted texts).

    Only `text` is read, without truncation, and null is scored as empty text. All rows and columns
    are preserved.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        inputs = (_features(texts) - model.centre) / model.spread
        return [sigmoid(_forward(model.weights, inputs)[1])]

    return with_computed_columns(
        documents, text_or_empty(), "quality_score double", score_batch
    )


def _features(texts: pa.Array) -> np.ndarray:
    class_masks = np.zeros((len(_CHARACTER_CLASSES), 256))
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        class_masks[class_index, list(characters.encode())] = 1
    compressor = pa.Codec("zstd", 1)

    def featurize(text: bytes) -> list[float]:
        words, lines = text.split(), text.split(b"\n")
        histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        return [
            *np.sqrt(class_masks @ histogram / (len(text) + 1)),
            math.log1p(len(words)),
            math.log((len(text) + 1) / (len(words) + 1)),
            math.log(len(set(words)) + 2) / math.log(len(words) + 2),
            math.sqrt(sum(map(eq, words, words[1:])) / (len(words) + 1)),
            1 - len(set(lines)) / len(lines),
            compressor.compress(text).size / (len(text) + 16),
        ]

    return np.array(
        [featurize(text) for text in texts.cast(pa.large_binary()).to_pylist()]
    )


def _extract_features(documents: DataFrame) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                _NUM_FEATURES * np.arange(len(texts) + 1), _features(texts).ravel()
            )
        ]

    return with_computed_columns(
        documents, text_or_empty(), "features array<double>", featurize_batch
    ).drop("text")


def _standardize(
    centre: np.ndarray, spread: np.ndarray, features: pa.ListArray
) -> np.ndarray:
    return (features.flatten().to_numpy().reshape(-1, _NUM_FEATURES) - centre) / spread


class _CorpusFeatures:
    """The features of all unlabelled documents, standardized with corpus-wide statistics."""

    def __init__(self, features: DataFrame):
        def sum_moments(batch: pa.ListArray) -> np.ndarray:
            return np.concatenate(
                [(_standardize(0, 1, batch) ** power).sum(axis=0) for power in (1, 2)]
            )

        self._features = features
        self.size = features.count()
        self.centre, mean_square = np.split(
            distributed_sum(features, sum_moments, 2 * _NUM_FEATURES) / self.size, 2
        )
        self.spread = np.sqrt(np.maximum(mean_square - self.centre**2, 0)) + 0.05
        self.scale = partial(_standardize, self.centre, self.spread)

    def total(
        self, aggregate_fn: Callable[[np.ndarray], np.ndarray], output_size: int
    ) -> np.ndarray:
        scale = self.scale
        return distributed_sum(
            self._features, lambda batch: aggregate_fn(scale(batch)), output_size
        )


def _init_weights(chance: np.random.Generator) -> Weights:
    return {
        "hidden": chance.normal(0, 0.1, (_NUM_FEATURES, _HIDDEN_SIZE)),
        "hidden_bias": np.zeros(_HIDDEN_SIZE),
        "output": np.zeros(_HIDDEN_SIZE),
        "output_bias": np.zeros(1),
    }


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ weights["hidden"] + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _backward(
    weights: Weights, inputs: np.ndarray, hidden: np.ndarray, logit_grad: np.ndarray
) -> Weights:
    hidden_grad = np.outer(logit_grad, weights["output"]) * (1 - hidden**2)
    return {
        "hidden": inputs.T @ hidden_grad,
        "hidden_bias": hidden_grad.sum(axis=0),
        "output": logit_grad @ hidden,
        "output_bias": logit_grad.sum(keepdims=True),
    }


def _fit_baseline_classifier(
    good: np.ndarray, mixed: np.ndarray, chance: np.random.Generator
) -> Weights:
    """Fit a trusted-versus-unlabelled binary classifier. It ranks well but is uncalibrated."""

    def compute_gradient(weights: Weights) -> Weights:
        inputs = np.concatenate(
            [chance.choice(good, _BATCH_SIZE), chance.choice(mixed, _BATCH_SIZE)]
        )
        hidden, logits = _forward(weights, inputs)
        errors = sigmoid(logits) - np.repeat([1, 0], _BATCH_SIZE)
        grads = _backward(weights, inputs, hidden, errors / _BATCH_SIZE)
        # A Gaussian prior on the weights (L2 penalty) prevents overfitting a small trusted set.
        return {name: grad + weights[name] / len(good) for name, grad in grads.items()}

    return minimize(
        _init_weights(chance),
        compute_gradient,
        _TRAINING_STEPS,
        _LEARNING_RATE,
        _WEIGHT_DECAY,
    )


def _estimate_prior(
    good: np.ndarray,
    mixed: np.ndarray,
    corpus: _CorpusFeatures,
    chance: np.random.Generator,
) -> float:
    """Estimate the class prior, the fraction of positives in the unlabelled corpus.

    Above a score that no negative reaches, the ratio of unlabelled to trusted density equals the
    prior. The quantile with the lowest upper confidence bound on that ratio is used (Garg et al.,
    "Mixture proportion estimation and PU learning", 2021). Two classifiers are each evaluated on
    all their held-out texts, and each selects the quantile for the other to avoid selection bias.
    """
    ratios, best_indices = [], []
    for fold in (0, 1):
        train_unlabelled, held_out_trusted = mixed[fold::2], good[1 - fold :: 2]
        weights = _fit_baseline_classifier(good[fold::2], train_unlabelled, chance)
        quantiles = (
            np.percentile(_forward(weights, held_out_trusted)[1], range(100)) - 1e-9
        )
        count_above, n_held_out_unlabelled = partial(
            _count_above, weights, quantiles
        ), corpus.size - len(train_unlabelled)
        trusted_tail = count_above(held_out_trusted) / len(held_out_trusted)
        unlabelled_tail = (
            corpus.total(count_above, len(quantiles)) - count_above(train_unlabelled)
        ) / n_held_out_unlabelled
        confidence_margin = sum(
            math.sqrt(math.log(4 / _ERROR_RATE) / (2 * n))
            for n in (len(held_out_trusted), n_held_out_unlabelled)
        )
        ratios.append(unlabelled_tail / trusted_tail)
        best_indices.append(
            np.argmin((unlabelled_tail + confidence_margin) / trusted_tail)
        )
    return float(
        np.clip(
            (ratios[0][best_indices[1]] + ratios[1][best_indices[0]]) / 2, 0.01, 0.99
        )
    )


def _count_above(
    weights: Weights, thresholds: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    return len(inputs) - np.searchsorted(
        np.sort(_forward(weights, inputs)[1]), thresholds
    )


def _score_sum_and_gradient(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the score sum, followed by its flattened gradient with respect to the weights."""
    hidden, logits = _forward(weights, inputs)
    scores = sigmoid(logits)
    grads = _backward(weights, inputs, hidden, scores * (1 - scores))
    return np.concatenate([[scores.sum()], *(grads[name].ravel() for name in weights)])


def _risk_gradient(
    weights: Weights, prior: float, good: np.ndarray, mixed: np.ndarray
) -> Weights:
    """Return the gradient of the non-negative risk under the sigmoid loss.

    `good` and `mixed` are `_score_sum_and_gradient` averaged over trusted and unlabelled texts.
    """
    negative_risk = mixed - prior * good
    # A risk well below zero can only come from overfitting, so use gradient ascent on it instead.
    grads = (
        negative_risk - prior * good
        if negative_risk[0] >= -_RISK_TOLERANCE
        else -negative_risk
    )
    flat_grads = np.split(
        grads[1:], np.cumsum([values.size for values in weights.values()])
    )
    return {
        name: grad.reshape(weights[name].shape)
        for name, grad in zip(weights, flat_grads)
    }


def _sampled_risk_gradient(
    good: np.ndarray,
    mixed: np.ndarray,
    prior: float,
    chance: np.random.Generator,
    weights: Weights,
) -> Weights:
    batch_means = (
        _score_sum_and_gradient(weights, chance.choice(sample, _BATCH_SIZE))
        / _BATCH_SIZE
        for sample in (good, mixed)
    )
    return _risk_gradient(weights, prior, *batch_means)


def _whole_risk_gradient(
    good: np.ndarray, corpus: _CorpusFeatures, prior: float, weights: Weights
) -> Weights:
    trusted_mean = _score_sum_and_gradient(weights, good) / len(good)
    corpus_mean = (
        corpus.total(partial(_score_sum_and_gradient, weights), len(trusted_mean))
        / corpus.size
    )
    return _risk_gradient(weights, prior, trusted_mean, corpus_mean)
