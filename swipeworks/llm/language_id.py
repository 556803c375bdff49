"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Each language is
clustered with spherical k-means, so different scripts or registers get their own centroids. A text
is rejected if its similarity to the nearest centroid is far below the median for training texts of
that language and length.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, when

from swipeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_lists,
    batch_slices,
    text_bytes,
)
from swipeworks.llm.columns import text_or_empty, with_computed_columns
from swipeworks.llm.learning import distributed_sum, uniform_hash

UNDETERMINED = "und"

_BUCKET_BITS = 13
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_LENGTH_CLASSES = 12
_SIMILARITY_BINS = 100
_K_MEANS_STEPS = 10
_SLICE_BYTES = 2**17
_SLICE_ROWS = 128


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: IDF weights, centroids, and each centroid's language index (`owners`).

    `usual_similarity` is the median similarity of the training texts, by language and length class.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: Broadcast
    owners: np.ndarray
    usual_similarity: np.ndarray | None = None


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    max_rows_per_language: int = 2_000,
    max_languages: int = 256,
) -> LanguageModel:
    """Train on documents labelled by `lang`, skipping those with a null label or no letters.

    Clustering uses at most `max_rows_per_language` texts per language; document frequencies and
    rejection thresholds use all texts. `max_languages` limits the size of the broadcast model, and
    exceeding it raises a ValueError.
    """
    labelled = labelled.filter("lang IS NOT NULL").filter(col("text").rlike(r"\p{L}"))
    labelled = labelled.select("doc_id", make_valid_utf8("text").alias("text"), "lang")
    doc_counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")

    frequencies = _aggregate_counts(labelled, _document_frequencies, _BUCKETS)
    idf = (1 + np.log((1 + sum(doc_counts.values())) / (1 + frequencies))).astype(
        np.float32
    )
    clustered = (
        _sample_by_language(labelled, doc_counts, max_rows_per_language)
        .groupBy("lang")
        .applyInArrow(
            _make_kmeans_fn(idf, centroids_per_language),
            "lang string, centroid array<float>",
        )
        .toArrow()
        .sort_by("lang")
    )
    languages = sorted(doc_counts)
    centroids = flatten_lists(clustered["centroid"]).to_numpy().reshape(-1, _BUCKETS)
    labels = np.array(
        [languages.index(name) for name in clustered["lang"].to_pylist()], int
    )
    model = LanguageModel(
        languages, idf, labelled.sparkSession.sparkContext.broadcast(centroids), labels
    )
    return replace(model, usual_similarity=_median_similarity(labelled, model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.5
) -> DataFrame:
    """Predict each document's language, using only its full `text`.

    Preserves all rows and other columns, and adds or replaces:

    - `nearest_language`: the language of the nearest centroid, with ties broken by name
    - `similarity`: the cosine similarity to that centroid, from 0 to 1
    - `language`: the nearest language, or `und` if the similarity is below `min_similarity_ratio`
      times the training median

    If the text is null or has no letters, or the model is empty, both language columns are `und`
    and the similarity is 0.
    """

    def predict(texts: pa.Array) -> list:
        names = pa.array([*model.languages, UNDETERMINED])
        nearest = np.full(len(texts), len(model.languages))
        similarity = np.zeros(len(texts))
        accepted = nearest.copy()
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if model.languages and len(valid_rows):
            labels, cosine, length_class = _find_nearest_centroids(
                model, texts.take(valid_rows)
            )
            is_close = (
                cosine
                >= min_similarity_ratio * model.usual_similarity[labels, length_class]
            )
            nearest[valid_rows], similarity[valid_rows] = labels, cosine
            accepted[valid_rows[is_close]] = labels[is_close]
        return [names.take(nearest), similarity, names.take(accepted)]

    schema = "nearest_language string, similarity double, language string"
    return with_computed_columns(
        documents, make_valid_utf8(text_or_empty()), schema, predict
    )


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count lowercased byte n-grams by text and hash bucket. ASCII non-letters become spaces."""
    data, offsets = text_bytes(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    is_letter = (data >= 0x80) | (data >= ord("a")) & (data <= ord("z"))
    letters = np.where(is_letter, data, ord(" ")).astype(np.uint32)
    row_offsets = np.repeat(np.arange(len(texts)) * _BUCKETS, np.diff(offsets))

    flat_indices = []
    ngrams = letters
    within_word = is_letter
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        buckets = ngrams * np.uint32(GOLDEN_RATIO_64 >> 32) >> np.uint32(
            32 - _BUCKET_BITS
        )
        flat_indices.append((row_offsets + buckets)[within_word])
        # Every text starts with a space, so an n-gram within a word never crosses into the next text.
        ngrams = ngrams << np.uint32(8) | np.roll(letters, -size)
        if size == 1:
            within_word = is_letter | np.roll(is_letter, -1)
        else:
            within_word = within_word & np.roll(is_letter, 1 - size)
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * _BUCKETS)
    return counts.reshape(-1, _BUCKETS)


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(_count_ngrams(texts), dtype=np.float32) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-9)[:, None]


def _find_nearest_centroids(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest-centroid language index, cosine similarity and length class."""
    cosines = _tfidf_vectors(texts, model.idf) @ model.centroids.value.T
    log_lengths = np.log2(pc.binary_length(texts).to_numpy() / 8 + 1).astype(int)
    length_class = np.minimum(log_lengths, _LENGTH_CLASSES - 1)
    return (
        model.owners[cosines.argmax(axis=1)],
        cosines.max(axis=1).clip(0, 1),
        length_class,
    )


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    return np.count_nonzero(_count_ngrams(texts), axis=0)


def _aggregate_counts(
    documents: DataFrame, count_fn: Callable, vector_size: int
) -> np.ndarray:
    def count_batch(texts: pa.Array) -> np.ndarray:
        return sum(
            count_fn(texts[rows])
            for rows in batch_slices(texts, _SLICE_BYTES, _SLICE_ROWS)
        )

    return distributed_sum(documents.select("text"), count_batch, vector_size)


def _sample_by_language(
    labelled: DataFrame, counts: dict[str, int], max_rows: int
) -> DataFrame:
    fraction = when(lit(False), 0.0)
    for language, count in counts.items():
        fraction = fraction.when(col("lang") == language, (1.2 * max_rows + 20) / count)
    sample = labelled.withColumn("draw", uniform_hash("doc_id", "text")).filter(
        col("draw") < fraction
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return sample.withColumn("place", row_number).filter(col("place") <= max_rows)


def _make_kmeans_fn(idf: np.ndarray, num_clusters: int):
    def fit_kmeans(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("place")["text"].combine_chunks()
        vectors = np.empty((len(texts), _BUCKETS), np.float32)
        for row_slice in batch_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
            vectors[row_slice] = _tfidf_vectors(texts[row_slice], idf)
        assignments = np.arange(len(texts)) % num_clusters
        for _ in range(_K_MEANS_STEPS):
            membership = np.unique(assignments)[:, None] == assignments
            centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
            assignments = (vectors @ centroids.T).argmax(axis=1)
        centroid_lists = to_list_array(
            _BUCKETS * np.arange(len(centroids) + 1), centroids.ravel()
        )
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": centroid_lists}
        )

    return fit_kmeans


def _count_similarities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    labels, cosine, length_class = _find_nearest_centroids(model, texts)
    bins = np.minimum(cosine * _SIMILARITY_BINS, _SIMILARITY_BINS - 1).astype(int)
    indices = (labels * _LENGTH_CLASSES + length_class) * _SIMILARITY_BINS + bins
    return np.bincount(
        indices, minlength=len(model.languages) * _LENGTH_CLASSES * _SIMILARITY_BINS
    )


def _median_similarity(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    shape = (len(model.languages), _LENGTH_CLASSES, _SIMILARITY_BINS)
    counts = _aggregate_counts(
        labelled, partial(_count_similarities, model), int(np.prod(shape))
    )
    cumulative = counts.reshape(shape).cumsum(axis=2)
    medians = (2 * cumulative >= cumulative[:, :, -1:]).argmax(
        axis=2
    ) / _SIMILARITY_BINS
    # Similarity increases with length, so forward-fill empty length classes from shorter ones.
    return np.maximum.accumulate(medians, axis=1)
