"""Document scoring with a prediction by partial matching (PPM) model pretrained on the corpus.

Each byte is predicted from the longest context observed in training. A context followed by n bytes
with d distinct values assigns probability c / (n + d) to a byte seen c times, and *escapes* to the
next shorter context with probability d / (n + d). Bytes already ruled out are *excluded* there
(method C of Moffat, "Implementing the PPM data compression scheme", 1990).

The context trie is stored as a DataFrame and is never pruned, collected or broadcast. Each edge is
an n-gram (the `gram` column): a context and the next byte, packed into one integer. No node has
more than 256 edges or children, so joins and windows over the trie cannot have a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    shiftright,
    when,
)

from swipeworks.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    lengths_to_offsets,
    batch_slices,
    text_bytes,
)
from swipeworks.llm.blocks import (
    MAX_FAN_OUT,
    TextBlocks,
    KeyGroups,
    ordered_responses,
    build_response,
)
from swipeworks.llm.columns import text_or_empty
from swipeworks.sources.scratch import MaterializedFrame, materialize

# This byte never occurs in UTF-8. It terminates every text and left-pads the initial contexts.
_END_MARKER = b"\xff"
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
_SLICE_BYTES = 2**17


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 4,
    block_bytes: int = 2**23,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Each text is normalized to its words, with ASCII letters lowercased and a space after each word,
    followed by an end marker. Returns one row per input row:

    - `doc_id` and `trained_on`
    - `log10_probability` using contexts of up to `order` bytes, also expressed as `bits_per_byte`
    - as a baseline, `unigram_log10_probability` from add-one smoothed word counts, with `n_tokens`
      (words plus the end marker), `n_known` (tokens seen in training) and `train_tokens`

    Null text is treated as empty and a null condition as false. Duplicate rows are each counted.
    With no training rows, all bytes are equally likely. IDs are only passed through, and other
    columns are ignored. `block_bytes` and `max_fan_out` bound task memory, apart from what the
    task's longest text needs, and do not affect the result.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    trained_on = coalesce(is_training, lit(False)).alias("trained_on")
    rows = documents.select(col("doc_id").cast("long"), trained_on, text_or_empty())
    blocks = TextBlocks(rows, block_bytes, max_fan_out)

    word_counts, train_tokens, vocab_size = _look_up_words(blocks)
    responses = _look_up_ngrams(blocks, order).unionByName(
        word_counts, allowMissingColumns=True
    )
    scores = blocks.combine(
        responses,
        partial(_score_block, order, train_tokens + vocab_size + 1),
        """doc_id long, trained_on boolean, log10_probability double, bits_per_byte double,
           unigram_log10_probability double, n_tokens long, n_known long""",
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def add_ngram_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add `chance`, the probability of each n-gram's last byte given its context.

    Expects distinct `(gram, count)` rows, where counts may be zero. Any byte that follows a context
    also follows its shorter suffix, so excluding those bytes at the lower order is equivalent to
    renormalizing the probabilities of the remaining bytes.
    """
    if order:
        counts = counts.withColumn("shorter", col("gram") % _ALPHABET_SIZE**order)
        backoff_counts = counts.groupBy(col("shorter").alias("gram")).agg(
            F.sum("count").alias("count")
        )
        backoff_probs = add_ngram_probabilities(backoff_counts, order - 1).selectExpr(
            "gram shorter", "chance fallback"
        )
        edges = counts.join(backoff_probs, "shorter").drop("shorter")
    else:
        edges = counts.withColumn("fallback", lit(1 / _ALPHABET_SIZE))

    context_window = Window.partitionBy(shiftright("gram", 8))
    is_seen = col("count") > 0
    total_count = F.sum("count").over(context_window)
    distinct_count = count_if(is_seen).over(context_window)
    excluded_mass = F.sum(when(is_seen, col("fallback"))).over(context_window)
    # The lower bound only guards against rounding error when exclusion leaves almost no mass.
    remaining_mass = greatest(1 - excluded_mass, col("fallback"))
    probability = (
        when(is_seen, col("count") / (total_count + distinct_count))
        .when(
            total_count > 0,
            distinct_count
            / (total_count + distinct_count)
            * col("fallback")
            / remaining_mass,
        )
        .otherwise(col("fallback"))
    )
    return edges.withColumn("chance", probability).drop("fallback")


def _look_up_ngrams(blocks: TextBlocks, order: int) -> DataFrame:
    build_requests = partial(_build_ngram_requests, order, blocks.shard_count)
    schema_template = "gram array<long>, count array<{}>"
    lookup = blocks.ask(
        build_requests,
        schema_template.format("int"),
        _merge_counts,
        schema_template.format("long"),
    )
    requests = MaterializedFrame(lookup.questions)
    by_shard = requests.rows.groupBy("shard")
    counts = MaterializedFrame(
        by_shard.applyInArrow(_sum_ngram_counts, "shard long, gram long, count long")
    )
    model = add_ngram_probabilities(counts.rows, order).select(
        "shard", "gram", "chance"
    )
    responses = by_shard.cogroup(model.groupBy("shard")).applyInArrow(
        _build_ngram_responses, "block long, shard long, log_chance array<double>"
    )
    responses = materialize(responses)
    requests.free()
    counts.free()
    return lookup.deliver(responses)


def _look_up_words(blocks: TextBlocks) -> tuple[DataFrame, int, int]:
    """Return the word count responses, the training token count and the vocabulary size."""
    build_requests = partial(_build_word_requests, blocks.shard_count)
    schema_template = "word array<binary>, count array<{}>"
    lookup = blocks.ask(
        build_requests,
        schema_template.format("int"),
        _merge_counts,
        schema_template.format("long"),
    )
    response_schema = (
        "block long, shard long, word_count array<long>, tokens long, vocabulary long"
    )
    responses = materialize(
        lookup.questions.groupBy("shard").applyInArrow(
            _build_word_responses, response_schema
        )
    )
    totals = responses.selectExpr(
        "coalesce(sum(tokens), 0)", "coalesce(sum(vocabulary), 0)"
    )
    return (
        lookup.deliver(responses.select("block", "shard", "word_count")),
        *totals.first(),
    )


def _merge_counts(equal: KeyGroups) -> dict:
    return {"count": equal.reduce(np.add, equal.column("count"))}


class _Occurrences:
    """A block's distinct keys, sorted by hash, and the positions where each key occurs."""

    def __init__(self, keys: pa.ChunkedArray, keys_per_text: np.ndarray, hash_fn):
        encoded_chunks = keys.dictionary_encode().chunks
        distinct_keys = encoded_chunks[-1].dictionary
        hashes = hash_fn(distinct_keys)
        self._order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._order]
        self._key_at = np.concatenate(
            [chunk.indices.to_numpy() for chunk in encoded_chunks]
        )
        self.keys = distinct_keys.take(self._order)
        self.per_text = keys_per_text

    def shards(self, shard_count: int) -> np.ndarray:
        return (self._hashes >> 32) * shard_count >> 32

    def counts(self, text_mask: pa.BooleanArray) -> np.ndarray:
        key_indices = self._key_at[
            np.repeat(text_mask.to_numpy(zero_copy_only=False), self.per_text)
        ]
        return np.bincount(key_indices, minlength=len(self.keys))[self._order].astype(
            np.int32
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        values_by_key = np.empty_like(values)
        values_by_key[self._order] = values
        return np.add.reduceat(
            values_by_key[self._key_at], lengths_to_offsets(self.per_text)[:-1]
        )


def _normalize_texts(rows: pa.RecordBatch) -> pa.Array:
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    return pa.array(
        [b" ".join([*text.lower().split(), _END_MARKER]) for text in texts], pa.binary()
    )


def _extract_ngrams(texts: pa.Array, order: int) -> _Occurrences:
    def hash_ngrams(ngrams: pa.Array) -> np.ndarray:
        return ngrams.to_numpy().view(np.uint64) * np.uint64(GOLDEN_RATIO_64)

    chunks = [
        _pack_ngrams(texts[batch_slice], order)
        for batch_slice in batch_slices(texts, _SLICE_BYTES)
    ]
    return _Occurrences(
        pa.chunked_array(chunks), np.diff(text_bytes(texts)[1]), hash_ngrams
    )


def _pack_ngrams(texts: pa.Array, order: int) -> np.ndarray:
    lagged_bytes, offsets = text_bytes(texts)
    ngrams = lagged_bytes.astype(np.int64)
    for lag in range(1, order + 1):
        lagged_bytes = np.roll(lagged_bytes, 1)
        lagged_bytes[offsets[:-1]] = ord(_END_MARKER)
        ngrams |= lagged_bytes.astype(np.int64) << 8 * lag
    return ngrams


def _words(texts: pa.Array) -> _Occurrences:
    def hash_words(words: pa.Array) -> np.ndarray:
        word_array = words.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_array), np.uint64, len(words)
        )

    words = pc.split_pattern(texts, b" ")
    words_per_text = words.value_lengths().to_numpy().astype(np.int64)
    return _Occurrences(pa.chunked_array([words.flatten()]), words_per_text, hash_words)


def _build_ngram_requests(order: int, shard_count: int, rows: pa.RecordBatch) -> dict:
    ngrams = _extract_ngrams(_normalize_texts(rows), order)
    counts = ngrams.counts(rows["trained_on"])
    return {"shard": ngrams.shards(shard_count), "gram": ngrams.keys, "count": counts}


def _build_word_requests(shard_count: int, rows: pa.RecordBatch) -> dict:
    words = _words(_normalize_texts(rows))
    counts = words.counts(rows["trained_on"])
    return {"shard": words.shards(shard_count), "word": words.keys, "count": counts}


def _sum_counts_by_key(
    asked: pa.Table, key_column: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    keys = flatten_lists(asked[key_column]).dictionary_encode()
    totals = np.bincount(
        keys.indices.to_numpy(), flatten_lists(asked["count"]).to_numpy()
    )
    return keys, totals.astype(np.int64)


def _sum_ngram_counts(asked: pa.Table) -> pa.Table:
    ngrams, totals = _sum_counts_by_key(asked, "gram")
    shard = pa.repeat(asked["shard"][0], len(totals))
    return pa.table({"shard": shard, "gram": ngrams.dictionary, "count": totals})


def _build_ngram_responses(asked: pa.Table, model: pa.Table) -> pa.Table:
    model_indices = pc.index_in(flatten_lists(asked["gram"]), model["gram"]).to_numpy()
    return build_response(
        asked, "gram", log_chance=np.log10(model["chance"].to_numpy())[model_indices]
    )


def _build_word_responses(asked: pa.Table) -> pa.Table:
    """Return each word's training count. The first response also holds the shard's totals."""
    words, totals = _sum_counts_by_key(asked, "word")
    responses = build_response(
        asked, "word", word_count=totals[words.indices.to_numpy()]
    )
    is_first = np.arange(len(responses)) == 0
    responses = responses.append_column("tokens", pa.array(is_first * totals.sum()))
    return responses.append_column(
        "vocabulary", pa.array(is_first * np.count_nonzero(totals))
    )


def _score_block(
    order: int,
    smoothed_total: int,
    _block: int,
    rows: pa.RecordBatch,
    replies: pa.Table,
) -> dict:
    texts = _normalize_texts(rows)
    ngrams = _extract_ngrams(texts, order)
    log_probability = ngrams.sum_by_text(ordered_responses(replies, "log_chance"))
    words = _words(texts)
    counts = ordered_responses(replies, "word_count")
    return {
        "doc_id": rows["doc_id"],
        "trained_on": rows["trained_on"],
        "log10_probability": log_probability,
        "bits_per_byte": -log_probability / np.log10(2) / ngrams.per_text,
        "unigram_log10_probability": words.sum_by_text(
            np.log10((counts + 1) / smoothed_total)
        ),
        "n_tokens": words.per_text,
        "n_known": words.sum_by_text(np.sign(counts)),
    }
